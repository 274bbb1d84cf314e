"""Change-event envelopes: parsing landed JSON messages and writing them back.

A captured change travels as a JSON envelope ``{"before", "after", "source",
"op", "ts_ms", "transaction"}``.  Images and the source block stay raw JSON
text after the first parse, so a table-specific schema is applied only to the
rows of that table (after the topic filter has pruned the rest), and the
envelope can be re-emitted field for field without a lossy round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The change kinds of a valid event: snapshot read, create, update, delete.
CHANGE_OPS = ("r", "c", "u", "d")

#: Top level of a landed message.  ``before``, ``after``, ``source`` and
#: ``transaction`` are kept as raw JSON text; ``_corrupt`` receives the text of
#: a message that does not parse.
ENVELOPE_SCHEMA = (
    "before STRING, after STRING, source STRING, op STRING, ts_ms BIGINT, "
    "transaction STRING, ddl STRING, _corrupt STRING"
)

#: Fields of the ``source`` block used for routing and ordering.  MySQL fills
#: file/pos/row; SQL Server fills schema and the three log sequence fields.
SOURCE_SCHEMA = (
    "version STRING, connector STRING, name STRING, ts_ms BIGINT, snapshot STRING, "
    "db STRING, schema STRING, table STRING, file STRING, pos BIGINT, row INT, "
    "server_id BIGINT, thread BIGINT, change_lsn STRING, commit_lsn STRING, "
    "event_serial_no BIGINT"
)

_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}


def parse_envelope(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``env`` (the top-level fields), ``src`` (the parsed source block)
    and ``is_object`` (the text is one well-formed JSON object).

    The message text is parsed once: text that is not a JSON object (scalars,
    arrays, truncated objects) lands in the corrupt-record field.  The parse
    runs inside a one-row generator, which predicates on ``env`` cannot be
    pushed below; a pushed-down filter would otherwise inline ``from_json``
    once for every reference to ``env`` in its condition.
    """
    value = F.col(value_col)
    return (
        df.select("*", F.explode(F.array(F.from_json(value, ENVELOPE_SCHEMA, _PARSE_OPTIONS))).alias("env"))
        .withColumn("is_object", value.isNotNull() & F.col("env").isNotNull() & F.col("env._corrupt").isNull())
        .withColumn("src", F.from_json(F.col("env.source"), SOURCE_SCHEMA))
    )


def message_kind(is_object: Column, env: Column, value: Column) -> Column:
    """Classify a message: tombstone, malformed, ddl, event or unknown_op."""
    return (
        F.when(value.isNull(), F.lit("tombstone"))
        .when(~is_object, F.lit("malformed"))
        .when(env["ddl"].isNotNull(), F.lit("ddl"))
        .when(env["op"].isin(*CHANGE_OPS), F.lit("event"))
        .otherwise(F.lit("unknown_op"))
    )


def classify_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse the envelope and add the ``kind`` column of every message."""
    parsed = parse_envelope(df, value_col)
    return parsed.withColumn(
        "kind", message_kind(F.col("is_object"), F.col("env"), F.col(value_col))
    )


def file_number(file: Column) -> Column:
    """Binlog file number from ``mysql-bin.000123``; 0 for snapshot reads (``''``)."""
    digits = F.regexp_extract(file, r"(\d+)$", 1)
    return (
        F.when(file.isNull() | (file == ""), F.lit(0))
        .when(digits == "", F.lit(None).cast("int"))
        .otherwise(digits.cast("int"))
    )


def json_string(c: Column) -> Column:
    """A string column as a JSON string literal (``null`` when null)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def encode_envelope(
    before: Column, after: Column, source: Column, op: Column, ts_ms: Column, transaction: Column
) -> Column:
    """Write one change envelope as JSON text, with null fields written out.

    The image, source and transaction arguments are raw JSON text (or null),
    so nested values are emitted exactly as they were captured.
    """

    def raw(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    return F.concat(
        F.lit('{"before":'),
        raw(before),
        F.lit(',"after":'),
        raw(after),
        F.lit(',"source":'),
        raw(source),
        F.lit(',"op":'),
        json_string(op),
        F.lit(',"ts_ms":'),
        raw(ts_ms.cast("string")),
        F.lit(',"transaction":'),
        raw(transaction),
        F.lit("}"),
    )
