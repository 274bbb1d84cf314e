"""Evolving captured tables' schemas through their DDL events.

DDL events of a table are few (metadata), so the schema versions they
define are built once as a small table and broadcast behind a size check.  Each
change event of a table in the catalog is matched to the version in force at
its log position (the newest DDL of its table at a lower position) and its
image is read with that version's columns.

MySQL and SQL Server fill different position fields.  One struct holds the
fields of both: within a table those of the other connector are all null or
all equal, so they never decide the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import file_number
from tidemark.operators.changes import USERS_TOPIC, chosen_image, is_log_event
from tidemark.session import shared_dir
from tidemark.sources.catalog import broadcast_if_small, read_capture_sources, topics_of
from tidemark.sources.change_log import classified_messages, distinct_messages, read_change_log, valid_events

#: Columns (name, type) of the captured tables before any DDL.
ITEMS_INITIAL_SCHEMA = [("id", "INT"), ("a", "INT"), ("t_modified", "STRING")]
USERS_INITIAL_SCHEMA = [("uuid", "STRING"), ("name", "STRING"), ("age", "INT"), ("ts", "TIMESTAMP(3)"), ("part", "STRING")]

#: Log position fields of both connectors; the message id breaks ties.
_POSITION = ["file_no", "pos", "row", "commit_lsn", "change_lsn", "event_serial_no", "partition", "offset"]

#: What ADD may be followed by, if not by a column.
_NO_COLUMN = "COLUMN|CONSTRAINT|PRIMARY|UNIQUE|FOREIGN|INDEX|KEY|FULLTEXT|SPATIAL|CHECK|DEFAULT|PARTITION|PERIOD"
#: Action, column and type; ADD can go without COLUMN, and ALTER COLUMN can set other things than a type.
_ALTER = (
    r"(?i)^\s*ALTER\s+TABLE\s+\S+\s+(ADD|MODIFY|ALTER|DROP)"
    rf"(?:\s+COLUMN|(?<=ADD)(?!\s+(?:{_NO_COLUMN})\b))"
    r"""\s+[`"\[]?(\w++)[`"\]]?\s*+(?!(?:SET|ADD|DROP)\s)(.*?)\s*;?\s*$"""
)


def ddl_actions(messages: DataFrame, captured: DataFrame) -> DataFrame:
    """Column actions of the captured tables' DDL events: (topic, seq, action, column, type); other DDL is ignored.

    DDL events travel on a topic of their database; ``topic`` is that of the table.
    """
    src = F.col("src")
    ddl = messages.where(F.col("kind") == "ddl").select(
        "partition",
        "offset",
        file_number(src["file"]).alias("file_no"),
        *[src[c].alias(c) for c in ("connector", "db", "schema", "table", "pos", "row", "commit_lsn", "change_lsn", "event_serial_no")],
        F.col("env.ddl").alias("ddl"),
    )
    of_table = (
        (ddl["connector"] == captured["connector"])
        & (ddl["db"] == captured["db"])
        & ddl["schema"].eqNullSafe(captured["schema_name"])
        & (ddl["table"] == captured["table_name"])
    )
    return ddl.join(captured, of_table).select(
        captured["topic"],
        F.struct(F.lit(1).alias("log"), *_POSITION).alias("seq"),
        F.upper(F.regexp_extract("ddl", _ALTER, 1)).alias("action"),
        F.regexp_extract("ddl", _ALTER, 2).alias("column"),
        F.regexp_extract("ddl", _ALTER, 3).alias("type"),
    ).where(F.col("action") != "")


def apply_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change event of the captured tables read under the schema in force at its position.

    Columns: message id, db, table, op, ``schema_version`` (number of column
    DDLs applied), ``schema`` (the columns in force as ``name TYPE`` text) and
    ``image``, the event's image restricted to those columns.
    """
    log = read_change_log(spark, folder)
    captured = broadcast_if_small(
        read_capture_sources(spark, folder).select("topic", "connector", "db", "schema_name", "table_name").distinct()
    )
    shared_dir(spark)  # checkpoints lie there
    versions = broadcast_if_small(schema_versions(ddl_actions(_ddl_messages(log), captured).checkpoint()))

    events = valid_events(log, topics=topics_of(spark, folder))
    events = events.withColumn("seq", F.struct(is_log_event(F.col("op")).alias("log"), *_POSITION))
    matched = events.join(
        versions,
        on=[
            events["topic"] == versions["topic"],
            events["seq"] > versions["from_seq"],
            versions["to_seq"].isNull() | (events["seq"] < versions["to_seq"]),
        ],
        how="left",
    ).select(events["*"], *[versions[c] for c in ("version", "columns", "schema_text")])
    image = chosen_image(F.col("op"), F.col("before_json"), F.col("after_json"))
    start = _initial_columns()
    names = F.coalesce("columns", _names(start))
    return matched.select(
        "topic", "partition", "offset", "db", "table", "op",
        F.coalesce(F.col("version"), F.lit(0)).alias("schema_version"),
        F.coalesce("schema_text", _text(start)).alias("schema"),
        F.map_filter(F.from_json(image, "map<string,string>"), lambda k, v: F.array_contains(names, k)).alias("image"),
    )


def _ddl_messages(log: DataFrame) -> DataFrame:
    """Messages that may be DDL events, each once and parsed.

    Their text names a ``ddl`` field, if not by escapes, so few messages are moved and parsed.
    """
    return classified_messages(distinct_messages(log.where(F.col("value").contains("ddl") | F.col("value").contains("\\u"))))


def schema_versions(actions: DataFrame) -> DataFrame:
    """Each table's schemas after its column ``actions``: topic, version (from 1), the positions ``from_seq`` and
    ``to_seq`` (null: still in force) between which it holds, ``columns`` (names) and ``schema_text``."""
    w = Window.partitionBy("topic").orderBy("seq")
    steps = actions.withColumn("version", F.row_number().over(w))
    history = steps.alias("v").join(steps.alias("a"), on="topic").where(F.col("a.version") <= F.col("v.version"))
    per_column = history.groupBy("topic", F.col("v.version").alias("version"), F.col("v.seq").alias("from_seq"), F.col("a.column").alias("column")).agg(
        F.max(F.struct(F.col("a.version").alias("k"), F.col("a.action").alias("action"), F.col("a.type").alias("type"))).alias("last")
    )
    changed = per_column.groupBy("topic", "version", "from_seq").agg(
        F.array_sort(F.collect_list(F.struct("last.k", "column", "last.action", "last.type"))).alias("changes")
    )
    changed = changed.withColumn("changes", F.transform("changes", lambda c: F.struct(c["column"].alias("column"), c["action"].alias("action"), c["type"].alias("type"))))
    in_force = changed.withColumn("in_force", _apply(_initial_columns(), F.col("changes")))
    return in_force.select(
        "topic", "version", "from_seq", F.lead("from_seq").over(Window.partitionBy("topic").orderBy("version")).alias("to_seq"),
        _names(F.col("in_force")).alias("columns"), _text(F.col("in_force")).alias("schema_text"),
    )


def _initial_columns() -> F.Column:
    """The columns of a row's table before any DDL."""
    return F.when(F.col("topic") == USERS_TOPIC, _schema_literal(USERS_INITIAL_SCHEMA)).otherwise(_schema_literal(ITEMS_INITIAL_SCHEMA))


def _names(cols: F.Column) -> F.Column:
    return F.transform(cols, lambda c: c["column"])


def _text(cols: F.Column) -> F.Column:
    return F.array_join(F.transform(cols, lambda c: F.concat_ws(" ", c["column"], c["type"])), ", ")


def _schema_literal(cols: Sequence[tuple[str, str]]) -> F.Column:
    return F.array(*[F.struct(F.lit(n).alias("column"), F.lit(t).alias("type")) for n, t in cols])


def _apply(base: F.Column, changes: F.Column) -> F.Column:
    """Initial columns with MODIFY/DROP applied in place, then ADDed columns appended."""

    def latest(name: F.Column) -> F.Column:
        return F.filter(changes, lambda ch: ch["column"] == name)

    kept = F.filter(base, lambda c: ~F.exists(changes, lambda ch: (ch["column"] == c["column"]) & (ch["action"] == "DROP")))
    modified = F.transform(
        kept,
        lambda c: F.struct(
            c["column"].alias("column"),
            F.coalesce(F.try_element_at(F.transform(latest(c["column"]), lambda ch: ch["type"]), F.lit(-1)), c["type"]).alias("type"),
        ),
    )
    added = F.transform(
        F.filter(changes, lambda ch: (ch["action"] != "DROP") & ~F.exists(base, lambda c: c["column"] == ch["column"])),
        lambda ch: F.struct(ch["column"].alias("column"), ch["type"].alias("type")),
    )
    return F.concat(modified, added)
