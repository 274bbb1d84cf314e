"""Typed change frames of captured tables.

A change frame has one row per valid event with the change kind ``op``, the
log position, and ``before`` / ``after`` images typed by the table's schema
(null where the envelope has null).  The position orders events of one table:
MySQL ``(file number, pos, row)``, SQL Server ``(commit_lsn, change_lsn,
event_serial_no)``; snapshot reads (``op = 'r'``) share one position and come
before every log event, which the leading ``log`` field of ``seq`` encodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import SERVER_TIME_ZONE, utc_text_to_wall_clock

#: Topic of the keyed MySQL table ``shop.users``.
USERS_TOPIC = "mysqlsrv.shop.users"
#: Topic of the keyless SQL Server table ``shop.dbo.items``.
SQLSERVER_ITEMS_TOPIC = "mssqlsrv.shop.dbo.items"

#: Image of ``shop.users`` as captured; ``ts`` is ISO-8601 UTC text.
USERS_IMAGE_SCHEMA = "uuid STRING, name STRING, age INT, ts STRING, part STRING"
#: Columns of ``shop.users`` in table order.
USERS_COLUMNS = ["uuid", "name", "age", "ts", "part"]
#: Image of the items tables (MySQL shards and SQL Server); ``t_modified`` is text.
ITEMS_IMAGE_SCHEMA = "id INT, a INT, t_modified STRING"
ITEMS_COLUMNS = ["id", "a", "t_modified"]


def typed_image(raw: Column, schema: str, time_cols: Sequence[str] = (), tz: str = SERVER_TIME_ZONE) -> Column:
    """Parse one raw JSON image; UTC time fields become wall clock of ``tz``.

    A null image stays null; a field missing from the JSON gives null.
    """
    img = F.from_json(raw, schema)
    for name in time_cols:
        img = img.withField(name, utc_text_to_wall_clock(img[name], tz))
    return F.when(raw.isNotNull(), img)


def typed_changes(
    events: DataFrame, schema: str, time_cols: Sequence[str] = (), tz: str = SERVER_TIME_ZONE
) -> DataFrame:
    """Replace the raw images of ``events`` by typed ``before`` and ``after``."""
    return events.withColumn("before", typed_image(F.col("before_json"), schema, time_cols, tz)).withColumn(
        "after", typed_image(F.col("after_json"), schema, time_cols, tz)
    )


def is_log_event(op: Column) -> Column:
    """0 for snapshot reads, 1 for log events: snapshot reads sort first."""
    return F.when(op == "r", F.lit(0)).otherwise(F.lit(1))


def mysql_seq() -> Column:
    """Total order of MySQL events: snapshot first, then (file number, pos, row).

    The message id breaks ties between redelivered copies deterministically.
    """
    return F.struct(
        is_log_event(F.col("op")).alias("log"),
        F.col("file_no"),
        F.col("pos"),
        F.col("row"),
        F.col("partition"),
        F.col("offset"),
    )


def sqlserver_seq() -> Column:
    """Total order of SQL Server events: snapshot first, then the log sequence numbers."""
    return F.struct(
        is_log_event(F.col("op")).alias("log"),
        F.col("commit_lsn"),
        F.col("change_lsn"),
        F.col("event_serial_no"),
        F.col("partition"),
        F.col("offset"),
    )


def chosen_image(op: Column, before: Column, after: Column) -> Column:
    """The image an event is about: ``before`` for deletes, else ``after``."""
    return F.when(op == "d", before).otherwise(after)


def users_changes(events: DataFrame, tz: str = SERVER_TIME_ZONE) -> DataFrame:
    """Typed change frame of ``shop.users`` (``events`` already restricted to its topic)."""
    return typed_changes(events, USERS_IMAGE_SCHEMA, ("ts",), tz).withColumn("seq", mysql_seq())


def items_changes(events: DataFrame) -> DataFrame:
    """Typed change frame of MySQL items shards; ``db`` and ``table`` stay in the key."""
    return typed_changes(events, ITEMS_IMAGE_SCHEMA).withColumn("seq", mysql_seq())


def sqlserver_items_changes(events: DataFrame) -> DataFrame:
    """Typed change frame of the keyless SQL Server ``shop.dbo.items``."""
    return typed_changes(events, ITEMS_IMAGE_SCHEMA).withColumn("seq", sqlserver_seq())


def flatten_image(changes: DataFrame, columns: Iterable[str], image: Column | None = None) -> DataFrame:
    """Add the columns of the event's chosen image (``before`` for deletes)."""
    img = image if image is not None else chosen_image(F.col("op"), F.col("before"), F.col("after"))
    out = changes.withColumn("_img", img)
    for name in columns:
        out = out.withColumn(name, F.col("_img")[name])
    return out.drop("_img")


def position_after(start_file_no: Column, start_pos: Column) -> Column:
    """Log events whose (file number, pos, row) is greater than (start file, start pos, 0)."""
    return (F.col("op") != "r") & (
        F.struct(F.col("file_no"), F.col("pos"), F.col("row"))
        > F.struct(start_file_no.alias("file_no"), start_pos.alias("pos"), F.lit(0).alias("row"))
    )


def project_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reduce ``before`` and ``after`` to ``columns`` while a null image stays null."""

    def reduce(img: Column) -> Column:
        return F.when(img.isNotNull(), F.struct(*[img[c].alias(c) for c in columns]))

    return changes.withColumn("before", reduce(F.col("before"))).withColumn("after", reduce(F.col("after")))
