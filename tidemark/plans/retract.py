"""Add/withdraw streams of captured tables, their printed form, and the keyless
table maintained as running counts from its change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import (
    ITEMS_COLUMNS,
    SQLSERVER_ITEMS_TOPIC,
    USERS_COLUMNS,
    USERS_TOPIC,
    sqlserver_items_changes,
    users_changes,
)
from tidemark.operators.materialize import signed_rows
from tidemark.operators.rowkinds import print_line, to_retract
from tidemark.session import fresh_dir
from tidemark.sources.change_log import read_change_log, read_change_log_stream, valid_events
from tidemark.streaming.partial_sums import run_partial_sums


def users_retract(events: DataFrame) -> DataFrame:
    """Retract rows of shop.users events (stateless; works on a stream too)."""
    rows = to_retract(users_changes(events), USERS_COLUMNS)
    return rows.select("partition", "offset", "pos", "kind", "is_add", *USERS_COLUMNS)


def items_retract(events: DataFrame) -> DataFrame:
    """Retract rows of the keyless SQL Server items events."""
    rows = to_retract(sqlserver_items_changes(events), ITEMS_COLUMNS)
    return rows.select("partition", "offset", "pos", "kind", "is_add", *ITEMS_COLUMNS)


def users_retract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """shop.users changes as an add/withdraw stream of projected rows."""
    return users_retract(valid_events(read_change_log(spark, folder), topics=[USERS_TOPIC]))


def sqlserver_items_retract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the keyless shop.dbo.items as an add/withdraw stream; equal rows stay separate."""
    return items_retract(valid_events(read_change_log(spark, folder), topics=[SQLSERVER_ITEMS_TOPIC]))


def users_print_lines(retract: DataFrame) -> DataFrame:
    """Users retract rows with their printed ``line``."""
    return retract.withColumn("line", print_line(USERS_COLUMNS, timestamp_cols=("ts",)))


def print_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The keyless items retract stream printed as ``(true,+I[id, a, t_modified])`` lines."""
    rows = sqlserver_items_retract_stream(spark, folder)
    return rows.select("partition", "offset", "pos", print_line(ITEMS_COLUMNS).alias("line"))


def start_console(lines: DataFrame, checkpoint: str):
    """Print a streaming frame's ``line`` column on the console, one line per row."""
    return (
        lines.select("line")
        .writeStream.format("console")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_retract_printer(
    spark: SparkSession,
    folder: str,
    table: str = "users",
    checkpoint: str | None = None,
    trigger_seconds: int | None = None,
    out=print,
):
    """Print a table's retract stream, one ``(true,+I[...])`` line per row, in log order.

    ``table`` is ``users`` (shop.users) or ``items`` (keyless shop.dbo.items).
    Each micro-batch drops repeated deliveries, converts its events and
    prints them ordered by message position; like the console sink, printing
    happens on the driver, so this is for inspection, not for bulk output.
    """
    topic, convert, columns, times = (
        (USERS_TOPIC, users_retract, USERS_COLUMNS, ("ts",))
        if table == "users"
        else (SQLSERVER_ITEMS_TOPIC, items_retract, ITEMS_COLUMNS, ())
    )
    stream = read_change_log_stream(spark, folder).where(F.col("topic") == topic)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = convert(valid_events(batch, dedupe=True))
        lines = rows.select("partition", "offset", "pos", print_line(columns, times).alias("line"))
        for r in lines.orderBy("partition", "offset", "pos").toLocalIterator():
            out(r.line)

    writer = stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint or fresh_dir(spark, "printer")
    )
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def keyless_items_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The keyless items table maintained as running row counts from its change stream.

    Each micro-batch adds its signed row counts as a new piece; the
    checkpoint records which input is already counted, so a restart
    continues the totals, and recorded message ids keep a message delivered
    again in a later micro-batch from counting twice.
    """
    stream = read_change_log_stream(spark, folder).where(F.col("topic") == SQLSERVER_ITEMS_TOPIC)

    def rows(batch: DataFrame) -> DataFrame:
        events = valid_events(batch, dedupe=False)
        return signed_rows(sqlserver_items_changes(events), ITEMS_COLUMNS).withColumnRenamed("sign", "copies")

    totals = run_partial_sums(
        spark, stream, rows, ITEMS_COLUMNS, "copies", fresh_dir(spark, "keyless-counts"), message_time="timestamp"
    )
    return totals.where(F.col("copies") > 0)
