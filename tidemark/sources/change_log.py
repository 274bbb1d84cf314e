"""The landed change log: one message per row, as written by the capture topic.

``change_log`` has ``topic, partition, offset, timestamp, key, value``.  A
message is a change event, a tombstone (null value), a DDL event, or junk.
Messages may be delivered more than once; copies share
``(topic, partition, offset)`` and are equal.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import classify_messages, file_number
from tidemark.sources.tables import read_table, read_table_stream

#: Columns that identify a landed message.
MESSAGE_ID = ["topic", "partition", "offset"]


def read_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of the landed change log in ``folder``."""
    return read_table(spark, folder, "change_log")


def read_change_log_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Streaming read of the landed change log, from the earliest message."""
    return read_table_stream(spark, folder, "change_log", **options)


def for_topics(log: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Keep messages of the given topics; the predicate reaches the Parquet scan."""
    if topics is None:
        return log
    return log.where(F.col("topic").isin(list(topics)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over all cores when its scan yields fewer partitions.

    JSON parsing is CPU-bound; a log landed as a few large files would
    otherwise be parsed by a few tasks.  Scans with enough splits are left
    alone, so no shuffle is added where the input is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies of a message are equal."""
    return log.dropDuplicates(MESSAGE_ID)


def classified_messages(log: DataFrame) -> DataFrame:
    """Every message with its parsed envelope and ``kind``."""
    return classify_messages(log)


def event_columns() -> list[Column]:
    """Flat columns of a valid event, shared by every table-specific frame."""
    src = F.col("src")
    return [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        F.col("key"),
        F.col("env.op").alias("op"),
        F.col("env.before").alias("before_json"),
        F.col("env.after").alias("after_json"),
        F.col("env.source").alias("source_json"),
        F.col("env.ts_ms").alias("ts_ms"),
        F.col("env.transaction").alias("transaction_json"),
        src["connector"].alias("connector"),
        src["db"].alias("db"),
        src["schema"].alias("schema"),
        src["table"].alias("table"),
        src["ts_ms"].alias("source_ts_ms"),
        src["file"].alias("file"),
        file_number(src["file"]).alias("file_no"),
        src["pos"].alias("pos"),
        src["row"].alias("row"),
        src["commit_lsn"].alias("commit_lsn"),
        src["change_lsn"].alias("change_lsn"),
        src["event_serial_no"].alias("event_serial_no"),
    ]


def valid_events(
    log: DataFrame, topics: Iterable[str] | None = None, dedupe: bool = True
) -> DataFrame:
    """Valid change events (op r, c, u or d) with envelope fields flattened.

    The topic filter runs before any JSON is parsed.  With ``dedupe`` each
    landed message counts once; the de-duplication runs on the parsed event
    columns, so fields a job does not use are pruned before the shuffle
    instead of shuffling whole message texts.  Callers whose result is
    idempotent under repeated identical events (last-by-position reductions)
    may skip it and save the shuffle.
    """
    msgs = spread(for_topics(log, topics))
    events = classified_messages(msgs).where(F.col("kind") == "event").select(*event_columns())
    return events.dropDuplicates(MESSAGE_ID) if dedupe else events
