"""The catalog of captured tables (``capture_sources``).

One row per captured table: its topic, connector, names, declared key and,
for tables started from a JDBC snapshot, the log position recorded just
before the snapshot was read.  The catalog is metadata: its size is the
number of captured tables, not the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import file_number
from tidemark.sources.tables import read_table

#: Upper bound on catalog rows that may be broadcast to every task.
MAX_BROADCAST_CATALOG_ROWS = 100_000


def read_capture_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The capture catalog: one row per captured table."""
    return read_table(spark, folder, "capture_sources")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_CATALOG_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def topics_of(spark: SparkSession, folder: str, connector: str | None = None) -> list[str]:
    """Topics of the captured tables, optionally of one connector."""
    cat = read_capture_sources(spark, folder)
    if connector is not None:
        cat = cat.where(F.col("connector") == connector)
    return sorted(r.topic for r in cat.select("topic").distinct().collect())


def snapshot_start(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """``(topic, start_file_no, start_pos)``: log position recorded before the table's snapshot."""
    return (
        read_capture_sources(spark, folder)
        .where(F.col("topic") == topic)
        .select(
            "topic",
            file_number(F.col("snapshot_file")).alias("start_file_no"),
            F.col("snapshot_pos").alias("start_pos"),
        )
    )


def key_columns_by_topic(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """Declared key columns, mapped to the topics that share them."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for r in read_capture_sources(spark, folder).select("topic", "key_columns").collect():
        groups.setdefault(tuple(r.key_columns or ()), []).append(r.topic)
    return groups
