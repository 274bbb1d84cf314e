"""The users lake table: ``shop.users`` upserted by key ``uuid``, versions ranked by ``ts``.

Commit ``n`` holds the valid users events whose arrival time lies in hour
``n`` after the lake's start (counting from 1).  Per key, a delete discards
all versions at lower positions; of the rest the greatest ``ts`` wins, null
lowest, ties to the greater position.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.lake.table import LakeTable
from tidemark.operators.changes import USERS_COLUMNS, USERS_TOPIC, flatten_image, users_changes
from tidemark.sources.change_log import valid_events

#: Start of hour 1 of the users lake (UTC).
USERS_LAKE_START = "2026-03-02 00:00:00"
USERS_KEYS = ["uuid"]
USERS_VALUE_COLUMNS = USERS_COLUMNS[1:]


def arrival_commit(arrival: Column, start: str = USERS_LAKE_START) -> Column:
    """Commit number of a message: its arrival hour after ``start`` (UTC), counting from 1."""
    start_micros = int(datetime.fromisoformat(start).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
    return (F.floor((F.unix_micros(arrival) - start_micros) / F.lit(3_600_000_000)) + 1).cast("int")


def users_lake(spark: SparkSession, root: str, with_commit: bool = False) -> LakeTable:
    """Handle on the users lake table at ``root``; ``with_commit`` keeps the commit that brought each row."""
    columns = [*USERS_VALUE_COLUMNS, "commit"] if with_commit else USERS_VALUE_COLUMNS
    return LakeTable(spark, root, USERS_KEYS, columns, order_col="ts")


def users_lake_changes(good_events: DataFrame, start: str = USERS_LAKE_START) -> DataFrame:
    """Rows a users commit stores: key, op, position, chosen image, both images, message id."""
    users = flatten_image(users_changes(good_events.where(F.col("topic") == USERS_TOPIC)), USERS_COLUMNS)
    return users.select(
        *USERS_KEYS,
        "op",
        "seq",
        *USERS_VALUE_COLUMNS,
        "topic",
        "partition",
        "offset",
        "before",
        "after",
        arrival_commit(F.col("timestamp"), start).alias("commit"),
    )


def users_snapshot_changes(snapshot: DataFrame, file_no: int, pos: int) -> DataFrame:
    """Snapshot rows as ``users_lake_changes`` has them, all at one log position (without a commit).

    They sort before every log event of that binlog file.
    """
    image = F.struct(*USERS_COLUMNS)
    seq = F.struct(
        F.lit(0).alias("log"), F.lit(file_no).alias("file_no"), F.lit(pos).cast("long").alias("pos"), F.lit(0).alias("row"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
    )
    return snapshot.select(
        *USERS_KEYS, F.lit("r").alias("op"), seq.alias("seq"), *USERS_VALUE_COLUMNS,
        F.lit(USERS_TOPIC).alias("topic"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.when(F.lit(False), image).alias("before"), image.alias("after"),
    )


def backfill_users_lake(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    compact_at: tuple[int, ...] = (),
    until_commit: int | None = None,
) -> LakeTable:
    """Write every arrival hour of ``log`` as a users commit in one job, then compact
    through each commit in ``compact_at``.  ``until_commit`` stops after that commit."""
    lake = users_lake(spark, root)
    changes = users_lake_changes(valid_events(log, topics=[USERS_TOPIC]))
    if until_commit is not None:
        changes = changes.where(F.col("commit") <= until_commit)
    lake.write_changes(changes)
    for n in sorted(compact_at):
        lake.compact(n)
    return lake
