"""Jobs on single captured tables: typed changes, start-up modes, projections,
conformance to the lake schema, mirrors, history and audits.

Every job reads the landed ``change_log`` (and, where stated, the JDBC
snapshot and the capture catalog) from one folder.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import SERVER_TIME_ZONE, epoch_millis_to_clock
from tidemark.operators.changes import (
    ITEMS_COLUMNS,
    SQLSERVER_ITEMS_TOPIC,
    USERS_COLUMNS,
    USERS_TOPIC,
    flatten_image,
    items_changes,
    position_after,
    project_changes,
    sqlserver_items_changes,
    users_changes,
)
from tidemark.operators.conform import USERS_LAKE_LIMITS, conform_trim, length_violations
from tidemark.operators.materialize import keyless_net, last_by_position
from tidemark.operators.sequence import with_neighbour
from tidemark.sources.catalog import broadcast_if_small, snapshot_start
from tidemark.sources.change_log import read_change_log, valid_events
from tidemark.sources.snapshot import read_snapshot_table, snapshot_events

USERS_SNAPSHOT_TABLE = "user_snapshot"


def users_events(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    """Typed change frame of ``shop.users`` with the chosen image's columns flat."""
    events = valid_events(read_change_log(spark, folder), topics=[USERS_TOPIC], dedupe=dedupe)
    return flatten_image(users_changes(events), USERS_COLUMNS)


def users_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change frame of the keyed MySQL table shop.users."""
    events = valid_events(read_change_log(spark, folder), topics=[USERS_TOPIC])
    return users_changes(events).select(
        "partition", "offset", "op", "file_no", "pos", "row", "ts_ms", "before", "after"
    )


def mysql_items_events(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    """Typed changes of every MySQL ``items_*`` table; (db, table) stay part of the key."""
    events = valid_events(read_change_log(spark, folder), dedupe=dedupe).where(
        (F.col("connector") == "mysql") & F.col("table").startswith("items_")
    )
    return items_changes(events)


def shard_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change frame of the keyed MySQL items shards, keeping db and table in the key."""
    return mysql_items_events(spark, folder).select(
        "topic", "partition", "offset", "db", "table", "op", "file_no", "pos", "row", "before", "after"
    )


def sqlserver_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change frame of the keyless SQL Server items table (valid events, once each)."""
    events = valid_events(read_change_log(spark, folder), topics=[SQLSERVER_ITEMS_TOPIC])
    return sqlserver_items_changes(events)


def sqlserver_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change frame of the keyless SQL Server table shop.dbo.items."""
    return sqlserver_events(spark, folder).select(
        "partition", "offset", "op", "commit_lsn", "change_lsn", "event_serial_no", "before", "after"
    )


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The users snapshot as snapshot-read change events (op 'r', before null)."""
    return snapshot_events(read_snapshot_table(spark, folder, USERS_SNAPSHOT_TABLE), USERS_COLUMNS)


def _users_log_after_start(spark: SparkSession, folder: str) -> DataFrame:
    """Users log events (no snapshot reads) after the position recorded before the snapshot."""
    start = broadcast_if_small(snapshot_start(spark, folder, USERS_TOPIC))
    events = users_events(spark, folder).join(start, on="topic", how="inner")
    return events.where(position_after(F.col("start_file_no"), F.col("start_pos")))


_START_COLUMNS = ["op", "file_no", "pos", "row", *USERS_COLUMNS]


def startup_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Start capture from the JDBC snapshot, then every log change after its recorded position."""
    snap = read_snapshot_table(spark, folder, USERS_SNAPSHOT_TABLE).select(
        F.lit("r").alias("op"),
        F.lit(0).alias("file_no"),
        F.lit(0).cast("long").alias("pos"),
        F.lit(0).alias("row"),
        *USERS_COLUMNS,
    )
    return snap.unionByName(_users_log_after_start(spark, folder).select(*_START_COLUMNS))


def startup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Start capture at a recorded log position with no snapshot."""
    return _users_log_after_start(spark, folder).select(*_START_COLUMNS)


def project_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Users changes reduced to (uuid, age); change kinds and null images are kept."""
    events = valid_events(read_change_log(spark, folder), topics=[USERS_TOPIC])
    return project_changes(users_changes(events), ["uuid", "age"]).select(
        "partition", "offset", "op", "before", "after"
    )


def conform_trim_query(spark: SparkSession, folder: str) -> DataFrame:
    """Users rows fitted to the lake's VARCHAR lengths by cutting over-long text."""
    rows = users_events(spark, folder).select("partition", "offset", *USERS_COLUMNS)
    return conform_trim(rows, USERS_LAKE_LIMITS)


def conform_reject(spark: SparkSession, folder: str) -> DataFrame:
    """One row per users value longer than the lake's declared length."""
    rows = users_events(spark, folder).select("partition", "offset", *USERS_COLUMNS)
    return length_violations(rows, USERS_LAKE_LIMITS, ["partition", "offset", "uuid"])


def normalize_times(spark: SparkSession, folder: str, tz: str = SERVER_TIME_ZONE) -> DataFrame:
    """Image ts as server wall clock; envelope epoch values as clock time with no shift."""
    return users_events(spark, folder).select(
        "partition",
        "offset",
        "ts",
        epoch_millis_to_clock(F.col("source_ts_ms")).alias("source_time"),
        epoch_millis_to_clock(F.col("ts_ms")).alias("event_time"),
    )


def materialize_users_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mirror of shop.users: each key's last change by position unless a delete.

    Redelivered copies are equal events at equal positions, so the reduction
    needs no de-duplication shuffle.
    """
    return last_by_position(users_events(spark, folder, dedupe=False), ["uuid"], USERS_COLUMNS[1:])


def materialize_shard_items(spark: SparkSession, folder: str) -> DataFrame:
    """Current contents of all MySQL items shards, keyed by (db, table, id)."""
    changes = flatten_image(mysql_items_events(spark, folder, dedupe=False), ITEMS_COLUMNS)
    return last_by_position(changes, ["db", "table", "id"], ITEMS_COLUMNS[1:])


def materialize_keyless_items(spark: SparkSession, folder: str) -> DataFrame:
    """Keyless SQL Server table: additions minus withdrawals, duplicates counted."""
    return keyless_net(sqlserver_events(spark, folder), ITEMS_COLUMNS)


def apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The users snapshot without rows deleted at the source after the snapshot position."""
    deleted = (
        _users_log_after_start(spark, folder).where(F.col("op") == "d").select("uuid").distinct()
    )
    snap = read_snapshot_table(spark, folder, USERS_SNAPSHOT_TABLE)
    return snap.join(deleted, on="uuid", how="left_anti").select(*USERS_COLUMNS)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Users versions whose ts is earlier than the key's previous version's ts.

    They are listed only: nothing is dropped for lateness.
    """
    versions = users_events(spark, folder).where(F.col("op") != "d")
    with_prev = with_neighbour(versions, ["uuid"], ["ts"], direction="prev")
    return with_prev.where(F.col("ts") < F.col("prev_ts")).select(
        "partition", "offset", "uuid", "ts", "prev_ts"
    )


def users_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Validity interval of every users version, as a history table."""
    events = users_events(spark, folder).withColumn(
        "valid_from", epoch_millis_to_clock(F.col("source_ts_ms"))
    )
    nxt = with_neighbour(events, ["uuid"], ["valid_from", "seq"], direction="next")
    return nxt.where(F.col("op") != "d").select(
        "partition",
        "offset",
        *USERS_COLUMNS,
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next_seq").isNull().alias("is_current"),
    )


def delete_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every deleted users row with its last image and whether a later insert revived it."""
    events = users_events(spark, folder)
    last_insert = (
        events.where(F.col("op") == "c").groupBy("uuid").agg(F.max("seq").alias("_last_c"))
    )
    deletes = events.where(F.col("op") == "d")
    return deletes.join(last_insert, on="uuid", how="left").select(
        "partition",
        "offset",
        *USERS_COLUMNS,
        epoch_millis_to_clock(F.col("source_ts_ms")).alias("deleted_at"),
        F.coalesce(F.col("_last_c") > F.col("seq"), F.lit(False)).alias("reinserted"),
    )


def users_as_of_time(
    spark: SparkSession,
    folder: str,
    wall_clock: str = "2026-03-09 12:00:00",
    tz: str = SERVER_TIME_ZONE,
) -> DataFrame:
    """State of shop.users as the source held it at a wall-clock time of the server zone.

    Events count when their source time is at or before that instant;
    snapshot reads always count.
    """
    events = users_events(spark, folder, dedupe=False)
    cutoff = _wall_clock_to_epoch_ms(wall_clock, tz)
    visible = events.where((F.col("op") == "r") | (F.col("source_ts_ms") <= F.lit(cutoff)))
    return last_by_position(visible, ["uuid"], USERS_COLUMNS[1:])


def _wall_clock_to_epoch_ms(wall_clock: str, tz: str) -> int:
    """Epoch milliseconds of a wall-clock time in zone ``tz``."""
    return int(datetime.fromisoformat(wall_clock).replace(tzinfo=ZoneInfo(tz)).timestamp() * 1000)

