"""Monitoring jobs over the landed log: change counts, capture lag, distinct
keys, hot keys, topic progress, arrival rate, and the snapshot hand-over check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import epoch_millis_to_clock
from tidemark.operators.changes import USERS_COLUMNS, USERS_TOPIC, position_after
from tidemark.operators.materialize import last_by_position
from tidemark.plans.tables import USERS_SNAPSHOT_TABLE, users_events
from tidemark.session import fresh_dir
from tidemark.sources.catalog import broadcast_if_small, snapshot_start
from tidemark.sources.change_log import MESSAGE_ID, distinct_messages, read_change_log, read_change_log_stream, valid_events
from tidemark.sources.snapshot import read_snapshot_table
from tidemark.streaming.partial_sums import run_partial_sums

_HOUR_MS = 3_600_000
_DAY_MICROS = 86_400_000_000


def change_counts_per_table_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes per source table, hour of source time (UTC clock) and kind."""
    events = valid_events(read_change_log(spark, folder))
    hour = epoch_millis_to_clock(F.floor(F.col("source_ts_ms") / _HOUR_MS) * _HOUR_MS)
    return events.groupBy("db", "schema", "table", hour.alias("hour"), "op").agg(
        F.count(F.lit(1)).alias("events")
    )


def capture_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic: event count and approximate median and 99th percentile of capture lag (ms)."""
    events = valid_events(read_change_log(spark, folder))
    lag = F.unix_millis(F.col("timestamp")) - F.col("source_ts_ms")
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (
        events.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select("topic", "events", F.col("_q")[0].cast("long").alias("p50_ms"), F.col("_q")[1].cast("long").alias("p99_ms"))
    )


def distinct_keys_changed_approx(spark: SparkSession, folder: str, log2_size: int = 14) -> DataFrame:
    """Approximate distinct row keys changed per topic and UTC day of arrival, in one pass.

    A theta sketch keeps up to ``2 ** log2_size`` keys: counts below that are
    exact, and the standard error above it is 0.8 % by default.
    """
    msgs = read_change_log(spark, folder).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("timestamp")) / _DAY_MICROS).cast("int"))
    sketch = F.theta_sketch_agg("key", log2_size)
    return msgs.groupBy("topic", day.alias("day")).agg(F.theta_sketch_estimate(sketch).cast("long").alias("approx_keys"))


def hot_keys_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` row keys with the most valid changes (ties by topic, key)."""
    events = valid_events(read_change_log(spark, folder)).where(F.col("key").isNotNull())
    counts = events.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), "topic", "key").limit(k)
    w = Window.orderBy(F.desc("events"), "topic", "key")
    return top.select(F.row_number().over(w).alias("rank"), "topic", "key", "events")


def topic_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct messages, offset range, next offset and last arrival."""
    return (
        distinct_messages(read_change_log(spark, folder).select(*MESSAGE_ID, "timestamp"))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            (F.max("offset") + 1).alias("next_offset"),
            F.max("timestamp").alias("last_arrival"),
        )
    )


def arrival_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of landed messages per topic and arrival minute, late ones included.

    Each message counts once, also when it is delivered again in a later micro-batch.
    """

    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(
            "topic", F.window("timestamp", "1 minute").start.alias("window_start"), F.lit(1).cast("long").alias("messages")
        )

    return run_partial_sums(
        spark, read_change_log_stream(spark, folder).select(*MESSAGE_ID, "timestamp"), rows,
        ["topic", "window_start"], "messages", fresh_dir(spark, "arrival-rate"), message_time="timestamp",
    )


def snapshot_handover_check(spark: SparkSession, folder: str) -> DataFrame:
    """Users keys where the snapshot differs from the log replayed up to its recorded position."""
    start = broadcast_if_small(snapshot_start(spark, folder, USERS_TOPIC))
    events = users_events(spark, folder, dedupe=False).join(start, on="topic")
    upto = events.where(~position_after(F.col("start_file_no"), F.col("start_pos")))
    values = USERS_COLUMNS[1:]
    replay = last_by_position(upto, ["uuid"], values).select("uuid", *[F.col(c).alias(f"r_{c}") for c in values])
    snap = read_snapshot_table(spark, folder, USERS_SNAPSHOT_TABLE).select(
        "uuid", *[F.col(c).alias(f"s_{c}") for c in values]
    )
    both = snap.withColumn("_s", F.lit(True)).join(replay.withColumn("_r", F.lit(True)), on="uuid", how="full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
    in_s = F.coalesce("_s", F.lit(False))
    in_r = F.coalesce("_r", F.lit(False))
    return both.where(~(in_s & in_r & same)).select("uuid", in_s.alias("in_snapshot"), in_r.alias("in_replay"))
