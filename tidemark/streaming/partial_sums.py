"""Streaming counts kept as per-micro-batch partial sums.

Each micro-batch aggregates its own rows and appends the result as a piece
named by the batch id (skipped if it exists, so a re-executed batch adds
nothing twice).  The running totals are the sum over pieces.  Unlike a
stateful aggregation without a watermark, nothing grows in the state store
and no row is dropped for being late: a late row simply adds to an old
window in a newer piece.

With message ids, a piece also records the ids it counted, by arrival hour;
a later batch drops messages already counted in those hours, so a message
delivered again in another batch is counted once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.lake import storage

#: Columns that identify a message and the arrival time that places its id.
ID_COLUMNS = ["topic", "partition", "offset"]
_HOUR_MICROS = 3_600_000_000


def _arrival_hour(ts: str) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / _HOUR_MICROS).cast("long")


def _unseen(batch: DataFrame, path: str, time_col: str) -> DataFrame:
    """Messages of ``batch`` whose ids no earlier piece under ``path`` recorded."""
    spark = batch.sparkSession
    pieces = [n for n in storage.list_children(spark, path) if n.startswith("batch=")]
    if not pieces:
        return batch
    hours = [r[0] for r in batch.select(_arrival_hour(time_col)).distinct().collect()]
    seen = (
        spark.read.schema(batch.select(*ID_COLUMNS, F.lit(0).cast("long").alias("hour")).schema)  # a batch may hold no ids
        .option("basePath", path)
        .parquet(*[f"{path}/{p}/ids" for p in pieces])
        .where(F.col("hour").isin(hours))
        .select(*ID_COLUMNS)
    )
    return batch.join(seen, on=ID_COLUMNS, how="left_anti")


def start_partial_sums(
    stream: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    value_col: str,
    path: str,
    checkpoint: str,
    trigger_seconds: int | None = None,
    message_time: str | None = None,
) -> StreamingQuery:
    """Start a stream whose batches append ``sum(value_col)`` per ``keys`` under ``path``.

    ``to_rows`` turns one micro-batch into rows with ``keys`` and ``value_col``.
    With ``message_time`` (the arrival column of landed messages), each
    message is counted once across batches, identified by topic, partition
    and offset.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = f"{path}/batch={batch_id}"
        if storage.exists(spark, final):
            return
        staging = f"{path}/_staging/{batch_id}"
        if message_time is not None:
            batch = _unseen(batch.dropDuplicates(ID_COLUMNS), path, message_time).persist()
            batch.select(*ID_COLUMNS, _arrival_hour(message_time).alias("hour")).write.partitionBy("hour").mode(
                "overwrite"
            ).parquet(f"{staging}/ids")
        to_rows(batch).groupBy(*keys).agg(F.sum(value_col).alias(value_col)).write.mode("overwrite").parquet(
            f"{staging}/sums"
        )
        if message_time is not None:
            batch.unpersist()
        storage.publish(spark, staging, final)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def read_totals(spark: SparkSession, path: str, keys: Sequence[str], value_col: str) -> DataFrame:
    """Running totals: the sum of all pieces per key."""
    pieces = [n for n in storage.list_children(spark, path) if n.startswith("batch=")]
    if not pieces:
        raise ValueError(f"no batches under {path}")
    sums = spark.read.parquet(*[f"{path}/{p}/sums" for p in pieces])
    return sums.groupBy(*keys).agg(F.sum(value_col).cast("long").alias(value_col))


def run_partial_sums(
    spark: SparkSession,
    stream: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    value_col: str,
    root: str,
    message_time: str | None = None,
) -> DataFrame:
    """Run the stream over everything available and return the totals."""
    query = start_partial_sums(
        stream, to_rows, keys, value_col, f"{root}/sums", f"{root}/checkpoint", message_time=message_time
    )
    query.awaitTermination()
    return read_totals(spark, f"{root}/sums", keys, value_col)
