"""Running a streaming query to the end of its available input.

Jobs here are real Structured Streaming queries: they record progress in a
checkpoint, so a restarted query continues where it stopped.  Driving them
with ``trigger(availableNow=True)`` processes everything that has landed,
in as many micro-batches as the source's rate limits allow, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidemark.session import fresh_dir


def available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` on everything available and wait until it finishes."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_to_files(spark: SparkSession, stream: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a stream to a fresh Parquet folder exactly once and read the result back."""
    out = fresh_dir(spark, name)
    writer = stream.writeStream.format("parquet").option("path", f"{out}/data")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    available_now(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data")
