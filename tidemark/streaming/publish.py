"""Publishing change events continuously, numbered per key across micro-batches and restarts.

A message's number is its place among the messages of its topic and key.  A consumer can
tell from it whether it missed a message or got one twice.  Beside the checkpoint's own files
lies, for each key, the last number given and the source offset it went to, so this state grows
with the keys and not with the messages.  A topic delivers the messages of a key in offset order;
one at or below the last offset is a repeat and isn't numbered again.

A batch that is repeated after a failure gives its messages the same numbers again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.lake import storage

_KEY = ["topic", "key"]
#: Messages of a key are sorted together if their offsets agree but for this many bits, so a hot key fills many small groups.
#: Gaps between the offsets only make the groups smaller.
_RUN_BITS = 16


def _covering(batches: int) -> Iterator[int]:
    """The state files that together cover the first ``batches`` batches.

    File n covers as many batches up to the n-th as the lowest set bit of n says,
    so a batch reads and merges few files however many there are.
    """
    while batches:
        yield batches
        batches &= batches - 1


def _last_numbers(spark: SparkSession, folder: str, files: list[int]) -> DataFrame:
    """Last offset and number of each key in the given state files."""
    rows = spark.read.schema("topic string, key string, last_offset long, last_number long").parquet(*[f"{folder}/{n}" for n in files])
    return _newest(rows)


def _newest(rows: DataFrame) -> DataFrame:
    last = F.max(F.struct("last_offset", "last_number")).alias("last")
    return rows.groupBy(*_KEY).agg(last).select(*_KEY, "last.*")


def _ranked(messages: DataFrame, last: DataFrame | None) -> DataFrame:
    """New messages, each once, with their ``place`` in their key's ``run`` of offsets and the key's ``last_number``."""
    if last is None:
        fresh = messages.withColumn("last_number", F.lit(0).cast("long"))
    else:
        fresh = messages.join(last, _KEY, "left").where(F.col("last_offset").isNull() | (F.col("src_offset") > F.col("last_offset")))
        fresh = fresh.drop("last_offset").withColumn("last_number", F.coalesce("last_number", F.lit(0)))
    order = Window.partitionBy(*_KEY, "run").orderBy("src_offset", "src_partition")
    position = F.struct("src_offset", "src_partition")
    rows = fresh.withColumn("run", F.shiftright("src_offset", _RUN_BITS)).withColumns({"place": F.dense_rank().over(order), "previous": F.lag(position).over(order)})
    return rows.where(F.col("previous").isNull() | (F.col("previous") != position)).drop("previous")


def publish_batch(batch: DataFrame, batch_id: int, state: str, write) -> None:
    """Number the messages of a micro-batch, going on from the last one, and hand them to ``write``.

    Messages without a key get no number.
    """
    spark = batch.sparkSession
    before = list(_covering(batch_id))
    ranked = _ranked(batch, _last_numbers(spark, state, before) if before else None).persist()
    try:
        runs = ranked.where(F.col("key").isNotNull()).groupBy(*_KEY, "run").agg(
            F.max("place").alias("messages"), F.max("src_offset").alias("last_offset"), F.max("last_number").alias("last_number")
        )
        up_to_here = F.sum("messages").over(Window.partitionBy(*_KEY).orderBy("run"))
        runs = runs.withColumn("last_number", F.col("last_number") + up_to_here)
        first = runs.select(*_KEY, "run", (F.col("last_number") - F.col("messages")).alias("earlier"))
        numbered = ranked.join(first, [*_KEY, "run"], "left").withColumn("key_seq", F.col("earlier") + F.col("place"))
        write(numbered.select("src_topic", "src_partition", "src_offset", *_KEY, "value", "key_seq"))
        _keep(spark, runs.select(*_KEY, "last_offset", "last_number"), batch_id + 1, state)
    finally:
        ranked.unpersist()


def _keep(spark: SparkSession, last: DataFrame, number: int, state: str) -> None:
    """Write state file ``number`` from the batch's ``last`` numbers and the files that it covers too."""
    if storage.exists(spark, f"{state}/{number}"):
        return
    covered = [n for n in _covering(number - 1) if n > number & (number - 1)]
    rows = last.unionByName(_last_numbers(spark, state, covered)) if covered else last
    staging = f"{state}/_staging/{uuid.uuid4().hex}"
    _newest(rows).write.parquet(staging)
    storage.publish(spark, staging, f"{state}/{number}")


def start_publishing(
    messages: DataFrame, checkpoint: str, path: str | None = None, servers: str | None = None, trigger_seconds: int | None = 3
) -> StreamingQuery:
    """Write streamed ``messages`` (src_topic, src_partition, src_offset, topic, key, value), numbered as ``key_seq``, to
    their topics every ``trigger_seconds`` (None: what exists now, then stop).

    They go to Kafka if ``servers`` are given, with the number and source position as headers, else to a folder per topic
    under ``path``.  Either gets each message at least once.
    """
    if servers is None and path is None:
        raise ValueError("give Kafka servers or a folder")

    def write(rows: DataFrame) -> None:
        if servers is None:
            rows.hint("rebalance", "topic").write.mode("append").partitionBy("topic").parquet(path)  # else each task writes to all topics
            return
        headers = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in ("src_topic", "src_partition", "src_offset", "key_seq")]
        in_order = rows.repartition(*_KEY).sortWithinPartitions(*_KEY, "key_seq")  # one task writes a key's messages
        writer = in_order.select(*_KEY, "value", F.array(*headers).alias("headers")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", servers).option("includeHeaders", "true").save()

    trigger = {"availableNow": True} if trigger_seconds is None else {"processingTime": f"{trigger_seconds} seconds"}
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, f"{checkpoint}/numbers", write))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
