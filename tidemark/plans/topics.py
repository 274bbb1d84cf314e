"""Jobs over byte topics: scanning from the earliest offset, formatting records
as ``value,offset,partition``, splitting them into (token, 1) pairs, counting
tokens (overall, per minute, heavy hitters) and writing pairs to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import record_line, split_tokens
from tidemark.operators.heavy_hitters import heavy_hitters
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table, read_table_stream
from tidemark.streaming.partial_sums import run_partial_sums
from tidemark.streaming.runner import stream_to_files

RECORDS_TABLE = "topic_records"
#: The text topic the token jobs read.
TOKEN_TOPIC = "app-events"


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", max_offsets: int | None = None
) -> DataFrame:
    """Streaming read of a Kafka topic, from the earliest offset when no progress is stored.

    ``max_offsets`` caps the records of one micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


def topic_records(spark: SparkSession, folder: str, topic: str = TOKEN_TOPIC) -> DataFrame:
    """Landed records of one topic (batch)."""
    return read_table(spark, folder, RECORDS_TABLE).where(F.col("topic") == topic)


def formatted(records: DataFrame) -> DataFrame:
    """Records with a value as ``partition, offset, line``; null values give no row."""
    return records.where(F.col("value").isNotNull()).select(
        "partition", "offset", record_line(F.col("value"), F.col("offset"), F.col("partition")).alias("line")
    )


def token_pairs(records: DataFrame, *keep: str) -> DataFrame:
    """One ``(token, 1)`` row per comma field of each formatted record."""
    lines = records.where(F.col("value").isNotNull()).select(
        *keep, record_line(F.col("value"), F.col("offset"), F.col("partition")).alias("line")
    )
    return lines.select(*keep, F.explode(split_tokens(F.col("line"))).alias("token"), F.lit(1).cast("long").alias("n"))


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read topic app-events as a stream from its earliest record; all columns unchanged."""
    stream = read_table_stream(spark, folder, RECORDS_TABLE).where(F.col("topic") == TOKEN_TOPIC)
    return stream_to_files(spark, stream, "topic-scan").select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )


def format_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of app-events rendered as ``value,offset,partition`` text."""
    return formatted(topic_records(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token of the formatted records (pre-summed map-side)."""
    return token_pairs(topic_records(spark, folder)).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def topic_to_tokens(spark: SparkSession, folder: str, namespace: str = "tokens") -> DataFrame:
    """``(token, 1)`` pairs routed (hash-partitioned) by token, as the keyed stream emits them.

    The target namespace is created first if missing, before any row flows.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    return token_pairs(topic_records(spark, folder)).select("token", "n").repartition("token")


def print_pairs(pairs: DataFrame, checkpoint: str):
    """Print a streaming pairs frame as ``(token,1)`` lines on the console."""
    lines = pairs.select(F.format_string("(%s,%d)", F.col("token"), F.col("n")).alias("line"))
    return lines.writeStream.format("console").option("truncate", "false").option("checkpointLocation", checkpoint).start()


def ensure_schema_sink(spark: SparkSession, folder: str, namespace: str = "tokens", table: str = "pairs") -> DataFrame:
    """Append token pairs to ``namespace.table``, creating the namespace first if missing.

    Returns the pairs this run appended.
    """
    pairs = token_pairs(topic_records(spark, folder)).select("token", "n")
    write_pairs_table(pairs, namespace, table)
    return pairs


def write_pairs_table(pairs: DataFrame, namespace: str, table: str) -> None:
    """Create the namespace if missing, then append to its table (created on first use).

    The table lives in the namespace's folder, so re-registering it in a new
    catalog session keeps the rows already written.
    """
    spark = pairs.sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    location = spark.catalog.getDatabase(namespace).locationUri.rstrip("/") + f"/{table}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` (token STRING, n BIGINT) USING parquet "
        f"LOCATION '{location}'"
    )
    pairs.write.mode("append").insertInto(f"`{namespace}`.`{table}`")


def token_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming token counts per one-minute window of record time; nothing is dropped as late."""
    stream = read_table_stream(spark, folder, RECORDS_TABLE).where(F.col("topic") == TOKEN_TOPIC)

    def rows(batch: DataFrame) -> DataFrame:
        pairs = token_pairs(batch, "timestamp")
        return pairs.select(F.window("timestamp", "1 minute").start.alias("window_start"), "token", "n")

    return run_partial_sums(spark, stream, rows, ["window_start", "token"], "n", fresh_dir(spark, "tokens-per-minute"))


def token_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Tokens with more than ``share`` of all occurrences, found in bounded memory."""
    pairs = token_pairs(topic_records(spark, folder)).select("token")
    return heavy_hitters(pairs, "token", share, counters).select("token", "est")
