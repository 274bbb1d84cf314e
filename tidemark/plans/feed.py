"""Jobs over the whole landed change log: scanning, quarantine, de-duplication,
table selection and re-publishing of change events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import encode_envelope, file_number
from tidemark.operators.changes import ITEMS_IMAGE_SCHEMA, chosen_image, mysql_seq
from tidemark.sources.catalog import key_columns_by_topic, topics_of
from tidemark.sources.change_log import (
    MESSAGE_ID,
    classified_messages,
    distinct_messages,
    event_columns,
    read_change_log,
    read_change_log_stream,
    valid_events,
)
from tidemark.session import fresh_dir
from tidemark.streaming.publish import start_publishing
from tidemark.streaming.runner import stream_to_files

#: Columns of the scanned change feed; images stay raw JSON text.
FEED_COLUMNS = [
    "topic", "partition", "offset", "timestamp", "op", "before", "after", "connector", "db",
    "schema", "table", "ts_ms", "source_ts_ms", "file", "pos", "row", "commit_lsn",
    "change_lsn", "event_serial_no",
]


def feed_events(log: DataFrame) -> DataFrame:
    """Change events of any table with envelope fields flattened (no de-duplication)."""
    events = classified_messages(log).where(F.col("kind") == "event").select(*event_columns())
    return events.withColumnRenamed("before_json", "before").withColumnRenamed("after_json", "after").select(
        *FEED_COLUMNS
    )


def change_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed log as a stream from its earliest message and parse every envelope.

    Repeated deliveries stay repeated; tombstones, DDL, truncates and broken
    text give no row.  The stream's checkpoint makes the scan resumable.
    """
    return stream_to_files(spark, feed_events(read_change_log_stream(spark, folder)), "change-feed")


def split_rejects(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (valid events, rejects with a reason).

    Rejects are messages with a value that is not a JSON object
    (``malformed``) or an object without DDL whose op is not r, c, u or d
    (``unknown_op``).  Tombstones and DDL events are neither.
    """
    return split_classified(classified_messages(log))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_rejects`` over messages already parsed by ``classified_messages``."""
    good = classified.where(F.col("kind") == "event").select(*event_columns())
    bad = classified.where(F.col("kind").isin("malformed", "unknown_op")).select(
        *MESSAGE_ID, F.col("kind").alias("reason"), "value"
    )
    return good, bad


def reject_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages that are neither change events, tombstones nor DDL."""
    _, bad = split_rejects(read_change_log(spark, folder))
    return distinct_messages(bad)


def dedupe_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Drop messages landed more than once: one row per (topic, partition, offset)."""
    return distinct_messages(read_change_log(spark, folder)).select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """DDL events of captured tables, listed and not applied."""
    msgs = classified_messages(read_change_log(spark, folder))
    return distinct_messages(msgs.where(F.col("kind") == "ddl")).select(
        F.col("src.db").alias("db"),
        F.col("src.table").alias("table"),
        file_number(F.col("src.file")).alias("file_no"),
        F.col("src.pos").alias("pos"),
        F.col("env.ddl").alias("ddl"),
    )


def capture_tables(
    events: DataFrame, databases: Sequence[str], tables: Sequence[str]
) -> DataFrame:
    """Keep events of the named tables (``db.table``, or ``db.schema.table`` for SQL Server).

    Names compare exactly; a table counts only if its database is listed too.
    """
    qualified = F.when(
        F.col("schema").isNull(), F.concat_ws(".", "db", "table")
    ).otherwise(F.concat_ws(".", "db", "schema", "table"))
    return events.where(F.col("db").isin(list(databases)) & qualified.isin(list(tables)))


def capture_shards(events: DataFrame, db_pattern: str, table_pattern: str) -> DataFrame:
    """Keep MySQL events whose database and ``db.table`` match whole-name patterns."""
    return events.where(
        (F.col("connector") == "mysql")
        & F.col("db").rlike(f"^(?:{db_pattern})$")
        & F.concat_ws(".", "db", "table").rlike(f"^(?:{table_pattern})$")
    )


def capture_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Events of shop.users and eu1_test.items_00 only (databases shop and eu1_test)."""
    events = valid_events(read_change_log(spark, folder), dedupe=False)
    picked = distinct_messages(capture_tables(events, ["shop", "eu1_test"], ["shop.users", "eu1_test.items_00"]))
    return picked.select("topic", "partition", "offset", "db", "table", "op")


def capture_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """All items shards ``<name>_test.items_NN`` as one stream keyed by (db, table, id)."""
    events = valid_events(read_change_log(spark, folder), dedupe=False)
    picked = distinct_messages(capture_shards(events, r"[a-zA-Z\d]+_test", r"[a-zA-Z\d]+_test.items_[0-9][0-9]"))
    image = chosen_image(
        F.col("op"),
        F.from_json("before_json", ITEMS_IMAGE_SCHEMA),
        F.from_json("after_json", ITEMS_IMAGE_SCHEMA),
    )
    return picked.select("topic", "partition", "offset", "db", "table", image["id"].alias("id"), "op")


def dedupe_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Drop change events delivered twice, recognised by source table and log position.

    Snapshot reads share one position, so they are only de-duplicated by
    message id.  Of other copies, the one with the smallest (partition,
    offset) stays.
    """
    events = valid_events(read_change_log(spark, folder))
    snapshot = events.where(F.col("op") == "r").select("topic", "partition", "offset", "op")
    position = ["db", "schema", "table", "file", "pos", "row", "commit_lsn", "change_lsn", "event_serial_no"]
    first = F.min(F.struct("partition", "offset", "topic", "op")).alias("_first")
    logged = (
        events.where(F.col("op") != "r")
        .groupBy(*position)
        .agg(first)
        .select("_first.topic", "_first.partition", "_first.offset", "_first.op")
    )
    return snapshot.unionByName(logged)


def changes_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured MySQL change as one JSON envelope string, nulls written out.

    Images, source block and transaction are carried as the raw JSON they
    arrived in, so the parsed output equals the parsed input field for field.
    """
    events = valid_events(read_change_log(spark, folder), topics=topics_of(spark, folder, "mysql"))
    return events.select(
        "topic",
        "partition",
        "offset",
        "op",
        encode_envelope(
            F.col("before_json"), F.col("after_json"), F.col("source_json"), F.col("op"),
            F.col("ts_ms"), F.col("transaction_json"),
        ).alias("value"),
    )


def row_key_json(spark: SparkSession, folder: str, image_json: str = "_image") -> F.Column:
    """JSON object of each topic's declared key columns, taken from the raw image.

    Values keep their JSON types; keyless tables get a null key.
    """
    expr = None
    for cols, topics in key_columns_by_topic(spark, folder).items():
        if not cols:
            continue
        parsed = F.parse_json(F.col(image_json))
        key = F.to_json(F.struct(*[F.try_variant_get(parsed, f"$.{c}", "variant").alias(c) for c in cols]))
        cond = F.col("topic").isin(topics)
        expr = F.when(cond, key) if expr is None else expr.when(cond, key)
    return expr if expr is not None else F.lit(None).cast("string")


def topic_messages(spark: SparkSession, folder: str, one_task_per_key: bool = True) -> DataFrame:
    """MySQL change events re-keyed for publishing: one topic per source table.

    Rows come out hash-partitioned by (topic, key) and sorted by log position
    inside each partition, so a writer keeps the log order of every key.  A topic
    that tasks append to at the same time needs this.  Without ``one_task_per_key``
    partitions are ranges of (topic, key, position): a very hot key then fills several
    partitions, which hold its messages in log order one after another.
    """
    events = valid_events(read_change_log(spark, folder), topics=topics_of(spark, folder, "mysql"))
    image = F.when(F.col("op") == "d", F.col("before_json")).otherwise(F.col("after_json"))
    keyed = events.withColumn("_image", image).select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.concat_ws(".", "db", "table").alias("out_topic"),
        row_key_json(spark, folder).alias("key"),
        encode_envelope(
            F.col("before_json"), F.col("after_json"), F.col("source_json"), F.col("op"),
            F.col("ts_ms"), F.col("transaction_json"),
        ).alias("value"),
        mysql_seq().alias("seq"),
    )
    order = ["out_topic", "key", "seq"]
    dealt = keyed.repartition(*order[:2]) if one_task_per_key else keyed.repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order).withColumnRenamed("out_topic", "topic")


def topic_sink(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Publish MySQL change events to one topic per source table, keyed by row key.

    Without Kafka servers the messages go to a Kafka-shaped Parquet folder
    (one sub-folder per topic), which is read back as the result.  A topic's files in
    the order of their names hold each key's messages in log order.
    """
    messages = topic_messages(spark, folder, one_task_per_key=servers is not None)
    if servers is not None:
        write_topic_messages(messages, servers=servers)
        return messages.select("src_partition", "src_offset", "topic", "key", "value")
    path = f"{fresh_dir(spark, 'topics')}/messages"
    write_topic_messages(messages, path=path)
    return spark.read.parquet(path).select("src_partition", "src_offset", "topic", "key", "value")


def change_messages(spark: SparkSession, folder: str, log: DataFrame) -> DataFrame:
    """Valid events of all captured tables as messages for a topic per source table (``db.table`` or ``db.schema.table``).

    ``log`` may be a stream; repeated deliveries stay repeated.
    """
    events = valid_events(log, topics=topics_of(spark, folder), dedupe=False)
    image = F.when(F.col("op") == "d", F.col("before_json")).otherwise(F.col("after_json"))
    return events.withColumn("_image", image).select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.concat_ws(".", "db", "schema", "table").alias("topic"),
        row_key_json(spark, folder).alias("key"),
        encode_envelope(
            F.col("before_json"), F.col("after_json"), F.col("source_json"), F.col("op"),
            F.col("ts_ms"), F.col("transaction_json"),
        ).alias("value"),
    )


def publish_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every captured change continuously, numbered per topic and key, and read the topics back.

    An event that was delivered twice shows once.
    """
    root = fresh_dir(spark, "published")
    messages = change_messages(spark, folder, read_change_log_stream(spark, folder))
    start_publishing(messages, f"{root}/checkpoint", path=f"{root}/topics", trigger_seconds=None).awaitTermination()
    return read_published(spark, f"{root}/topics")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The messages of all topics under ``path``, each source event once."""
    rows = spark.read.parquet(path).dropDuplicates(["src_topic", "src_partition", "src_offset"])
    return rows.select("src_topic", "src_partition", "src_offset", F.col("topic").cast("string"), "key", "value", "key_seq")


def write_topic_messages(messages: DataFrame, servers: str | None = None, path: str | None = None) -> None:
    """Publish messages: to Kafka when ``servers`` is given (``topic, key, value``, with the
    source position as headers), else as a Kafka-shaped Parquet folder partitioned by topic.

    ``messages`` is expected as ``topic_messages`` gives them, so each key's messages are written in log order.
    """
    if servers is not None:
        headers = F.array(
            F.struct(F.lit("src_partition").alias("key"), F.col("src_partition").cast("string").cast("binary").alias("value")),
            F.struct(F.lit("src_offset").alias("key"), F.col("src_offset").cast("string").cast("binary").alias("value")),
        )
        (
            messages.select("topic", "key", "value", headers.alias("headers"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("includeHeaders", "true")
            .save()
        )
    elif path is not None:
        messages.drop("seq").write.mode("append").partitionBy("topic").parquet(path)
    else:
        raise ValueError("give Kafka servers or a folder")
