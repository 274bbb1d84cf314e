"""Per-batch partial sums count a message once across micro-batches (made-up messages)."""

from pyspark.sql import functions as F

from changelog_rows import LOG_SCHEMA, log_frame
from tidemark.streaming.partial_sums import run_partial_sums


def test_redelivered_message_counts_once(spark, tmp_path):
    landed = str(tmp_path / "landed")
    first = [("t", 0, o, 1, None, "{}") for o in range(5)]
    second = [("t", 0, o, 1, None, "{}") for o in range(3, 8)]  # offsets 3 and 4 come again
    log_frame(spark, first).coalesce(1).write.parquet(landed)
    log_frame(spark, second).coalesce(1).write.mode("append").parquet(landed)
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landed)

    def rows(batch):
        return batch.select("topic", F.lit(1).cast("long").alias("n"))

    totals = run_partial_sums(spark, stream, rows, ["topic"], "n", str(tmp_path / "sums"), message_time="timestamp")
    assert [tuple(r) for r in totals.collect()] == [("t", 8)]


def test_a_first_batch_without_rows(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from tidemark.streaming.partial_sums import run_partial_sums

    (tmp_path / "in").mkdir()
    schema = "topic string, partition int, offset long, timestamp timestamp"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in"))
    day = dt.datetime(2026, 3, 2)
    count = lambda: run_partial_sums(spark, stream, lambda b: b.where("topic = 'a'").withColumn("n", F.lit(1)), ["topic"], "n", str(tmp_path / "out"), message_time="timestamp")
    for rows in ([], [("a", 0, 1, day), ("a", 0, 1, day)], [("a", 0, 1, day), ("a", 0, 2, day)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        total = [tuple(r) for r in count().collect()]
    assert total == [("a", 2)]
