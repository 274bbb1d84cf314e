"""Jobs of the text-line archive: scanning the line stream, hourly buckets,
rolling part numbers, the file manifest and the archive writer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.streaming import StreamingQuery

from tidemark.lake import storage
from tidemark.operators.rolling import DEFAULT_MAX_BYTES, file_manifest, growing_parts, hour_bucket, open_parts, roll_parts, write_parts
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table, read_table_stream
from tidemark.streaming.partial_sums import run_partial_sums
from tidemark.streaming.runner import stream_to_files

LINES_TABLE = "text_lines"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of the landed text lines."""
    return read_table(spark, folder, LINES_TABLE)


def line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the line stream with arrival times; the checkpointed stream replays after a restart."""
    return stream_to_files(spark, read_table_stream(spark, folder, LINES_TABLE), "line-scan").select(
        "line_no", "arrival", "value"
    )


def bucket_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly folder (``yyyy-MM-dd--HH`` of the arrival clock) of every line."""
    return read_lines(spark, folder).select("line_no", hour_bucket(F.col("arrival")).alias("bucket"))


def roll_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Part numbers when a file rolls over once it is 15 minutes old."""
    parts = roll_parts(read_lines(spark, folder), gap_seconds=None, max_bytes=None)
    return parts.select("line_no", "bucket", "part_no")


def roll_by_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """Part numbers when a file rolls over after 5 idle minutes."""
    parts = roll_parts(read_lines(spark, folder), age_seconds=None, max_bytes=None)
    return parts.select("line_no", "bucket", "part_no")


def roll_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Part numbers when a file rolls over once it holds more than 1 GiB."""
    parts = roll_parts(read_lines(spark, folder), age_seconds=None, gap_seconds=None)
    return parts.select("line_no", "bucket", "part_no")


def archive_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Files the archive writes, with line counts, bytes and arrival ranges (all three rules)."""
    return file_manifest(roll_parts(read_lines(spark, folder)))


def lines_to_hourly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the line stream to hourly folders of rolling UTF-8 files; report where each line went.

    Runs the checkpointed streaming archive over everything landed and
    returns ``line_no, bucket, part_no, bytes`` of every line.
    """
    return read_placements(spark, archived_lines(spark, folder)).drop("arrival")


def archived_lines(spark: SparkSession, folder: str) -> str:
    """Archive all landed lines, the parts still open at their end included; returns the archive's folder."""
    root = fresh_dir(spark, "line-archive")
    query = start_line_archive(read_table_stream(spark, folder, LINES_TABLE), root, f"{root}/_checkpoint")
    query.awaitTermination()
    write_open_parts(spark, root)
    return root


#: Lines of a landed stretch: those that arrived within an hour, counted from here (wall clock).
FIRST_STRETCH = "2026-03-02 00:30:00"


def archive_stream_files(spark: SparkSession, folder: str, start: str = FIRST_STRETCH) -> DataFrame:
    """What each hour of arrivals, counted from ``start``, adds to each part file of the archived line stream.

    These stretches lie across the hourly folders, so parts grow over several of them.
    """
    placed = read_placements(spark, archived_lines(spark, folder))
    seconds = F.timestamp_diff("SECOND", F.lit(start).cast("timestamp_ntz"), F.date_trunc("SECOND", "arrival").cast("timestamp_ntz"))
    rows = placed.withColumn("batch", (F.floor(seconds / 3600) + 1).cast("int"))
    return rows.groupBy("batch", "bucket", "part_no").agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))


def _latest_batch(spark: SparkSession, root: str) -> int | None:
    ids = [int(n.split("=", 1)[1]) for n in storage.list_children(spark, root) if n.startswith("batch=")]
    return max(ids) if ids else None


def start_line_archive(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    trigger_seconds: int | None = None,
    **rules: int | None,
) -> StreamingQuery:
    """Streaming archive with exact part numbers, written by one logical writer.

    Lines come in arrival order.  Each micro-batch continues the parts that the
    previous one left open.  Their lines wait beside the files until no later line
    can join them; then the part becomes one text file ``bucket=…/part_no=…``.
    Files, placements, waiting lines and the state of open parts are published
    together as ``batch=<id>``, and a re-executed batch finds its folder and does
    nothing, so a part is one file however many batches or crashes it spans.
    ``rules`` passes ``age_seconds``, ``gap_seconds`` or ``max_bytes`` to ``roll_parts``.
    """
    spark = lines.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        final = f"{root}/batch={batch_id}"
        if storage.exists(spark, final) or batch.isEmpty():
            return
        latest = _latest_batch(spark, root)
        carry = None if latest is None else spark.read.parquet(f"{root}/batch={latest}/state")
        parts = roll_parts(batch, carry=carry, with_state=True, **rules).persist()
        staging = f"{root}/_staging/{batch_id}-{uuid.uuid4().hex}"  # an attempt that failed midway leaves its own
        try:
            parts.select("line_no", "arrival", "bucket", "part_no", "bytes").write.parquet(f"{staging}/placed")
            open_parts(parts, carry).write.parquet(f"{staging}/state")
            still_open = growing_parts(spark.read.parquet(f"{staging}/state"), rules.get("max_bytes", DEFAULT_MAX_BYTES)).withColumn("_open", F.lit(True))
            waiting = parts.select("line_no", "arrival", "bucket", "part_no", "value")
            if latest is not None:
                waiting = waiting.unionByName(spark.read.schema(waiting.schema).parquet(f"{root}/batch={latest}/waiting"))
            waiting = waiting.join(F.broadcast(still_open), on=["bucket", "part_no"], how="left")  # at most one part is open
            write_parts(waiting.where(F.col("_open").isNull()), f"{staging}/files")
            waiting.where("_open").drop("_open").write.parquet(f"{staging}/waiting")
        finally:
            parts.unpersist()
        storage.publish(spark, staging, final)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def write_open_parts(spark: SparkSession, root: str) -> None:
    """Write the part that is still open as a file too, for readers that want all lines.

    The file counts until the next batch, which goes on with the part as if it had never been written.
    """
    latest = _latest_batch(spark, root)
    if latest is not None and not storage.exists(spark, f"{root}/open={latest}"):
        staging = f"{root}/_staging/{uuid.uuid4().hex}"
        write_parts(spark.read.parquet(f"{root}/batch={latest}/waiting"), staging)
        storage.publish(spark, staging, f"{root}/open={latest}")


def archive_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders that hold the archive's text files, each with ``bucket=…/part_no=…`` inside."""
    names = [n for n in storage.list_children(spark, root) if n.startswith("batch=")]
    last = f"open={_latest_batch(spark, root)}"
    return [f"{root}/{n}/files" for n in sorted(names)] + ([f"{root}/{last}"] if storage.exists(spark, f"{root}/{last}") else [])


def read_placements(spark: SparkSession, root: str) -> DataFrame:
    """Where every archived line went: ``line_no, arrival, bucket, part_no, bytes``."""
    return spark.read.parquet(f"{root}/batch=*/placed")


def read_archived_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream of the lines of plain-text files in hourly folders: ``bucket`` (the folder's name) and ``value``.

    Only a line feed ends a line, so carriage returns and spaces stay.  Files
    that land later are picked up; the stream's checkpoint remembers which were read.
    ``options`` such as ``maxFilesPerTrigger`` go to the file source.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").options(**options)
    return reader.load(path).select(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("bucket"), "value")


def count_archived_lines(spark: SparkSession, path: str, root: str) -> DataFrame:
    """How often each line occurs in each folder of the archive at ``path``: bucket, value, lines.

    Progress and partial counts are kept under ``root``; a later call adds the files that landed since.
    """
    lines = read_archived_lines(spark, path)
    return run_partial_sums(spark, lines, lambda rows: rows.withColumn("lines", F.lit(1)), ["bucket", "value"], "lines", root)
