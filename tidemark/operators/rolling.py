"""Rolling-file part numbers for an archive written by one writer in arrival order.

Lines go to hourly buckets (``yyyy-MM-dd--HH`` of the arrival clock).  Inside
a bucket, parts count from 0 and a line starts a new part when

* the open part's first line arrived ``age`` or more before it,
* the previous line of the bucket arrived ``gap`` or more before it, or
* the open part already holds more than ``max_bytes`` bytes.

Age and size restart at every roll, so they need one ordered pass; the gap
rule does not depend on earlier rolls.  The gap rule is therefore applied
first with window functions, cutting each bucket into independent
sessions, and only the age/size pass runs per session, over rows
partitioned by (bucket, session) and sorted inside each partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Default roll-over settings of the archive: 15 minutes old, 5 minutes idle, 1 GiB.
DEFAULT_AGE_SECONDS = 15 * 60
DEFAULT_GAP_SECONDS = 5 * 60
DEFAULT_MAX_BYTES = 1024 * 1024 * 1024

BUCKET_FORMAT = "yyyy-MM-dd--HH"


def hour_bucket(ts: Column) -> Column:
    """Folder name of the hour a wall-clock time falls in."""
    return F.date_format(ts, BUCKET_FORMAT)


def line_bytes(value: Column) -> Column:
    """Bytes a line takes in a UTF-8 file, newline included."""
    return (F.octet_length(value) + 1).cast("long")


def _sessions(lines: DataFrame, time_col: str, order_col: str, gap_seconds: int | None) -> DataFrame:
    if gap_seconds is None:
        return lines.withColumn("_session", F.lit(0).cast("long"))
    w = Window.partitionBy("bucket").orderBy(time_col, "_line", order_col)
    idle = F.col(time_col) - F.lag(time_col).over(w) >= F.make_dt_interval(secs=F.lit(gap_seconds))
    return lines.withColumn("_new", F.coalesce(idle, F.lit(False)).cast("long")).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_new")


def _roll_pass(age_micros: int | None, max_bytes: int | None):
    """Ordered pass over rows sorted by (bucket, session, time, order): local part numbers.

    A carried-state row (``_carry``) opens its group with the part, start and
    bytes the previous micro-batch left open.  Emits the part of every row and
    the open part's start and bytes after it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = None
        part = 0
        start = 0
        held = 0
        for pdf in batches:
            cols = zip(
                pdf["bucket"].tolist(), pdf["_session"].tolist(), pdf["_t"].tolist(), pdf["bytes"].tolist(),
                pdf["_carry"].tolist(), pdf["_c_part"].tolist(), pdf["_c_start"].tolist(), pdf["_c_held"].tolist(),
            )
            parts, starts, helds = [], [], []
            for b, s, t, n, carried, c_part, c_start, c_held in cols:
                if (b, s) != group:
                    if carried:
                        group, part, start, held = (b, s), int(c_part), int(c_start), int(c_held)
                        parts.append(part)
                        starts.append(start)
                        helds.append(held)
                        continue
                    group, part, start, held = (b, s), 0, t, 0
                elif (age_micros is not None and t - start >= age_micros) or (
                    max_bytes is not None and held > max_bytes
                ):
                    part, start, held = part + 1, t, 0
                held += n
                parts.append(part)
                starts.append(start)
                helds.append(held)
            yield pdf.drop(columns=["_t"]).assign(_local=parts, _pstart=starts, _held=helds)

    return run


_EPOCH_TEXT = "1970-01-01 00:00:00"

#: Open-part state of each bucket, carried from one micro-batch to the next.
STATE_SCHEMA = "bucket STRING, part_no INT, part_start TIMESTAMP_NTZ, last_arrival TIMESTAMP_NTZ, held BIGINT"


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), ts.cast("timestamp_ntz"))


def roll_parts(
    lines: DataFrame,
    time_col: str = "arrival",
    order_col: str = "line_no",
    age_seconds: int | None = DEFAULT_AGE_SECONDS,
    gap_seconds: int | None = DEFAULT_GAP_SECONDS,
    max_bytes: int | None = DEFAULT_MAX_BYTES,
    carry: DataFrame | None = None,
    with_state: bool = False,
) -> DataFrame:
    """Add ``bucket``, ``bytes`` and ``part_no`` to every line (see the module docstring).

    ``order_col`` must be unique; it breaks ties of equal arrival times.
    ``carry`` (``STATE_SCHEMA``) continues the parts a previous run left open,
    for a writer that receives its lines in several micro-batches; with
    ``with_state`` the result keeps ``_pstart`` and ``_held`` for ``open_parts``.
    """
    rows = (
        lines.withColumn("bucket", hour_bucket(F.col(time_col)))
        .withColumn("bytes", line_bytes(F.col("value")))
        .withColumn("_carry", F.lit(False))
        .withColumn("_c_part", F.lit(0))
        .withColumn("_c_start", F.lit(0).cast("long"))
        .withColumn("_c_held", F.lit(0).cast("long"))
    )
    if carry is not None:
        open_buckets = carry.join(rows.select("bucket").distinct(), on="bucket", how="left_semi")
        sentinels = open_buckets.select(
            "bucket",
            F.col("last_arrival").cast(rows.schema[time_col].dataType).alias(time_col),
            F.lit(None).cast(rows.schema[order_col].dataType).alias(order_col),
            F.lit(None).cast("string").alias("value"),
            F.lit(0).cast("long").alias("bytes"),
            F.lit(True).alias("_carry"),
            F.col("part_no").alias("_c_part"),
            _micros(F.col("part_start")).alias("_c_start"),
            F.col("held").alias("_c_held"),
        )
        rows = rows.unionByName(sentinels, allowMissingColumns=True)
    rows = rows.withColumn("_line", (~F.col("_carry")).cast("int"))
    rows = _sessions(rows, time_col, order_col, gap_seconds)

    if age_seconds is None and max_bytes is None:
        base = rows.groupBy("bucket").agg(F.max(F.when(F.col("_carry"), F.col("_c_part"))).alias("_base"))
        out = (
            rows.join(base, on="bucket")
            .withColumn("part_no", (F.coalesce("_base", F.lit(0)) + F.col("_session")).cast("int"))
            .withColumn("_pstart", _micros(F.col(time_col)))
            .withColumn("_held", F.lit(0).cast("long"))
            .drop("_base")
        )
    else:
        age_micros = None if age_seconds is None else age_seconds * 1_000_000
        out_schema = StructType(
            rows.schema.fields
            + [StructField("_local", IntegerType()), StructField("_pstart", LongType()), StructField("_held", LongType())]
        )
        ordered = (
            rows.withColumn("_t", _micros(F.col(time_col)))
            .repartition("bucket", "_session")
            .sortWithinPartitions("bucket", "_session", "_t", "_line", order_col)
        )
        passed = ordered.mapInPandas(_roll_pass(age_micros, max_bytes), out_schema)
        per_session = passed.groupBy("bucket", "_session").agg((F.max("_local") + 1).alias("_n"))
        before = Window.partitionBy("bucket").orderBy("_session").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_session.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        out = (
            passed.join(offsets.select("bucket", "_session", "_offset"), on=["bucket", "_session"])
            .withColumn("part_no", (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_local", "_offset")
        )
    out = out.where(~F.col("_carry")).drop("_session", "_carry", "_c_part", "_c_start", "_c_held", "_line")
    return out if with_state else out.drop("_pstart", "_held")


def open_parts(parts: DataFrame, carry: DataFrame | None = None, time_col: str = "arrival", order_col: str = "line_no") -> DataFrame:
    """State to carry into the next micro-batch: each bucket's open part after its last line.

    ``parts`` comes from ``roll_parts(..., with_state=True)``; buckets without
    new lines keep their ``carry`` row.
    """
    last = parts.groupBy("bucket").agg(
        F.max(F.struct(time_col, order_col, "part_no", "_pstart", "_held")).alias("_last")
    )
    epoch = F.lit(_EPOCH_TEXT).cast("timestamp_ntz")
    fresh = last.select(
        "bucket",
        F.col("_last.part_no").alias("part_no"),
        F.timestamp_add("MICROSECOND", F.col("_last._pstart"), epoch).alias("part_start"),
        F.col("_last")[time_col].cast("timestamp_ntz").alias("last_arrival"),
        F.col("_last._held").alias("held"),
    )
    if carry is None:
        return fresh
    return carry.join(fresh.select("bucket"), on="bucket", how="left_anti").unionByName(fresh)


def growing_parts(state: DataFrame, max_bytes: int | None = DEFAULT_MAX_BYTES) -> DataFrame:
    """The part (bucket, part_no) of ``state`` that a later line may still join, if any.

    Later lines arrive no earlier than the newest so far, so only the open part of its
    bucket can grow, unless it is already too large.
    """
    newest = state.agg(F.max(F.struct("last_arrival", "bucket", "part_no", "held")).alias("_p")).select("_p.*")
    small = F.lit(True) if max_bytes is None else F.col("held") <= max_bytes
    return newest.where(small & F.col("bucket").isNotNull()).select("bucket", "part_no")


def file_manifest(parts: DataFrame, time_col: str = "arrival") -> DataFrame:
    """One row per written file (bucket, part_no): lines, bytes and arrival range."""
    return parts.groupBy("bucket", "part_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.min(time_col).alias("first_arrival"),
        F.max(time_col).alias("last_arrival"),
    )


def write_parts(parts: DataFrame, path: str, time_col: str = "arrival", order_col: str = "line_no") -> None:
    """Write each (bucket, part) as UTF-8 text, one line per row in arrival order.

    Rows of one part go to one task, so each part folder holds one file.
    """
    (
        parts.repartition("bucket", "part_no")
        .sortWithinPartitions("bucket", "part_no", time_col, order_col)
        .select("bucket", "part_no", "value")
        .write.partitionBy("bucket", "part_no")
        .option("lineSep", "\n")
        .text(path)
    )
