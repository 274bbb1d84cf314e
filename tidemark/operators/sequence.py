"""Neighbouring events of the same key, in log order, without one task per key.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every event of a key to
one task.  Here the window is partitioned by (key, bucket), where the bucket
grows with the position (the binlog file number), and only the first (or
last) row of each bucket looks up its neighbour in a per-(key, bucket)
summary, which has at most one row per log file and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    seq_col: str = "seq",
    bucket: Column | None = None,
    direction: str = "prev",
    prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix><col>`` holding ``col`` of the previous (or next) row of the same key.

    Rows are ordered by ``seq_col``; the result is null for the first (last) row.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    prefix = prefix if prefix is not None else f"{direction}_"
    bucket = bucket if bucket is not None else F.col(seq_col)["file_no"]
    shift = F.lag if direction == "prev" else F.lead
    seq = F.col(seq_col)

    inner = Window.partitionBy(*keys, "_bucket").orderBy(seq)
    rows = df.withColumn("_bucket", bucket).withColumn("_edge", shift(seq).over(inner).isNull())
    for c in columns:
        rows = rows.withColumn(f"_n_{c}", shift(F.col(c)).over(inner))

    pick = F.max if direction == "prev" else F.min
    packed = F.struct(seq.alias("_pos"), *[F.col(c) for c in columns])
    summary = rows.groupBy(*keys, "_bucket").agg(pick(packed).alias("_end"))
    outer = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", shift(F.col("_end")).over(outer).alias("_adj"))

    joined = rows.join(summary, on=[*keys, "_bucket"], how="left")
    for c in columns:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_edge"), F.col("_adj")[c]).otherwise(F.col(f"_n_{c}"))
        )
    return joined.drop("_bucket", "_edge", "_adj", *[f"_n_{c}" for c in columns])
