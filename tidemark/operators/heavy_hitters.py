"""Frequent items in bounded memory: mergeable Misra-Gries summaries.

Each partition keeps at most ``k`` counters; a batch's value counts are
added and, when more than ``k`` counters exist, the (k+1)-th largest count is
subtracted from all and non-positive counters dropped.  Summaries merge the
same way (Agarwal et al., "Mergeable Summaries", 2012).  Every item counted
more than N/(k+1) times survives, and each surviving counter under-counts
by at most N/(k+1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partition_summary(col: str, k: int):
    """Per-partition Misra-Gries pass; self-contained so it pickles by value."""

    def reduce(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[col].value_counts(dropna=False)
            summary = reduce(summary.add(counts, fill_value=0).astype("int64"))
        yield pd.DataFrame({col: summary.index.astype(object), "_count": summary.values.astype("int64")})

    return run


def misra_gries(items: DataFrame, col: str, k: int) -> DataFrame:
    """Candidates ``(col, _count)``: at most ``k`` items, under-counted by at most N/(k+1).

    Partition summaries are summed per item (a distributed aggregate); the
    (k+1)-th largest sum is found with a bounded top-(k+1) and subtracted.
    """
    per_partition = items.select(col).mapInPandas(_partition_summary(col, k), f"{col} string, _count long")
    merged = per_partition.groupBy(col).agg(F.sum("_count").alias("_count"))
    top = merged.orderBy(F.desc("_count")).limit(k + 1).select("_count").collect()
    cut = int(top[-1][0]) if len(top) > k else 0
    return merged.where(F.col("_count") > cut).select(col, (F.col("_count") - F.lit(cut)).alias("_count"))


def heavy_hitters(items: DataFrame, col: str, share: float, k: int) -> DataFrame:
    """Items counted in more than ``share`` of all rows, with exact counts ``est``.

    The summary gives at most ``k`` candidates (a size bound, so they can be
    broadcast); a second pass counts the candidates exactly.  Candidates at or
    above ``share * N`` minus the summary's error bound are kept.
    """
    n = items.count()
    candidates = misra_gries(items, col, k).select(col)
    exact = (
        items.join(F.broadcast(candidates), on=col, how="left_semi")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("est"))
    )
    return exact.where(F.col("est") > F.lit(share * n))
