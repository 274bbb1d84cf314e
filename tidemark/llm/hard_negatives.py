"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

For each anchor, rows of its own label that score best are positives.  A hard negative of
such a positive has another label and scores close to it, but not so close that it may be
a positive in disguise.  Scores are inner products of components rounded to integers, so
they are exact and ties are real.

All rows are dealt into blocks, and so are the anchors.  A task takes one block of each and
keeps the rows in a sorted list per dimension.  For an anchor it reads the lists from the end that
its sign favours and scores each row that turns up.  The anchor's product with the
values last read bounds the score of all rows not seen yet.  The reading stops once
this threshold lies strictly below the last place of each window of scores, or below the window.  The
best of all blocks are then ranked.

Rows with a null label, a null vector or one that holds null or non-finite components take
no part.  Only vectors of equal length are compared.  Ties go to the smaller key, then to
the row read first.  Repeated rows are rows of their own, and may be each other's positives.  An anchor without positives or
negatives gives no rows, nor does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.files import written

#: Rows and anchors in a block.
ROWS, ANCHORS = 8192, 1024
#: How far down its lists an anchor looks at first; each further look takes twice as many rows.
FIRST_LOOK = 16
#: Up to this sum of products, floating-point numbers hold every integer.
EXACT = 2.0**53

_FOUND = "anchor long, window int, row long, key long, score long"


class Lists:
    """One block of rows with a sorted list per dimension."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values(["key", "row"])
        self.label = self.rows["label"].to_numpy()
        self.row = self.rows["row"].to_numpy(np.int64)
        whole = np.stack(self.rows["vector"].tolist()).astype(np.int64)
        self.reach = float(np.abs(whole.astype(float)).max(initial=0)) * whole.shape[1]
        self.whole, self.values = whole, whole.astype(float)
        self.order = np.argsort(whole, axis=0).T

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (low, high): places and scores of its ``k`` best ``wanted`` rows, ties to the first."""
        exact = self.reach * np.abs(anchor.astype(float)).max(initial=0) < EXACT
        values, anchor = (self.values, anchor.astype(float)) if exact else (self.whole, anchor)
        used = np.flatnonzero(anchor)
        lists = [self.order[d][::-1] if anchor[d] > 0 else self.order[d] for d in used]
        seen = np.zeros(len(values), bool)
        held = [(np.empty(0, np.int64), np.empty(0, values.dtype)) for _ in windows]
        depth, look = 0, FIRST_LOOK
        while depth < len(values):
            upto = min(depth + look, len(values))
            fresh = np.zeros(len(values), bool)
            for ranked in lists:
                fresh[ranked[depth:upto]] = True
            if upto == len(values):
                fresh[:] = True  # the lists end here; an anchor of zeros has none
            fresh &= ~seen
            seen |= fresh
            places = np.flatnonzero(fresh & wanted)
            scores = values[places] @ anchor
            threshold = sum(values[ranked[upto - 1], d] * anchor[d] for ranked, d in zip(lists, used))
            done = True
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                at, of = (np.concatenate(x) for x in zip(held[w], (places[inside], scores[inside])))
                first = np.lexsort((at, -of))[:k]
                held[w] = at[first], of[first]
                done &= threshold < low or (len(first) == k and threshold < of[first[-1]])
            if done:
                break
            depth, look = upto, 2 * look
        return held


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, search: Callable[[Lists, pd.Series], list], k: int) -> DataFrame:
    """The ``k`` best rows of each anchor's windows, over all blocks: anchor, window, row, key, score and rank."""

    def compare(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(some) and len(block):
            lists = Lists(block)
            keys = lists.rows["key"].to_numpy()
            for anchor in some.itertuples():
                for window, (places, scores) in enumerate(search(lists, anchor)):
                    out += [(anchor.row, window, lists.row[p], keys[p], int(s)) for p, s in zip(places, scores)]
        return pd.DataFrame(out, columns=["anchor", "window", "row", "key", "score"])

    teams = anchors.count() // ANCHORS + 1
    left = anchors.withColumns({"team": F.pmod(F.xxhash64("row"), F.lit(teams)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    right = rows.withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(teams - 1))))
    by = [F.size("vector"), F.col("team").cast("int"), F.col("block").cast("int")]
    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(compare, _FOUND)
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key", "row"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score
    ``least`` to ``most`` percent of it: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components are multiplied by ``scale`` and rounded down; scores must fit in 64 bits.
    """
    component = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = ~F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
    rows = rows.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), component.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    blocks = rows.count() // ROWS + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    anchors = rows.where("is_anchor").select("row", "key", "label", "vector")

    def same(lists: Lists, anchor: pd.Series) -> list:
        return lists.best(np.asarray(anchor.vector), (lists.label == anchor.label) & (lists.row != anchor.row), [(-np.inf, np.inf)], positives)

    def other(lists: Lists, anchor: pd.Series) -> list:
        windows = [(-(-least * s // 100), most * s // 100) for s in map(int, anchor.scores)]
        return lists.best(np.asarray(anchor.vector), lists.label != anchor.label, windows, negatives)

    rows = rows.drop("is_anchor")
    near = written(_search(rows, anchors, blocks, same, positives), "positives")
    ranked = near.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_list(F.struct("rank", "key", "score"))).alias("near"))
    anchors = written(anchors.join(ranked, "row").select("row", "key", "label", "vector", F.col("near.score").alias("scores")), "anchors")
    far = _search(rows, anchors, blocks, other, negatives).select("anchor", (F.col("window") + 1).alias("place"), F.col("rank"), F.col("key").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor", F.col("rank").alias("place"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    named = anchors.select(F.col("row").alias("anchor"), F.col("key").alias("anchor_id"))
    return far.join(near, ["anchor", "place"]).join(named, "anchor").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
