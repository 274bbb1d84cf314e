"""An exact near-duplicate join of documents in the metric space of Jaccard distance.

A document is its set of word shingles; equal sets are one node.

Regions.  Two sets are near only if they differ in few shingles, a bound that follows
from their size.  Cut by hash into one bucket more than that, near sets agree on at
least one bucket that isn't empty.  So the nodes with an equal bucket form a region,
and each near pair shares one.  Sizes are distances from the empty set; nodes near the
upper end of a size class also join the next one, as its windows demand.

Joins.  In each region the node in most regions becomes its pivot, and all others
measure their distance to it, unless bitmaps show that they are far.  Those within the threshold are linked.  Up to twice the
threshold they form the pivot's cell: by the triangle inequality, nothing further is
near a node linked to the pivot.  Nodes beyond the threshold stay in the region, which
is cut again round a new pivot; those in between belong to both.  Cells and regions
that are one component are done.  In the others all nodes are compared, in blocks of
bounded size that give one link per node.  So components are exact, and no step lists
the pairs of a group.

Room.  Shingles take more room than the text they come from, so no table holds them all.
Bitmaps, which are much smaller, are kept for every node; shingles are made anew from the
texts of the few nodes whose bitmaps leave a link open.

Null texts and texts without words have no shingles and link with nothing.  Repeated
keys are rows of their own; rows without a key link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.batches import lean
from tidemark.llm.components import components
from tidemark.llm.files import written
from tidemark.sources.tables import read_table

#: Words of a shingle and the least similarity, in per cent, of linked documents.
WORDS, PERCENT = 5, 80
#: Times that regions are cut round pivots before what is left is compared, in blocks of so many nodes.
LEVELS, BLOCK = 2, 512
#: Bits that mark wanted keys, whatever their number: 4 MB.
KEY_MARKS = 1 << 25
#: Shingles that a task gives back in one batch.
SHINGLES_AT_ONCE = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str, words: int) -> np.ndarray:
    """The sorted hashes of the distinct shingles of a text, A-Z in lower case.

    With fewer words, the whole sequence is one shingle.
    """
    parts = text.encode("utf-8").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = max(len(hashes) - words + 1, min(1, len(hashes)))
    out = np.zeros(n, np.uint64)
    for k in range(min(words, len(hashes))):
        out = _mixed(out * _MIX + hashes[k : k + n])
    return np.unique(out)


def _node(held: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxh3_64_intdigest(held.tobytes()))))


def marks(held: np.ndarray) -> bytes:
    """A bitmap that shingles mark by their last bits: an eighth of their size, or less."""
    marked = np.zeros(max(64, 1 << (4 * len(held) - 1).bit_length()), bool)
    marked[(held & np.uint64(len(marked) - 1)).astype(np.int64)] = True
    return np.packbits(marked, bitorder="little").tobytes()


def most_common(a: bytes, b: bytes, sizes: tuple[int, int]) -> int:
    """An upper bound of the shingles that two sets share: those whose mark the other lacks can't be among them."""
    both = [np.frombuffer(x, np.uint8) for x in (a, b)]
    least = min(map(len, both))
    both = [np.bitwise_or.reduce(x.reshape(-1, least)) for x in both]
    alone = [int(np.bitwise_count(x & ~y).sum()) for x, y in (both, both[::-1])]
    return min(n - k for n, k in zip(sizes, alone))


def _class_starts(percent: int) -> list[int]:
    """Where size classes begin, up to sizes that no document reaches."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 3 // 2))
    return starts


def buckets(held: np.ndarray, percent: int, starts: list[int]) -> np.ndarray:
    """A hash of each bucket of a set, for its own size class and those its partners may be in."""
    out, n = [], len(held)
    first, last = np.searchsorted(starts, [n, n * 100 // percent], "right") - 1
    for c in range(first, last + 1):
        most = (starts[c + 1] - 1) * (100 - percent) // percent
        k = most + most // 16 + 2
        of = ((held >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
        at = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        out.append(_mixed(np.add.reduceat(_mixed(held), at) + _mixed(of[at] * _MIX + np.uint64(c))))
        if len(at) <= n * (100 - percent) // percent:  # all its buckets may differ: near sets then share an empty one
            empty = np.setdiff1d(np.arange(k, dtype=np.uint64), of[at])
            out.append(_mixed(empty * _MIX + np.uint64(c)))
    return np.concatenate(out)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The key, number of shingles, node and marks of each document."""

    @F.pandas_udf("n long, node long, marks binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in lean(batches):
            found = [(len(h), _node(h), marks(h)) for h in (shingles(t, words) for t in texts)]
            yield pd.DataFrame(found, columns=["n", "node", "marks"])

    return docs.select("key", sketch("text").alias("s")).select("key", "s.*")


def _split(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that may have one of ``keys``, and those that surely have none.

    Each key marks one bit of a map that all tasks hold, so a join with the first rows
    needs to move few others.
    """
    bit = F.pmod(F.xxhash64(keys[key]), F.lit(KEY_MARKS))
    maps = F.broadcast(keys.groupBy(F.bitmap_bucket_number(bit).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    bit = F.pmod(F.xxhash64(rows[key]), F.lit(KEY_MARKS))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(maps["bits"], (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(bit) == maps["map"]) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.join(maps, marked, "left_semi"), rows.join(maps, marked, "left_anti")


def _held(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The shingles of ``nodes`` (node, key), made from their texts; texts of other nodes under a repeated key are left out."""

    def table(nodes: list[int], held: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"node": nodes, "held": [h.view(np.int64) for h in held]})

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in lean(batches):
            nodes, held, size = [], [], 0
            for node, text in zip(batch["node"], batch["text"]):
                found = shingles(text, words)
                if _node(found) == node:
                    nodes.append(node)
                    held.append(found)
                    size += len(found)
                if size >= SHINGLES_AT_ONCE:
                    yield table(nodes, held)
                    nodes, held, size = [], [], 0
            if nodes:
                yield table(nodes, held)

    texts = _split(docs, nodes, "key")[0].join(nodes, "key").select("node", "text")
    return texts.mapInPandas(whole, "node long, held array<long>")


def _regions(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The nodes of each region, a bucket that at least two nodes share; equal regions count once."""
    bits = max(4, (2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    starts = _class_starts(percent)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in lean(batches):
            for texts in (batch["text"].iloc[k : k + 2000] for k in range(0, len(batch), 2000)):
                held = {_node(h): h for h in (shingles(t, words) for t in texts) if len(h)}
                if not held:
                    continue
                found = [buckets(h, percent, starts) for h in held.values()]
                nodes = np.repeat(np.fromiter(held, np.int64), [len(b) for b in found])
                found = np.concatenate(found)
                part = (found >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(1, 1 << bits))
                rows = [(p, (found[o] >> np.uint64(32 - bits)).astype(np.uint32).tobytes(), nodes[o].tobytes()) for p, o in enumerate(np.split(order, cuts)) if len(o)]
                yield pd.DataFrame(rows, columns=["part", "buckets", "nodes"])

    def meet(runs: pd.DataFrame) -> pd.DataFrame:
        found, nodes = np.frombuffer(b"".join(runs["buckets"]), np.uint32), np.frombuffer(b"".join(runs["nodes"]), np.int64)
        order = np.lexsort((nodes, found))
        found, nodes = found[order], nodes[order]
        new = np.concatenate([[True], (found[1:] != found[:-1]) | (nodes[1:] != nodes[:-1])])
        found, nodes = found[new], nodes[new]
        at = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        sizes = np.diff(at, append=len(found))
        region = np.add.reduceat(_mixed(nodes.view(np.uint64) + _MIX), at)
        once = np.zeros(len(at), bool)
        once[np.unique(region, return_index=True)[1]] = True
        kept = np.repeat(once & (sizes > 1), sizes)
        return pd.DataFrame({"region": np.repeat(region, sizes)[kept].view(np.int64), "node": nodes[kept]})

    sent = docs.select("text").mapInPandas(send, "part int, buckets binary, nodes binary")
    return sent.groupBy("part").applyInPandas(meet, "region long, node long").distinct()


def _measured(pairs: DataFrame, sets: DataFrame, held_by: Callable[[DataFrame], DataFrame], farthest: float) -> DataFrame:
    """Pairs (a, b) with the sizes of their intersection and union; none is counted as common beyond a distance of ``farthest``.

    The marks of most pairs show that they are further apart, so few sets of shingles are made and moved.
    """

    def joined(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
        return pairs

    @F.pandas_udf("boolean")
    def far(a: pd.Series, b: pd.Series, a_n: pd.Series, b_n: pd.Series) -> pd.Series:
        common = np.array([most_common(*x, n) for *x, n in zip(a, b, zip(a_n, b_n))], float)
        return pd.Series(1 - common / (a_n + b_n - common) > farthest)

    rough = written(joined(pairs, sets, "marks", "n").select("a", "b", far("a_marks", "b_marks", "a_n", "b_n").alias("far")).distinct(), "rough")
    near = rough.where("not far").select("a", "b")
    both = joined(near, held_by(near.select(F.explode(F.array("a", "b")).alias("node"))), "held")
    both = both.select("a", "b", F.size(F.array_intersect("a_held", "b_held")).alias("common"), (F.size("a_held") + F.size("b_held")).alias("sum"))
    apart = rough.where("far").select("a", "b", F.lit(0).alias("common"), F.lit(1).alias("union"))
    return both.select("a", "b", "common", (F.col("sum") - F.col("common")).alias("union")).distinct().unionByName(apart)


def _linked(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links each node of up to two blocks to the least node it reaches within them."""
    held = group["held"].tolist()
    sizes, nodes = np.array([len(h) for h in held]), group["node"].to_numpy(np.int64)
    _, column, count = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(nodes)), sizes)
    shared = count > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(nodes), len(nodes)), np.float32)
    for first in range(0, int(shared.sum()), 4096):  # so many shingles at once
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        held_by = np.zeros((len(nodes), 4096), np.float32)
        held_by[row[part], column[part] - first] = 1
        common += held_by @ held_by.T
    i, j = np.nonzero(100 * common >= percent * (sizes[:, None] + sizes - common))
    least, before = nodes.copy(), None
    while before is None or (before != least).any():
        before = least.copy()
        np.minimum.at(least, i, before[j])
    return pd.DataFrame({"a": nodes, "b": least})[nodes != least]


def _still_open(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The cells (region, node) that hold nodes of more than one component."""
    placed = cells.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("region").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size"))
    return cells.join(mixed.where("least != most").select("region", "size"), "region")


def _possible(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The nodes of up to two blocks that may have a partner there, judged by their marks."""
    sizes, held = group["n"].to_numpy(), [np.frombuffer(m, np.uint8) for m in group["marks"]]
    least = min(map(len, held))
    bits = np.stack([np.bitwise_or.reduce(m.reshape(-1, least)) for m in held])
    both = np.zeros((len(bits), len(bits)), np.float32)
    for first in range(0, least, 512):  # so many bytes at once
        part = np.unpackbits(bits[:, first : first + 512], axis=1).astype(np.float32)
        both += part @ part.T
    unmarked = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)
    common = both + np.minimum(unmarked[:, None], unmarked)
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, False)
    return group.loc[near.any(1), ["region", "low", "high", "node"]]


def _compared(cells: DataFrame, sets: DataFrame, held_by: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links within cells (region, node, size), compared in pairs of blocks of bounded size: marks first, then shingles."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, own).alias("low"), F.greatest(k, own).alias("high")))
    dealt = cells.select("region", "node", F.inline(pairs)).join(sets.select("node", "n", "marks"), "node")
    possible = dealt.groupBy("region", "low", "high").applyInPandas(lambda g: _possible(g, percent), "region long, low int, high int, node long")
    possible = written(possible, "possible")
    met = possible.join(held_by(possible.select("node")), "node")
    return met.groupBy("region", "low", "high").applyInPandas(lambda g: _linked(g, percent), "a long, b long")


def _groups(regions: DataFrame, sets: DataFrame, held_by: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The component of each linked node; ``held_by`` gives the shingles of the nodes asked for."""
    apart = 1 - F.col("common") / F.col("union")
    near = 1 - percent / 100 + 1e-9
    links, cells = None, None
    for _ in range(LEVELS):
        rank = regions.groupBy("node").agg(F.count("*").alias("rank"))
        pivots = regions.join(rank, "node").groupBy("region").agg(F.max(F.struct("rank", "node")).alias("top")).select("region", F.col("top.node").alias("pivot"))
        placed = regions.join(pivots, "region").where("node != pivot")
        measured = written(_measured(placed.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), sets, held_by, 2 * near), "measured")
        new = measured.where(100 * F.col("common") >= percent * F.col("union")).select("a", "b")
        links = new if links is None else links.unionByName(new)
        groups = components(links)
        links = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
        around = measured.where(apart <= 2 * near)
        inside = around.select(F.col("b").alias("region"), F.col("a").alias("node")).unionByName(around.select(F.col("b").alias("region"), F.col("b").alias("node")).distinct())
        cells = inside if cells is None else cells.unionByName(inside).distinct()
        beyond = measured.where(apart > near - 2e-9).select(F.col("a").alias("node"), F.col("b").alias("pivot"))
        outside = placed.join(beyond, ["node", "pivot"]).select("region", "node")
        regions = written(_still_open(outside, groups).select("region", "node"), "regions")
    rest = _still_open(cells, groups).unionByName(_still_open(regions, groups))
    return components(links.unionByName(written(_compared(rest, sets, held_by, percent), "compared")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """A row per document: its key, n_shingles, and component_id, the least key it can reach by links."""
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = written(_sets(docs, words), "sets")
    regions = written(_regions(docs.where("key is not null"), words, percent), "regions")

    linkable = (F.col("n") > 0) & F.col("key").isNotNull()
    one_each = rows.where(linkable).groupBy("node").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("marks").alias("marks"))
    sets = written(one_each.join(regions.select("node").distinct(), "node", "left_semi"), "nodes")

    def held_by(nodes: DataFrame) -> DataFrame:
        return _held(docs, sets.select("node", "key").join(nodes.distinct(), "node", "left_semi"), words)

    groups = _groups(regions, sets, held_by, percent)
    placed = rows.join(groups, "node", "left").withColumn("component", F.when(linkable, F.coalesce("component", "node")))
    least = placed.where(linkable).groupBy("component").agg(F.min("key").alias("component_id"))
    return placed.join(least, "component", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component, that of the least key; rows without a key stay."""
    found = near_duplicates(docs, key, text)
    dropped = written(found.where(F.col(key) != F.col("component_id")).select(F.col(key)).distinct(), "dropped")
    perhaps, kept = _split(docs, dropped, key)
    return kept.unionByName(perhaps.join(dropped, key, "left_anti").select(*docs.columns))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles and components of all documents, by 3-word shingles and a similarity of 0.9."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), words=3, percent=90)
