"""Near duplicates among embeddings: Euclidean p-stable hashing, then exact cosines.

Vectors are scaled to length 1, where a cosine of 0.9 is a distance of sqrt(0.2).
Each table projects them on random Gaussian directions and cuts each projection into
steps; vectors with equal steps share a bucket.  Equal vectors are one node with a
count.  Within a bucket all nodes are compared, in blocks of bounded size (a block may
hold many small buckets), and each pair counts only in the first table where it meets, so no pair is listed or counted
twice.  The more vectors there are, the more projections a table has, so that a bucket
holds about as many unrelated vectors at any size; the number of tables follows from
the recall.  At the threshold itself a pair meets in some table with a probability of
0.999 or more; closer pairs meet more surely.

Vectors that are null, empty or zero, or that hold null, infinite or NaN components,
link with nothing; nor do vectors of different lengths.  Repeated ids are rows of their
own.  Rows without an id take part and have a null id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import components
from tidemark.llm.files import written
from tidemark.sources.tables import read_table

#: Least cosine of linked vectors.
COSINE = 0.9
#: The length of a step, and the share of pairs at the threshold that may meet in no table.
STEP, MISSED = 2.0, 0.0006
#: Unrelated vectors that a vector may find in a bucket, and the least projections of a table.
CROWD, LEAST_PROJECTIONS = 128, 8
#: Nodes of a block; a task compares two blocks.
BLOCK = 1024


def _unit(vectors: list) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _same_step(distance: float) -> float:
    """The probability that a random projection puts two vectors so far apart into one step."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def hash_tables(vectors: int) -> tuple[int, int]:
    """The number of tables, and of projections in each, for so many vectors."""
    projections = max(LEAST_PROJECTIONS, round(math.log(max(vectors, 1) / CROWD) / -math.log(_same_step(math.sqrt(2)))))
    return math.ceil(math.log(MISSED) / math.log1p(-_same_step(math.sqrt(2 - 2 * COSINE)) ** projections)), projections


def _codes(unit: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """The bucket of each vector in each table, as a hash of its steps."""
    rng = np.random.default_rng(unit.shape[1])
    directions = rng.standard_normal((unit.shape[1], tables * projections))
    shifts = rng.uniform(0, STEP, tables * projections)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).reshape(len(unit), tables, projections)
    weights = rng.integers(1, 2**62, projections) * 2 + 1
    return (steps * weights).sum(2)


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    """For each node of two blocks, or of one with many small buckets, the copies it links to across them and the least node it reaches."""
    table = int(group["table"].iloc[0])
    unit, codes = _unit(group["vector"].tolist()), np.stack(group["codes"].tolist())
    home = (group["side"] == 0).to_numpy()
    first, second = np.flatnonzero(home), np.flatnonzero(~home)
    one_block = not len(second) and bool(group["alone"].iloc[0])
    second = first if one_block else second
    near = unit[first] @ unit[second].T >= COSINE
    if one_block:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    equal = codes[first[i], : table + 1] == codes[second[j], : table + 1]
    new = equal[:, table] & ~equal[:, :table].any(1)
    i, j = first[i[new]], second[j[new]]
    nodes, copies = group["node"].to_numpy(np.int64), group["copies"].to_numpy(np.int64)
    links, least = np.zeros(len(group), np.int64), nodes.copy()
    np.add.at(links, i, copies[j])
    if not one_block:
        np.add.at(links, j, copies[i])
    while len(i):
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        if (before == least).all():
            break
    kept = links > 0
    return pd.DataFrame({"node": nodes[kept], "links": links[kept], "least": least[kept]})


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row per vector: its id, n_links, component_id (the least id it can reach) and kept."""
    rows = vectors.select(F.col(key).alias("key"), F.transform(F.col(vector), lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
    usable = F.coalesce(F.exists("vector", lambda x: x != 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    rows = rows.withColumn("same", F.when(usable, F.sha2(F.concat_ws(",", F.transform("vector", lambda x: F.hex(x.cast("string")))), 256)))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    found = rows.where("same is not null").groupBy("same").agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.min("key").alias("least_key"))
    nodes = rows.join(found, (rows["row"] == found["node"])).select("node", "copies", "vector", F.size("vector").alias("size"))

    tables, projections = hash_tables(rows.where("same is not null").count())

    @F.pandas_udf("array<long>")
    def buckets(column: pd.Series) -> pd.Series:
        sizes = column.map(len)
        out = pd.Series([None] * len(column), index=column.index, dtype=object)
        for size in sizes.unique():
            part = column[sizes == size]
            out[part.index] = pd.Series(list(_codes(_unit(part.tolist()), tables, projections)), index=part.index, dtype=object)
        return out

    coded = written(nodes.withColumn("codes", buckets("vector")), "buckets")
    met = coded.select("node", "size", F.posexplode("codes").alias("table", "code"))
    full = met.groupBy("table", "code", "size").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    placed = met.join(full, ["table", "code", "size"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "own").alias("low"), F.greatest(k, "own").alias("high")))
    packs = 2 * coded.count() // BLOCK + 1
    bucket = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("code"), F.lit(packs))).otherwise(F.col("code"))
    pairs = placed.select("node", "table", bucket.alias("bucket"), (F.col("blocks") == 1).alias("packed"), "size", "own", F.explode(others).alias("pair"))
    pairs = pairs.withColumns({"side": (F.col("own") != F.col("pair.low")).cast("int"), "alone": F.col("pair.low") == F.col("pair.high")})
    compared = pairs.join(coded.drop("size"), "node").groupBy("table", "bucket", "packed", "size", "pair")
    linked = written(compared.applyInPandas(lambda g: _linked(g), "node long, links long, least long"), "linked")
    groups = components(linked.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    of_node = found.join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = of_node.groupBy("component").agg(F.min("least_key").alias("component_id"))
    of_node = of_node.join(least, "component").select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.join(of_node, "same", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
    return out.withColumn("kept", F.col(key) == F.col("component_id"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, components and the kept vector of each, over all embeddings."""
    return linked_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
