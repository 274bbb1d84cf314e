import math
import random

import numpy as np

from tidemark.llm import embedding_duplicates as dup
from tidemark.llm.components import components


def reach(nodes, links):
    """The least node that each node reaches, by plain search."""
    near = {n: set() for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(nodes):
        todo = [start] if start not in out else []
        while todo:
            n = todo.pop()
            if n not in out:
                out[n] = start
                todo += near[n]
    return out


def test_components(spark):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(70)] + [(2000, i) for i in range(2001, 2100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == reach(nodes, [x for x in links if x[0] != x[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plainly(rows):
    """n_links and component of every row, from all pairs."""
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and any(v) and all(map(math.isfinite, v))}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= dup.COSINE]
    groups = reach([i for i, _ in rows], links)
    return {i: (sum(i in x for x in links), groups[i], groups[i] == i) for i, _ in rows}


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(dup, "BLOCK", 16)
    rng = np.random.default_rng(6)
    rows = []
    for centre in rng.standard_normal((12, 16)):
        rows += [(centre * rng.uniform(1, 3) + rng.standard_normal(16) * rng.choice([0, 0.02, 0.2])).tolist() for _ in range(15)]
    rows += [rows[0]] * 60 + [None, [], [0.0] * 16, [1.0, None] * 8, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], [1.0, 2.1]]
    table = list(enumerate(rows))
    got = {r.vec_id: tuple(r)[1:] for r in dup.linked_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    assert got == plainly(table)
    assert dup.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_more_vectors_meet_a_smaller_share_and_near_ones_still_meet():
    rng = np.random.default_rng(3)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 1000, 64)))
    b -= (a * b).sum(1, keepdims=True) * a
    near = dup.COSINE * a + math.sqrt(1 - dup.COSINE**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    shares = []
    for vectors in (10_000, 1_000_000, 30_000_000):
        first, second = (dup._codes(x, *dup.hash_tables(vectors)) for x in (a, near))
        assert (first == second).any(1).mean() >= 0.99
        shares.append(np.mean([(first == np.roll(first, k, 0)).mean(0).sum() for k in range(1, 40)]))  # over all tables
    assert shares[1] < shares[0] / 4 and shares[2] < shares[1] / 4


def test_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {r.vec_id: tuple(r)[1:] for r in dup.linked_embeddings(spark, folder).collect()}
    assert got == plainly(rows)
