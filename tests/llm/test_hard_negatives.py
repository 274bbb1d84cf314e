import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as hard


def plainly(rows):
    """All hard negatives, from the scores of all pairs."""
    usable = [(key, label, [math.floor(256 * x) for x in v]) for key, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, (anchor, label, v) in enumerate(usable):
        if anchor is None or anchor % 5:
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), key, j, other) for j, (key, other, w) in enumerate(usable) if j != i and len(w) == len(v)]
        scored.sort(key=lambda s: (s[0], s[1] is not None, s[1] or 0, s[2]))
        for positive in [s for s in scored if s[3] == label][:5]:
            inside = [s for s in scored if s[3] != label and 50 * -positive[0] <= 100 * -s[0] <= 95 * -positive[0]]
            out += [(anchor, positive[1], n + 1, s[1], -positive[0], -s[0]) for n, s in enumerate(inside[:3])]
    return sorted(out, key=str)


@pytest.fixture
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((4, 6))
    rows = []
    for key in range(300):
        label = int(rng.integers(4))
        v = centres[label if rng.random() < 0.7 else rng.integers(4)] + rng.standard_normal(6) * 0.4
        rows.append((key, (np.round(v, 1) if key % 3 else v).tolist(), label))
    rows += [(300 + i, rows[10][1], i % 2) for i in range(40)]
    odd = [None, [], [0.0] * 6, [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], [1.0, 1.5], [1.0, 1.2]]
    rows += [(400 + 5 * i, v, i % 2) for i, v in enumerate(odd)]
    return rows + [(500, rows[0][1], None), (505, [1.0, 2.1], 0), (510, [3e5] * 6, 1), (515, [2e5] * 6, 0), (520, [2.5e5] * 6, 1)]


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, vectors):
    monkeypatch.setattr(hard, "ROWS", 100)
    monkeypatch.setattr(hard, "ANCHORS", 20)
    random.Random(3).shuffle(vectors)
    table = spark.createDataFrame([(*v, 1, 2) for v in vectors], "vec_id long, embedding array<double>, label int, row int, score int")
    got = hard.hard_negatives(table, F.col("vec_id") % 5 == 0)
    expected = plainly(vectors)
    assert len(expected) > 300
    assert sorted(map(tuple, got.collect()), key=str) == expected
    assert hard.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_reading_stops_before_the_lists_end(vectors):
    import pandas as pd

    far = np.zeros((5000, 3), np.int64)
    far[:, 0] = np.arange(5000)
    lists = hard.Lists(pd.DataFrame({"row": range(5000), "key": range(5000), "label": 0, "vector": list(far)}))
    lists.values[:4000] = np.nan  # these rows must not be scored
    (places, scores), = lists.best(np.array([2, 0, 0]), np.ones(5000, bool), [(-np.inf, np.inf)], 3)
    assert places.tolist() == [4999, 4998, 4997] and scores.tolist() == [9998, 9996, 9994]
