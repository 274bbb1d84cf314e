"""Two-level lake merge and log-order neighbours against brute force on random events."""

import random
import re

import pytest

from tidemark.operators.materialize import precombine
from tidemark.operators.sequence import with_neighbour

SCHEMA = "k STRING, op STRING, seq STRUCT<log INT, file_no INT, pos BIGINT>, ts INT, v INT"


def _events(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", "c", None])
        op = rnd.choice(["c", "u", "u", "d"])
        file_no = rnd.randint(1, 5)
        ts = rnd.choice([None, rnd.randint(0, 20)])
        rows.append((key, op, (1, file_no, i), ts, i))
    return rows


def _brute_merge(rows):
    out = {}
    for key in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == key]
        dels = [r[2] for r in mine if r[1] == "d"]
        last_del = max(dels) if dels else None
        alive = [r for r in mine if r[1] != "d" and (last_del is None or r[2] > last_del)]
        if alive:
            best = max(alive, key=lambda r: (r[3] is not None, r[3] if r[3] is not None else 0, r[2]))
            out[key] = (best[4], False)
        else:
            out[key] = (None, True)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_precombine_matches_brute_force(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: (r.v, r.deleted) for r in precombine(df, ["k"], ["ts", "v"], "ts").collect()}
    assert got == _brute_merge(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_neighbours_match_brute_force(spark, seed):
    rows = [r for r in _events(seed) if r[0] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    for direction in ("prev", "next"):
        got = {r.v: r[f"{direction}_ts"] for r in with_neighbour(df, ["k"], ["ts"], direction=direction).collect()}
        want = {}
        for key in {r[0] for r in rows}:
            mine = sorted((r for r in rows if r[0] == key), key=lambda r: r[2])
            for i, r in enumerate(mine):
                j = i - 1 if direction == "prev" else i + 1
                want[r[4]] = mine[j][3] if 0 <= j < len(mine) else None
        assert got == want


def _valid_keyed_feed(seed, n=300):
    """A random feed where every before image is the key's current row (made up for the test)."""
    rnd = random.Random(seed)
    current, rows = {}, []
    for i in range(n):
        key = rnd.randint(1, 12)
        if key in current:
            op = rnd.choice(["u", "u", "d"])
        else:
            op = "c"
        before = current.get(key)
        after = None if op == "d" else (key, rnd.randint(0, 3), rnd.choice(["x", "y", None]))
        if op == "d":
            current.pop(key)
        else:
            current[key] = after
        rows.append((op, (1, 1, i), before, after))
    return rows, current


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_keyed_mirror_equals_keyless_net_on_a_valid_feed(spark, seed):
    from tidemark.operators.changes import ITEMS_COLUMNS, flatten_image
    from tidemark.operators.materialize import keyless_net, last_by_position

    rows, current = _valid_keyed_feed(seed)
    img = "STRUCT<id INT, a INT, t_modified STRING>"
    df = spark.createDataFrame(rows, f"op STRING, seq STRUCT<log INT, file_no INT, pos BIGINT>, before {img}, after {img}")
    mirror = last_by_position(flatten_image(df, ITEMS_COLUMNS), ["id"], ["a", "t_modified"])
    net = keyless_net(df, ITEMS_COLUMNS)
    want = sorted(current.values(), key=str)
    assert sorted((tuple(r) for r in mirror.collect()), key=str) == want
    assert sorted((tuple(r)[:3] for r in net.collect()), key=str) == want
    assert {r.copies for r in net.collect()} <= {1}


def test_plans_spread_hot_keys(spark):
    from tidemark.operators.materialize import last_by_position

    df = spark.createDataFrame(_events(10), SCHEMA)
    merge = precombine(df, ["k"], ["ts", "v"], "ts")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(k#\d+, _bucket#\d+", merge)
    mirror = last_by_position(df, ["k"], ["ts", "v"])._jdf.queryExecution().executedPlan().toString()
    exchange_at = mirror.index("Exchange hashpartitioning")
    assert "partial_max" in mirror[exchange_at:]
