import pathlib
import random
import re

import numpy as np
import pytest

from tidemark.llm import jaccard_join as join


def plain_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def plainly(rows, n, percent):
    """Set size and least reachable key of every row, from all pairs."""
    sets = [(k, plain_set(t, n)) for k, t in rows]
    group = {k: k for k, _ in rows}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(x), group[k]) for k, x in sets}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(join, "BLOCK", 5)
    rng = random.Random(percent)
    pool = [f"w{i}" for i in range(50)]
    texts = [None, "", " \n", "a", "A", "a b", "a\tB ", *("x y z " + w for w in "abcabc")]
    for size in (4, 12, 30, 80, 200):
        for _ in range(3):
            base = rng.choices(pool, k=size)
            for _ in range(14):
                text = list(base)
                for _ in range(rng.randint(0, max(1, size // 25))):
                    text[rng.randrange(size)] = rng.choice(pool)
                if rng.random() < 0.3:
                    base = text  # a chain of edits, whose ends are far apart
                texts.append(" ".join(text))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join.near_duplicates(docs, words=words, percent=percent).collect()}
    assert got == plainly(rows, words, percent)


def test_one_row_of_each_component_stays(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(3, text, 1), (2, text.upper(), 2), (4, None, 3), (5, None, 4), (None, text, 5)], "doc_id long, text string, key int")
    kept = join.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.key for r in kept.collect()} == {2, 3, 4, 5} - {3} | {3}
    assert join.without_near_duplicates(docs.limit(0)).count() == 0


def test_documents(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join.grouped_documents(spark, f"{data_dir}/sf0.001").collect()}
    assert got == plainly(rows, 3, 90)


def test_marks_never_hide_common_shingles():
    rng = random.Random(7)
    for _ in range(300):
        common = [rng.getrandbits(64) for _ in range(rng.choice([0, 1, 5, 300]))]
        sets = [np.unique(np.array(common + [rng.getrandbits(64) for _ in range(rng.choice([1, 40, 2000]))], np.uint64)) for _ in range(2)]
        bound = join.most_common(*map(join.marks, sets), tuple(map(len, sets)))
        assert len(np.intersect1d(*sets)) <= bound <= min(map(len, sets))
        if not common and max(map(len, sets)) < 2 * min(map(len, sets)):
            assert bound <= 1 + 0.4 * min(map(len, sets))


def test_tables_stay_smaller_than_the_texts(spark):
    rng = random.Random(3)
    draw = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(600))
    texts = [f"{half} {draw()}" for half in (draw() for _ in range(150)) for _ in range(2)]  # they meet in some bucket, but are far apart
    folder = pathlib.Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    room = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = room()
    found = join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert all(r.doc_id == r.component_id for r in found)
    assert room() - before < sum(map(len, texts)) / 2


def test_rows_without_a_wanted_key_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(join, "KEY_MARKS", 1 << 17)
    rows = spark.range(20_000).selectExpr("nullif(cast(id as string), '7') AS key", "id AS bits", "id AS map")
    wanted = rows.where("bits % 100 = 7").select("key")
    perhaps, others = join._split(rows, wanted, "key")
    assert perhaps.columns == rows.columns
    perhaps, others = ([r.bits for r in part.collect()] for part in (perhaps, others))
    assert sorted(perhaps + others) == list(range(20_000))
    assert set(range(7, 20_000, 100)) <= set(perhaps) and len(perhaps) < 300
