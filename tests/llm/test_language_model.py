import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import language_model as lm


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) + [None]


def made_up_texts(n=300):
    rng = random.Random(11)
    pool = ["the", "The", "of", "É", "é", "x\x1cy", " ", *(f"w{i}" for i in range(60))]
    return [None, "", " \n", *(rng.choice([" ", "\t", "\n "]).join(rng.choices(pool, weights=range(len(pool), 0, -1), k=rng.randint(1, 30))) for _ in range(n))]


@pytest.fixture
def small_runs(monkeypatch):
    monkeypatch.setattr(lm, "TOKENS_AT_ONCE", 200)
    monkeypatch.setattr(lm, "CHARS_AT_ONCE", 300)


def test_probabilities(spark, tmp_path, small_runs):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    model = lm.train(docs, str(tmp_path / "m"))
    counts = Counter(w for t in texts for w in words(t))
    pairs = {p for t in texts for p in zip(["<start>", *words(t)], words(t))}
    assert (model.n_tokens, model.n_words, model.n_pairs) == (counts.total(), len(counts), len(pairs))
    known = np.array([lm.END if w is None else lm.xxh3_64_intdigest(w.encode()) for w in counts] + [12345], np.uint64)
    for before in [lm.START, *known]:
        logs, _ = lm.log_probabilities(model, known, np.full(len(known), before))
        assert abs((10**logs).sum() - 1) < 1e-9
    base = lambda w: math.log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
    for r in lm.scored(docs, model).collect():
        of = words(texts[r.row.doc_id])
        assert (r.n_tokens, r.n_known, r.row.score) == (len(of), len(of), 1)
        assert r.base_score == pytest.approx(sum(map(base, of)), abs=1e-9)


def test_empty_training_set(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = lm.train(docs.limit(0), str(tmp_path / "m"))
    assert [(r.n_tokens, r.n_known, r.score) for r in lm.scored(docs, model).collect()] == [(3, 0, 0.0)]


def test_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in texts.items() if not held(i) for w in words(t))
    rows = lm.scored_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        of = words(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for w in of)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(of), sum(w in counts for w in of), counts.total())
        assert r.base_score == pytest.approx(base, rel=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
