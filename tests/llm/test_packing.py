import bisect
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import packing
from tidemark.llm.bpe import encoder, tokenizer_json


def padding(lengths, size):
    """Padded tokens: none for a sequence whose length is a power of two."""
    return sum(size - n for n in lengths if n & (n - 1))


@pytest.mark.parametrize("size", [16, 100, 2048])
def test_every_token_is_packed_once_with_little_padding(size):
    rng = random.Random(size)
    tables = [[], [1], [size] * 5, [size // 2 + 1] * 400, [1] * 700, [rng.randint(1, size) for _ in range(900)]]
    for lengths in tables:
        windows = packing.packed([(i, 0, n) for i, n in enumerate(lengths)], size)
        assert all(0 < sum(p[2] for p in w) <= size for w in windows)
        cut = sorted(p for w in windows for p in w)
        for i, n in enumerate(lengths):
            at = 0
            for _, start, length in (p for p in cut if p[0] == i):
                assert start == at and length > 0
                at += length
            assert at == n
        if size == 2048 and len(lengths) >= 400:
            assert padding([sum(p[2] for p in w) for w in windows], size) <= (2 * packing.SPARE + 0.002) * sum(lengths)


def test_differencing_balances_windows():
    rng = random.Random(1)
    lengths = [rng.randint(1, 500) for _ in range(1000)]
    top, held = packing.differenced(lengths, 50)
    sums = [sum(lengths[i] for i in window) for window in held]
    assert sorted(i for window in held for i in window) == list(range(1000))
    assert top == max(sums) and max(sums) - min(sums) < 25


def test_sequences_hold_the_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", 500)
    rng = random.Random(2)
    texts = [None, "", " ", "one", "one"] + [" ".join(rng.choice(["Ünder", "a1", "token", "x.y", "\n"]) for _ in range(rng.randint(1, 400))) for _ in range(40)]
    rows = [(i % 43 if i else None, t, "x", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string, sequence_id int")
    spec = tokenizer_json()
    out = packing.pack_documents(docs, spec, size=64).collect()
    assert len({r.sequence_id for r in out}) == len(out)
    found = []
    for r in out:
        ids, at = np.frombuffer(r.token_ids, "<u4").tolist(), 0
        assert 0 < len(ids) <= 64
        for p in r.pieces:
            assert p.offset == at
            at += p.length
            found.append((p.key, p.doc_tokens, p.start, ids[p.offset : at]))
        assert at == len(ids)
    plain = [(k, encoder(spec)._plain(t or "") + [1]) for k, t, *_ in rows]
    assert sorted((str(k), len(ids), i) for k, ids in plain for i in ids) == sorted((str(k), n, i) for k, n, _, ids in found for i in ids)
    single = {k: ids for k, ids in plain if sum(k == other for other, _ in plain) == 1}
    for key, ids in single.items():
        assert [i for _, _, _, part in sorted(f for f in found if f[0] == key) for i in part] == ids
    assert packing.pack_documents(docs.limit(0), spec).count() == 0


def test_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = packing.packed_documents(spark, folder).toPandas()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert set(rows["doc_id"]) == set(docs)
    assert (rows.groupby("doc_id")["length"].sum() == rows.groupby("doc_id")["doc_tokens"].first()).all()
    assert padding(rows.groupby("sequence_id")["length"].sum(), 2048) <= 0.03 * rows["length"].sum()


def test_adding_a_piece_takes_little_time():
    rng = random.Random(4)
    lengths = [rng.randint(1, 2047) for _ in range(1500)]

    def least_time(job):
        times = []
        for _ in range(9):
            began = time.process_time()
            job()
            times.append(time.process_time() - began)
        return min(times)

    insertions = least_time(lambda: [bisect.insort([], n) for n in lengths * 10])
    assert least_time(lambda: packing.differenced(lengths, 760)) < 15 * insertions


def test_texts_are_encoded_by_the_worker_that_packs_them(spark, capsys):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    packing.pack_documents(docs, tokenizer_json()).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in line]
    assert len(steps) == 1 and "segment" in steps[0]


def test_a_task_looks_up_its_encoder_once(monkeypatch):
    asked, spec = [], tokenizer_json()
    monkeypatch.setattr(packing, "encoder", lambda s: asked.append(s) or encoder(s))
    batch = pa.RecordBatch.from_pylist([{"key": i, "segments": ["a word"], "ids": None} for i in range(600)])
    ids = encoder(spec).encode(["a word"])[0]
    assert list(packing._coded(iter([batch, batch]), spec, b"end.")) == [(i, ids + b"end.") for i in range(600)] * 2
    assert len(asked) == 1
