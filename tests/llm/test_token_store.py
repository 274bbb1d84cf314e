import random
import zlib

import numpy as np

from tidemark.llm import token_store
from tidemark.llm.bpe import Encoder, tokenizer_json


def test_perfect_hash_is_minimal():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 1000):
        keys = np.unique(rng.integers(-(2**63), 2**63 - 1, n))
        slots = token_store.PerfectHash.build(keys).slots(keys)
        assert sorted(slots) == list(range(len(keys)))


def test_round_trip_with_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    rows = [(rng.randint(-50, 400), rng.choice([None, "", "one two", "three " * rng.randint(1, 900)])) for _ in range(300)]
    docs = spark.createDataFrame([*rows, (None, "no key")], "doc_id long, text string")
    spec = tokenizer_json()
    manifest = token_store.write_store(docs, str(tmp_path / "store"), spec, end_id=2)
    got = sorted(tuple(r) for r in token_store.look_up(docs, manifest).collect())
    coder, start, want = Encoder(spec), 0, []
    for key, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "")):
        ids = coder.encode([text or ""])[0] + (2).to_bytes(4, "little")
        want.append((key, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert got == sorted(want)
    strangers = spark.range(1000, 1400).withColumnRenamed("id", "doc_id")
    assert token_store.look_up(strangers, manifest).count() == 0


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_store.write_store(docs, str(tmp_path / "store"), tokenizer_json())
    assert token_store.look_up(docs, manifest).count() == 0
