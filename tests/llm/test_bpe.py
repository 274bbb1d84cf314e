import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import bpe


@pytest.fixture(scope="module")
def spec():
    return bpe.tokenizer_json()


def odd_texts() -> list[str]:
    """Made-up texts: long words, symbols, contractions, marks, special tokens and rare white space."""
    rng = random.Random(7)
    pool = ["the", "ation", "x", "é", "é", "'s", "'re", "!!'", "##", "7", " ", " ", "\x1c", "\n", "<|endoftext|>", "中文", "ΑΣ", "aaaa", "İ", "\x00", "É.", "ßł!!", "Über,", "ª", "Word.", "<|ENDOFTEXT|>", "...", "É."]
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 400))) for _ in range(40)]
    return ["", " ", "a" * 1500, "ab" * 900, "'" * 999 + "re", *texts]


def test_encoding_equals_the_library(spec):
    coder = bpe.Encoder(spec)
    assert coder.drops_space
    for text, ids in zip(odd_texts(), coder.encode(odd_texts())):
        assert np.frombuffer(ids, "<u4").tolist() == coder._plain(text)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segments_join_to_the_whole_encoding(file):
    coder = bpe.Encoder(bpe.tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], file)))
    for size in (7, 500):
        for text in odd_texts():
            cut = [text[i : i + size] for i in range(0, len(text), size)] or [""]
            joined = coder.join_all(cut, coder.encode(cut))
            assert np.frombuffer(joined, "<u4").tolist() == coder._plain(text), (size, text[:80])


def test_long_texts_keep_their_rows(spark, spec):
    texts = [None, *odd_texts()]
    docs = spark.createDataFrame([(i // 2, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    coder = bpe.Encoder(spec)
    got = bpe.encode_documents(docs, spec, segment_chars=100).withColumn("back", bpe.decode(bpe.F.col("token_ids"), spec)).collect()
    want = sorted((i // 2, t, coder.encode([t or ""])[0]) for i, t in enumerate(texts) if t is not None)
    assert sorted((r.doc_id, r.text, bytes(r.token_ids)) for r in got if r.text is not None) == want
    assert [bytes(r.token_ids) for r in got if r.text is None] == [b""]
    assert all(r.back == coder.decode(bytes(r.token_ids)) for r in got)
    assert bpe.encode_documents(docs.limit(0), spec).count() == 0


def test_long_documents_are_joined_from_segments(spark, data_dir, monkeypatch):
    taken, in_segments = [], bpe._encode_long
    monkeypatch.setattr(bpe, "_encode_long", lambda docs, *rest: taken.append(docs.count()) or in_segments(docs, *rest))
    bpe.encoded_documents(spark, f"{data_dir}/sf0.001")
    assert taken[0] > 0


def test_digests_of_the_corpus(spark, data_dir):
    rows = bpe.encoded_documents(spark, f"{data_dir}/sf0.001").collect()
    tokenizer = bpe.Encoder(bpe.tokenizer_json()).tokenizer
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == want


def test_a_worker_holds_few_texts_and_pieces(spec, spark, monkeypatch):
    held, coder = [], bpe.Encoder(spec)
    monkeypatch.setattr(bpe, "CACHED_PIECES", 1000)
    monkeypatch.setattr(bpe, "encoder", lambda _: coder)
    encode = coder.encode
    monkeypatch.setattr(coder, "encode", lambda texts: held.append(len(texts)) or encode(texts))
    rng = random.Random(3)
    texts = [None, *(" ".join("".join(rng.choices("aeinst", k=9)) + rng.choice(["", ",", "."]) for _ in range(20)) for _ in range(700))]
    batches = bpe.encode_udf(spec).func(iter([pa.array(texts, pa.string()), pa.array([], pa.string())]))
    ids = [i for batch in batches for i in batch.to_pylist()]
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [coder._plain(t or "") for t in texts]
    assert max(held) <= 256 and len(coder.pieces) + len(coder.older) <= 1000


def test_one_worker_encodes_and_decodes(spark, spec, data_dir):
    plan = bpe.encoded_documents(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 3  # short texts, segments, and texts joined from these
    texts = odd_texts() * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coder = bpe.Encoder(spec)
    for r in bpe.encode_documents(docs, spec, segment_chars=300, back="back").collect():
        ids = coder._plain(texts[r.doc_id])
        assert (np.frombuffer(r.token_ids, "<u4").tolist(), r.back) == (ids, coder.tokenizer.decode(ids, skip_special_tokens=False))
    coded = [b.field("ids") for b in bpe.encode_udf(spec, decoded=True).func(iter([pa.array(texts, pa.string())]))]
    assert max(map(len, coded)) <= 256 and sum(map(len, coded)) == len(texts)
