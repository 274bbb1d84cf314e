import random
import re
from collections import Counter

import pytest

from tidemark.llm import collocations as col


def plainly(rows, least=10, top=2000):
    """The ranked phrases, from the counts of all phrases."""
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in able.items():
            if any(100 * b >= 50 * a for q, b in able.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.mark.parametrize("bits, chunk", [(1 << 25, 8_000_000), (1 << 15, 300)])
def test_phrases_equal_plain_counts(spark, monkeypatch, bits, chunk):
    monkeypatch.setattr(col, "BITS", bits)
    monkeypatch.setattr(col, "CHUNK_BYTES", chunk)
    rng = random.Random(4)
    vocabulary = ["Ab", "c", "Éa", "éa", "d e", "x1", "-", "New", "York", "a'b"] + [f"w{i}" for i in range(60)]
    weights = [20] * 10 + [1] * 60
    rows = [(None, "en"), ("", None), ("a a a a a a a a a a a a a", "en"), ("!?.", "de")]
    for _ in range(200):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\r\n"]) for w in words)
        rows.append((text.replace("New", "New York City"), rng.choice(["en", "en", None, "und", "de"])))
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "text string, lang string, phrase string, count int").repartition(3)
    assert sorted(map(tuple, col.collocations(docs, top=50).collect())) == plainly(rows, top=50)


def test_more_words_than_a_chunk_can_number(monkeypatch):
    rng = random.Random(5)
    words = [f"w{rng.randrange(90)}" for _ in range(3000)]
    everything = col._Active(b"\xff" * 64, b"\xff" * 64, "en")
    for code_bits in (21, 6):
        monkeypatch.setattr(col, "CODE_BITS", code_bits)
        got = Counter()
        for batch in col._counted(" ".join(words).encode(), "en", everything, True):
            for r in batch.to_pylist():
                got[r["phrase"]] += r["count"]
        assert got == Counter(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(3001 - k)) + Counter({"": 3000})


def test_empty_table(spark):
    assert col.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, col.ranked_phrases(spark, folder).collect())) == plainly(rows)
