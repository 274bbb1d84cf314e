import base64
import random
import re

from tidemark.llm import secrets

BASE = [
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def plainly(text):
    """Spans of the three patterns, each match in turn."""
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, g, n) in enumerate(BASE) for m in p.finditer(text or "") if len(m[g]) >= n]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def covered(text, spans):
    """The text with a mark in place of each group of overlapping spans."""
    out, at = "", 0
    for s in spans:
        out += text[at : s.start] + "[SECRET]" if s.start >= at else ""
        at = max(at, s.end)
    return out + text[at:]


def made_up_texts():
    """Texts with credentials made up for the test."""
    rng = random.Random(8)
    parts = ["password", "PASSWD: ", "Secret='", "token=", "api_key : ", "apikey", '"', ":", "= ", "AKIA", "AKIAABCDEFGHIJKLMN", "deadbeef" * 3, "0123", "abc", "😀", "é ", "\n", "x.y/z-", "longerword", "12345678"]
    return [None, "", "password=token: abcdefghijkl", "token=" + "a1" * 4000, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300))]


def test_patterns_and_masks(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    clean = secrets.F.coalesce("text", secrets.F.lit(""))
    rows = docs.select("doc_id", secrets.secret_spans(clean, [0] * 4).alias("found")).collect()
    for r in rows:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.found] == plainly(texts[r.doc_id]), texts[r.doc_id]
    masked = {r.doc_id: r for r in secrets.without_secrets(docs).collect()}
    assert masked[0].text is None and masked[1].text == "" and all(r.spans == "s" for r in masked.values())
    assert masked[3].text == "[SECRET]"
    for r in docs.select("doc_id", secrets.secret_spans(clean, secrets.uneven_from(docs)).alias("found")).collect():
        assert (masked[r.doc_id].text or "") == covered(texts[r.doc_id] or "", r.found)
    assert secrets.without_secrets(docs.limit(0)).count() == 0


def test_random_runs_are_told_from_ordinary_ones(spark):
    rng = random.Random(3)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(100)]
    plain = ["-".join(rng.choices(["the", "report", "for", "annual", "meeting", "notes", "2024", "of"], k=9)) + "-7" for _ in range(300)]
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + plain)], "doc_id long, text string")
    found = docs.select("doc_id", secrets.secret_spans(secrets.F.col("text"), secrets.uneven_from(docs)).alias("s")).where("exists(s, x -> x.kind = 'random')")
    ids = {r.doc_id for r in found.collect()}
    assert sum(i < 100 for i in ids) >= 90 and sum(i >= 100 for i in ids) <= 3


def test_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    for r in secrets.scanned_documents(spark, f"{data_dir}/sf0.01").collect():
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == plainly(texts[r.doc_id])
