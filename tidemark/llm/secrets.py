"""Finds and masks secrets in texts, with DataFrame functions only.

Three patterns find assignments of passwords and keys, access key ids and long
hexadecimal runs.  Beyond them, every run of 20 or more key characters that has
letters and digits is tested for randomness.  Its alphabet (hexadecimal, base 32, 36,
62 or 64) is inferred from its characters; then a chi-squared test of even use of
the alphabet, a runs test of its lower and upper half and a test of serial
correlation are combined into one p-value.  Long strings give these tests more power
than short ones, so the false-discovery rate is controlled (Benjamini and Hochberg)
within classes of equal length: runs found to be uneven are ordinary text, the others
look like keys.

Null and empty texts hold no secrets.  Repeated rows and keys are scanned each.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.sources.tables import read_table

#: Kind, pattern, its group whose length counts, and the least length.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
KEY_RUN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Share of uneven runs that may be called so wrongly.
FALSE_DISCOVERIES = 0.01
#: Where classes of length begin.
LENGTHS = (20, 28, 40, 64)

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = [
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[a-z0-9]+$", LOWER + DIGITS),
    (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    (r"^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
]
URL_SAFE = UPPER + LOWER + DIGITS + "-_"


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Each match with its value: struct(start, end, value), in code points."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    rows = F.arrays_zip(whole.alias("whole"), tested.alias("tested"), F.slice(between, 1, F.size(whole)).alias("before"))
    placed = F.aggregate(
        rows,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,size:int>>").alias("found")),
        lambda a, r: F.struct(
            (a["at"] + r["before"] + F.length(r["whole"])).alias("at"),
            F.concat(a["found"], F.array(F.struct((a["at"] + r["before"]).alias("start"), (a["at"] + r["before"] + F.length(r["whole"])).alias("end"), r["whole"].alias("value"), F.length(r["tested"]).alias("size")))).alias("found"),
        ),
        lambda a: a["found"],
    )
    return F.when(text.rlike(pattern), F.filter(placed, lambda m: m["size"] >= least)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string,size:int>>"))


def _unlikeliness(value: Column) -> Column:
    """-ln p that a run of key characters is random in its alphabet; null without a plain alphabet."""
    bare = F.rtrim(F.translate(value, "=", " "))
    alphabet = F.lit(URL_SAFE)
    for pattern, letters in reversed(ALPHABETS):
        alphabet = F.when(bare.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    bound = F.transform(F.array(F.struct(bare.alias("s"), alphabet.alias("a"))), lambda x: F.struct(x["s"].alias("s"), x["a"].alias("a"), F.length(x["s"]).cast("double").alias("n"), F.length(x["a"]).cast("double").alias("k"), F.transform(F.split(x["s"], ""), lambda c: (F.call_function("locate", c, x["a"]) - 1).cast("double")).alias("codes")))

    def tests(x: Column) -> Column:
        n, k, codes = x["n"], x["k"], x["codes"]
        squares = F.aggregate(F.split(x["a"], ""), F.lit(0.0), lambda t, c: t + F.pow(n - F.length(F.replace(x["s"], c, F.lit(""))), F.lit(2.0)))
        evenness = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        after = F.slice(codes, 2, F.size(codes))
        pairs = F.slice(F.arrays_zip(codes.alias("x"), after.alias("y")), 1, F.size(codes) - 1)
        middle = (k - 1) / 2
        changes = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + ((p["x"] > middle) != (p["y"] > middle)).cast("double"))
        product = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["x"] - middle) * (p["y"] - middle))
        return F.struct(
            (F.pow(F.greatest(evenness, F.lit(0.0)), F.lit(2.0)) + F.pow((changes - (n - 1) / 2) / F.sqrt((n - 1) / 4), F.lit(2.0)) + F.pow(product / ((k * k - 1) / 12 * F.sqrt(n - 1)), F.lit(2.0))).alias("t")
        )

    # The sum of three squared normal scores; the tail of chi-squared with 3 degrees, erfc by a rational bound.
    def tail(x: Column) -> Column:
        t = x["t"]
        z = F.sqrt(t / 2)
        erfc = 2 / (z + F.sqrt(z * z + 2)) / F.sqrt(F.pi())
        return t / 2 - F.ln(erfc + F.sqrt(2 * t / F.pi()))

    return F.element_at(F.transform(F.transform(bound, tests), tail), 1)


def _length_class(size: Column) -> Column:
    return sum(((size >= least).cast("int") for least in LENGTHS[1:]), F.lit(0))


def _runs(text: Column) -> Column:
    """Runs of key characters with their length class and -ln p, in steps of 1/10."""
    found = _matches(text, KEY_RUN, 0, LENGTHS[0])
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), _length_class(m["size"]).alias("length"), F.floor(F.least(_unlikeliness(m["value"]), F.lit(700.0)) * 10).cast("int").alias("step")))


def uneven_from(docs: DataFrame, text: str = "text") -> list[int]:
    """For each length class, the step of -ln p from which runs count as ordinary text.

    The p-values of all runs are counted in steps, so what is ranked doesn't grow.
    """
    runs = docs.select(F.explode(_runs(F.col(text))).alias("r")).select("r.length", "r.step").groupBy("length", "step").agg(F.count("*").alias("n"))
    ranked = runs.withColumns({"rank": F.sum("n").over(Window.partitionBy("length").orderBy(F.desc("step"))), "all": F.sum("n").over(Window.partitionBy("length"))})
    held = ranked.where(F.exp(-F.col("step") / 10) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
    least = {r["length"]: r["step"] for r in held.groupBy("length").agg(F.min("step").alias("step")).collect()}
    return [least.get(k, 1 << 30) for k in range(len(LENGTHS))]


def secret_spans(text: Column, uneven: list[int]) -> Column:
    """All spans: array of struct(start, kind_no, end, kind), by start and then kind."""
    spans = []
    for no, (kind, pattern, group, least) in enumerate(PATTERNS):
        spans.append(F.transform(_matches(text, pattern, group, least), lambda m: F.struct(m["start"].alias("start"), F.lit(no).alias("kind_no"), m["end"].alias("end"), F.lit(kind).alias("kind"))))
    limits = F.array(*map(F.lit, uneven))
    random = F.filter(_runs(text), lambda r: r["step"] < F.element_at(limits, r["length"] + 1))
    spans.append(F.transform(random, lambda r: F.struct(r["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind_no"), r["end"].alias("end"), F.lit("random").alias("kind"))))
    return F.array_sort(F.concat(*spans))


def mask(text: Column, spans: Column, by: str = "[SECRET]") -> Column:
    """``text`` with each span, or group of overlapping spans, replaced."""
    parts = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["parts"]).otherwise(F.concat(a["parts"], F.array(text.substr(a["at"] + 1, s["start"] - a["at"]), F.lit(by)))).alias("parts"),
        ),
    )
    last = F.element_at(F.transform(F.array(parts), lambda p: F.concat(F.array_join(p["parts"], ""), text.substr(p["at"] + 1, F.length(text)))), 1)
    return F.when(F.size(spans) > 0, last).otherwise(text)


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets of each text masked; other columns stay."""
    uneven = uneven_from(docs, text)
    rows = docs.select(F.struct(*docs.columns).alias("row"), secret_spans(F.coalesce(F.col(text), F.lit("")), uneven).alias("spans"))
    return rows.select(*[(mask(F.col("row")[c], F.col("spans")) if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each pattern it holds, a digest of those spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", secret_spans(F.col("text"), uneven_from(docs)).alias("spans"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind_no"] == k)).cast("long").alias(f"n_{p[0]}") for k, p in enumerate(PATTERNS)],
        F.sha2(shown(F.filter("spans", lambda s: s["kind_no"] < len(PATTERNS))), 256).alias("base_sha256"),
        shown(F.col("spans")).alias("spans"),
    )
