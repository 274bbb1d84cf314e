"""Phrases whose words keep company, found by dynamic counting of word sequences.

The corpus is dealt into shards, which are scanned in turn, over and over.  The first
cycle counts single words.  A longer phrase becomes active as soon as the phrases one
word shorter at its start and end have both reached the threshold, so lengths overlap:
pairs are counted from the second shard on, not after a whole cycle.  Each phrase is
counted for one full cycle from its first shard, which gives its exact count, and the
scans end once no phrase is left that might activate another.  Counts of phrases
that fail the threshold after their cycle are dropped.

Between scans, workers get two bitmaps of fixed size: the phrases that reached the
threshold, and those that did so within the last cycle.  Phrases that share a bit may
make a phrase active too early.  It then has its full cycle early as well, so this costs
time but never changes a count.

Case is folded for A-Z only.  Pieces end at the signs ``.,;:!?`` and at line ends, words at spaces
and tabs.  Null and empty texts hold no words.  A null language counts as ``und``.
Repeated rows count again, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm.files import written
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

#: Parts of the corpus that are scanned in turn.  More of them start longer phrases sooner, but merge counts more often.
SHARDS = 2
#: Words of the longest phrase.
LONGEST = 3
#: Size of each bitmap: 4 MB, a few bits for each frequent phrase of a corpus of some terabytes.
BITS = 1 << 25
#: Bytes of text that a worker counts at a time; they hold fewer than 2**CODE_BITS different words.
CHUNK_BYTES = 8_000_000
#: Bits for a word's number within a chunk, so that LONGEST numbers fit in 63 bits.
CODE_BITS = 21
#: Groups that each language is dealt into before its best phrases are chosen.
SALTS = 64

#: Folds case, writes each sign that ends a piece as a full stop and tabs as spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
_COUNTS = "lang string, phrase string, words int, count long"
_STATE = "lang string, phrase string, words int, first int, reached int, count long"


def _rotated(h: Column) -> Column:
    return F.shiftleft(h, 7).bitwiseOR(F.shiftrightunsigned(h, 57))


def _slot(lang: Column, phrase: Column) -> Column:
    """The bit of a phrase: hashes of its words, folded from the first to the last."""
    words = F.split(phrase, " ")
    return F.aggregate(words, F.lit(0).cast("long"), lambda h, w: _rotated(h).bitwiseXOR(F.xxhash64(lang, w))).bitwiseAND(BITS - 1)


def _words(text: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word's number, the different words, and the piece that each word lies in."""
    signs = np.frombuffer(text, np.uint8)
    inside = (signs != 32) & (signs != 46)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    piece = np.searchsorted(np.flatnonzero(signs == 46), starts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(signs[inside])])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, piece


class _Active:
    """Which phrases of one language are to be counted in a scan."""

    def __init__(self, reached: bytes, recent: bytes, lang: str):
        self.seed = xxhash.xxh64_intdigest(lang.encode("utf-8"), seed=42)
        self.maps = [np.frombuffer(m, np.uint8) for m in (reached, recent)]

    def hashes(self, words: pa.Array) -> np.ndarray:
        return np.fromiter((xxhash.xxh64_intdigest(w, seed=self.seed) for w in words.to_pylist()), np.uint64, len(words))

    def marked(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether phrases with these hashes reached the threshold, and whether they did so recently."""
        slot = hashes & np.uint64(8 * len(self.maps[0]) - 1)
        at, bit = slot >> np.uint64(3), (slot & np.uint64(7)).astype(np.uint8)
        return tuple((m[at] >> bit & 1).astype(bool) for m in self.maps)


def _grams(codes: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different phrases of ``length`` words that start at ``at``, as rows of codes, and how often each occurs."""
    keys = codes[at]
    for k in range(1, length):
        keys = keys << CODE_BITS | codes[at + k]
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    different = keys[first]
    columns = [different >> CODE_BITS * k & (1 << CODE_BITS) - 1 for k in reversed(range(length))]
    return np.stack(columns), np.diff(first, append=len(keys))


def _counted(text: bytes, lang: str, active: _Active | None, single: bool) -> Iterator[pa.RecordBatch]:
    """Counts of the active phrases in one chunk of text, and under an empty phrase the number of words."""
    codes, words, piece = _words(text)
    if not len(codes):
        return

    def rows(grams: np.ndarray, counts: np.ndarray, known: pa.Array) -> pa.RecordBatch:
        parts = [known.take(pa.array(g)) for g in grams]
        phrase = pc.binary_join_element_wise(*parts, b" ").cast(pa.string()) if len(parts) > 1 else parts[0].cast(pa.string())
        n = len(phrase)
        return pa.RecordBatch.from_arrays([pa.repeat(lang, n), phrase, pa.repeat(pa.scalar(len(parts), pa.int32()), n), pa.array(counts, pa.int64())], ["lang", "phrase", "words", "count"])

    if single:
        yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": "", "words": 0, "count": len(codes)}], pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64())]))
        counts = np.bincount(codes, minlength=len(words))
        yield rows(np.arange(len(words))[None], counts, words)
    if active is None:
        return
    word = active.hashes(words)[codes]
    hashes, stretch = word, 1 << CODE_BITS - 1
    for length in range(2, LONGEST + 1):
        n = len(codes) - length + 1
        if n < 1:
            return
        reached, recent = active.marked(hashes)
        at = np.flatnonzero(reached[:-1] & reached[1:] & (recent[:-1] | recent[1:]) & (piece[:n] == piece[length - 1 :]))
        hashes = (hashes[:-1] << np.uint64(7) | hashes[:-1] >> np.uint64(57)) ^ word[length - 1 :]
        if len(words) < 1 << CODE_BITS:
            yield rows(*_grams(codes, at, length), words)
            continue
        for start in range(0, n, stretch):  # a piece without end has too many words: number those of each stretch anew
            known, local = np.unique(codes[start : start + stretch + length], return_inverse=True)
            some = at[(at >= start) & (at < start + stretch)] - start
            yield rows(*_grams(local, some, length), words.take(pa.array(known)))


def _scan(shard: DataFrame, maps: tuple[bytes, bytes] | None, single: bool) -> DataFrame:
    """Counts of the active phrases of one shard, several rows for a phrase."""
    shared, chunk = shard.sparkSession.sparkContext.broadcast(maps), CHUNK_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active: dict[str, _Active] = {}
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}

        def ready(lang: str) -> Iterator[pa.RecordBatch]:
            if shared.value is not None and lang not in active:
                active[lang] = _Active(*shared.value, lang)
            size[lang] = 0
            yield from _counted(b".".join(held.pop(lang)), lang, active.get(lang), single)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                text, at = text.translate(_PLAIN), 0
                while at < len(text):  # long texts are cut where a piece ends
                    end = text.find(b".", at + chunk // 2) + 1 or len(text)
                    if size.get(lang, 0) + end - at > chunk and held.get(lang):
                        yield from ready(lang)
                    held.setdefault(lang, []).append(text[at:end])
                    size[lang] = size.get(lang, 0) + end - at
                    at = end
            while sum(size.values()) > chunk:  # many languages share the same room
                yield from ready(max(size, key=size.get))
        for lang in list(held):
            yield from ready(lang)

    return shard.select("lang", "text").mapInArrow(count, _COUNTS)


def _bitmaps(state: DataFrame, recent_from: int) -> tuple[bytes, bytes] | None:
    """Bitmaps of the phrases that reached the threshold, ever and since step ``recent_from``; None without any recent one."""
    able = state.where(F.col("reached").isNotNull() & F.col("words").between(1, LONGEST - 1))
    slots = able.select((_slot(F.col("lang"), F.col("phrase")) + 1).alias("slot"), (F.col("reached") >= recent_from).alias("recent"))
    bit = F.bitmap_bit_position("slot")
    blocks = slots.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(bit).alias("reached"), F.bitmap_construct_agg(F.when(F.col("recent"), bit)).alias("recent"), F.max("recent").alias("any"))
    found = blocks.collect()  # at most BITS / 32768 rows of 8 KB
    if not any(r["any"] for r in found):
        return None
    maps = bytearray(BITS // 8), bytearray(BITS // 8)
    for r in found:
        start = (r["block"] - 1) * 4096
        maps[0][start : start + 4096], maps[1][start : start + 4096] = r["reached"], r["recent"]
    return bytes(maps[0]), bytes(maps[1])


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10) -> DataFrame:
    """How often each phrase of up to LONGEST words with at least ``least`` occurrences is found: lang, phrase, words, count.

    An empty phrase of no words has the number of all words of the language.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "shards")
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = rows.where("text is not null").select("lang", "text", (F.col("row") % SHARDS).cast("int").alias("shard"))
    rows.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    shards = spark.read.schema("lang string, text string, shard int").parquet(folder)

    state, maps, step = None, None, 0
    while step < SHARDS or maps is not None:
        found = _scan(shards.where(F.col("shard") == step % SHARDS), maps, step < SHARDS)
        merged = found.select("lang", "phrase", "words", F.lit(step).alias("first"), F.lit(None).cast("int").alias("reached"), F.lit(0).cast("long").alias("held"), "count")
        if state is not None:
            merged = merged.unionByName(state.select("lang", "phrase", "words", "first", "reached", F.col("count").alias("held"), F.lit(0).cast("long").alias("count")))
        merged = merged.groupBy("lang", "phrase").agg(*[F.min(c).alias(c) for c in ("words", "first", "reached")], F.sum("held").alias("held"), F.sum("count").alias("count"))
        # A full cycle after its first shard, a phrase has been counted everywhere; it may still be active for another's sake.
        merged = merged.withColumn("count", F.col("held") + F.when(F.col("first") > step - SHARDS, F.col("count")).otherwise(0)).drop("held")
        merged = merged.withColumn("reached", F.coalesce("reached", F.when(F.col("count") >= least, step)))
        state = written(merged.where(F.col("reached").isNotNull() | (F.col("first") > step - SHARDS + 1) | (F.col("words") == 0)), "phrases")
        step += 1
        maps = _bitmaps(state, step - SHARDS)
    return state.where((F.col("count") >= least) | (F.col("words") == 0)).select("lang", "phrase", "words", "count")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most often for how often they occur at all.

    A phrase of ``a`` occurrences, cut into a first part of ``l`` and a rest of ``r``, scores
    1,000,000 a^2 / (l r), rounded down; its lowest cut counts, the first of equal ones.  A phrase
    is left out if half of its occurrences or more lie within one longer phrase.  Columns:
    lang, rank, phrase, a, l, r, n (words of the language), score.
    """
    counts = count_phrases(docs, text, lang, least)
    phrases = counts.where("words > 1").withColumnRenamed("count", "a")
    parts = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(parts, F.lit(1), k), " ").alias("start"), F.array_join(F.slice(parts, k + 1, F.col("words") - k), " ").alias("rest")))
    cut = phrases.select("lang", "phrase", "words", "a", F.inline(cuts))
    known = counts.where("words > 0")
    cut = cut.join(known.select("lang", F.col("phrase").alias("start"), F.col("count").alias("l")), ["lang", "start"])
    cut = cut.join(known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * 1000000bd div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("low"))

    inner = F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: F.array_join(F.slice(parts, i, k), " ")))
    longer = phrases.where("words > 2").select("lang", F.explode(F.flatten(inner)).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("within is null or 100 * within < 50 * low.a")

    order = [F.col("low.score").desc(), F.col("low.a").desc(), "phrase"]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    best = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("place") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "low.a", "low.l", "low.r", "n", "low.score")


def ranked_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents").select("text", "lang"))
