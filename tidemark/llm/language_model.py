"""An interpolated modified Kneser-Ney bigram model, counted by Spark.

Words are runs without white space, with A-Z in lower case; each text ends with an end
token and begins in a start context.  Tasks count the n-grams of their texts as 64-bit
hashes and send sorted runs of (hash, count) to the shard of each hash range, where
runs are merged and written as arrays.  Workers map the arrays into memory and look up
the n-grams of a batch of texts in sorted order, so the model may be larger than memory.

The model mixes the bigram estimate with how many different words a word follows, and
that with an even share for each known word and one for all unknown ones.  Discounts
for counts of 1, 2 and more come from the counts of counts.

Null and empty texts hold the end token alone.  Repeated rows count each time.  With no
training text at all, every token has probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.files import local_path, new_file, open_read, open_write
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

#: Tokens that a task counts before it sends sorted runs on, and characters it scores at once.
TOKENS_AT_ONCE, CHARS_AT_ONCE = 4_000_000, 4_000_000
END, START = np.uint64(1), np.uint64(2)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token of all texts, in order, and how many each text has."""
    sizes, parts = np.zeros(len(texts), np.int64), []
    for k, text in enumerate(texts):
        words = text.encode("utf-8").lower().split()
        sizes[k] = len(words) + 1
        parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        parts.append(np.array([END]))
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), sizes


def contexts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The token before each, START before the first of a text."""
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[np.cumsum(sizes) - sizes] = START
    return before


def bigrams(before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of each pair of tokens."""
    x = (before * _MIX) ^ (hashes + (before >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds them, after a byte that names its width."""
    width = np.min_scalar_type(int(numbers.max(initial=0))).itemsize
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.int64)


def _by_shard(keys: np.ndarray, bits: int) -> np.ndarray:
    """The first 2**bits shards' ends in sorted keys; a shard is a range of hashes."""
    return np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(0, np.int64)


RUN = "part int, kind string, keys binary, others binary, columns array<binary>, file string"
NAMES = [c.split()[0] for c in RUN.split(", ")]


def _counted(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Runs of counted bigrams, one for each shard of their hashes."""

    def flush(held: list) -> pd.DataFrame:
        before, words = (np.concatenate(x) for x in zip(*held))
        keys, first, counts = np.unique(bigrams(before, words), return_index=True, return_counts=True)
        rows = []
        for shard, at in enumerate(np.split(np.arange(len(keys)), _by_shard(keys, bits))):
            at = at[np.argsort(before[first[at]])]  # equal contexts side by side take little room
            rows.append((shard, "pairs", before[first[at]].tobytes(), words[first[at]].tobytes(), [_pack(counts[at])], None))
        return pd.DataFrame([r for r in rows if r[2]], columns=NAMES)

    held, size = [], 0
    for batch in batches:
        for texts in _slices(batch["text"].tolist()):
            words, sizes = tokens(texts)
            held.append((contexts(words, sizes), words))
            size += len(words)
            if size >= TOKENS_AT_ONCE:
                yield flush(held)
                held, size = [], 0
    if size:
        yield flush(held)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in lists of about CHARS_AT_ONCE characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + 1
        if size >= CHARS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _summed(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct keys in order, each column summed by key, and where each key first stands."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], [np.add.reduceat(c[order], starts) for c in columns], order[starts]


def _store(folder: str, keys: np.ndarray, columns: list[np.ndarray]) -> tuple[str, list[int]]:
    """Writes sorted keys and their columns as one file of plain arrays."""
    file = new_file(folder, ".table")
    packed = [_pack(c) for c in columns]
    with open_write(file) as out:
        out.write(keys.tobytes())
        for p in packed:
            out.write(memoryview(p)[1:])
    return file, [p[0] for p in packed]


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _word_bits(bits: int) -> int:
    """Words are far fewer than bigrams and get fewer shards."""
    return bits * 2 // 3


def _merged(runs: pd.DataFrame, folder: str, bits: int) -> pd.DataFrame:
    """Merges the runs of a shard into a file of the model.

    Bigrams go on as runs about their words: the word's count, the contexts it follows,
    its count as a context, and how many words follow it once, twice and more often.
    """
    shard, kind = int(runs["part"].iloc[0]), runs["kind"].iloc[0]
    if kind == "file":
        return runs
    keys = np.frombuffer(b"".join(runs["keys"]), np.uint64)
    columns = [np.concatenate([_unpack(c) for c in column]) for column in zip(*runs["columns"])]
    rows = []
    if kind == "pairs":
        others = np.frombuffer(b"".join(runs["others"]), np.uint64)
        hashes, columns, first = _summed(bigrams(keys, others), columns)
        before, words, n = keys[first], others[first], columns[0]
        none = np.zeros(len(n), np.int64)
        ones = none + 1
        both = [np.concatenate(c) for c in ((n, none), (ones, none), (none, n), (none, n == 1), (none, n == 2), (none, n > 2))]
        about, sums, _ = _summed(np.concatenate([words, before]), both)
        cuts = _by_shard(about, _word_bits(bits))
        for part, (k, *c) in enumerate(zip(np.split(about, cuts), *(np.split(x, cuts) for x in sums))):
            if len(k):
                rows.append((part, "words", k.tobytes(), None, [_pack(x) for x in c], None))
        keys, followed = hashes, n
    else:
        keys, columns, _ = _summed(keys, columns)
        followed = columns[1]
    file, widths = _store(folder, keys, columns)
    facts = [shard, len(keys), int((columns[0] > 0).sum()), int(columns[0].sum()), int(followed.sum()), *_counts_of_counts(followed), *widths]
    rows.append((-1 - shard, "file", kind.encode(), None, [_pack(np.array([x])) for x in facts], file))
    return pd.DataFrame(rows, columns=NAMES)


@dataclass(frozen=True)
class Model:
    """Where the model's tables lie, and what holds for the whole corpus."""

    bits: int
    pairs: dict[int, tuple[str, int, list[int]]]
    words: dict[int, tuple[str, int, list[int]]]
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    even: float


def _discounts(n: list[int]) -> tuple[float, ...]:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, by the counts of counts 1 to 4."""
    if min(n) == 0:
        return 0.0, 0.5, 0.75, 0.9
    y = n[0] / (n[0] + 2 * n[1])
    return 0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.01), k - 0.01) for k in (1, 2, 3))


def train(docs: DataFrame, folder: str, text: str = "text") -> Model:
    """Counts the texts of ``docs`` and writes the model to ``folder``."""
    bits = max(4, (2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    counted = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(lambda batches: _counted(batches, bits), RUN)
    merge = lambda runs: _merged(runs, folder, bits)
    files = counted.groupBy("part").applyInPandas(merge, RUN).groupBy("part").applyInPandas(merge, RUN)
    files.select("keys", "columns", "file").write.parquet(f"{folder}/manifest")
    tables: dict[str, dict] = {"pairs": {}, "words": {}}
    total = {"pairs": np.zeros(8, np.int64), "words": np.zeros(8, np.int64)}
    for row in docs.sparkSession.read.parquet(f"{folder}/manifest").toLocalIterator():
        kind, facts = bytes(row["keys"]).decode(), [int(_unpack(bytes(x))[0]) for x in row["columns"]]
        tables[kind][facts[0]] = (row["file"], facts[1], facts[9:])
        total[kind] += np.array(facts[1:9])
    n_pairs, n_words = int(total["pairs"][0]), int(total["words"][1])
    taken = _discounts(total["words"][4:].tolist())
    once, twice = total["words"][4:6].tolist()
    spare = taken[1] * once + taken[2] * twice + taken[3] * (n_words - once - twice)
    return Model(bits, tables["pairs"], tables["words"], int(total["words"][2]), n_words, n_pairs, _discounts(total["pairs"][4:].tolist()), taken, spare / max(1, n_pairs) / (n_words + 1))


@lru_cache(maxsize=4096)
def _table(file: str, n: int, widths: tuple[int, ...]) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory where the store allows it, else read."""
    path, out, at = local_path(file), [], 0
    data = np.memmap(path, np.uint8, "r") if path else np.frombuffer(open_read(file).read(), np.uint8)
    for width in (8, *widths):
        out.append(data[at : at + n * width].view(f"<u{width}"))
        at += n * width
    return out


def _look_up(tables: dict, bits: int, keys: np.ndarray, n_columns: int) -> np.ndarray:
    """The columns of sorted distinct keys; zeros for unknown ones."""
    out = np.zeros((n_columns, len(keys)))
    for shard, at in enumerate(np.split(np.arange(len(keys)), _by_shard(keys, bits))):
        if len(at) and shard in tables:
            file, n, widths = tables[shard]
            held, *columns = _table(file, n, tuple(widths))
            place = np.minimum(np.searchsorted(held, keys[at]), n - 1)
            known = held[place] == keys[at]
            for row, column in zip(out, columns):
                row[at[known]] = column[place[known]]
    return out


def log_probabilities(model: Model, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each word after the one before it, and each word's training count."""
    if not model.n_pairs:
        return np.zeros(len(words)), np.zeros(len(words))
    asked, back = np.unique(np.concatenate([words, before]), return_inverse=True)
    about = _look_up(model.words, _word_bits(model.bits), asked, 6)
    of, after = back[: len(words)], back[len(words) :]
    pairs, pair = np.unique(bigrams(before, words), return_inverse=True)
    seen = _look_up(model.pairs, model.bits, pairs, 1)[0][pair]
    taken, taken_words = np.array(model.pair_discounts), np.array(model.word_discounts)
    step = lambda n: np.minimum(n, 3).astype(np.int64)
    single = (about[1] - taken_words[step(about[1])]) / model.n_pairs + model.even
    total = about[2][after]
    spare = (taken[1:] @ about[3:])[after]
    mixed = (seen - taken[step(seen)] + spare * single[of]) / np.maximum(total, 1)
    return np.log10(np.where(total > 0, mixed, single[of])), about[0][of]


def scored(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` as column ``row`` with n_tokens, n_known, base_score (by single words) and score, both log10.

    The perplexity of a text is 10 ** (-score / n_tokens).
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(column: pd.Series) -> pd.DataFrame:
        out = []
        for texts in _slices(column.tolist()):
            words, sizes = tokens(texts)
            logs, counts = log_probabilities(model, words, contexts(words, sizes))
            base = np.log10((counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
            starts = np.cumsum(sizes) - sizes
            out.append(np.stack([sizes, np.add.reduceat(counts > 0, starts, dtype=np.int64), np.add.reduceat(base, starts), np.add.reduceat(logs, starts)], 1))
        rows = np.concatenate(out) if out else np.zeros((0, 4))
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score"]).astype({"n_tokens": "int64", "n_known": "int64"})

    rows = docs.select(F.struct(*docs.columns).alias("row"), score(F.coalesce(F.col(text), F.lit(""))).alias("s"))
    return rows.select("row", "s.*")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; a fifth, chosen by a hash of the key, is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = train(docs.where(~held_out), fresh_dir(spark, "language-model"))
    flagged = docs.select("doc_id", held_out.alias("held_out"), "text")
    out = scored(flagged, model).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))
    return out.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
