"""Raw token ids in shard files, with constant-time access by document key.

A shard holds the ids of a range of keys, one document after the other in key
order, and an index beside it.  The index is a minimal perfect hash: it sends
the shard's n keys to the slots 0 to n-1 without storing the keys.  Each slot
keeps where the ids lie and a fingerprint of its key, which tells unknown keys.

Ids take two bytes if the vocabulary allows it, else four.  Null texts count as
empty.  Rows without a key can't be looked up and are left out.  Rows that share
a key lie next to each other and are found together, in the order of their texts.
An empty table gives a store without shards.
"""

from __future__ import annotations

import io
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.bpe import encoder, tokenizer_json
from tidemark.llm.files import new_file, open_read, open_write
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

MANIFEST = "file string, first_key long, last_key long, n_rows long, n_ids long, id_bytes int"
#: Bits per key in each level of the hash; more bits need fewer levels.
BITS_PER_KEY = 2


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Sends n distinct keys to 0..n-1.

    On each level a key marks one bit; keys that mark a bit alone stay, the
    others go on to the next level.  A key's slot is the number of marked bits
    before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)]) for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            bits = _mixed(keys, len(levels)) % np.uint64((BITS_PER_KEY * len(keys) // 64 + 1) * 64)
            at, count = np.unique(bits, return_counts=True)
            alone = at[count == 1]
            words = np.zeros(BITS_PER_KEY * len(keys) // 64 + 1, np.uint64)
            np.bitwise_or.at(words, (alone >> np.uint64(6)).astype(np.int64), np.uint64(1) << (alone & np.uint64(63)))
            levels.append(words)
            keys = keys[~np.isin(bits, alone)]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; unknown keys get any slot, or -1."""
        out, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            bits = _mixed(keys[open_], level) % np.uint64(64 * len(words))
            word, bit = (bits >> np.uint64(6)).astype(np.int64), bits & np.uint64(63)
            marked = (words[word] >> bit & np.uint64(1)).astype(bool)
            lower = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[marked]] = (start + before[word] + np.bitwise_count(lower))[marked]
            open_, start = open_[~marked], start + before[-1]
        return out


def _write_shard(batches: Iterator[pd.DataFrame], folder: str, spec: str, kind: str, tail: bytes) -> Iterator[pd.DataFrame]:
    """Writes the ids of one sorted partition as they are made, then its index."""
    file, out, keys, sizes = None, None, [], []
    for batch in batches:
        if out is None:
            file = new_file(folder, ".ids")
            out = open_write(file)
        for ids in encoder(spec).encode(batch["text"].fillna("").tolist()):
            coded = np.frombuffer(ids + tail, "<u4").astype(kind)
            sizes.append(len(coded))
            out.write(coded.tobytes())
        keys.append(batch["key"].to_numpy(np.int64))
    if out is None:
        return
    out.close()
    keys, sizes = np.concatenate(keys), np.array(sizes, np.int64)
    distinct, first = np.unique(keys, return_index=True)
    table = PerfectHash.build(distinct)
    slots, order = table.slots(distinct), np.empty(len(distinct), np.int64)
    order[slots] = np.arange(len(distinct))
    index = {f"level{i}": x for i, x in enumerate(table.levels)}
    index |= {"fingerprint": _mixed(distinct, -2)[order].astype(np.uint32), "row": first[order], "rows": np.diff(first, append=len(keys))[order], "start": np.concatenate([[0], np.cumsum(sizes)])}
    np.savez(held := io.BytesIO(), **index)
    with open_write(f"{file}.index") as to:
        to.write(held.getbuffer())
    yield pd.DataFrame({"file": [file], "first_key": keys[:1], "last_key": keys[-1:], "n_rows": [len(keys)], "n_ids": [int(sizes.sum())], "id_bytes": [np.dtype(kind).itemsize]})


def write_store(docs: DataFrame, folder: str, spec: str, key: str = "doc_id", text: str = "text", end_id: int | None = None) -> DataFrame:
    """Writes a store of ``docs`` to ``folder`` and returns its manifest, a row per shard.

    ``end_id`` is appended to each document if given.  The manifest lists only
    what committed tasks wrote.
    """
    vocabulary = json.loads(spec)
    top = max([end_id or 0, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary["added_tokens"])])
    kind = "<u2" if top < 1 << 16 else "<u4"
    tail = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _write_shard(batches, f"{folder}/shards", spec, kind, tail)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    shards = rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInPandas(write, MANIFEST)
    shards.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


class Shard:
    """Keyed access to one shard file."""

    def __init__(self, file: str, id_bytes: int):
        with open_read(f"{file}.index") as f:
            held = np.load(io.BytesIO(f.read()))
        self.ids, self.kind = open_read(file), f"<u{id_bytes}"
        self.fingerprint, self.row, self.rows, self.start = (held[k] for k in ("fingerprint", "row", "rows", "start"))
        self.hash = PerfectHash([held[f"level{i}"] for i in range(sum(k.startswith("level") for k in held.files))])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the shard doesn't hold."""
        slots = self.hash.slots(keys)
        return np.where((slots >= 0) & (self.fingerprint[slots] == _mixed(keys, -2).astype(np.uint32)), slots, -1)

    def read(self, slot: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each row of the slot's key: how many ids lie before it in the shard, and its ids."""
        for row in range(self.row[slot], self.row[slot] + self.rows[slot]):
            start, end = int(self.start[row]), int(self.start[row + 1])
            size = int(self.kind[2:])
            self.ids.seek(start * size)
            yield start, np.frombuffer(self.ids.read((end - start) * size), self.kind)


def look_up(keys: DataFrame, manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """The stored rows of the distinct ``keys``: key, start (ids of all rows before it), n_tokens, ids_crc32.

    The manifest has a row per shard, so the driver can hold its key ranges.
    Keys outside the store give no row.
    """
    order = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(order), F.lit(0))).toPandas().sort_values("first_key").reset_index(drop=True)
    last = shards["last_key"].to_numpy(np.int64)

    @F.pandas_udf("int")
    def shard_of(column: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(last, column.to_numpy(np.int64)).astype(np.int32))

    def read(group: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        shard = shards.iloc[group[0]]
        held = Shard(shard["file"], int(shard["id_bytes"]))
        wanted = np.sort(asked["key"].to_numpy(np.int64))
        rows = [(k, int(shard["before"]) + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for k, slot in zip(wanted, held.find(wanted)) if slot >= 0 for start, ids in held.read(slot)]
        return pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids_crc32"])

    asked = keys.select(F.col(key).cast("long").alias("key")).where("key is not null").distinct()
    found = asked.withColumn("shard", shard_of("key")).where(F.col("shard") < len(shards))
    return found.groupBy("shard").applyInPandas(read, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read from the store: where its ids begin, how many they are, and their checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    manifest = write_store(docs, fresh_dir(spark, "token-store"), tokenizer_json(), end_id=2)
    return look_up(docs, manifest)
