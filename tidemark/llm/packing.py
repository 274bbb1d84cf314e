"""Packs documents into training sequences of one length by multiway differencing.

A document that fills whole sequences gives them at once; what is left of it and all
shorter documents are set against each other.  Multiway differencing (Karmarkar and
Karp) starts with one partial partition per piece.  It always merges the two that are
least balanced, so that the fullest windows of one meet the emptiest of the other, until
one near-equal partition is left.  If a window then exceeds the length, the number of
windows rises and the differencing runs again.  If that would leave much padding, the
longest pieces are cut in half first, which only happens with few or awkward documents.

A sequence whose length is a power of two needs no padding.  Tokens that would leave a
window mostly empty therefore go to a few such sequences.

Each task encodes and packs the documents that it reads, some million tokens at a time,
so only the segments of long texts are shuffled and memory stays bounded.  Null and empty texts still have their end token.
Repeated rows and keys are documents of their own, a null key stays null, and an empty
table gives no sequence.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.batches import lean
from tidemark.llm.bpe import TEXTS_AT_ONCE, encoder, segment_documents, tokenizer_json
from tidemark.sources.tables import read_table

#: Tokens that a task packs at a time.
TOKENS_AT_ONCE = 1 << 20
#: Share of the windows that may be added before pieces are cut; also the room first left in each window.
SPARE = 1 / 64

#: A piece: which document, its first token there, and how many.
Piece = tuple[int, int, int]


def differenced(lengths: list[int], windows: int) -> tuple[int, list[list[int]]]:
    """The longest window, and the numbers of the pieces in each, after multiway differencing.

    A partial partition keeps only its windows that aren't empty, longest first, each
    with the node of a tree that tells its pieces.  Lengths are negative, so that the
    lists are in rising order: most merges add one piece, which takes one insertion.
    """
    heap = [(-n, i, [-n], [i]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    joined: list[tuple[int, int]] = []
    made = len(lengths)
    while len(heap) > 1:
        (sums, nodes), (short, to) = sorted((heapq.heappop(heap)[2:] for _ in range(2)), key=lambda p: -len(p[0]))
        free = min(len(short), windows - len(sums))  # the longest of one partition get the empty windows of the other
        kept = len(sums) - len(short) + free
        moved = [(a + b, x, y) for a, b, x, y in zip(sums[kept:], short[free:][::-1], nodes[kept:], to[free:][::-1])]
        del sums[kept:], nodes[kept:]
        for total, x, y in moved:
            at = bisect_right(sums, total)
            sums.insert(at, total)
            nodes.insert(at, len(lengths) + len(joined))
            joined.append((x, y))
        for total, node in zip(short[:free], to):
            at = bisect_right(sums, total)
            sums.insert(at, total)
            nodes.insert(at, node)
        made += 1
        heapq.heappush(heap, (sums[0] - (sums[-1] if len(sums) == windows else 0), made, sums, nodes))
    _, _, sums, nodes = heap[0]
    held = []
    for node in nodes:
        pieces, todo = [], [node]
        while todo:
            node = todo.pop()
            if node < len(lengths):
                pieces.append(node)
            else:
                todo += joined[node - len(lengths)]
        held.append(pieces)
    return -sums[0], held


def _without_tail(pieces: list[Piece], tokens: int) -> tuple[list[Piece], list[list[Piece]]]:
    """Takes ``tokens`` off the longest pieces and lays them into sequences of powers of two."""
    sizes = [1 << bit for bit in reversed(range(tokens.bit_length())) if tokens >> bit & 1]
    pieces = sorted(pieces, key=lambda p: p[2])
    tails: list[list[Piece]] = []
    for size in sizes:
        tails.append([])
        while size:
            doc, start, length = pieces.pop()
            taken = min(size, length)
            tails[-1].append((doc, start + length - taken, taken))
            if taken < length:
                pieces.append((doc, start, length - taken))
            size -= taken
    return pieces, tails


def packed(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Sequences of at most ``size`` tokens that hold all ``pieces``, none of which is longer."""
    total, room = sum(p[2] for p in pieces), size - int(size * SPARE)
    windows = total // room
    tail = total - windows * room
    if windows:
        least = max(1, size // 32)  # no shorter ones, where a few tokens of padding do
        tail = min(total, -(-tail // least) * least)
    pieces, out = _without_tail(pieces, tail)
    longest = size
    most = windows * (1 + SPARE)
    count = windows
    while pieces:
        top, held = differenced([p[2] for p in pieces], count)
        if top <= size:
            return out + [[pieces[i] for i in window] for window in held]
        count = max(count + 1, count * top // size)
        if count > most and longest > 1:
            longest, count = longest // 2, windows
            pieces = [(doc, start + at, min(longest, length - at)) for doc, start, length in pieces for at in range(0, length, longest)]
    return out


def _sequences(docs: Iterable[tuple[object, bytes]], size: int) -> Iterator[tuple[bytes, list[tuple]]]:
    """Each sequence's ids and its pieces: key, start, length, offset, doc_tokens."""

    def laid(window: list[Piece]) -> tuple[bytes, list[tuple]]:
        ids, at, out = [], 0, []
        for doc, start, length in window:
            key, coded = held[doc]
            ids.append(coded[4 * start : 4 * (start + length)])
            out.append((key, start, length, at, len(coded) // 4))
            at += length
        return b"".join(ids), out

    held: list[tuple[object, bytes]] = []
    rest: list[Piece] = []
    waiting = 0
    for key, coded in docs:
        held.append((key, coded))
        tokens = len(coded) // 4
        full = tokens - tokens % size
        for start in range(0, full, size):
            yield laid([(len(held) - 1, start, size)])
        if full < tokens:
            rest.append((len(held) - 1, full, tokens - full))
        waiting += tokens
        if waiting >= TOKENS_AT_ONCE:
            yield from map(laid, packed(rest, size))
            held, rest, waiting = [], [], 0
    yield from map(laid, packed(rest, size))


def _coded(batches: Iterator[pa.RecordBatch], spec: str, end: bytes) -> Iterator[tuple[object, bytes]]:
    """Each document's key and ids, closed by ``end``."""
    coder = encoder(spec)
    for batch in lean(batches):
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            for row in batch.slice(at, TEXTS_AT_ONCE).to_pylist():
                yield row["key"], coder.whole(row["segments"], row["ids"]) + end
        del batch


def pack_documents(docs: DataFrame, spec: str, size: int = 2048, key: str = "doc_id", text: str = "text", end_id: int = 1) -> DataFrame:
    """Sequences of at most ``size`` tokens made of the encoded ``docs``, each closed by ``end_id``.

    A row holds sequence_id, token_ids (little-endian unsigned 32-bit integers) and
    pieces: for each, the document's key, start (its tokens before the piece), length,
    offset (in the sequence) and doc_tokens.  Every token lies in one piece.
    """
    texts = segment_documents(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), spec).select("row.key", "segments", "ids")
    piece = pa.struct([("key", to_arrow_type(texts.schema["key"].dataType)), *((c, pa.int64()) for c in ("start", "length", "offset", "doc_tokens"))])
    names = [field.name for field in piece]
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ready = TaskContext.get().partitionId() << 33, []

        def batch() -> pa.RecordBatch:
            ids, pieces = zip(*ready)
            pieces = pa.array([[dict(zip(names, p)) for p in window] for window in pieces], pa.list_(piece))
            return pa.RecordBatch.from_arrays([pa.array(range(first, first + len(ready)), pa.int64()), pa.array(ids, pa.binary()), pieces], ["sequence_id", "token_ids", "pieces"])

        for sequence in _sequences(_coded(batches, spec, end), size):
            ready.append(sequence)
            if len(ready) == 1024:
                yield batch()
                first, ready = first + len(ready), []
        if ready:
            yield batch()

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(pack, f"sequence_id long, token_ids binary, pieces array<struct<key: {kind}, start: long, length: long, offset: long, doc_tokens: long>>")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids, read from the sequences."""
    sequences = pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_json())
    piece = F.col("piece")
    ids = F.substring(F.col("token_ids"), (piece["offset"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int"))
    return sequences.select("sequence_id", "token_ids", F.explode("pieces").alias("piece")).select(
        piece["key"].alias("doc_id"), piece["start"].alias("start"), piece["length"].alias("length"),
        F.crc32(ids).alias("ids_crc32"), piece["doc_tokens"].alias("doc_tokens"), "sequence_id", piece["offset"].alias("offset"),
    )
