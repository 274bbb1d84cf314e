"""BPE encoding and decoding of whole texts with any tokenizer file.

Long texts are cut into segments that separate tasks encode.  A cut may fall
inside a word, so neighbouring results are joined pairwise, as a tree: the text
round the join is encoded anew in a growing window until the window agrees with
the left side before the join and with the right side after it.  A BPE sequence
is right exactly if every pair of neighbouring tokens is, so replacing what lies
between two agreed tokens gives what encoding the whole text gives.

Tokenizers that discard white space encode every piece between white space on
its own, so pieces seen before come from a bounded cache.  If the tokenizer also folds
case and keeps signs apart from words, "Word," is made of what "word" and "," give.
Texts pass through a worker a slice at a time, as an executor runs several workers and
each has a cache and texts of its own.

Null texts count as empty and give no ids.  Rows are independent: repeated rows
and keys stay as they are, and an empty table gives an empty result.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import lean
from tidemark.sources.tables import read_table

#: Texts with more characters are encoded in segments of this length: some thousand words, which only long documents have.
SEGMENT_CHARS = 1 << 14
#: Pieces a worker remembers, some 150 bytes each: the older half goes when the newer one is full.
CACHED_PIECES = 600_000
#: Texts of a batch that a worker holds as Python objects at a time.
TEXTS_AT_ONCE = 256
#: The same for texts joined from segments.
LONG_TEXTS_AT_ONCE = 16
#: Tokens in a row that must be equal for two encodings to agree.
AGREEING = 4


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; ``path`` defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


#: Byte-level tokenizers write each byte as a visible sign: those without one of their own follow from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
_BYTE_SIGNS = "".join(chr(b if b in _SHOWN else 256 + _HIDDEN.index(b)) for b in range(256))


#: The words of up to 64 characters at the ends of a text, parted from the rest by white space.
_LAST_WORD = re.compile(r"[ \t-\r]([^ \t-\r]{0,64})\Z")
_FIRST_WORD = re.compile(r"([^ \t-\r]{0,64})[ \t-\r]")


def _is_latin(text: str) -> bool:
    """Whether all characters are Latin letters that stay single letters in lower case."""
    return text.isalpha() and max(text) < "\u0250" and "\u0130" not in text


def _as_bytes(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


class Encoder:
    """A tokenizer without truncation, padding or added special tokens."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.pieces: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        plain = self._plain
        self.drops_space = bool(plain("x y")) and plain(" x \n y ") == plain("x") + plain("y")
        self.folds_case = plain("QXJAZ") == plain("qxjaz")
        self.marks = frozenset(t.content.encode("utf-8")[0] for t in self.tokenizer.get_added_tokens_decoder().values())
        self.takes_words = self.folds_case and not any(m > 127 or chr(m).isalnum() for m in self.marks)
        self.takes_words &= all(self._word(w.lower().encode("utf-8")) == _as_bytes(plain(w)) for w in ("qxjaz", "\u00c9\u00dfqx\u0142"))
        # Signs that never share a token with a word before them.
        self.own_tokens = bytes(c for c in b".,;:!?*$%&#)" if plain(f"qx{chr(c) * 2}") == plain("qx") + plain(chr(c) * 2))
        self.signs = {c: _as_bytes(plain(chr(c))) for c in self.own_tokens if self.takes_words}

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not self.drops_space:
            return [_as_bytes(self._plain(t)) for t in texts]
        out = []
        for text in texts:
            known, whole = self.pieces, text.encode("utf-8")
            if self.folds_case and not any(m in whole for m in self.marks):
                whole = whole.lower()
            out.append(b"".join([known.get(p) or self._piece(p) for p in whole.split()]))
        return out

    def _piece(self, piece: bytes) -> bytes:
        """The ids of a piece without white space, which is then remembered."""
        ids = self.older.get(piece)
        if ids is None:
            if piece[-1] in self.signs and piece[:-1].isalnum():  # only the word is remembered
                word = piece[:-1]
                return (self.pieces.get(word) or self._piece(word)) + self.signs[piece[-1]]
            ids = self._word(piece.lower()) if self.takes_words and piece.isalpha() else self._mixed(piece)
        if len(self.pieces) >= CACHED_PIECES // 2:
            self.older, self.pieces = self.pieces, {}
        self.pieces[piece] = ids
        return ids

    def _mixed(self, piece: bytes) -> bytes:
        """The ids of a piece that may hold signs, digits and letters beyond A to Z."""
        if not self.folds_case or not self.marks.isdisjoint(piece):
            return _as_bytes(self._plain(piece.decode("utf-8")))
        plain = piece.lower()
        word = plain.rstrip(self.own_tokens)
        if word and word != plain and (word[-1:].isalnum() or word[-1] > 127 and _is_latin(word.decode("utf-8")[-1])):
            signs = plain[len(word) :]
            return (self.pieces.get(word) or self._piece(word)) + (self.pieces.get(signs) or self._piece(signs))
        text = plain.decode("utf-8")
        return self._word(text.lower().encode("utf-8")) if self.takes_words and _is_latin(text) else _as_bytes(self._plain(text))

    def _word(self, word: bytes) -> bytes:
        """The ids of a word of small Latin letters, straight from the merges: it needs no splitting."""
        return _as_bytes([t.id for t in self.model.tokenize(codecs.charmap_decode(word, "strict", _BYTE_SIGNS)[0])])

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)

    def _tokens(self, text: str) -> list[tuple[int, int, int]]:
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, *o) for i, o in zip(e.ids, e.offsets)]

    def join(self, left: tuple[str, list[int]], right: tuple[str, list[int]], window: int = 32) -> tuple[str, list[int]]:
        """The encoding of two neighbouring texts from those of each."""
        (a, x), (b, y) = left, right
        while window < len(a) or window < len(b):
            tail, head = a[-window:], b[:window]
            both, old, new = self._tokens(tail + head), self._tokens(tail), self._tokens(head)
            new = [(i, s + len(tail), e + len(tail)) for i, s, e in new]
            keep = _agreed(old[::-1], x[::-1])
            first = (0, 0) if len(tail) == len(a) else _run(old, both, len(old) - keep, len(old))
            keep = _agreed(new, y)
            last = (len(new), len(both)) if len(head) == len(b) else _run(new, both, 0, keep)
            if first and last and first[1] <= last[1]:
                n = len(x) - len(old) + first[0] if len(tail) < len(a) else 0
                return a + b, x[:n] + [t[0] for t in both[first[1] : last[1]]] + (y[last[0] :] if len(head) < len(b) else [])
            window *= 2
        return a + b, self._plain(a + b)

    def join_all(self, texts: list[str], ids: list[bytes]) -> bytes:
        """The encoding of one text from those of its segments.

        If white space parts words, only the word at a cut is encoded anew.  Where none is near, segments are joined as a tree.
        """
        runs: list[tuple[list[str], list[bytes]]] = []
        for text, coded in zip(texts, ids):
            tail, head = runs and self.drops_space and _LAST_WORD.search(runs[-1][0][-1][-65:]), _FIRST_WORD.match(text)
            if tail and head:
                done = runs[-1][1]
                old, new, word = self.encode([tail[1], head[1], tail[1] + head[1]])
                done[-1] = done[-1][: len(done[-1]) - len(old)]
                done += [word, coded[len(new) :]]
                runs[-1][0].append(text)
            else:
                runs.append(([text], [coded]))
        if len(runs) == 1:
            return b"".join(runs[0][1])
        parts = [("".join(t), np.frombuffer(b"".join(i), "<u4").tolist()) for t, i in runs]
        while len(parts) > 1:
            parts = [self.join(*parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        return np.array(parts[0][1], "<u4").tobytes()

    def whole(self, segments: list[str], ids: list[bytes] | None) -> bytes:
        """The encoding of one text as ``segment_documents`` gives it."""
        return self.encode(segments)[0] if ids is None else self.join_all(segments, ids)


def _agreed(tokens: list[tuple[int, int, int]], ids: list[int]) -> int:
    """How many tokens in a row, from the first, have these ids."""
    n = 0
    while n < min(len(tokens), len(ids)) and tokens[n][0] == ids[n]:
        n += 1
    return n


def _run(side: list, both: list, start: int, stop: int) -> tuple[int, int] | None:
    """Where AGREEING tokens in a row of side[start:stop] stand in both, text position included."""
    at = {t: k for k, t in enumerate(both)}
    for k in range(start, stop - AGREEING + 1):
        j = at.get(side[k])
        if j is not None and both[j : j + AGREEING] == side[k : k + AGREEING]:
            return k, j
    return None


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder for each worker process and tokenizer.  Tasks ask once: finding it compares the whole file's content."""
    return Encoder(spec)


def _column(ids: list[bytes], coder: Encoder, decoded: bool) -> pa.Array:
    """``ids`` as a column, with the texts they decode to if ``decoded``."""
    column = pa.array(ids, pa.binary())
    return pa.StructArray.from_arrays([column, pa.array(map(coder.decode, ids), pa.string())], ["ids", "text"]) if decoded else column


def _kind(decoded: bool) -> str:
    return "struct<ids: binary, text: string>" if decoded else "binary"


def encode_udf(spec: str, decoded: bool = False):
    """A column function: text to ids (little-endian unsigned 32-bit integers), or to ids and the text they decode to."""

    @F.arrow_udf(_kind(decoded))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(spec)
        for texts in lean(batches):
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                yield _column(coder.encode(texts[at : at + TEXTS_AT_ONCE].fill_null("").to_pylist()), coder, decoded)
            del texts

    return encode


def decode(ids: Column, spec: str) -> Column:
    """The text that the tokenizer gives for ``ids``, special tokens included."""

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(encoder(spec).decode, na_action="ignore")

    return text(ids)


def encode_documents(
    docs: DataFrame, spec: str, text: str = "text", to: str = "token_ids", segment_chars: int = SEGMENT_CHARS, back: str | None = None
) -> DataFrame:
    """``docs`` with the ids of ``text`` in column ``to``, which replaces one of that name.

    Column ``back``, if named, gets the text that the ids decode to.  The worker that makes
    the ids decodes them, so no second one with a tokenizer runs beside it.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    is_long = F.length(whole) > segment_chars
    short = docs.where(~is_long).withColumn(to, encode_udf(spec, back is not None)(F.col(text)))
    coded = short.unionByName(_encode_long(docs.where(is_long), spec, text, to, segment_chars, back is not None))
    return coded.withColumns({to: F.col(to)["ids"], back: F.col(to)["text"]}) if back else coded


def segment_documents(docs: DataFrame, spec: str, text: str = "text", segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """What ``Encoder.whole`` needs for each text, for jobs that use the ids in the worker that makes them.

    Column row holds the other columns, segments the text.  Only long texts have several
    segments, and their ids in column ids.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    is_long = F.length(whole) > segment_chars
    row = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != text]).alias("row")
    short = docs.where(~is_long).select(row, F.array(whole).alias("segments"), F.lit(None).cast("array<binary>").alias("ids"))
    return short.unionByName(_code_segments(docs.where(is_long), spec, text, segment_chars))


def _code_segments(docs: DataFrame, spec: str, text: str, size: int) -> DataFrame:
    """Cuts each text into segments and encodes these in parallel tasks."""
    last = F.floor((F.length(text) - 1) / size).cast("int")
    cuts = F.transform(F.sequence(F.lit(0), last), lambda i: F.col(text).substr(i * size + 1, F.lit(size)))
    row = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != text]).alias("row")
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), row, cuts.alias("cuts"))
    parts = rows.select("row_no", "row", F.posexplode("cuts").alias("part", "segment"))
    parts = parts.withColumn("row", F.when(F.col("part") == 0, F.col("row"))).repartition("row_no", "part")
    coded = parts.withColumn("ids", encode_udf(spec)("segment"))
    whole = coded.groupBy("row_no").agg(F.first("row", ignorenulls=True).alias("row"), F.array_sort(F.collect_list(F.struct("part", "segment", "ids"))).alias("parts"))
    return whole.select("row", F.col("parts.segment").alias("segments"), F.col("parts.ids").alias("ids"))


def _encode_long(docs: DataFrame, spec: str, text: str, to: str, size: int, decoded: bool) -> DataFrame:
    """Encodes the segments of each text in parallel tasks and joins them by row."""

    @F.arrow_udf(_kind(decoded))
    def joined(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        coder = encoder(spec)
        for texts, ids in lean(batches):
            for at in range(0, len(texts), LONG_TEXTS_AT_ONCE):
                rows = zip(*(column[at : at + LONG_TEXTS_AT_ONCE].to_pylist() for column in (texts, ids)))
                yield _column([coder.join_all(*row) for row in rows], coder, decoded)
            del texts, ids

    columns = [c for c in docs.columns if c != to]
    named = {c: F.col("row")[c] for c in columns if c != text} | {text: F.array_join("segments", ""), to: joined("segments", "ids")}
    return _code_segments(docs.select(*columns), spec, text, size).select(*[named[c].alias(c) for c in [*columns, to]])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the text decoded from them."""
    spec = tokenizer_json()
    coded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), spec, back="decoded")
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("token_ids"), 256).alias("ids_sha256"),
        F.sha2(F.encode(F.col("decoded"), "UTF-8"), 256).alias("decoded_sha256"),
    )
