"""Finds benchmark items in documents, edits included.

An item of n characters may differ from a passage by up to n * EDITS edits.  Cut into
one piece more than that, at least one piece of the item stands unchanged in any such
passage.  One automaton finds all pieces of all items in a single scan of a text, and
Myers' bit-parallel edit distance decides each place where a piece was found.

Texts are compared in lower case, without ASCII punctuation and with single spaces.
Null and empty texts contain nothing and null or empty items are found nowhere.
Repeated items are found each; an empty benchmark finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.batches import lean
from tidemark.sources.tables import read_table

#: Edits allowed for each character of an item.
EDITS = 0.05
#: Items that tasks hold at once; more are searched for in several scans.
ITEMS_AT_ONCE = 20_000

_SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str | None) -> str:
    """Lower-case words with single spaces; ASCII punctuation and control characters separate words."""
    return b" ".join((text or "").lower().encode("utf-8").translate(_SPACED).split()).decode("utf-8")


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into one piece more than its edits, with their places."""
    n = int(len(item) * EDITS) + 1
    cuts = [len(item) * k // n for k in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def symbol_masks(item: str) -> dict[str, int]:
    """For each character, the bits of its places in the item."""
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    return masks


def least_distance(masks: dict[str, int], size: int, text: str) -> int:
    """The least edit distance between an item of ``size`` characters and any part of ``text``."""
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, least = full, 0, size, size
    for c in text:
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(across | up)), up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        flat = same | down
        up, down = fall | (full & ~(flat | rise)), rise & flat
        least = min(least, score)
    return least


class Finder:
    """The pieces of some items, to be found in many texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(key, text, symbol_masks(text), int(len(text) * EDITS)) for key, text in items if text]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, _, _) in enumerate(self.items):
            for at, piece in pieces(text):
                places.setdefault(piece, []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Which items ``text`` contains, by their number here, and the least distance of each."""
        found: dict[int, int] = {}
        if not self.items or not text:
            return found
        tried = set()
        for end, (size, where) in self.automaton.iter(text):
            for k, at in where:
                start, edits = end + 1 - size - at, self.items[k][3]
                if found.get(k) == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                _, item, masks, _ = self.items[k]
                if text.startswith(item, max(start, 0)):
                    found[k] = 0
                    continue
                distance = least_distance(masks, len(item), text[max(0, start - edits) : start + len(item) + edits])
                if distance <= min(edits, found.get(k, edits)):
                    found[k] = distance
        return found


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ITEMS_AT_ONCE, chosen by a hash of the row."""
    rows = items.select(F.col(key).alias("key"), F.col(text).alias("text"))
    n = ceil(rows.count() / ITEMS_AT_ONCE)
    for k in range(n):
        yield [(r.key, plain(r.text)) for r in rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(n)) == k).collect()]


def contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """A row per document and item that it contains: both keys and the edit distance."""
    kinds = dict(docs.dtypes)[key], dict(items.dtypes)[item_key]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = docs.sparkSession.createDataFrame([], f"`{key}` {kinds[0]}, `{item_key}` {kinds[1]}, distance int")
    for block in _blocks(items, item_key, item_text):

        def search(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            finder = Finder(block)
            for batch in batches:
                hits = [(k, finder.items[i][0], d) for k, t in zip(batch["key"], batch["text"]) for i, d in finder.find(plain(t)).items()]
                yield pd.DataFrame(hits, columns=[key, item_key, "distance"])

        out = out.unionByName(rows.mapInPandas(search, out.schema))
    return out


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains an item."""
    for block in _blocks(items, item_key, item_text):
        docs = docs.where(_is_clean(block)(F.col(text)))
    return docs


def _is_clean(block: list[tuple[int, str]]):
    """A column function: whether a text contains none of the items."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(block)
        for texts in lean(batches):
            yield pd.Series([not finder.find(plain(t)) for t in texts], dtype=bool)

    return clean


def leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the edit distance."""
    return contained_items(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
