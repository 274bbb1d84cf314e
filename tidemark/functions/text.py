"""Topic record text: ``value,offset,partition`` lines and their comma tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def record_line(value: Column, offset: Column, partition: Column) -> Column:
    """``value,offset,partition`` with the value decoded as UTF-8."""
    return F.concat(decode_utf8(value), F.lit(","), offset.cast("string"), F.lit(","), partition.cast("string"))


def split_tokens(line: Column, sep: str = ",") -> Column:
    """Every field between separators, empty ones included."""
    return F.split(line, F.lit(sep), -1)
