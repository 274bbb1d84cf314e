"""Row kinds and add/withdraw (retract) streams of a change frame.

Each event becomes one or two rows: r and c give ``+I`` of the after image;
u gives ``-U`` of the before image (pos 0) and ``+U`` of the after image
(pos 1); d gives ``-D`` of the before image.  The conversion is stateless,
so it runs unchanged on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_row_kinds(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode events into row kinds; adds ``pos``, ``kind`` and the image's ``columns``."""

    def row(pos: int, kind: str, image: str) -> F.Column:
        return F.struct(
            F.lit(pos).alias("pos"),
            F.lit(kind).alias("kind"),
            *[F.col(image)[c].alias(c) for c in columns],
        )

    op = F.col("op")
    rows = (
        F.when(op == "u", F.array(row(0, "-U", "before"), row(1, "+U", "after")))
        .when(op == "d", F.array(row(0, "-D", "before")))
        .otherwise(F.array(row(0, "+I", "after")))
    )
    keep = [c for c in changes.columns if c not in set(columns) | {"pos", "kind"}]
    return changes.select(*keep, F.inline(rows))


def to_retract(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row kinds plus ``is_add``: true adds a row, false withdraws one."""
    return to_row_kinds(changes, columns).withColumn("is_add", F.col("kind").isin("+I", "+U"))


def print_line(columns: Sequence[str], timestamp_cols: Sequence[str] = ()) -> F.Column:
    """Text of one retract row, e.g. ``(true,+I[u1, Kalo, 30, 2026-03-02 08:00:00.000, p0])``.

    Fields are joined by comma and space; null prints as ``null``.
    """

    def field(c: str) -> F.Column:
        value = (
            F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSS") if c in timestamp_cols else F.col(c).cast("string")
        )
        return F.coalesce(value, F.lit("null"))

    return F.concat(
        F.lit("("),
        F.when(F.col("is_add"), F.lit("true")).otherwise(F.lit("false")),
        F.lit(","),
        F.col("kind"),
        F.lit("["),
        F.concat_ws(", ", *[field(c) for c in columns]),
        F.lit("])"),
    )
