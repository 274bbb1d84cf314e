"""Fitting rows to a target table's declared column lengths.

Spark stores ``VARCHAR(n)`` data as ``STRING``; the declared length is a
policy applied here: keep the value, cut it to ``n`` characters (Unicode
code points, spaces included), quarantine the violation, or fail the write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Declared text lengths of the users lake table: uuid VARCHAR(20), name VARCHAR(10), part VARCHAR(20).
USERS_LAKE_LIMITS = {"uuid": 20, "name": 10, "part": 20}


def assign_by_position(df: DataFrame, target: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename and cast the first columns of ``df`` to the target ``(name, type)`` list, in order."""
    cols = df.columns
    if len(cols) < len(target):
        raise ValueError(f"{len(target)} target columns but only {len(cols)} given")
    return df.select(*[F.col(c).cast(t).alias(n) for c, (n, t) in zip(cols, target)])


def conform_trim(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Cut text longer than its limit; shorter values and nulls are unchanged."""
    for c, n in limits.items():
        df = df.withColumn(c, F.substring(F.col(c), 1, n))
    return df


def conform_error(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Fail the job on the first value longer than its limit."""
    for c, n in limits.items():
        df = df.withColumn(
            c,
            F.when(
                F.char_length(F.col(c)) > n,
                F.raise_error(F.concat(F.lit(f"value of {c} longer than {n}: "), F.col(c))),
            ).otherwise(F.col(c)),
        )
    return df


def length_violations(df: DataFrame, limits: Mapping[str, int], id_cols: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose value is longer than the column's limit."""
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
            for c, n in limits.items()
        ]
    )
    over = F.filter(checks, lambda x: x["length"] > x["limit"])
    return (
        df.select(*id_cols, F.inline(over))
        .select(*id_cols, "column_name", "length")
    )


def conform(df: DataFrame, limits: Mapping[str, int], on_overflow: str = "keep") -> DataFrame:
    """Apply a length policy: ``keep``, ``trim`` or ``error``."""
    if on_overflow == "keep":
        return df
    if on_overflow == "trim":
        return conform_trim(df, limits)
    if on_overflow == "error":
        return conform_error(df, limits)
    raise ValueError(f"unknown overflow policy {on_overflow!r}")
