"""Snapshots of source tables, read over JDBC or from a landed copy.

A JDBC snapshot is read in key ranges by parallel tasks
(``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``); the
bounds only split the range, they never filter rows.  Reads in different
tasks do not share a transaction, so the log position must be recorded
before the read and the log replayed from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table


def key_range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """WHERE clauses that cut a text key into ``len(bounds) + 1`` ranges.

    Every row falls in exactly one range; null keys go to the last one.
    """
    quoted = ["'" + b.replace("'", "''") + "'" for b in sorted(bounds)]
    if not quoted:
        return ["1 = 1"]
    preds = [f"{column} < {quoted[0]}"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(quoted, quoted[1:])]
    preds.append(f"{column} >= {quoted[-1]} OR {column} IS NULL")
    return preds


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    split_col: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 1,
    properties: Mapping[str, str] | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, in parallel slices.

    A numeric ``split_col`` is cut into ``slices`` ranges between ``lower``
    and ``upper``; a text key is sliced by ``predicates`` (see
    ``key_range_predicates``), one task each.  Connection settings come in
    ``properties`` and are never logged.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if split_col is None or slices <= 1:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=split_col, lowerBound=lower, upperBound=upper, numPartitions=slices, properties=props
    )


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A snapshot already landed as a table."""
    return read_table(spark, folder, name)


def snapshot_events(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Snapshot rows as change events: op 'r', before null, after the row unchanged."""
    after = F.struct(*[F.col(c) for c in columns])
    return rows.select(
        F.lit("r").alias("op"),
        F.when(F.lit(False), after).alias("before"),
        after.alias("after"),
    )
