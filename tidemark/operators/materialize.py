"""Reducing a change frame to table contents.

* ``last_by_position``: keyed mirror, each key's last event unless a delete.
* ``keyless_net``: keyless multiset, additions minus withdrawals.
* ``precombine``: lake merge, where a delete discards older versions and the
  greatest ordering value (``ts``) wins among the rest.

All three are built so that a key holding a large share of the rows never
lands whole in one task: the first two are associative aggregates with a
map-side partial step; the lake merge first reduces per (key, log file) and
only then per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_by_position(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str], seq_col: str = "seq"
) -> DataFrame:
    """Keyed mirror: per key the last event by position, dropped if it is a delete.

    ``changes`` carries the key and image columns flat (the chosen image) and
    ``op``.  ``max`` over a struct led by the position is associative, so the
    map side reduces each key to one row before the shuffle.
    """
    last = F.max(F.struct(F.col(seq_col).alias("seq"), F.col("op").alias("op"), *[F.col(c) for c in columns]))
    return (
        changes.groupBy(*keys)
        .agg(last.alias("_last"))
        .where(F.col("_last.op") != "d")
        .select(*keys, *[F.col("_last")[c].alias(c) for c in columns])
    )


def signed_rows(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per image touched: +1 for after images of r, c, u; -1 for before images of u, d."""
    add = F.struct(F.lit(1).cast("long").alias("sign"), *[F.col("after")[c].alias(c) for c in columns])
    sub = F.struct(F.lit(-1).cast("long").alias("sign"), *[F.col("before")[c].alias(c) for c in columns])
    op = F.col("op")
    signed = (
        F.when(op == "u", F.array(sub, add)).when(op == "d", F.array(sub)).otherwise(F.array(add))
    )
    return changes.select(F.inline(signed))


def keyless_net(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keyless table contents: additions minus withdrawals per distinct row.

    Grouping treats null as equal to null.  Rows with a positive balance are
    returned with ``copies``; repeated rows are pre-summed map-side.
    """
    return (
        signed_rows(changes, columns)
        .groupBy(*columns)
        .agg(F.sum("sign").alias("copies"))
        .where(F.col("copies") > 0)
    )


def version_rank(order_col: str | None, seq_col: str = "seq") -> list[Column]:
    """Fields that rank versions: ordering value present, ordering value, position."""
    if order_col is None:
        return [F.col(seq_col).alias("seq")]
    return [
        F.col(order_col).isNotNull().alias("has_order"),
        F.col(order_col).alias("order_value"),
        F.col(seq_col).alias("seq"),
    ]


def precombine(
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_col: str | None,
    seq_col: str = "seq",
    bucket: Column | None = None,
) -> DataFrame:
    """Lake merge of versions per key.

    Rules: a delete discards every version of its key at a lower position;
    among the versions left, the greatest ``order_col`` wins (null lowest) and
    ties go to the greater position.  With ``order_col=None`` the last
    position wins.

    Returns one row per key with the winner's ``columns``, ``deleted`` (no
    version survives), ``win_seq`` and ``del_seq`` (the last delete's position).

    ``bucket`` must grow with the position (the binlog file number by
    default).  Step one reduces each (key, bucket) exactly, so a hot key is
    spread over its log files; step two combines at most one summary row per
    (key, bucket): a bucket's best version counts only if it lies after the
    key's last delete.
    """
    bucket = bucket if bucket is not None else F.col(seq_col)["file_no"]
    is_del = F.col("op") == "d"
    seq = F.col(seq_col)
    part = Window.partitionBy(*keys, "_bucket")
    version = F.struct(*version_rank(order_col, seq_col), *[F.col(c) for c in columns])

    per_bucket = (
        changes.withColumn("_bucket", bucket)
        .withColumn("_wdel", F.max(F.when(is_del, seq)).over(part))
        .groupBy(*keys, "_bucket")
        .agg(
            F.max(F.when(is_del, seq)).alias("_bdel"),
            F.max(F.when(~is_del & (F.col("_wdel").isNull() | (seq > F.col("_wdel"))), version)).alias("_best"),
        )
    )
    return combine_summaries(per_bucket, keys, columns)


def combine_summaries(per_bucket: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Combine ordered per-bucket summaries ``(_bdel, _best)`` into one row per key."""
    by_key = Window.partitionBy(*keys)
    return (
        per_bucket.withColumn("_del", F.max("_bdel").over(by_key))
        .groupBy(*keys)
        .agg(
            F.max("_del").alias("del_seq"),
            F.max(
                F.when(F.col("_del").isNull() | (F.col("_best.seq") > F.col("_del")), F.col("_best"))
            ).alias("_win"),
        )
        .select(
            *keys,
            *[F.col("_win")[c].alias(c) for c in columns],
            F.col("_win").isNull().alias("deleted"),
            F.col("_win.seq").alias("win_seq"),
            F.col("del_seq"),
        )
    )


def merge_events_from_base(base: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Turn a compacted base back into events: its winner and its last delete.

    Together with ``spare_versions`` and any other changes they fold to what all
    original changes fold to.
    """
    winner = base.where(~F.col("deleted")).select(
        *keys, F.lit("c").alias("op"), F.col("win_seq").alias("seq"), *columns
    )
    delete = base.where(F.col("del_seq").isNotNull()).select(
        *keys, F.lit("d").alias("op"), F.col("del_seq").alias("seq"), *[F.lit(None).alias(c) for c in columns]
    )
    return winner.unionByName(delete, allowMissingColumns=True)


def spare_versions(
    changes: DataFrame,
    keys: Sequence[str],
    order_col: str | None,
    seq_col: str = "seq",
    bucket: Column | None = None,
) -> DataFrame:
    """Versions after their key's last delete that no later version outranks, besides the winner.

    One of them wins if a delete that lies after the winner turns up late.  They
    are found per (key, bucket) first, as in ``precombine``, so a hot key is
    spread over its buckets.
    """
    seq = F.col(seq_col)
    rank = F.struct(*version_rank(order_col, seq_col))
    found = changes.withColumns({"_bucket": bucket if bucket is not None else seq["file_no"], "_del": F.col("op") == "d"})
    for part in ([*keys, "_bucket"], list(keys)):
        later = Window.partitionBy(*part).orderBy(seq.desc()).rowsBetween(Window.unboundedPreceding, -1)
        best, gone = F.max(F.when(~F.col("_del"), rank)).over(later), F.max("_del").over(later)
        found = found.withColumns({"_best": best, "_gone": gone})
        found = found.where(~F.coalesce("_gone", F.lit(False)) & (F.col("_del") | F.col("_best").isNull() | (rank > F.col("_best"))))
    top = F.max(F.when(~F.col("_del"), rank)).over(Window.partitionBy(*keys))
    return found.withColumn("_top", top).where(~F.col("_del") & (rank < F.col("_top"))).select(*changes.columns)
