"""Totals per group of a lake table, kept up to date commit by commit.

A follower reads only what new commits changed.  For each key that a commit touched it
withdraws the row that the key had before and adds the one it has now, and running sums of
these differences, on top of the last known totals, give every group's totals as of each
commit.  However many commits one look at the lake takes, the totals are those of grouping the
whole table as of each of them.

Each look publishes a folder ``take=N_A_B`` in one step: the totals of the commits in
``(A, B]`` and thereby the last commit taken.  Rows that arrive late for a commit
already taken make the next look start before that commit; its totals replace the older ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.lake import storage
from tidemark.lake.table import LakeTable
from tidemark.operators.materialize import version_rank
from tidemark.streaming.incremental import follow_changes

#: Commits worked out together; a longer backlog is cut into several takes.
COMMITS_AT_ONCE = 1000


def row_history(lake: LakeTable, after: int, until: int) -> DataFrame:
    """Rows of the keys changed in ``(after, until]``: one per key and commit that changed it, and one as of ``after``.

    ``live`` is false, and the columns are null, where the key had no row.  Each
    (key, commit) is first reduced to its last delete and the versions that may ever win, so
    a hot key is spread over its commits.
    """
    keys, columns = list(lake.keys), list(lake.columns)
    events = lake.read_changes(after=after, until=until).select(*keys, "op", "seq", *columns, F.col("commit").alias("_at"))
    if lake.commits()[0] <= after:
        older = lake.events(after).join(events.select(*keys).distinct(), on=keys, how="left_semi")
        events = events.unionByName(older.withColumn("_at", F.lit(after)))
    rank, deletes = F.struct(*version_rank(lake.order_col)), F.col("op") == "d"
    later = Window.partitionBy(*keys, "_at").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    marked = events.withColumns({"_best": F.max(F.when(~deletes, rank)).over(later), "_gone": F.coalesce(F.max(deletes).over(later), F.lit(False))})
    able = marked.where(~deletes & ~F.col("_gone") & (F.col("_best").isNull() | (rank > F.col("_best"))))
    versions = able.select(*keys, F.col("_at").alias("_from"), F.struct(*version_rank(lake.order_col), *columns).alias("_row"))

    until_then = Window.partitionBy(*keys).orderBy("_at")
    states = events.groupBy(*keys, "_at").agg(F.max(F.when(deletes, F.col("seq"))).alias("_del"))
    states = states.withColumn("_del", F.max("_del").over(until_then))
    alive = (F.col("_from") <= F.col("_at")) & (F.col("_del").isNull() | (F.col("_row.seq") > F.col("_del")))
    won = states.join(versions, on=keys).where(alive).groupBy(*keys, "_at").agg(F.max("_row").alias("_row"))
    return states.join(won, on=[*keys, "_at"], how="left").select(
        *keys, F.col("_at").alias("at_commit"), F.col("_row").isNotNull().alias("live"), *[F.col("_row")[c].alias(c) for c in columns]
    )


def group_totals(lake: LakeTable, group: str, value: str, after: int, until: int, known: DataFrame | None) -> DataFrame:
    """Totals of every group after each commit in ``(after, until]``: at_commit, group, rows, present, total.

    ``present`` and ``total`` count and sum the values that aren't null.  ``known`` holds the totals as of ``after``.
    """
    row = F.struct("live", F.col(group).alias("group"), F.col(value).alias("value"))
    by_key = Window.partitionBy(*lake.keys).orderBy("at_commit")
    history = row_history(lake, after, until).select("at_commit", row.alias("new"), F.lag(row).over(by_key).alias("old"))
    signed = F.array(*[F.struct(F.col(f"{side}.live").alias("live"), F.col(f"{side}.group").alias("group"), F.col(f"{side}.value").alias("value"), F.lit(sign).alias("sign")) for side, sign in (("new", 1), ("old", -1))])
    moved = history.where(F.col("at_commit") > after).select("at_commit", F.inline(signed)).where("live")
    moved = moved.groupBy("at_commit", "group").agg(
        F.sum("sign").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("sign"))), F.lit(0)).cast("long").alias("present"),
        F.coalesce(F.sum(F.col("value") * F.col("sign")), F.lit(0)).cast("long").alias("total"),
    )
    if known is not None:
        moved = moved.unionByName(known.withColumn("at_commit", F.lit(after)))
    by_group = Window.partitionBy("group").orderBy("at_commit")
    running = moved.select("group", "at_commit", F.lead("at_commit").over(by_group).alias("next"), *[F.sum(c).over(by_group).alias(c) for c in ("rows", "present", "total")])
    taken = F.lit([c for c in lake.commits() if after < c <= until])
    valid = F.filter(taken, lambda c: (c >= F.col("at_commit")) & (F.col("next").isNull() | (c < F.col("next"))))
    return running.where(F.col("rows") > 0).select(F.explode(valid).alias("at_commit"), "group", "rows", "present", "total")


def _takes(lake: LakeTable, root: str) -> list[tuple[int, int, int]]:
    """Number, first (excluded) and last commit of each take, oldest first."""
    names = storage.list_children(lake.spark, root)
    return sorted(tuple(map(int, n.removeprefix("take=").split("_"))) for n in names if n.startswith("take="))


def _path(root: str, take: tuple[int, int, int]) -> str:
    return f"{root}/take=" + "_".join(map(str, take))


def _as_of(lake: LakeTable, root: str, commit: int) -> DataFrame | None:
    """The newest totals as of ``commit``."""
    written = [c for c in lake.commits() if c <= commit]
    owners = [t for t in _takes(lake, root) if written and t[1] < written[-1] <= t[2]]
    if not owners:
        return None
    return lake.spark.read.parquet(_path(root, owners[-1])).where(F.col("at_commit") == written[-1]).drop("at_commit", "take")


def start_group_totals(lake: LakeTable, group: str, value: str, root: str, checkpoint: str, **polling: int | None) -> StreamingQuery:
    """Follow ``lake`` and keep under ``root`` the totals of ``value`` per ``group``; ``polling`` as in ``follow_changes``."""

    def take(rows: DataFrame, batch_id: int) -> None:
        done = _takes(lake, root)
        start = min([rows.agg(F.min("commit")).first()[0] - 1, *(t[2] for t in done[-1:])])
        todo = [c for c in lake.commits() if c > start]
        for first in range(0, len(todo), COMMITS_AT_ONCE):
            until = todo[: first + COMMITS_AT_ONCE][-1]
            staging = f"{root}/_staging/{uuid.uuid4().hex}"
            number = done[-1][0] + 1 if done else 0
            totals = group_totals(lake, group, value, start, until, _as_of(lake, root, start))
            totals.withColumn("take", F.lit(number)).write.parquet(staging)
            done.append((number, start, until))
            storage.publish(lake.spark, staging, _path(root, done[-1]))
            start = until

    return follow_changes(lake, take, checkpoint, **polling)


def read_group_totals(lake: LakeTable, root: str) -> DataFrame:
    """The totals of every group after each commit taken so far: at_commit, group, rows, present, total."""
    valid, before = [], None
    for number, start, until in reversed(_takes(lake, root)):  # a later take replaces all commits from its start on
        if before is None or start < before:
            valid.append((number, start, until, until if before is None else min(until, before)))
            before = start
    if not valid:
        raise ValueError(f"no totals under {root}")
    lasts = lake.spark.createDataFrame([(v[0], v[3]) for v in valid], "take int, last int")
    rows = lake.spark.read.parquet(*[_path(root, v[:3]) for v in valid])
    return rows.join(lasts, on="take").where(F.col("at_commit") <= F.col("last")).drop("take", "last")
