"""URL filter lists as a range join, with DataFrame functions only.

A host written from its last label to its first, each label followed by a dot
(``org.example.``), turns "this host and its subdomains" into an interval of
sorted keys: all strings from ``org.example.`` up to ``org.example/``.  Such
intervals nest or lie apart.  Each interval's two ends become rows that carry the
stack of rules active from there on, and one sorted sweep gives every url the stack
of the nearest end before it.  From that stack the longest rule wins whose path
starts the url's path.

The urls are dealt evenly over many sweeps, each with its own copy of the ends, so
a host with most of the urls doesn't slow one task.

Null urls and urls without ``://`` have an empty host and path and fit no rule.
Repeated urls are judged alike; of equal rules, a block wins.  Without rules, every
url gets the default verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host ends at the first of / ? # and the path at the first of ? #.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def reversed_host(name: Column) -> Column:
    """``a.example.org`` as ``org.example.a.``; an empty host stays empty."""
    return F.when(name == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(name, "[.]")), "."), F.lit(".")))


def _interval_ends(rules: DataFrame) -> DataFrame:
    """Each end of a rule's interval with the rules active from there on."""
    by_host = (
        rules.select(reversed_host(F.col("host")).alias("start"), F.struct((F.length("host") + F.length("path")).alias("size"), (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("rule"))
        .groupBy("start")
        .agg(F.collect_set("rule").alias("own"))
    )
    labels = F.split(F.expr("substring(start, 1, length(start) - 1)"), "[.]")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    nests = by_host.select("start", F.explode(outer).alias("outer"))
    active = nests.join(by_host.select(F.col("start").alias("outer"), "own"), "outer")
    opened = active.groupBy(F.col("start").alias("at")).agg(F.flatten(F.collect_list("own")).alias("stack"))
    left = active.where("outer != start").groupBy("start").agg(F.flatten(F.collect_list("own")).alias("stack"))
    end = F.expr("concat(substring(start, 1, length(start) - 1), '/')").alias("at")
    closed = by_host.select("start").join(left, "start", "left").select(end, F.coalesce("stack", F.array().cast(left.schema["stack"].dataType)).alias("stack"))
    return opened.unionByName(closed)


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", sweeps: int | None = None) -> DataFrame:
    """``urls`` as column ``row``, with host, path, rule (null if none fits) and verdict.

    ``rules`` has a host, a path and a verdict (allow or block) per row.  A rule fits
    its host and all subdomains if the url's path starts with the rule's.  ``sweeps``
    defaults to the session's number of shuffle partitions; each holds all the rules.
    """
    n = sweeps or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = urls.select(F.struct(*urls.columns).alias("row"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    asked = asked.withColumns({"at": reversed_host(F.col("host")), "sweep": F.pmod(F.monotonically_increasing_id(), F.lit(n)), "is_url": F.lit(1)})
    ends = _interval_ends(rules).withColumns({"sweep": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))), "is_url": F.lit(0)})
    sweep = Window.partitionBy("sweep").orderBy("at", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = asked.unionByName(ends, allowMissingColumns=True).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("is_url = 1")
    best = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return swept.select("row", "host", "path", best.alias("best")).select("row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of RULES on the url of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
