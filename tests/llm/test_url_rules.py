import random
import re

from tidemark.llm import url_rules


def plainly(url, rules, default="allow"):
    """Host, path, rule and verdict of one url, each rule tried in turn."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_every_url_gets_the_longest_rule(spark):
    rng = random.Random(1)
    names = ["org", "com", "example.org", "a.example.org", "a-b.org", "b.com", "xorg", "ORG", "é.org"]
    tails = ["", "/", "/es/", "/es/1?x=/de/", "/en/12#top", "?q=1", "#x", "/fr/a://b", "/de/"]
    urls = [None, "", "no scheme", "://", "http://", "http:///es/", "x\n://org/", *("http://" + rng.choice(["", "m.", "M."]) + rng.choice(names) + rng.choice(tails) for _ in range(400))]
    rules = [*url_rules.RULES, ("a.example.org", "/", "block"), ("org", "/", "block"), ("com", "/fr/a", "block")]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, table).collect()}
    assert got == {i: plainly(u, rules) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_rules.judge(pages, table.limit(0), default="block").collect()} == {"block"}
    assert url_rules.judge(pages.limit(0), table).count() == 0


def test_pages(spark, data_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()}
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judged_pages(spark, f"{data_dir}/sf0.01").collect()}
    assert got == {i: plainly(u, url_rules.RULES) for i, u in urls.items()}
