"""Scanned and re-encoded envelopes equal the landed JSON when parsed."""

import json
import os
from collections import Counter

import pytest

from changelog_rows import mysql_event, write_log
from oracle import tables_connection
from tidemark.plans.feed import change_feed_scan, changes_to_json, topic_messages

FOLDERS = ["sf0.001", "odd"]


def _folder(data_dir, name):
    path = os.path.join(data_dir, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), name)


def _valid(con):
    rows = con.sql('SELECT topic, "partition", "offset", value FROM change_log WHERE value IS NOT NULL').fetchall()
    out = []
    for topic, p, o, value in rows:
        try:
            env = json.loads(value)
        except ValueError:
            continue
        if isinstance(env, dict) and env.get("ddl") is None and env.get("op") in ("r", "c", "u", "d"):
            out.append((topic, p, o, env))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_feed_scan_keeps_images_and_repeats(spark, data_dir, folder):
    path = _folder(data_dir, folder)
    want = Counter(
        (t, p, o, e["op"], json.dumps(e.get("before"), sort_keys=True), json.dumps(e.get("after"), sort_keys=True))
        for t, p, o, e in _valid(tables_connection(path))
    )
    got = Counter(
        (r.topic, r.partition, r.offset, r.op,
         json.dumps(None if r.before is None else json.loads(r.before), sort_keys=True),
         json.dumps(None if r.after is None else json.loads(r.after), sort_keys=True))
        for r in change_feed_scan(spark, path).collect()
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_to_json_equals_input_envelopes(spark, data_dir, folder):
    path = _folder(data_dir, folder)
    con = tables_connection(path)
    mysql_topics = {t for (t,) in con.sql("SELECT topic FROM capture_sources WHERE connector = 'mysql'").fetchall()}
    want = {}
    for t, p, o, e in _valid(con):
        if t in mysql_topics:
            want[(t, p, o)] = {k: e.get(k) for k in ("before", "after", "source", "op", "ts_ms", "transaction")}
    got = {}
    for r in changes_to_json(spark, path).collect():
        parsed = json.loads(r.value)
        assert set(parsed) == {"before", "after", "source", "op", "ts_ms", "transaction"}
        got[(r.topic, r.partition, r.offset)] = parsed
    assert got == want


def test_messages_of_a_hot_key_fill_several_partitions_in_log_order(spark, tmp_path):
    folder = str(tmp_path)
    topic = "mysqlsrv.shop.users"
    rows = [(topic, 0, n, n, None, mysql_event("u", None, {"uuid": "hot" if n % 10 else str(n)}, "shop", "users", 1, n)) for n in range(2000)]
    write_log(spark, folder, rows)
    spark.createDataFrame([(topic, "mysql", ["uuid"])], "topic string, connector string, key_columns array<string>").write.parquet(f"{folder}/capture_sources.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = topic_messages(spark, folder, one_task_per_key=False).select("key", "src_offset").rdd.glom().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(map(len, tasks)) < 1000
    hot = [r.src_offset for task in tasks for r in task if "hot" in r.key]
    assert hot == [n for n in range(2000) if n % 10]
