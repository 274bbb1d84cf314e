"""Continuous publishing of changes (all rows are made up for the tests)."""

import json
import random

import pytest

from changelog_rows import log_frame, mysql_event, sqlserver_event
from tidemark.plans.feed import change_messages, publish_changes_stream, read_published
from tidemark.sources.change_log import read_change_log_stream
from tidemark.streaming.publish import publish_batch, start_publishing

USERS, ITEMS = "mysqlsrv.shop.users", "mssqlsrv.shop.dbo.items"


def _rows():
    rng, rows = random.Random(3), []
    for offset in range(0, 120, 2):
        image = {"uuid": rng.choice("abc"), "age": offset}
        op = rng.choice("cud")
        rows.append((USERS, ord(image["uuid"]) % 2, offset, offset, None, mysql_event(op, image if op != "c" else None, image if op != "d" else None, "shop", "users", 1, offset)))
        rows.append((ITEMS, 0, offset, offset, None, sqlserver_event("c", None, {"id": offset % 4}, "00")))
    return rows + [(USERS, 0, 121, 121, None, None), (USERS, 0, 123, 123, None, "{")]


def _land(spark, folder, rows, name):
    log_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/change_log.parquet")


def _expected(rows):
    counts, out = {}, {}
    for topic, partition, offset, _, _, value in sorted(rows, key=lambda r: r[2]):
        if value is None or value == "{" or (topic, partition, offset) in out:
            continue
        event = json.loads(value)
        if topic == ITEMS:
            out[topic, partition, offset] = ("shop.dbo.items", None, None)
            continue
        key = (event["before"] if event["op"] == "d" else event["after"])["uuid"]
        counts[key] = counts.get(key, 0) + 1
        out[topic, partition, offset] = ("shop.users", json.dumps({"uuid": key}, separators=(",", ":")), counts[key])
    return out


@pytest.mark.parametrize("batches", [1, 4])
def test_numbers_go_on_over_batches_and_restarts(spark, tmp_path, batches):
    rows, folder, out = _rows(), str(tmp_path / "landed"), str(tmp_path / "topics")
    catalog = [(USERS, "mysql", ["uuid"]), (ITEMS, "sqlserver", [])]
    spark.createDataFrame(catalog, "topic string, connector string, key_columns array<string>").write.parquet(f"{folder}/capture_sources.parquet")
    size = -(-len(rows) // batches)
    for start in range(0, len(rows), size):  # each run is a restart; some messages are delivered again
        _land(spark, folder, rows[max(0, start - 7) : start + size] + rows[start : start + 3], start)
        messages = change_messages(spark, folder, read_change_log_stream(spark, folder))
        start_publishing(messages, str(tmp_path / "checkpoint"), path=out, trigger_seconds=None).awaitTermination()
    got = read_published(spark, out).collect()
    assert {(r.src_topic, r.src_partition, r.src_offset): (r.topic, r.key, r.key_seq) for r in got} == _expected(rows)
    values = {(t, p, o): v for t, p, o, _, _, v in rows}
    for r in got:
        sent, source = json.loads(r.value), json.loads(values[r.src_topic, r.src_partition, r.src_offset])
        assert sent == source and list(sent) == ["before", "after", "source", "op", "ts_ms", "transaction"]


def test_landed_log(spark, data_dir):
    rows = publish_changes_stream(spark, f"{data_dir}/sf0.001").toPandas().sort_values("src_offset")
    keyed = rows[rows["key"].notna()]
    assert len(keyed) and (keyed["key_seq"] == keyed.groupby(["topic", "key"]).cumcount() + 1).all()
    assert rows[rows["key"].isna()]["key_seq"].isna().all() and rows["topic"].nunique() > 20


def test_repeated_batches_give_the_same_numbers(spark, tmp_path):
    rng = random.Random(5)
    rows = [("t", 0, 40_000 * n, "users", rng.choice(["hot", "hot", "hot", "a", "b"]), str(n)) for n in range(70)]
    schema = "src_topic string, src_partition int, src_offset long, topic string, key string, value string"
    expected, counts, written = {}, {}, []
    for row in rows:
        counts[row[4]] = counts.get(row[4], 0) + 1
        expected[row[2]] = counts[row[4]]

    def write(numbered):
        written.append({r.src_offset: r.key_seq for r in numbered.collect()})

    for number in [0, 1, 2, 2, 3, 4, 5, 6]:  # batch 2 runs again, as after a failure
        batch = rows[max(0, number * 10 - 3) : number * 10 + 10]
        publish_batch(spark.createDataFrame(batch + batch[-2:], schema), number, str(tmp_path), write)
    assert written[2] == written[3] and [len(w) for w in written] == [10] * 8
    assert {offset: n for w in written for offset, n in w.items()} == expected
