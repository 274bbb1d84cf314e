"""The lake merge rule and its independence from compaction schedules (made-up rows)."""

import datetime as dt
import itertools

import pytest

from changelog_rows import log_frame, mysql_event
from tidemark.lake.users import users_lake, users_lake_changes
from tidemark.operators.changes import USERS_TOPIC
from tidemark.sources.change_log import valid_events

BASE = dt.datetime(2024, 1, 1)

# (commit, seq, op, uuid, age, ts seconds after BASE or None)
VERSIONS = [
    (1, 1, "c", "a", 20, 10), (1, 2, "c", "b", 30, 10), (1, 3, "c", "c", 40, 10), (1, 4, "c", "d", 50, 30),
    (2, 5, "u", "a", 21, 20),   # newer ts wins
    (2, 6, "u", "b", 31, 5),    # older ts loses
    (2, 7, "u", "c", 41, 10),   # a tie goes to the later position
    (2, 8, "d", "d", 50, 30),   # delete
    (2, 9, "c", "e", 60, 10),
    (3, 10, "c", "d", 51, 1),   # a re-insert with an older ts lives
    (3, 11, "u", "e", 61, 5),
    (3, 12, "d", "e", 61, 5),   # a delete with an older ts still deletes
    (3, 13, "u", "a", 22, None),  # null ts loses
    (3, 14, "c", "f", 70, None),  # a lone null ts lives
]

EXPECTED = {
    1: {"a": 20, "b": 30, "c": 40, "d": 50},
    2: {"a": 21, "b": 30, "c": 41, "e": 60},
    3: {"a": 21, "b": 30, "c": 41, "d": 51, "f": 70},
}


def _image(uuid, age, ts):
    text = None if ts is None else (BASE + dt.timedelta(seconds=ts)).isoformat(timespec="milliseconds") + "Z"
    return {"uuid": uuid, "name": "Bartholomew", "age": age, "ts": text, "part": "p0"}


def _rows():
    rows = []
    for commit, seq, op, uuid, age, ts in VERSIONS:
        image = _image(uuid, age, ts)
        before, after = (image, None) if op == "d" else (None, image)
        value = mysql_event(op, before, after, "shop", "users", 1, seq * 10)
        rows.append((USERS_TOPIC, 0, seq, (commit - 1) * 60 + 30, None, value))
    return rows


@pytest.fixture(scope="module")
def changes(spark):
    return users_lake_changes(valid_events(log_frame(spark, _rows()))).persist()


def _ages(df):
    return {r.uuid: r.age for r in df.collect()}


@pytest.mark.parametrize("schedule", [(), (1,), (2,), (1, 2), (1, 2, 3), (3,)])
def test_merged_reads_ignore_compaction(spark, tmp_path, changes, schedule):
    lake = users_lake(spark, str(tmp_path / "lake"))
    lake.write_changes(changes)
    for n in schedule:
        lake.compact(n)
    for as_of, want in EXPECTED.items():
        assert _ages(lake.read_merged(as_of)) == want


def test_commits_written_one_by_one(spark, tmp_path, changes):
    lake = users_lake(spark, str(tmp_path / "lake"))
    for n in (1, 2, 3):
        lake.write_changes(changes.where(f"`commit` = {n}"), piece=n)
        lake.compact(n)
        assert _ages(lake.read_optimized()) == EXPECTED[n]
    # Re-writing an existing piece changes nothing.
    assert lake.write_changes(changes.where("`commit` = 3"), piece=3) == []
    assert _ages(lake.read_merged()) == EXPECTED[3]


def test_incremental_applies_to_older_state(spark, tmp_path, changes):
    lake = users_lake(spark, str(tmp_path / "lake"))
    lake.write_changes(changes)
    for after, until in itertools.combinations([1, 2, 3], 2):
        state = _ages(lake.read_merged(after))
        for r in lake.read_incremental(after, until).collect():
            if r.deleted:
                state.pop(r.uuid, None)
            else:
                state[r.uuid] = r.age
        assert state == EXPECTED[until]


def test_continuous_incremental_reads_rebuild_the_table(spark, tmp_path, changes):
    from tidemark.streaming.incremental import start_incremental_stream

    lake = users_lake(spark, str(tmp_path / "lake"))
    for n in (1, 2, 3):
        lake.write_changes(changes.where(f"`commit` = {n}"), piece=n)
    received = []

    def consume(net, batch_id):
        received.append((batch_id, [tuple(r) for r in net.select("uuid", "age", "deleted", "as_of_commit").collect()]))

    query = start_incremental_stream(lake, consume, str(tmp_path / "chk"), trigger_seconds=None, pieces_per_trigger=1)
    query.awaitTermination()
    state = {}
    for _, rows in sorted(received):
        for uuid, age, deleted, as_of in rows:
            assert as_of == 3  # the lake's newest commit, whichever piece a batch holds
            if deleted:
                state.pop(uuid, None)
            else:
                state[uuid] = age
    assert state == EXPECTED[3] and len(received) > 1


def test_late_row_does_not_take_a_consumer_back(spark, tmp_path, changes):
    from tidemark.streaming.incremental import start_incremental_stream

    lake = users_lake(spark, str(tmp_path / "lake"))
    received = {}

    def read():
        consume = lambda net, _: received.update({r.uuid: None if r.deleted else r.age for r in net.collect()})
        start_incremental_stream(lake, consume, str(tmp_path / "chk"), trigger_seconds=None).awaitTermination()

    lake.write_changes(changes.where("not (`commit` = 1 and uuid = 'a')"), piece=1)
    read()
    assert received["a"] == 21
    lake.write_changes(changes.where("`commit` = 1 and uuid = 'a'"), piece=2)
    read()
    assert received["a"] == 21


@pytest.mark.parametrize("seed", range(3))
def test_running_totals_equal_grouping_each_commit(spark, tmp_path, monkeypatch, seed):
    """Pieces of any rows in any order, late ones and late deletes included, followed one by one or together."""
    import random

    from pyspark.sql import functions as F
    from tidemark.streaming import group_totals

    monkeypatch.setattr(group_totals, "COMMITS_AT_ONCE", 4)
    rng = random.Random(seed)
    rows = []
    for seq in range(1, 91):
        uuid, op = rng.choice("abcde"), rng.choice("ccuuud")
        image = _image(uuid, rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2, 3])) | {"part": rng.choice([None, "p", "P"])}
        images = (image, None) if op == "d" else (None, image)
        minutes = seq // 9 * 60 + (180 if rng.random() < 0.2 else 0)  # some arrive hours late
        rows.append((USERS_TOPIC, 0, seq, minutes, None, mysql_event(op, *images, "shop", "users", 1 + seq // 40, seq)))
    changes = users_lake_changes(valid_events(log_frame(spark, rows))).persist()
    lake = users_lake(spark, str(tmp_path / "lake"))
    root = str(tmp_path / "totals")
    splits = [F.pmod(F.xxhash64("offset", F.lit(seed)), F.lit(4)) == k for k in range(4)] if seed else [F.lit(True)]
    for k, split in enumerate(splits):
        lake.write_changes(changes.where(split), piece=k)
        if k == 1:
            lake.compact(5)
        group_totals.start_group_totals(lake, "part", "age", root, str(tmp_path / "chk"), trigger_seconds=None).awaitTermination()
    got = {tuple(r) for r in group_totals.read_group_totals(lake, root).select("at_commit", "group", "rows", "present", "total").collect()}
    want = set()
    for n in lake.commits():
        merged = lake.read_merged(n).groupBy("part").agg(F.count("*"), F.count("age"), F.coalesce(F.sum("age"), F.lit(0)))
        want |= {(n, *r) for r in merged.collect()}
    assert got == want


def test_compaction_rewrites_only_touched_slices(spark, tmp_path, changes):
    lake = users_lake(spark, str(tmp_path / "lake"))
    lake.write_changes(changes.where("`commit` <= 2"), piece=1)
    lake.compact(2)
    lake.write_changes(changes.where("`commit` = 3 AND uuid = 'a'"), piece=2)
    lake.compact(3)
    (slice_of_a,) = lake.touched_slices(changes.where("uuid = 'a'"))
    held = lake.layout(3)
    assert {int(k) for k, n in held["rows"].items() if n == 3} == {slice_of_a}
    assert {k for k, n in held["rows"].items()} == set(lake.layout(2)["rows"]) and not any(n == 3 and int(k) != slice_of_a for k, n in held["deletes"].items())
    assert _ages(lake.read_optimized()) == _ages(lake.read_merged()) == EXPECTED[2]


@pytest.mark.parametrize("partitions", ["1", "3", "37"])
def test_merged_reads_ignore_partition_counts(spark, tmp_path, changes, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        lake = users_lake(spark, str(tmp_path / "lake"))
        lake.write_changes(changes)
        lake.compact(2)
        for as_of, want in EXPECTED.items():
            assert _ages(lake.read_merged(as_of)) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_readers_see_later_commits(spark, tmp_path, changes):
    writer, reader = (users_lake(spark, str(tmp_path / "lake")) for _ in range(2))
    for n in (1, 2, 3):
        writer.write_changes(changes.where(f"`commit` = {n}"), piece=n)
        assert _ages(reader.read_merged()) == EXPECTED[n]
