"""Queries without SQL, checked against brute force over the test tables."""

import glob
import math
import os
from collections import Counter

import pytest

from tidemark.plans import archive, monitoring, topics

FOLDERS = ["sf0.001", "odd"]


def _folder(data_dir, name):
    path = os.path.join(data_dir, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), name)


def _brute_parts(lines, age=15 * 60, gap=5 * 60, max_bytes=1 << 30):
    """One writer, lines in (arrival, line_no) order, every rule checked line by line."""
    out = {}
    state = {}
    for line_no, arrival, value in sorted(lines, key=lambda r: (r[1], r[0])):
        bucket = arrival.strftime("%Y-%m-%d--%H")
        size = len(value.encode("utf-8")) + 1
        if bucket not in state:
            state[bucket] = [0, arrival, arrival, 0]
        else:
            part, start, last, held = state[bucket]
            roll = (
                (age is not None and (arrival - start).total_seconds() >= age)
                or (gap is not None and (arrival - last).total_seconds() >= gap)
                or (max_bytes is not None and held > max_bytes)
            )
            if roll:
                state[bucket] = [part + 1, arrival, arrival, 0]
        state[bucket][2] = arrival
        state[bucket][3] += size
        out[line_no] = (bucket, state[bucket][0], size)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_rolling_rules_match_brute_force(spark, data_dir, folder):
    path = _folder(data_dir, folder)
    lines = [tuple(r) for r in archive.read_lines(spark, path).collect()]
    cases = [
        (archive.roll_by_age(spark, path), dict(gap=None, max_bytes=None)),
        (archive.roll_by_inactivity(spark, path), dict(age=None, max_bytes=None)),
        (archive.roll_by_size(spark, path), dict(age=None, gap=None)),
    ]
    for df, rules in cases:
        want = {k: v[:2] for k, v in _brute_parts(lines, **rules).items()}
        assert {r.line_no: (r.bucket, r.part_no) for r in df.collect()} == want


def test_size_rule_with_small_limit(spark, data_dir):
    from tidemark.operators.rolling import roll_parts

    path = _folder(data_dir, "sf0.001")
    lines_df = archive.read_lines(spark, path)
    lines = [tuple(r) for r in lines_df.collect()]
    got = {r.line_no: (r.bucket, r.part_no) for r in roll_parts(lines_df, max_bytes=2000).collect()}
    want = {k: v[:2] for k, v in _brute_parts(lines, max_bytes=2000).items()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_files_read_back_whole(spark, data_dir, folder, tmp_path):
    path = _folder(data_dir, folder)
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    root = str(tmp_path / "archive")
    lines_df = archive.read_lines(spark, path)
    # Land the lines as three files in arrival order so the stream takes three micro-batches.
    landed = str(tmp_path / "landed")
    ranked = lines_df.withColumn("_c", F.ntile(3).over(Window.orderBy("arrival", "line_no")))
    for c in (1, 2, 3):
        ranked.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(landed)
    stream = spark.readStream.schema(lines_df.schema).option("maxFilesPerTrigger", "1").parquet(landed)
    archive.start_line_archive(stream, root, f"{root}/_checkpoint").awaitTermination()
    archive.write_open_parts(spark, root)
    placed = {r.line_no: (r.bucket, r.part_no, r.bytes) for r in archive.read_placements(spark, root).collect()}
    brute = _brute_parts([tuple(r) for r in lines_df.collect()])
    assert placed == brute
    files = [f for out in archive.archive_folders(spark, root) for f in glob.glob(f"{out}/bucket=*/part_no=*/*.txt")]
    assert len(files) == len({(b, p) for b, p, _ in brute.values()})  # a part is one file, also over two batches
    lines = {r.line_no: r.value for r in archive.read_lines(spark, path).collect()}
    assert set(placed) == set(lines)
    manifest = archive.archive_file_manifest(spark, path).collect()
    assert sum(r.lines for r in manifest) == len(lines)
    assert sum(r.bytes for r in manifest) == sum(len(v.encode("utf-8")) + 1 for v in lines.values())
    written = Counter()
    for f in files:
        bucket = f.split("bucket=")[1].split("/")[0]
        part = int(f.split("part_no=")[1].split("/")[0])
        with open(f, "rb") as fh:
            for raw in fh.read().split(b"\n")[:-1]:
                written[(bucket, part, raw.decode("utf-8"))] += 1
    expected = Counter((placed[n][0], placed[n][1], v) for n, v in lines.items())
    assert written == expected


def _records(spark, path):
    return [r for r in topics.topic_records(spark, path).collect() if r.value is not None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_counts_match_brute_force(spark, data_dir, folder):
    path = _folder(data_dir, folder)
    got = {r.token: r.n for r in topics.token_counts(spark, path).collect()}
    lines = {(r.partition, r.offset): r.line for r in topics.format_records(spark, path).collect()}
    want = Counter(tok for line in lines.values() for tok in line.split(","))
    assert got == dict(want)
    for r in _records(spark, path):
        text = bytes(r.value).decode("utf-8", errors="replace")
        if "�" not in text:
            assert lines[(r.partition, r.offset)] == f"{text},{r.offset},{r.partition}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, data_dir, folder):
    path = _folder(data_dir, folder)
    exact = {r.token: r.n for r in topics.token_counts(spark, path).collect()}
    n = sum(exact.values())
    got = {r.token: r.est for r in topics.token_heavy_hitters(spark, path).collect()}
    for tok, c in exact.items():
        if c > 0.01 * n:
            assert tok in got
        if c < 0.005 * n:
            assert tok not in got
    for tok, est in got.items():
        assert abs(est - exact[tok]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_within_error(spark, data_dir, folder):
    from pyspark.sql import functions as F

    path = _folder(data_dir, folder)
    log = spark.read.parquet(f"{path}/change_log.parquet").where("key IS NOT NULL AND value IS NOT NULL")
    exact = {
        (r.topic, r.day): r.n
        for r in log.dropDuplicates(["topic", "partition", "offset"])
        .selectExpr("topic", "to_date(timestamp) AS day", "key")
        .groupBy("topic", "day").agg(F.count_distinct("key").alias("n"))
        .collect()
    }
    got = {(r.topic, r.day): r.approx_keys for r in monitoring.distinct_keys_changed_approx(spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles_within_rank_error(spark, data_dir, folder):
    from tidemark.sources.change_log import read_change_log, valid_events
    from pyspark.sql import functions as F

    path = _folder(data_dir, folder)
    lags = {}
    for r in valid_events(read_change_log(spark, path)).select(
        "topic", (F.unix_millis("timestamp") - F.col("source_ts_ms")).alias("lag")
    ).collect():
        lags.setdefault(r.topic, []).append(r.lag)
    for r in monitoring.capture_lag_quantiles(spark, path).collect():
        values = sorted(lags[r.topic])
        assert r.events == len(values)
        for q, got in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_plain_text_is_read_back_line_by_line(spark, tmp_path):
    """Made-up files: only a line feed ends a line, and a file that lands later is added."""
    from tidemark.plans.archive import count_archived_lines

    first, second = tmp_path / "archive" / "2026-03-02--08", tmp_path / "archive" / "2026-03-02--09"
    first.mkdir(parents=True)
    (first / "a.txt").write_bytes("one\r\n one \n\nOne\none\r\nzwölf\u2028x\n".encode())
    (first / "b.txt").write_bytes(b"one\r\n\n")
    counts = lambda: {tuple(r) for r in count_archived_lines(spark, str(tmp_path / "archive"), str(tmp_path / "counts")).collect()}
    want = {("one\r", 3), (" one ", 1), ("", 2), ("One", 1), ("zwölf\u2028x", 1)}
    assert counts() == {("2026-03-02--08", *r) for r in want}
    second.mkdir()
    (second / "c.txt").write_bytes(b"one\r\n")
    assert counts() == {("2026-03-02--08", *r) for r in want} | {("2026-03-02--09", "one\r", 1)}


def test_part_survives_a_crash_between_batches(spark, tmp_path, monkeypatch):
    """Made-up lines: the second batch fails before it is published, is run again, and goes on with the open part."""
    import datetime as dt

    from pyspark.errors import StreamingQueryException

    start = dt.datetime(2026, 3, 2, 8, 50)
    rows = [(i, start + dt.timedelta(minutes=2 * i), f"line {i}") for i in range(9)]
    root, landed = str(tmp_path / "archive"), str(tmp_path / "landed")

    def run():
        stream = spark.readStream.schema("line_no long, arrival timestamp_ntz, value string").parquet(landed)
        archive.start_line_archive(stream, root, f"{root}/_checkpoint").awaitTermination()

    def texts():
        archive.write_open_parts(spark, root)
        files = [f for out in archive.archive_folders(spark, root) for f in glob.glob(f"{out}/bucket=*/part_no=*/*.txt")]
        return sorted(open(f).read().split()[1::2] for f in files)

    def land(some):
        spark.createDataFrame(some, "line_no long, arrival timestamp_ntz, value string").coalesce(1).write.mode("append").parquet(landed)

    land(rows[:3])
    run()
    assert texts() == [["0", "1", "2"]]
    land(rows[3:7])
    publish = archive.storage.publish
    monkeypatch.setattr(archive.storage, "publish", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(archive.storage, "publish", publish)
    run()
    land(rows[7:])
    run()
    assert texts() == [["0", "1", "2", "3", "4"], ["5", "6", "7", "8"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_additions_per_hour_match_brute_force(spark, data_dir, folder):
    import datetime as dt

    path = _folder(data_dir, folder)
    lines = [tuple(r) for r in archive.read_lines(spark, path).collect()]
    arrivals, want = {r[0]: r[1] for r in lines}, {}
    for line_no, (bucket, part, size) in _brute_parts(lines).items():
        batch = (arrivals[line_no] - dt.datetime(2026, 3, 2, 0, 30)) // dt.timedelta(hours=1) + 1
        n, total = want.get((batch, bucket, part), (0, 0))
        want[batch, bucket, part] = (n + 1, total + size)
    got = {(r.batch, r.bucket, r.part_no): (r.lines, r.bytes) for r in archive.archive_stream_files(spark, path).collect()}
    assert got == want
