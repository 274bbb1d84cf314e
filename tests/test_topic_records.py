"""Formatting and tokenizing topic records (made-up records)."""

import datetime as dt

from tidemark.plans.topics import formatted, token_pairs

SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _records(spark):
    rows = [
        ("app-events", 0, 7, T0, None, b"a,b,a"),
        ("app-events", 1, 8, T0, b"dev-1", b""),
        ("app-events", 0, 9, T0, None, b"x,,"),
        ("app-events", 0, 10, T0, None, "数据".encode("utf-8")),
        ("app-events", 0, 11, T0, None, b"a\xffb"),
        ("app-events", 0, 12, T0, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_lines(spark):
    got = {(r.partition, r.offset): r.line for r in formatted(_records(spark)).collect()}
    assert got == {
        (0, 7): "a,b,a,7,0",
        (1, 8): ",8,1",
        (0, 9): "x,,,9,0",
        (0, 10): "数据,10,0",
        (0, 11): "a�b,11,0",
    }


def test_tokens_keep_empty_fields(spark):
    tokens = sorted(r.token for r in token_pairs(_records(spark)).collect())
    want = sorted(
        ["a", "b", "a", "7", "0"] + ["", "8", "1"] + ["x", "", "", "9", "0"] + ["数据", "10", "0"] + ["a�b", "11", "0"]
    )
    assert tokens == want
    assert {r.n for r in token_pairs(_records(spark)).collect()} == {1}
