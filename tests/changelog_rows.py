"""Builders of small landed change logs for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

LOG_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def mysql_event(op, before, after, db, table, file_no=None, pos=0, row=0, ts_ms=0, source_ts_ms=0):
    return json.dumps(
        {
            "before": before,
            "after": after,
            "source": {
                "connector": "mysql", "db": db, "table": table,
                "file": "" if file_no is None else f"mysql-bin.{file_no:06d}", "pos": pos, "row": row,
                "ts_ms": source_ts_ms, "snapshot": "true" if op == "r" else "false",
            },
            "op": op,
            "ts_ms": ts_ms,
            "transaction": None,
        }
    )


def sqlserver_event(op, before, after, commit_lsn, change_lsn=None, serial=None):
    return json.dumps(
        {
            "before": before,
            "after": after,
            "source": {
                "connector": "sqlserver", "db": "shop", "schema": "dbo", "table": "items",
                "commit_lsn": commit_lsn, "change_lsn": change_lsn, "event_serial_no": serial, "ts_ms": 0,
            },
            "op": op,
            "ts_ms": 0,
            "transaction": None,
        }
    )


def log_frame(spark, rows):
    """rows: (topic, partition, offset, minutes after START, key, value)."""
    data = [(t, p, o, START + dt.timedelta(minutes=m), k, v) for t, p, o, m, k, v in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


def write_log(spark, folder, rows, name="change_log"):
    log_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
