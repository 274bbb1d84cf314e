"""Sliced JDBC snapshot reads return every row once (embedded in-memory Derby, no server)."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators.changes import USERS_COLUMNS
from tidemark.sources.snapshot import key_range_predicates, read_jdbc_snapshot, read_snapshot_table, snapshot_events

URL = "jdbc:derby:memory:snapshots;create=true"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _rows(df):
    return Counter(tuple(r) for r in df.select(*USERS_COLUMNS).collect())


def test_sliced_reads_equal_the_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    snap = read_snapshot_table(spark, folder, "user_snapshot")
    (
        snap.withColumn("ts", F.col("ts").cast("timestamp"))
        .write.option("createTableColumnTypes", "uuid VARCHAR(64), name VARCHAR(2000), part VARCHAR(2000)")
        .jdbc(URL, "USERS", mode="overwrite", properties=PROPS)
    )
    props = {**PROPS, "preferTimestampNTZ": "true"}
    want = _rows(snap)
    whole = read_jdbc_snapshot(spark, URL, "USERS", properties=props)
    assert _rows(whole.toDF(*[c.lower() for c in whole.columns])) == want
    for bounds in (["u4", "u8", "uc"], ["u1", "u2", "u3", "u5", "u9", "ua", "uf"], ["zz"]):
        preds = key_range_predicates('"uuid"', bounds)
        sliced = read_jdbc_snapshot(spark, URL, "USERS", properties=props, predicates=preds)
        assert sliced.rdd.getNumPartitions() == len(bounds) + 1
        assert _rows(sliced.toDF(*[c.lower() for c in sliced.columns])) == want
    for slices in (2, 5):
        ranged = read_jdbc_snapshot(spark, URL, "USERS", '"age"', 0, 100, slices, properties=props)
        assert ranged.rdd.getNumPartitions() == slices
        assert _rows(ranged.toDF(*[c.lower() for c in ranged.columns])) == want
    events = snapshot_events(snap, USERS_COLUMNS)
    assert events.where("op = 'r' AND before IS NULL").count() == snap.count()
