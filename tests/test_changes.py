"""Edge cases of parsing, typed change frames, row kinds and reductions (made-up rows)."""

import json
import tempfile

from pyspark.sql import functions as F

from changelog_rows import log_frame, mysql_event, sqlserver_event
from tidemark.functions.envelope import classify_messages
from tidemark.operators.changes import ITEMS_COLUMNS, flatten_image, items_changes, sqlserver_items_changes
from tidemark.operators.materialize import keyless_net, last_by_position
from tidemark.operators.rowkinds import print_line, to_retract
from tidemark.plans.feed import capture_shards, changes_to_json
from tidemark.sources.change_log import valid_events

ITEMS = "mysqlsrv.shop.items"
MSSQL = "mssqlsrv.shop.dbo.items"


def img(i, a, t):
    return {"id": i, "a": a, "t_modified": t}


def keyed_rows():
    # A keyed table: snapshot of 1 and 2, insert 3, update 1, delete 2.
    return [
        (ITEMS, 0, 1, 0, None, mysql_event("r", None, img(1, 10, "t0"), "shop", "items")),
        (ITEMS, 0, 2, 0, None, mysql_event("r", None, img(2, 20, "t0"), "shop", "items")),
        (ITEMS, 0, 3, 1, None, mysql_event("c", None, img(3, None, "t1"), "shop", "items", 1, 100)),
        (ITEMS, 0, 4, 2, None, mysql_event("u", img(1, 10, "t0"), img(1, 11, "t2"), "shop", "items", 1, 200)),
        (ITEMS, 0, 5, 3, None, mysql_event("d", img(2, 20, "t0"), None, "shop", "items", 2, 50)),
        (ITEMS, 0, 5, 3, None, mysql_event("d", img(2, 20, "t0"), None, "shop", "items", 2, 50)),
    ]


def test_keyed_retract_and_mirror(spark):
    events = valid_events(log_frame(spark, keyed_rows()))
    changes = items_changes(events)
    kinds = sorted(r.kind for r in to_retract(changes, ITEMS_COLUMNS).collect())
    assert kinds == ["+I", "+I", "+I", "+U", "-D", "-U"]
    mirror = last_by_position(flatten_image(changes, ITEMS_COLUMNS), ["id"], ["a", "t_modified"])
    assert sorted(tuple(r) for r in mirror.collect()) == [(1, 11, "t2"), (3, None, "t1")]


def test_keyless_multiset_null_matches_null(spark):
    # A keyless table with duplicate rows; the delete removes one copy.
    rows = [
        (MSSQL, 0, 1, 0, None, sqlserver_event("c", None, img(1, 10, "x"), "00000001:00000001:0001")),
        (MSSQL, 0, 2, 0, None, sqlserver_event("c", None, img(1, 10, "x"), "00000001:00000002:0001")),
        (MSSQL, 0, 3, 0, None, sqlserver_event("c", None, img(2, None, "y"), "00000001:00000003:0001")),
        (MSSQL, 0, 4, 0, None, sqlserver_event("d", img(1, 10, "x"), None, "00000001:00000004:0001")),
        (MSSQL, 0, 5, 0, None, sqlserver_event("u", img(2, None, "y"), img(2, 5, "z"), "00000001:00000005:0001")),
    ]
    changes = sqlserver_items_changes(valid_events(log_frame(spark, rows)))
    net = keyless_net(changes, ITEMS_COLUMNS)
    assert sorted(tuple(r) for r in net.collect()) == [(1, 10, "x", 1), (2, 5, "z", 1)]


def test_message_kinds(spark):
    # Made-up messages: a good event, a null message, truncated text, an unknown op, DDL.
    ddl = json.dumps({"source": {"connector": "mysql", "db": "shop", "table": "items"}, "ddl": "ALTER TABLE items ADD COLUMN b INT"})
    rows = [
        (ITEMS, 0, 1, 0, None, mysql_event("c", None, img(1, 1, "a"), "shop", "items", 1, 1)),
        (ITEMS, 0, 2, 0, None, None),
        (ITEMS, 0, 3, 0, None, '{"op":'),
        (ITEMS, 0, 4, 0, None, '{"op":"x","before":null,"after":null}'),
        (ITEMS, 0, 5, 0, None, ddl),
        (ITEMS, 0, 6, 0, None, '"just text"'),
    ]
    kinds = [r.kind for r in classify_messages(log_frame(spark, rows)).orderBy("offset").collect()]
    assert kinds == ["event", "tombstone", "malformed", "unknown_op", "ddl", "malformed"]


def test_times_to_server_wall_clock(spark):
    from tidemark.functions.times import epoch_millis_to_clock, utc_text_to_wall_clock

    row = spark.createDataFrame([("2022-03-11T00:00:00.123Z", 1646956800123)], "t STRING, ms BIGINT").select(
        utc_text_to_wall_clock(F.col("t")).alias("a"), epoch_millis_to_clock(F.col("ms")).alias("b")
    ).first()
    assert str(row.a) == "2022-03-11 08:00:00.123000"
    assert str(row.b) == "2022-03-11 00:00:00.123000"


def test_shard_patterns_match_whole_names(spark):
    names = ["eu1_test.items_00", "US_test.items_42", "eu1_test.items_7", "eu1_test.items_007", "test.items_00"]
    rows = [
        (f"srv.{n}", 0, i, 0, None, mysql_event("c", None, img(i, 0, ""), n.split(".")[0], n.split(".")[1], 1, i))
        for i, n in enumerate(names)
    ]
    events = valid_events(log_frame(spark, rows))
    got = sorted(r.db + "." + r.table for r in capture_shards(events, r"[a-zA-Z\d]+_test", r"[a-zA-Z\d]+_test.items_[0-9][0-9]").collect())
    assert got == ["US_test.items_42", "eu1_test.items_00"]


def test_print_line_format(spark):
    df = spark.createDataFrame([(True, "+I", 1, None, "t0")], "is_add BOOLEAN, kind STRING, id INT, a INT, t_modified STRING")
    assert df.select(print_line(ITEMS_COLUMNS)).first()[0] == "(true,+I[1, null, t0])"


def test_changes_to_json_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    rows = keyed_rows()
    log_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/change_log.parquet")
    spark.createDataFrame(
        [(ITEMS, "mysql", "shop", None, "items", ["id"])],
        "topic STRING, connector STRING, db STRING, schema_name STRING, table_name STRING, key_columns ARRAY<STRING>",
    ).write.parquet(f"{folder}/capture_sources.parquet")
    out = {(r.partition, r.offset): json.loads(r.value) for r in changes_to_json(spark, folder).collect()}
    for _, p, o, _, _, value in rows:
        want = json.loads(value)
        assert out[(p, o)] == want
    assert len(out) == 5


def test_retract_printer_prints_every_row(spark, data_dir):
    import os

    from tidemark.plans.retract import print_sink, start_retract_printer

    folder = os.path.join(data_dir, "sf0.001")
    printed = []
    start_retract_printer(spark, folder, table="items", out=printed.append).awaitTermination()
    assert sorted(printed) == sorted(r.line for r in print_sink(spark, folder).collect())
    assert printed and all(p.startswith(("(true,+I[", "(true,+U[", "(false,-U[", "(false,-D[")) for p in printed)
