"""Schema versions from DDL events and images read under the schema in force (made-up rows)."""

import json

from changelog_rows import mysql_event, sqlserver_event, write_log
from tidemark.plans.schema_evolution import apply_schema_changes, schema_versions

TOPIC = "mysqlsrv.eu1_test.items_01"


def _ddl(text, file_no, pos):
    source = {"connector": "mysql", "db": "eu1_test", "table": "items_01",
              "file": f"mysql-bin.{file_no:06d}", "pos": pos, "row": 0}
    return json.dumps({"source": source, "ddl": text})


def test_images_follow_the_schema_in_force(spark, tmp_path):
    folder = str(tmp_path)
    rows = [
        (TOPIC, 0, 1, 0, None, mysql_event("c", None, {"id": 1, "a": 1, "t_modified": "x"}, "eu1_test", "items_01", 1, 10)),
        (TOPIC, 0, 2, 1, None, _ddl("ALTER TABLE items_01 ADD COLUMN b INT", 1, 20)),
        (TOPIC, 0, 3, 2, None, mysql_event("u", {"id": 1, "a": 1, "t_modified": "x"},
                                            {"id": 1, "a": 2, "t_modified": "y", "b": 7}, "eu1_test", "items_01", 1, 30)),
        (TOPIC, 0, 4, 3, None, _ddl("ALTER TABLE items_01 MODIFY COLUMN t_modified VARCHAR(64)", 2, 5)),
        (TOPIC, 0, 5, 4, None, _ddl("CREATE INDEX idx ON items_01 (a)", 2, 6)),
        (TOPIC, 0, 6, 5, None, mysql_event("d", {"id": 1, "a": 2, "t_modified": "y", "b": 7}, None, "eu1_test", "items_01", 2, 9)),
    ]
    write_log(spark, folder, rows)
    spark.createDataFrame(
        [(TOPIC, "mysql", "eu1_test", None, "items_01", ["id"])],
        "topic STRING, connector STRING, db STRING, schema_name STRING, table_name STRING, key_columns ARRAY<STRING>",
    ).write.parquet(f"{folder}/capture_sources.parquet")
    got = {r.offset: r for r in apply_schema_changes(spark, folder).collect()}
    assert sorted(got) == [1, 3, 6]
    assert (got[1].schema_version, got[1].schema) == (0, "id INT, a INT, t_modified STRING")
    assert (got[3].schema_version, got[3].schema) == (1, "id INT, a INT, t_modified STRING, b INT")
    assert dict(got[3].image) == {"id": "1", "a": "2", "t_modified": "y", "b": "7"}
    assert (got[6].schema_version, got[6].schema) == (2, "id INT, a INT, t_modified VARCHAR(64), b INT")
    assert dict(got[1].image) == {"id": "1", "a": "1", "t_modified": "x"}


def test_sql_server_tables_follow_their_own_ddl(spark, tmp_path):
    folder = str(tmp_path)
    items, other = "mssqlsrv.shop.dbo.items", "mysqlsrv.shop.items"

    def lsn(n):
        return f"0000002A:{n:08X}:0003"

    def ddl(text, n):
        source = {"connector": "sqlserver", "db": "shop", "schema": "dbo", "table": "items",
                  "commit_lsn": lsn(n), "change_lsn": lsn(n), "event_serial_no": 1}
        return json.dumps({"source": source, "ddl": text})

    old, new = {"id": 1, "a": 1, "t_modified": "x"}, {"id": 1, "a": 2, "t_modified": "y", "note": "n"}
    rows = [
        (items, 0, 1, 0, None, sqlserver_event("r", None, old, lsn(0))),
        (items, 0, 2, 1, None, sqlserver_event("c", None, new, lsn(30), lsn(30), 1)),  # arrives before the DDL events
        (items, 0, 3, 2, None, sqlserver_event("c", None, old, lsn(9), lsn(9), 1)),
        ("mssqlsrv.shop", 0, 4, 3, None, ddl("ALTER TABLE items ADD note VARCHAR(40)", 10)),
        ("mssqlsrv.shop", 0, 5, 4, None, ddl("ALTER TABLE items ADD CONSTRAINT c UNIQUE (id)", 11)),
        ("mssqlsrv.shop", 0, 6, 5, None, ddl("ALTER TABLE items ALTER COLUMN a BIGINT", 20)),
        ("mssqlsrv.shop", 0, 7, 6, None, ddl("ALTER TABLE items DROP COLUMN note", 40)),
        (items, 0, 8, 7, None, sqlserver_event("u", new, new, lsn(15), lsn(15), 2)),
        (items, 0, 9, 8, None, sqlserver_event("d", new, None, lsn(41), lsn(41), 1)),
        (other, 0, 10, 9, None, mysql_event("c", None, old, "shop", "items", 7, 10)),
        ("mysqlsrv.shop.not_captured", 0, 11, 10, None, mysql_event("c", None, old, "shop", "not_captured", 7, 11)),
    ]
    write_log(spark, folder, rows)
    spark.createDataFrame(
        [(items, "sqlserver", "shop", "dbo", "items", []), (other, "mysql", "shop", None, "items", ["id"])],
        "topic STRING, connector STRING, db STRING, schema_name STRING, table_name STRING, key_columns ARRAY<STRING>",
    ).write.parquet(f"{folder}/capture_sources.parquet")
    got = {r.offset: (r.schema_version, r.schema, dict(r.image)) for r in apply_schema_changes(spark, folder).collect()}
    as_text = {k: str(v) for k, v in new.items()}
    start = "id INT, a INT, t_modified STRING"
    first = (0, start, {k: str(v) for k, v in old.items()})
    assert got == {
        1: first,
        3: first,
        8: (1, f"{start}, note VARCHAR(40)", as_text),
        2: (2, "id INT, a BIGINT, t_modified STRING, note VARCHAR(40)", as_text),
        9: (3, "id INT, a BIGINT, t_modified STRING", {k: v for k, v in as_text.items() if k != "note"}),
        10: first,
    }


def test_events_are_read_and_moved_once(spark, data_dir, capsys):
    apply_schema_changes(spark, f"{data_dir}/sf0.001").explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1  # the schema versions are a small table by then


def test_each_version_lists_the_columns_in_force(spark):
    steps = [("ADD", "b", "INT"), ("MODIFY", "a", "BIGINT"), ("DROP", "t_modified", ""), ("MODIFY", "b", "DECIMAL(10, 2)"), ("DROP", "b", ""), ("ADD", "b", "TEXT")]
    rows = [(TOPIC, pos, *step) for pos, step in enumerate(steps)]
    actions = spark.createDataFrame(rows, "topic string, seq long, action string, column string, type string")
    got = {r.version: r for r in schema_versions(actions).collect()}
    assert [got[k].schema_text for k in range(1, 7)] == [
        "id INT, a INT, t_modified STRING, b INT",
        "id INT, a BIGINT, t_modified STRING, b INT",
        "id INT, a BIGINT, b INT",
        "id INT, a BIGINT, b DECIMAL(10, 2)",
        "id INT, a BIGINT",
        "id INT, a BIGINT, b TEXT",
    ]
    assert [(got[k].from_seq, got[k].to_seq) for k in range(1, 7)] == [(k, k + 1 if k < 5 else None) for k in range(6)]
    assert got[5].columns == ["id", "a"]
