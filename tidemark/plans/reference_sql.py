"""Independent SQL statements (DuckDB dialect) of what the jobs return.

Each statement restates a job's definition directly over the landed tables
(registered as views under their names) with plain window functions, so it
serves as a test oracle for the Spark jobs, which are built differently
(associative aggregates, per-file buckets, lake commits).
"""

from __future__ import annotations

#: Start of lake commit 1 (2026-03-02 00:00 UTC) in epoch milliseconds.
_LAKE_START_MS = 1772409600000
#: 2026-03-09 12:00 Asia/Shanghai in epoch milliseconds.
_AS_OF_MS = 1773028800000

# Valid events: distinct messages whose value is a JSON object without DDL and with op r/c/u/d.
_VALID = r"""
msg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, CAST(value AS JSON) AS j
  FROM msg
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'),
ev AS (
  SELECT topic, "partition", "offset", "timestamp", key,
         j->>'op' AS op,
         CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before' END AS b,
         CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after' END AS a,
         CAST(j->>'ts_ms' AS BIGINT) AS ts_ms,
         CAST(j->'source'->>'ts_ms' AS BIGINT) AS source_ts_ms,
         j->'source'->>'connector' AS connector,
         j->'source'->>'db' AS db,
         j->'source'->>'schema' AS "schema",
         j->'source'->>'table' AS "table",
         j->'source'->>'file' AS file,
         CASE WHEN coalesce(j->'source'->>'file', '') = '' THEN 0
              ELSE TRY_CAST(regexp_extract(j->'source'->>'file', '(\d+)$', 1) AS INTEGER) END AS file_no,
         CAST(j->'source'->>'pos' AS BIGINT) AS pos,
         CAST(j->'source'->>'row' AS INTEGER) AS "row",
         j->'source'->>'commit_lsn' AS commit_lsn,
         j->'source'->>'change_lsn' AS change_lsn,
         CAST(j->'source'->>'event_serial_no' AS BIGINT) AS event_serial_no
  FROM parsed
  WHERE (j->>'ddl') IS NULL AND j->>'op' IN ('r', 'c', 'u', 'd'))"""

# Users events with the chosen image flat, ts as Asia/Shanghai wall clock, a global
# position rank `ord`, and the arrival commit.
_USERS = _VALID + f""",
u AS (
  SELECT *, CASE WHEN op = 'd' THEN b ELSE a END AS img
  FROM ev WHERE topic = 'mysqlsrv.shop.users'),
uf AS (
  SELECT "partition", "offset", "timestamp", op, file_no, pos, "row", ts_ms, source_ts_ms, b, a,
         img->>'uuid' AS uuid, img->>'name' AS name, TRY_CAST(img->>'age' AS INTEGER) AS age,
         TRY_CAST(replace(img->>'ts', 'Z', '') AS TIMESTAMP) + INTERVAL 8 HOUR AS ts,
         img->>'part' AS part,
         row_number() OVER (ORDER BY (op <> 'r'), file_no, pos, "row", "partition", "offset") AS ord,
         CAST(floor((epoch_ms("timestamp") - {_LAKE_START_MS}) / 3600000) AS INTEGER) + 1 AS "commit"
  FROM u)"""

_USERS_COLS = "uuid, name, age, ts, part"


def _lake(where: str) -> str:
    """Lake rule over users events matching ``where``: delete discards lower positions,
    greatest ts wins (null lowest), ties to the greater position."""
    return _USERS + f""",
lk AS (
  SELECT *, max(CASE WHEN op = 'd' THEN ord END) OVER (PARTITION BY uuid) AS last_del
  FROM uf WHERE {where}),
win AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ts IS NULL, ts DESC, ord DESC) AS rn
  FROM lk WHERE op <> 'd' AND (last_del IS NULL OR ord > last_del))"""


#: The users snapshot as commit 0, then log events after its position, merged by the lake rule.
SNAPSHOT_STREAM_SQL = f"""
WITH {_USERS},
start AS (
  SELECT CAST(regexp_extract(snapshot_file, '(\\d+)$', 1) AS INTEGER) AS f, snapshot_pos AS p
  FROM capture_sources WHERE topic = 'mysqlsrv.shop.users'),
versions AS (
  SELECT uuid, name, age, ts, part, 'r' AS op, 0 AS ord, 0 AS "commit" FROM user_snapshot
  UNION ALL
  SELECT uuid, name, age, ts, part, op, ord, "commit" FROM uf, start
  WHERE op <> 'r' AND (file_no, pos, "row") > (f, p, 0) AND "commit" > 0),
lk AS (
  SELECT *, max(CASE WHEN op = 'd' THEN ord END) OVER (PARTITION BY uuid) AS last_del FROM versions),
win AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ts IS NULL, ts DESC, ord DESC) AS rn
  FROM lk WHERE op <> 'd' AND (last_del IS NULL OR ord > last_del))
SELECT uuid, name, age, ts, part, "commit" FROM win WHERE rn = 1"""


#: Users per part as of every commit, each found by merging all events up to it.
PART_COUNTS_SQL = f"""
WITH {_USERS},
commits AS (SELECT DISTINCT "commit" AS n FROM uf),
lk AS (
  SELECT uf.*, n, max(CASE WHEN op = 'd' THEN ord END) OVER (PARTITION BY uuid, n) AS last_del
  FROM uf JOIN commits ON "commit" <= n),
win AS (
  SELECT *, row_number() OVER (PARTITION BY uuid, n ORDER BY ts IS NULL, ts DESC, ord DESC) AS rn
  FROM lk WHERE op <> 'd' AND (last_del IS NULL OR ord > last_del))
SELECT n AS "commit", part, count(*) AS users, avg(age) AS avg_age FROM win WHERE rn = 1 GROUP BY n, part"""


def _mirror(where: str) -> str:
    return _USERS + f""",
mr AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ord DESC) AS rn FROM uf WHERE {where})"""


MIRROR_SQL = "WITH " + _mirror("TRUE") + f"\nSELECT {_USERS_COLS} FROM mr WHERE rn = 1 AND op <> 'd'"

USERS_AS_OF_TIME_SQL = (
    "WITH "
    + _mirror(f"op = 'r' OR source_ts_ms <= {_AS_OF_MS}")
    + f"\nSELECT {_USERS_COLS} FROM mr WHERE rn = 1 AND op <> 'd'"
)

LAKE_ALL_SQL = "WITH " + _lake("TRUE") + f"\nSELECT {_USERS_COLS} FROM win WHERE rn = 1"
LAKE_AS_OF_120_SQL = "WITH " + _lake('"commit" <= 120') + f"\nSELECT {_USERS_COLS} FROM win WHERE rn = 1"
LAKE_AS_OF_119_SQL = "WITH " + _lake('"commit" <= 119') + f"\nSELECT {_USERS_COLS} FROM win WHERE rn = 1"

SYNC_CATALOG_SQL = (
    "WITH "
    + _lake('"commit" <= 120')
    + f""",
ro AS (
  SELECT *, max(CASE WHEN op = 'd' THEN ord END) OVER (PARTITION BY uuid) AS last_del2 FROM uf WHERE "commit" <= 119),
ro_win AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ts IS NULL, ts DESC, ord DESC) AS rn2
  FROM ro WHERE op <> 'd' AND (last_del2 IS NULL OR ord > last_del2))
SELECT 'rt' AS form, {_USERS_COLS} FROM win WHERE rn = 1
UNION ALL
SELECT 'ro' AS form, {_USERS_COLS} FROM ro_win WHERE rn2 = 1"""
)

COMPACT_SQL = (
    "WITH "
    + _USERS
    + f""",
c AS (SELECT * FROM uf WHERE "commit" <= 120),
d AS (
  SELECT uuid, arg_max(file_no, ord) AS del_file_no, arg_max(pos, ord) AS del_pos,
         arg_max("row", ord) AS del_row, max(ord) AS last_del
  FROM c WHERE op = 'd' GROUP BY uuid),
w AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.uuid ORDER BY c.ts IS NULL, c.ts DESC, c.ord DESC) AS rn
  FROM c LEFT JOIN d USING (uuid)
  WHERE c.op <> 'd' AND (d.last_del IS NULL OR c.ord > d.last_del)),
keys AS (SELECT DISTINCT uuid FROM c)
SELECT k.uuid, w.name, w.age, w.ts, w.part, w.uuid IS NULL AS deleted,
       w.file_no AS win_file_no, w.pos AS win_pos, w."row" AS win_row,
       d.del_file_no, d.del_pos, d.del_row
FROM keys k LEFT JOIN (SELECT * FROM w WHERE rn = 1) w USING (uuid) LEFT JOIN d USING (uuid)"""
)

READ_INCREMENTAL_SQL = (
    "WITH "
    + _lake('"commit" <= 48')
    + f""",
touched AS (SELECT DISTINCT uuid FROM uf WHERE "commit" > 24 AND "commit" <= 48),
cur AS (SELECT * FROM win WHERE rn = 1)
SELECT t.uuid, cur.name, cur.age, cur.ts, cur.part, cur.uuid IS NULL AS deleted
FROM touched t LEFT JOIN cur USING (uuid)"""
)

_ROW_KINDS = """
  SELECT "partition", "offset", 0 AS pos, '+I' AS kind, a AS img FROM {src} WHERE op IN ('r', 'c')
  UNION ALL SELECT "partition", "offset", 0, '-U', b FROM {src} WHERE op = 'u'
  UNION ALL SELECT "partition", "offset", 1, '+U', a FROM {src} WHERE op = 'u'
  UNION ALL SELECT "partition", "offset", 0, '-D', b FROM {src} WHERE op = 'd'"""

_USERS_IMG_COLS = """img->>'uuid' AS uuid, img->>'name' AS name, TRY_CAST(img->>'age' AS INTEGER) AS age,
       TRY_CAST(replace(img->>'ts', 'Z', '') AS TIMESTAMP) + INTERVAL 8 HOUR AS ts, img->>'part' AS part"""

READ_CHANGELOG_SQL = (
    "WITH "
    + _USERS
    + """,
rng AS (SELECT * FROM uf WHERE "commit" > 24 AND "commit" <= 48),
rk AS ("""
    + _ROW_KINDS.format(src="rng")
    + f""")
SELECT "partition", "offset", pos, kind, {_USERS_IMG_COLS} FROM rk"""
)

USERS_RETRACT_SQL = (
    "WITH "
    + _USERS
    + """,
rk AS ("""
    + _ROW_KINDS.format(src="uf")
    + f""")
SELECT "partition", "offset", pos, kind, kind IN ('+I', '+U') AS is_add, {_USERS_IMG_COLS} FROM rk"""
)

_ITEMS = _VALID + """,
it AS (SELECT * FROM ev WHERE topic = 'mssqlsrv.shop.dbo.items')"""

ITEMS_RETRACT_SQL = (
    "WITH "
    + _ITEMS
    + """,
rk AS ("""
    + _ROW_KINDS.format(src="it")
    + """)
SELECT "partition", "offset", pos, kind, kind IN ('+I', '+U') AS is_add,
       TRY_CAST(img->>'id' AS INTEGER) AS id, TRY_CAST(img->>'a' AS INTEGER) AS a, img->>'t_modified' AS t_modified
FROM rk"""
)

KEYLESS_ITEMS_SQL = (
    "WITH "
    + _ITEMS
    + """,
signed AS (
  SELECT a AS img, 1 AS s FROM it WHERE op IN ('r', 'c', 'u')
  UNION ALL SELECT b, -1 FROM it WHERE op IN ('u', 'd'))
SELECT TRY_CAST(img->>'id' AS INTEGER) AS id, TRY_CAST(img->>'a' AS INTEGER) AS a,
       img->>'t_modified' AS t_modified, CAST(sum(s) AS BIGINT) AS copies
FROM signed GROUP BY ALL HAVING sum(s) > 0"""
)

SHARD_ITEMS_SQL = (
    "WITH "
    + _VALID
    + """,
s AS (
  SELECT *, CASE WHEN op = 'd' THEN b ELSE a END AS img FROM ev
  WHERE connector = 'mysql' AND starts_with("table", 'items_')),
sf AS (
  SELECT *, TRY_CAST(img->>'id' AS INTEGER) AS id,
         row_number() OVER (PARTITION BY db, "table", TRY_CAST(img->>'id' AS INTEGER)
                            ORDER BY (op <> 'r') DESC, file_no DESC, pos DESC, "row" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM s)
SELECT db, "table", id, TRY_CAST(img->>'a' AS INTEGER) AS a, img->>'t_modified' AS t_modified
FROM sf WHERE rn = 1 AND op <> 'd'"""
)

_START = """
st AS (
  SELECT CASE WHEN coalesce(snapshot_file, '') = '' THEN 0
              ELSE TRY_CAST(regexp_extract(snapshot_file, '(\\d+)$', 1) AS INTEGER) END AS sf, snapshot_pos AS sp
  FROM capture_sources WHERE topic = 'mysqlsrv.shop.users'),
after_start AS (
  SELECT uf.* FROM uf, st
  WHERE uf.op <> 'r' AND (uf.file_no > st.sf OR (uf.file_no = st.sf AND (uf.pos > st.sp OR (uf.pos = st.sp AND uf."row" > 0)))))"""

STARTUP_INITIAL_SQL = (
    "WITH "
    + _USERS
    + ","
    + _START
    + f"""
SELECT 'r' AS op, 0 AS file_no, CAST(0 AS BIGINT) AS pos, 0 AS "row", {_USERS_COLS} FROM user_snapshot
UNION ALL
SELECT op, file_no, pos, "row", {_USERS_COLS} FROM after_start"""
)

STARTUP_LATEST_SQL = (
    "WITH " + _USERS + "," + _START + f"""
SELECT op, file_no, pos, "row", {_USERS_COLS} FROM after_start"""
)

APPLY_DELETES_SQL = (
    "WITH "
    + _USERS
    + ","
    + _START
    + f"""
SELECT {_USERS_COLS} FROM user_snapshot
WHERE uuid NOT IN (SELECT uuid FROM after_start WHERE op = 'd' AND uuid IS NOT NULL)"""
)

SNAPSHOT_HANDOVER_SQL = (
    "WITH "
    + _USERS
    + ","
    + _START
    + f""",
upto AS (SELECT uf.* FROM uf WHERE uf.uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM after_start x WHERE x.ord = uf.ord)),
rp AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ord DESC) AS rn FROM upto),
replay AS (SELECT {_USERS_COLS} FROM rp WHERE rn = 1 AND op <> 'd')
SELECT coalesce(s.uuid, r.uuid) AS uuid, s.uuid IS NOT NULL AS in_snapshot, r.uuid IS NOT NULL AS in_replay
FROM user_snapshot s FULL OUTER JOIN replay r ON s.uuid = r.uuid
WHERE s.uuid IS NULL OR r.uuid IS NULL
   OR s.name IS DISTINCT FROM r.name OR s.age IS DISTINCT FROM r.age
   OR s.ts IS DISTINCT FROM r.ts OR s.part IS DISTINCT FROM r.part"""
)

LATE_CHANGES_SQL = (
    "WITH "
    + _USERS
    + """,
v AS (SELECT *, lag(ts) OVER (PARTITION BY uuid ORDER BY ord) AS prev_ts FROM uf WHERE op <> 'd')
SELECT "partition", "offset", uuid, ts, prev_ts FROM v WHERE ts < prev_ts"""
)

HISTORY_SQL = (
    "WITH "
    + _USERS
    + f""",
h AS (
  SELECT *, make_timestamp(source_ts_ms * 1000) AS valid_from,
         lead(make_timestamp(source_ts_ms * 1000)) OVER (PARTITION BY uuid ORDER BY ord) AS valid_to,
         lead(ord) OVER (PARTITION BY uuid ORDER BY ord) AS next_ord
  FROM uf)
SELECT "partition", "offset", {_USERS_COLS}, valid_from, valid_to, next_ord IS NULL AS is_current
FROM h WHERE op <> 'd'"""
)

DELETE_AUDIT_SQL = (
    "WITH "
    + _USERS
    + f""",
lc AS (SELECT uuid, max(ord) AS last_c FROM uf WHERE op = 'c' GROUP BY uuid)
SELECT "partition", "offset", {_USERS_COLS}, make_timestamp(source_ts_ms * 1000) AS deleted_at,
       coalesce(lc.last_c > uf.ord, false) AS reinserted
FROM uf LEFT JOIN lc USING (uuid) WHERE op = 'd'"""
)

NORMALIZE_TIMES_SQL = (
    "WITH "
    + _USERS
    + """
SELECT "partition", "offset", ts, make_timestamp(source_ts_ms * 1000) AS source_time,
       make_timestamp(ts_ms * 1000) AS event_time
FROM uf"""
)

CONFORM_TRIM_SQL = (
    "WITH "
    + _USERS
    + """
SELECT "partition", "offset", substr(uuid, 1, 20) AS uuid, substr(name, 1, 10) AS name, age, ts,
       substr(part, 1, 20) AS part
FROM uf"""
)

CONFORM_REJECT_SQL = (
    "WITH "
    + _USERS
    + """
SELECT "partition", "offset", uuid, 'uuid' AS column_name, length(uuid) AS length FROM uf WHERE length(uuid) > 20
UNION ALL SELECT "partition", "offset", uuid, 'name', length(name) FROM uf WHERE length(name) > 10
UNION ALL SELECT "partition", "offset", uuid, 'part', length(part) FROM uf WHERE length(part) > 20"""
)

LAKE_VS_MIRROR_SQL = (
    "WITH "
    + _lake("TRUE")
    + f""",
mr AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ord DESC) AS rn3 FROM uf),
lake AS (SELECT {_USERS_COLS} FROM win WHERE rn = 1),
mirror AS (SELECT {_USERS_COLS} FROM mr WHERE rn3 = 1 AND op <> 'd')
SELECT coalesce(l.uuid, m.uuid) AS uuid, l.uuid IS NOT NULL AS in_lake, m.uuid IS NOT NULL AS in_mirror,
       l.ts AS lake_ts, m.ts AS mirror_ts
FROM lake l FULL OUTER JOIN mirror m ON l.uuid = m.uuid
WHERE l.uuid IS NULL OR m.uuid IS NULL OR l.name IS DISTINCT FROM m.name OR l.age IS DISTINCT FROM m.age
   OR l.ts IS DISTINCT FROM m.ts OR l.part IS DISTINCT FROM m.part"""
)

LAKE_COMMIT_HISTORY_SQL = (
    "WITH "
    + _USERS
    + """,
cs AS (SELECT range::INTEGER AS n FROM range(1, (SELECT max("commit") FROM uf) + 1)),
st AS (
  SELECT cs.n, uf.uuid,
         max(CASE WHEN uf.op = 'd' THEN uf.ord END) AS ld,
         max(CASE WHEN uf.op <> 'd' THEN uf.ord END) AS lv
  FROM cs JOIN uf ON uf."commit" <= cs.n GROUP BY cs.n, uf.uuid),
live AS (SELECT n, count(*) AS live_keys FROM st WHERE lv IS NOT NULL AND (ld IS NULL OR lv > ld) GROUP BY n),
touched AS (SELECT "commit" AS n, count(DISTINCT uuid) AS touched_keys FROM uf GROUP BY 1)
SELECT cs.n AS "commit", CAST(coalesce(t.touched_keys, 0) AS BIGINT) AS touched_keys,
       CAST(coalesce(l.live_keys, 0) AS BIGINT) AS live_keys
FROM cs LEFT JOIN touched t USING (n) LEFT JOIN live l USING (n)"""
)

RESUME_AFTER_STOP_SQL = (
    "WITH "
    + _USERS
    + """
SELECT "commit", count(*) AS events FROM uf GROUP BY 1"""
)

REJECT_BAD_EVENTS_SQL = """
WITH msg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log WHERE value IS NOT NULL),
k AS (
  SELECT *, json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT' AS is_obj FROM msg)
SELECT topic, "partition", "offset",
       CASE WHEN NOT is_obj THEN 'malformed' ELSE 'unknown_op' END AS reason, value
FROM k
WHERE NOT is_obj
   OR ((CAST(value AS JSON)->>'ddl') IS NULL AND coalesce(CAST(value AS JSON)->>'op', '') NOT IN ('r', 'c', 'u', 'd'))"""

USERS_LAKE_REJECTS_SQL = (
    "SELECT * FROM (" + REJECT_BAD_EVENTS_SQL + ") WHERE topic = 'mysqlsrv.shop.users'"
)

DEDUPE_REDELIVERED_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
FROM change_log"""

SCHEMA_CHANGES_SQL = r"""
WITH msg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log
             WHERE value IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'),
j AS (SELECT CAST(value AS JSON) AS j FROM msg)
SELECT j->'source'->>'db' AS db, j->'source'->>'table' AS "table",
       CASE WHEN coalesce(j->'source'->>'file', '') = '' THEN 0
            ELSE TRY_CAST(regexp_extract(j->'source'->>'file', '(\d+)$', 1) AS INTEGER) END AS file_no,
       CAST(j->'source'->>'pos' AS BIGINT) AS pos, j->>'ddl' AS ddl
FROM j WHERE (j->>'ddl') IS NOT NULL"""

CAPTURE_TABLES_SQL = "WITH " + _VALID + """
SELECT topic, "partition", "offset", db, "table", op FROM ev
WHERE db IN ('shop', 'eu1_test')
  AND (CASE WHEN "schema" IS NULL THEN db || '.' || "table" ELSE db || '.' || "schema" || '.' || "table" END)
      IN ('shop.users', 'eu1_test.items_00')"""

CAPTURE_SHARDS_SQL = "WITH " + _VALID + r"""
SELECT topic, "partition", "offset", db, "table",
       TRY_CAST((CASE WHEN op = 'd' THEN b ELSE a END)->>'id' AS INTEGER) AS id, op
FROM ev
WHERE connector = 'mysql' AND regexp_full_match(db, '[a-zA-Z\d]+_test')
  AND regexp_full_match(db || '.' || "table", '[a-zA-Z\d]+_test.items_[0-9][0-9]')"""

DEDUPE_BY_POSITION_SQL = "WITH " + _VALID + """,
lg AS (
  SELECT *, row_number() OVER (
    PARTITION BY db, "schema", "table", file, pos, "row", commit_lsn, change_lsn, event_serial_no
    ORDER BY "partition", "offset") AS rn
  FROM ev WHERE op <> 'r')
SELECT topic, "partition", "offset", op FROM ev WHERE op = 'r'
UNION ALL
SELECT topic, "partition", "offset", op FROM lg WHERE rn = 1"""

TOPIC_PARTITION_PROGRESS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, max("timestamp") AS last_arrival
FROM m GROUP BY topic, "partition" """

CHANGE_COUNTS_SQL = "WITH " + _VALID + """
SELECT db, "schema", "table", make_timestamp((source_ts_ms // 3600000) * 3600000 * 1000) AS hour, op,
       count(*) AS events
FROM ev GROUP BY ALL"""

HOT_KEYS_SQL = "WITH " + _VALID + """,
c AS (SELECT topic, key, count(*) AS events FROM ev WHERE key IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY events DESC, topic, key) AS INTEGER) AS rank, topic, key, events
FROM c ORDER BY events DESC, topic, key LIMIT 10"""

BUCKET_BY_HOUR_SQL = """
SELECT line_no, strftime(arrival, '%Y-%m-%d--%H') AS bucket FROM text_lines"""

ROLL_BY_INACTIVITY_SQL = """
WITH b AS (
  SELECT line_no, arrival, strftime(arrival, '%Y-%m-%d--%H') AS bucket FROM text_lines),
g AS (
  SELECT *, CASE WHEN arrival - lag(arrival) OVER (PARTITION BY bucket ORDER BY arrival, line_no)
                      >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS brk
  FROM b)
SELECT line_no, bucket,
       CAST(sum(brk) OVER (PARTITION BY bucket ORDER BY arrival, line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS part_no
FROM g"""

LINE_SCAN_SQL = "SELECT line_no, arrival, value FROM text_lines"

TOPIC_SCAN_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM topic_records WHERE topic = 'app-events'"""

ARRIVAL_RATE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log)
SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, count(*) AS messages
FROM m GROUP BY ALL"""

PROJECT_CHANGES_SQL = "WITH " + _USERS + """
SELECT "partition", "offset", op,
       CASE WHEN b IS NOT NULL THEN {'uuid': b->>'uuid', 'age': TRY_CAST(b->>'age' AS INTEGER)} END AS "before",
       CASE WHEN a IS NOT NULL THEN {'uuid': a->>'uuid', 'age': TRY_CAST(a->>'age' AS INTEGER)} END AS "after"
FROM uf"""

SQLSERVER_ITEM_CHANGES_SQL = "WITH " + _ITEMS + """
SELECT "partition", "offset", op, commit_lsn, change_lsn, event_serial_no,
       CASE WHEN b IS NOT NULL THEN {'id': TRY_CAST(b->>'id' AS INTEGER), 'a': TRY_CAST(b->>'a' AS INTEGER),
                                     't_modified': b->>'t_modified'} END AS "before",
       CASE WHEN a IS NOT NULL THEN {'id': TRY_CAST(a->>'id' AS INTEGER), 'a': TRY_CAST(a->>'a' AS INTEGER),
                                     't_modified': a->>'t_modified'} END AS "after"
FROM it"""

def _users_struct(img: str) -> str:
    return (
        f"CASE WHEN {img} IS NOT NULL THEN {{'uuid': {img}->>'uuid', 'name': {img}->>'name', "
        f"'age': TRY_CAST({img}->>'age' AS INTEGER), "
        f"'ts': TRY_CAST(replace({img}->>'ts', 'Z', '') AS TIMESTAMP) + INTERVAL 8 HOUR, "
        f"'part': {img}->>'part'}} END"
    )


def _items_struct(img: str) -> str:
    return (
        f"CASE WHEN {img} IS NOT NULL THEN {{'id': TRY_CAST({img}->>'id' AS INTEGER), "
        f"'a': TRY_CAST({img}->>'a' AS INTEGER), 't_modified': {img}->>'t_modified'}} END"
    )


USERS_CHANGES_SQL = "WITH " + _USERS + f"""
SELECT "partition", "offset", op, file_no, pos, "row", ts_ms,
       {_users_struct('b')} AS "before", {_users_struct('a')} AS "after"
FROM uf"""

SHARD_ITEM_CHANGES_SQL = "WITH " + _VALID + f"""
SELECT topic, "partition", "offset", db, "table", op, file_no, pos, "row",
       {_items_struct('b')} AS "before", {_items_struct('a')} AS "after"
FROM ev WHERE connector = 'mysql' AND starts_with("table", 'items_')"""

SNAPSHOT_SCAN_SQL = """
SELECT 'r' AS op, NULL AS "before", {'uuid': uuid, 'name': name, 'age': age, 'ts': ts, 'part': part} AS "after"
FROM user_snapshot"""

BY_QUERY: dict[str, str] = {
    "users_changes": USERS_CHANGES_SQL,
    "shard_item_changes": SHARD_ITEM_CHANGES_SQL,
    "snapshot_scan": SNAPSHOT_SCAN_SQL,
    "project_changes": PROJECT_CHANGES_SQL,
    "sqlserver_item_changes": SQLSERVER_ITEM_CHANGES_SQL,
    "line_scan": LINE_SCAN_SQL,
    "topic_scan": TOPIC_SCAN_SQL,
    "arrival_rate_per_minute": ARRIVAL_RATE_SQL,
    "materialize_users_mirror": MIRROR_SQL,
    "users_as_of_time": USERS_AS_OF_TIME_SQL,
    "users_retract_stream": USERS_RETRACT_SQL,
    "sqlserver_items_retract_stream": ITEMS_RETRACT_SQL,
    "materialize_keyless_items": KEYLESS_ITEMS_SQL,
    "keyless_items_stream_counts": KEYLESS_ITEMS_SQL,
    "materialize_shard_items": SHARD_ITEMS_SQL,
    "startup_initial": STARTUP_INITIAL_SQL,
    "startup_latest": STARTUP_LATEST_SQL,
    "apply_deletes": APPLY_DELETES_SQL,
    "snapshot_handover_check": SNAPSHOT_HANDOVER_SQL,
    "late_changes": LATE_CHANGES_SQL,
    "users_history_versions": HISTORY_SQL,
    "delete_audit": DELETE_AUDIT_SQL,
    "normalize_times": NORMALIZE_TIMES_SQL,
    "conform_trim": CONFORM_TRIM_SQL,
    "conform_reject": CONFORM_REJECT_SQL,
    "reject_bad_events": REJECT_BAD_EVENTS_SQL,
    "dedupe_redelivered": DEDUPE_REDELIVERED_SQL,
    "schema_changes": SCHEMA_CHANGES_SQL,
    "capture_tables": CAPTURE_TABLES_SQL,
    "capture_shards": CAPTURE_SHARDS_SQL,
    "dedupe_by_position": DEDUPE_BY_POSITION_SQL,
    "topic_partition_progress": TOPIC_PARTITION_PROGRESS_SQL,
    "change_counts_per_table_hour": CHANGE_COUNTS_SQL,
    "hot_keys_topk": HOT_KEYS_SQL,
    "bucket_by_hour": BUCKET_BY_HOUR_SQL,
    "roll_by_inactivity": ROLL_BY_INACTIVITY_SQL,
}
