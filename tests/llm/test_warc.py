import hashlib

from tidemark.llm import warc


def test_records_come_back_whole(spark, tmp_path):
    shared, long = "<p>é</p>" * 200, "x\r\n\r\nWARC/1.1\r\n" * 5000
    pages = [(1, "http://a", shared), (2, None, shared), (3, "http://c d\n", shared), (3, "http://c", shared), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (8, "u", long), (None, "u", shared)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    chunks = warc.with_revisits(warc.chunked(table, 1000))
    assert chunks.where("length(chunk) > 1000").count() == 0
    rows = warc.read_archives(warc.write_archives(chunks, str(tmp_path / "w")), 700).collect()
    payloads = {}
    for r in sorted(rows, key=lambda r: r.chunk_no):
        if r.record_type == "response" and r.record_id not in (None, 3):
            payloads[r.record_id] = payloads.get(r.record_id, b"") + r.chunk
            assert (r.payload_bytes, r.payload_digest) == (len(payloads[r.record_id]), hashlib.sha1(payloads[r.record_id]).hexdigest())
    assert payloads == {i: (h or "").encode() for i, _, h in pages if i and i > 3}
    full = (len(shared.encode()), hashlib.sha1(shared.encode()).hexdigest())
    ends = sorted((r.record_id or 0, r.record_type, r.refers_to) for r in rows if r.is_last and (r.payload_bytes, r.payload_digest) == full)
    assert ends == [(0, "response", None), (1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (3, "response", None)]
    assert warc.read_archives(warc.write_archives(chunks.limit(0), str(tmp_path / "none"))).count() == 0


def test_only_chunks_are_joined_and_sorted(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"{i % 7} é\n" * 900) for i in range(40)], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # so that the join deals the chunks out
    try:
        chunks = warc.with_revisits(warc.chunked(pages, 100))
        node = chunks._jdf.queryExecution().optimizedPlan()
        while node.nodeName() != "Join":
            node = node.children().apply(0)
        assert "chunk#" in node.output().mkString(" ") and "payload" not in node.output().mkString(" ")
        rows = warc.read_archives(warc.write_archives(chunks, str(tmp_path / "w"))).where("is_last").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want = {i: hashlib.sha1((f"{i % 7} é\n" * 900).encode()).hexdigest() for i in range(40)}
    assert {r.record_id: r.payload_digest for r in rows} == want
    assert sorted(r.record_id for r in rows if r.record_type == "response") == list(range(33, 40))


def test_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.archived_pages(spark, f"{data_dir}/sf0.01").collect()}
    assert got == {p.page_id: (len((p.html or "").encode()), hashlib.sha1((p.html or "").encode()).hexdigest()) for p in pages}
