"""WARC archives as a chunked record table.

Payloads are cut into rows (record, chunk number, bytes) where the pages are read, the
only place that holds a whole payload.  From there on records of any size are joined,
sorted and written chunk by chunk: the writer streams chunks into a compressed archive
file, and the reader gives chunks back with the length and the SHA-1 digest of the
payload so far.  The digest at a record's last chunk is that of
its whole payload.

Of records with equal payloads of at least SHARED_BYTES bytes, the one with the
greatest id holds the payload and the others are revisits that refer to it.

Null payloads count as empty; an empty payload is one empty chunk.  Repeated ids give
a record each.  Rows without an id are written without one and never referred to.
An empty table gives no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.files import new_file, open_read, open_write
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

#: Payloads from this size on are stored once.
SHARED_BYTES = 1000
#: Bytes of a payload in one row.
CHUNK_BYTES = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = "record_id long, record_type string, refers_to long, chunk_no int, is_last boolean, payload_bytes long, payload_digest string, chunk binary"


def chunked(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES, key: str = "page_id", url: str = "url", text: str = "html") -> DataFrame:
    """The payloads as chunk rows, each with its record's number, record_id, url, size, digest and last chunk number."""
    payload = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    records = pages.select(F.monotonically_increasing_id().alias("record_no"), F.col(key).alias("record_id"), F.col(url).alias("url"), payload.alias("payload"))
    records = records.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    last = F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / chunk_bytes).cast("int")
    rows = records.withColumn("last", last).withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last")))
    return rows.withColumn("chunk", F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))).drop("payload")


def with_revisits(chunks: DataFrame) -> DataFrame:
    """Chunk rows with refers_to, which revisits have; of those, one empty chunk is left."""
    large = chunks.where((F.col("chunk_no") == 0) & (F.col("size") >= SHARED_BYTES)).select("record_id", "size", "digest")
    shared = large.groupBy("digest", "size").agg(F.max("record_id").alias("refers_to"), F.min("record_id").alias("least")).where("least < refers_to").drop("least")
    revisits = large.join(shared, ["digest", "size"]).where("record_id < refers_to").select("record_id", "digest", "refers_to").distinct()
    held = F.col("refers_to").isNull()
    rows = chunks.join(revisits, ["record_id", "digest"], "left").where(held | (F.col("chunk_no") == 0))
    return rows.withColumns({"last": F.when(held, F.col("last")).otherwise(0), "chunk": F.when(held, F.col("chunk")).otherwise(F.lit(b""))})


def _head(row) -> bytes:
    """The headers of a record and, for a response, of the web answer in it."""
    revisit = not pd.isna(row.refers_to)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if pd.isna(row.record_id) else int(row.record_id)}>",
        f"WARC-Target-URI: {''.join((row.url or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row.digest)).decode()}",
        f"X-Payload-Length: {row.size}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(HTTP) + (0 if revisit else row.size)}",
    ]
    if revisit:
        lines[3:3] = [f"WARC-Refers-To: <urn:page:{int(row.refers_to)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + HTTP


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Streams chunk rows into one archive per task; returns the files of committed tasks.

    A record's chunks come from one row, so joins by record leave them in one partition.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, raw, out, n = None, None, None, 0
        for batch in batches:
            if file is None:
                file = new_file(f"{folder}/archives", ".warc.gz")
                raw = open_write(file)
            for row in batch.itertuples(index=False):
                if row.chunk_no == 0:  # each record is a compressed member of its own
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0)
                    out.write(_head(row))
                    n += 1
                out.write(row.chunk)
                if row.chunk_no == row.last:
                    out.write(b"\r\n\r\n")
                    out.close()
        if file is not None:
            raw.close()
            yield pd.DataFrame({"file": [file], "n_records": [n]})

    chunks.sortWithinPartitions("record_no", "chunk_no").mapInPandas(write, "file string, n_records long").write.parquet(f"{folder}/manifest")
    return chunks.sparkSession.read.parquet(f"{folder}/manifest")


def _headers(stream) -> dict[str, str]:
    """Header lines up to the empty one; none at the end of the file."""
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b""):
        lines.append(line.decode("utf-8").rstrip("\r\n"))
    return dict(line.split(": ", 1) for line in lines if ": " in line) | ({"": lines[0]} if lines else {})


def _number(value: str | None) -> int | None:
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_chunks(file: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunk rows of one archive, with the payload's length and digest so far."""
    with open_read(file) as raw, gzip.GzipFile(fileobj=raw) as stream:
        while head := _headers(stream):
            left = int(head["Content-Length"]) - len(HTTP)
            stream.read(len(HTTP))
            names = _number(head["WARC-Record-ID"]), head["WARC-Type"], _number(head.get("WARC-Refers-To"))
            if head["WARC-Type"] == "revisit":
                digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                yield *names, 0, True, int(head["X-Payload-Length"]), digest, b""
            else:
                size, so_far, n = 0, hashlib.sha1(), 0
                while left or not n:
                    chunk = stream.read(min(left, chunk_bytes))
                    if left and not chunk:
                        raise EOFError(f"{file} ends within a record")
                    left, size, n = left - len(chunk), size + len(chunk), n + 1
                    so_far.update(chunk)
                    yield *names, n - 1, not left, size, so_far.hexdigest(), chunk
            stream.read(4)


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk rows of all archives that the manifest lists, a task per group of files."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for file in batch["file"]:
                for row in read_chunks(file, chunk_bytes):
                    held.append(row)
                    size += len(row[-1])
                    if size >= 8 * chunk_bytes or len(held) >= 10_000:
                        yield _frame(held, names)
                        held, size = [], 0
        if held:
            yield _frame(held, names)

    n = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(n, "file").mapInPandas(read, CHUNKS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"record_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives, reads them back and lists each record with its payload's size and digest."""
    chunks = with_revisits(chunked(read_table(spark, folder, "pages").select("page_id", "url", "html")))
    back = read_archives(write_archives(chunks, fresh_dir(spark, "warc")))
    return back.where("is_last").select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
