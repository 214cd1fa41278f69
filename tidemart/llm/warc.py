"""Writing pages to WARC archives and reading the archives back, payload by payload chunk.

Payloads travel as rows of a chunk table (record, chunk number, bytes), so neither
the writer nor the reader ever holds a large record whole; both carry a digest
from chunk to chunk. A payload is stored once: of the records that share it, the
one with the smallest page id is the response and the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from gzip import GzipFile
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import new_shared_dir, open_store, read_table, stage

CHUNK_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = (
    "page_id long, record_type string, refers_to long, chunk_no long, last boolean, "
    "payload_bytes long, payload_digest string, data binary"
)


def chunk_table(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows of ``pages`` (``page_id, url, html``) as payload chunks, revisits as one row without data.

    The chunks of a record follow each other. Null html is an empty payload. Rows
    that repeat both page id and payload are alike: all are responses or all revisits.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    known = rows.select("page_id", "sha1").distinct()
    first = known.groupBy("sha1").agg(F.min("page_id").alias("first_page"))
    heads = known.join(first, "sha1").toDF("_sha1", "_page", "first_page")
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("sha1") == F.col("_sha1"))
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    size = F.octet_length("payload")
    chunks = F.when(revisit, F.lit(1)).otherwise(F.greatest(F.ceil(size / chunk_bytes).cast("int"), F.lit(1)))
    data = F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    return (
        rows.join(heads, same)
        .withColumn("refers_to", F.when(revisit, F.col("first_page")))
        .select("page_id", "url", "sha1", "payload", "refers_to", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk_no"))
        .select(
            "page_id",
            "url",
            "sha1",
            size.cast("long").alias("payload_bytes"),
            "refers_to",
            "chunk_no",
            F.when(F.col("refers_to").isNull(), data).otherwise(F.lit(b"")).alias("data"),
        )
    )


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 16) -> Iterator[tuple]:
    """The rows of ``batches`` as Python values, few of them in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, at_once).columns))


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _head(page_id, url, sha1: str, size: int, refers_to, date: str) -> bytes:
    """WARC and HTTP headers; those of a revisit still tell the payload's size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": _record_id(refers_to) if revisit else "",
        "WARC-Profile": _PROFILE if revisit else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else size)),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, "", http]).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write a chunk table to gzipped archives below ``folder``; columns ``path, records`` per archive.

    Each task writes one archive under a name of its own, so a repeated task never
    touches what another wrote; the returned list names the archives that count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz"
        store, path = open_store(name)
        out, member, digest, left, records = None, None, None, 0, 0
        for page_id, url, sha1, size, refers_to, number, data in _rows(batches):
            if number == 0:
                out = out or store.open_output_stream(path, compression=None)
                member, digest, records = zlib.compressobj(6, zlib.DEFLATED, 31), hashlib.sha1(), records + 1
                left = size if refers_to is None else 0
                out.write(member.compress(_head(page_id, url, sha1, size, refers_to, date)))
            out.write(member.compress(data))
            digest.update(data)
            left -= len(data)
            if left == 0:
                if refers_to is None and digest.hexdigest() != sha1:
                    raise ValueError(f"page {page_id}: its chunks do not add up to its payload")
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [records]})

    return stage(chunks.mapInArrow(write, "path string, records long"), "archive-list")


def _fields(stream) -> dict[str, str]:
    """Header fields up to the empty line."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.strip().decode()
    return fields


def _records(stream, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """Chunk rows of one archive; the last chunk's digest and size are the payload's."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        warc = _fields(stream)
        stream.readline()
        http = _fields(stream)
        page_id, kind = _page_id(warc["warc-record-id"]), warc["warc-type"]
        size = int(http["content-length"])
        if kind == "revisit":
            digest = warc["warc-payload-digest"].removeprefix("sha1:")
            yield page_id, kind, _page_id(warc["warc-refers-to"]), 0, True, size, digest, None
        else:
            digest, done, number = hashlib.sha1(), 0, 0
            while number == 0 or done < size:
                data = stream.read(min(chunk_bytes, size - done))
                if not data and done < size:
                    raise ValueError(f"page {page_id}: the archive ends inside its payload")
                digest.update(data)
                done += len(data)
                so_far = base64.b32encode(digest.digest()).decode()
                if done == size and so_far != warc["warc-payload-digest"].removeprefix("sha1:"):
                    raise ValueError(f"page {page_id}: payload and digest differ")
                yield page_id, kind, None, number, done == size, done, so_far, data if with_data else None
                number += 1
        stream.read(4)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives listed in column ``path``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up to
    and including the chunk; where ``last`` is true, all of it. A revisit is one row
    with the figures of the payload that it refers to.
    """
    names = [f.split()[0] for f in _CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = open_store(name)
                with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                    rows, held = [], 0
                    for row in _records(GzipFile(fileobj=raw), chunk_bytes, with_data):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if len(rows) >= 2000 or held >= 4 * CHUNK_BYTES:
                            yield packed(rows)
                            rows, held = [], 0
                    if rows:
                        yield packed(rows)

    files = archives.select("path").repartition(max(1, archives.count()))
    return files.mapInArrow(read, _CHUNKS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and describe each page's record as read back from the archives."""
    chunks = chunk_table(read_table(spark, source_dir, "pages"))
    archives = write_archives(chunks, new_shared_dir(spark, "archives"))
    return (
        read_archives(archives, with_data=False)
        .where("last")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
