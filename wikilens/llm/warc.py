"""Write web pages as WARC files and read them back.

Records are range-sorted by page id, so the same pages always give the same
files. Each record is a gzip member of its own; a task starts another file when
the current one reaches ``max_bytes`` compressed. Headers, lengths and digests
are made anew from the payload. Of pages with equal payloads, the one with the
smallest id is stored in full and the others as revisits that point to it.

A file is written under a temporary name and renamed when whole. The tasks
return the manifest: each file's name, records, length and digest. Only files in
it are read, so what a lost task left behind does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize, scratch_path
from wikilens.llm.files import PendingFile, open_file
from wikilens.llm.text import slices

MAX_BYTES = 256 << 20
MANIFEST = "uri string, n_records long, n_bytes long, sha1 string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit, which has ``refers_to``, leaves the payload out."""
    digest = _base32(hashlib.sha1(payload).digest())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {' '.join(url.split())}"] if url is not None else []),
        *([f"WARC-Refers-To: {_name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
          if refers_to is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The fields of one uncompressed record; checks its lengths and digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    if rest[len(block) :] != b"\r\n\r\n" or headers["WARC-Block-Digest"] != f"sha1:{_base32(hashlib.sha1(block).digest())}":
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    response = headers["WARC-Type"] == "response"
    return {
        "page_id": _page_id(headers["WARC-Record-ID"]),
        "url": headers.get("WARC-Target-URI"),
        "payload_bytes": int(fields["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": headers["WARC-Type"],
        "refers_to": None if response else _page_id(headers["WARC-Refers-To"]),
        "payload": payload if response else None,
    }


def read_archive(uri: str) -> Iterator[dict]:
    """The records of one file, one gzip member at a time."""
    with open_file(uri) as f:
        held = b""
        while True:
            parser, parts = zlib.decompressobj(31), []
            while not parser.eof:
                held = held or f.read(1 << 20)
                if not held:
                    break
                parts.append(parser.decompress(held))
                held = parser.unused_data
            if not parser.eof:
                if any(parts):
                    raise ValueError(f"{uri} ends inside a record")
                return
            yield parse_record(b"".join(parts))


def write_archives(
    pages: DataFrame, folder: str | None = None, max_bytes: int = MAX_BYTES, min_revisit_bytes: int = 0,
    date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages(page_id, url, html)``, other columns ignored; returns the manifest.

    A null page's payload is empty. Payloads under ``min_revisit_bytes`` are
    always stored in full. Repeated rows with the smallest id are all responses.
    A page without an id is a response unless another page with an id has its
    payload. Every record has the given ``date``, as pages have none.
    """
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "warc")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("payload"))
    # Only payloads that occur again need a pointer; counts meet before the shuffle.
    first = (
        marked.where(F.col("size") >= min_revisit_bytes)
        .groupBy("payload")
        .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND refers_to IS NOT NULL")
        .drop("n")
    )
    # A revisit's pointer is a small row that sorts just before its page, so the payloads move only once.
    pointers = marked.join(first, "payload").where("page_id IS NULL OR page_id <> refers_to").select(
        "page_id", "payload", "refers_to"
    ).distinct()
    rows = pages.select("page_id", "url", html.alias("html")).unionByName(pointers, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, out = TaskContext.get().partitionId(), 0, None
        row: dict = {}
        near, refers_to = None, {}  # pointers of the current page id, by payload digest

        def close() -> pa.RecordBatch:
            out.commit()
            return pa.RecordBatch.from_pylist([row | {"sha1": row["sha1"].hexdigest()}])

        for batch in batches:
            for rows in slices(batch, "html", 4 << 20):
                for page in rows.to_pylist():
                    if page["page_id"] != near:
                        near, refers_to = page["page_id"], {}
                    if page["refers_to"] is not None:
                        refers_to[page["payload"]] = page["refers_to"]
                        continue
                    payload = page["html"].encode()
                    original = refers_to.get(hashlib.sha1(payload).hexdigest()) if refers_to else None
                    if out is None:
                        uri = posixpath.join(folder, f"pages-{part:05d}-{number:05d}.warc.gz")
                        out, row = PendingFile(uri), {"uri": uri, "n_records": 0, "n_bytes": 0, "sha1": hashlib.sha1()}
                    data = record_bytes(page["page_id"], page["url"], payload, original, date)
                    out.write(data)
                    row["sha1"].update(data)
                    row["n_records"] += 1
                    row["n_bytes"] += len(data)
                    if row["n_bytes"] >= max_bytes:
                        yield close()
                        number, out = number + 1, None
        if out is not None:
            yield close()

    ordered = rows.repartitionByRange(parts, "page_id").sortWithinPartitions("page_id", F.col("refers_to").isNull(), "url", "html")
    return materialize(ordered.mapInArrow(run, MANIFEST), "warc-files")


def read_archives(manifest: DataFrame, payload: bool = True) -> DataFrame:
    """All records of the files in the manifest, with the payload of responses if wanted."""
    schema = RECORD if payload else RECORD.removesuffix(", payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(n, kinds[c.split()[1]]) for n, c in zip(names, schema.split(", "), strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                held, size = [], 0
                for record in read_archive(uri):
                    held.append({n: record[n] for n in names})
                    size += len(record["payload"] or b"") * payload + 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema=arrow)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=arrow)

    count = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(count, "uri").mapInArrow(run, schema)
