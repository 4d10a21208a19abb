"""A deterministic WARC writer and reader.

Pages are sorted into ranges of their ids.  Each range is written as a series of
``.warc.gz`` files that roll over at a compressed size, with headers and digests made
anew from the pages.  Equal inputs give equal files, however Spark splits the work.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shards import OpenFile, by_ranges, shard_count, store_of, write_files
from ledgerloom.llm.text_units import slices

#: Shorter payloads are always written in full: a reference would hardly save anything.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, payload binary"
)


def record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """One WARC record: a response, or a revisit of the page ``refers_to``.

    A revisit keeps the HTTP header, which still tells the payload's length, and leaves
    out the payload.  White space and control characters in the URL are escaped.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = "" if page_id is None else page_id
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is None:
        lines.append(f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}")
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The columns of ``RECORDS`` from one record; a response's digest is checked."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, page = fields["WARC-Type"], fields["WARC-Record-ID"][len("<urn:page:") : -1]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} does not match its digest")
    refers = fields.get("WARC-Refers-To")
    return {
        "page_id": int(page) if page else None,
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": int(refers[len("<urn:page:") : -1]) if refers else None,
        "payload": payload if kind == "response" else None,
    }


def members(stream, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The uncompressed members of a gzip file, one by one."""
    left = b""
    while left or (left := stream.read(chunk)):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            parts.append(inflate.decompress(left))
            left = inflate.unused_data if inflate.eof else stream.read(chunk)
            if not inflate.eof and not left:
                raise EOFError("the file ends within a record")
        yield b"".join(parts)


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "2024-01-01T00:00:00Z",
    shard_bytes: int = 32 << 20,
    roll_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record per page below ``folder`` and return the manifest of files.

    Of the pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with
    the largest id is written in full and the others refer to it.  A null payload is
    empty; a null key gives a record without a page number.  Repeated rows give
    repeated records.  ``shard_bytes`` is payload before compression, ``roll_bytes``
    the compressed size at which a file ends.
    """
    rows = pages.select(
        F.col(key).cast("long").alias("page_id"),
        F.col(url).alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("html"),
    )
    keys = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    total, count = keys.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    large = keys.where((F.col("bytes") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
    originals = (
        large.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
        .where("least < refers_to")
    )
    revisits = large.join(originals, "digest").where("page_id < refers_to").distinct()
    # The small table of revisits travels as rows beside the pages, so that the payloads
    # are shuffled once; each of its rows sorts just before its page.
    revisits = revisits.select("page_id", "digest", F.lit(0).alias("is_page"), "refers_to")
    both = rows.select("*", F.sha1("html").alias("digest"), F.lit(1).alias("is_page"))
    both = both.unionByName(revisits, allowMissingColumns=True)
    order = ["page_id", "digest", "is_page", "url"]
    shards = by_ranges(both, "page_id", count, shard_count(total or 0, shard_bytes), order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, revisit = None, (None, None, None)
        for batch in slices(batches, 200):
            for row in batch.to_pylist():
                if not row["is_page"]:
                    revisit = (row["page_id"], row["digest"], row["refers_to"])
                    continue
                refers = revisit[2] if revisit[:2] == (row["page_id"], row["digest"]) else None
                made = record(row["page_id"], row["url"], row["html"].encode(), refers, date)
                if out and (out.shard != row["shard"] or out.size >= roll_bytes):
                    yield out.close()
                    out = OpenFile(folder, row["shard"], out.part + 1 if out.shard == row["shard"] else 0, ".warc.gz")
                out = out or OpenFile(folder, row["shard"], 0, ".warc.gz")
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(packer.compress(made) + packer.flush())
        if out:
            yield out.close()

    return write_files(shards, folder, write)


def read_warc(manifest: DataFrame, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Read the files of a manifest back, one row per record with the columns of ``RECORDS``.

    Files are streamed record by record.  The digest of every response is checked.
    """
    wanted = [c for c in RECORDS.split(", ") if columns is None or c.split()[0] in columns]
    names = [c.split()[0] for c in wanted]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(posixpath.join(root, name), compression=None) as stream:
                    rows: list[dict] = []
                    size = 0
                    for raw in members(stream):
                        found = parse(raw)
                        rows.append({k: found[k] for k in names})
                        size += len(raw)
                        if len(rows) >= 5000 or size > 32 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in wanted])
    files = manifest.select("name")
    return files.repartition(max(1, files.count())).mapInArrow(read, ", ".join(wanted))
