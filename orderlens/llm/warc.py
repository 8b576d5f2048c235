"""Web pages in WARC archives: writing, and reassembling segmented records.

A payload is stored as an HTTP response with chunked transfer framing.  A block
longer than the segment size is split: the first record carries segment number
1, and continuation records name it by ``WARC-Segment-Origin-ID``, so segments
may lie in any order and in different files.  The last one states the total
length.  Reading groups segments by origin, orders them, verifies the length and
decodes the framing.  Equal payloads are stored once; the others are revisits.

Defined cases: missing html is an empty payload; a missing url is written as
``urn:page:ID``; a row without ``page_id`` has a record without one, and may refer
to a page but never holds what others refer to, unless none of them has an id; a
repeated row is archived and returned again; a record whose segments are incomplete, whose length differs or
whose framing is broken is returned with a ``problem`` and no payload.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import files
from orderlens.llm.texts import slices

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
FILE_BYTES = 64 << 20
REVISIT_BYTES = 1000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD_TYPE = (
    "origin string, segment int, total_length long, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, block binary"
)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    cuts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cuts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undoes chunked framing; a broken frame raises ValueError."""
    found, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(found)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("chunk without its end")
        found.append(body[end + 2 : at])
        at += 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def record_name(page_id: int | None, digest: str, *part: int) -> str:
    return f"<{':'.join(['urn:page', '' if page_id is None else str(page_id), digest, *map(str, part)])}>"


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, or a response and its continuations.

    Rows with equal page and payload give one and the same record; an extension
    field tells its copies apart.
    """
    name, copy = record_name(page_id, digest), uuid.uuid4().hex
    target = " ".join((url or f"urn:page:{page_id or ''}").split())
    common = {"WARC-Target-URI": target, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        # The payload's length is kept as an extension field, as a revisit holds no payload.
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": name, **common,
                      "WARC-Refers-To": record_name(refers_to, digest), "Payload-Length": len(payload), "Record-Copy": copy}, b"")
        return
    block = HTTP_HEAD + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        first, last = number == 1, number == len(parts)
        yield record({
            "WARC-Type": "response" if first else "continuation",
            "WARC-Record-ID": name if first else record_name(page_id, digest, number),
            "Record-Copy": copy,
            **(common if first else {}),
            "WARC-Segment-Number": number if len(parts) > 1 else None,
            "WARC-Segment-Origin-ID": None if first else name,
            "WARC-Segment-Total-Length": len(block) if last and not first else None,
        }, part)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``page_id, url, html`` as WARC files and lists their paths.

    Of equal payloads of at least 1000 bytes, the page with the largest id holds
    the response and the others refer to it.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    repeated = (
        named.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1")
    )
    # Small payloads have no keeper, so they don't meet by digest: many pages may be empty.
    apart = F.when(F.octet_length("html") >= REVISIT_BYTES, F.col("digest")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    linked = named.withColumn("shared", apart).join(repeated.select(F.col("digest").alias("shared"), "keeper"), "shared", "left").select(
        "page_id", "url", "html", "digest", F.expr("nullif(keeper, page_id)").alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, paths = None, []
        for batch in batches:
            for rows in slices(batch, "html"):
                for row in rows.to_pylist():
                    if out is None or out.tell() >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        path, out = files.create(folder, ".warc.gz")
                        paths.append(path)
                    for data in page_records(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"]):
                        out.write(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": paths})

    listing = f"{folder.rstrip('/')}/listing"
    linked.mapInArrow(write, "path string").write.parquet(listing)
    return spark.read.schema("path string").parquet(listing)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            headers[key.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def page_of(name: str | None) -> int | None:
    number = name.strip("<>").split(":")[2] if name else ""
    return int(number) if number else None


def read_segments(listing: DataFrame) -> DataFrame:
    """Every record of the listed archives, one row each, blocks as stored."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("page_id", pa.int64()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("block", pa.binary()),
        ])
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            rows, held = [], 0
            with files.open_sequential(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for head, block in parse_records(stream):
                    name = head.get("warc-segment-origin-id") or head["warc-record-id"]
                    total, length = head.get("warc-segment-total-length"), head.get("payload-length")
                    rows.append({
                        "origin": name + head.get("record-copy", ""), "segment": int(head.get("warc-segment-number", 0)),
                        "total_length": int(total) if total else None, "page_id": page_of(name),
                        "record_type": head["warc-type"], "refers_to": page_of(head.get("warc-refers-to")),
                        "payload_bytes": int(length) if length else None,
                        "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None, "block": block,
                    })
                    held += len(block)
                    if held >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    parts = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listing.repartition(parts, "path").mapInArrow(read, RECORD_TYPE)


def assembled(segments: list[dict]) -> dict:
    """One whole record from its segments, in segment order."""
    first, last = segments[0], segments[-1]
    whole = {k: first[k] for k in ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest")}
    whole |= {"payload": None, "problem": None}
    if first["record_type"] == "revisit":
        return whole
    block = b"".join(s["block"] for s in segments)
    numbers = [s["segment"] for s in segments]
    if numbers not in ([0], list(range(1, len(segments) + 1))) or numbers == [1]:
        return whole | {"problem": "missing segment"}
    if last["total_length"] not in (None, len(block)) or (len(segments) > 1 and last["total_length"] is None):
        return whole | {"problem": "wrong total length"}
    head, _, body = block.partition(b"\r\n\r\n")
    try:
        payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    except ValueError:
        return whole | {"problem": "broken chunk framing"}
    digest = hashlib.sha1(payload).hexdigest()
    if first["payload_digest"] not in (None, digest):
        return whole | {"problem": "wrong digest"}
    return whole | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def reassemble(segments: DataFrame, with_payload: bool = True) -> DataFrame:
    """Whole records from segments in any order: one row per origin record.

    A task holds the segments of one record at a time.
    """
    parts = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = segments.repartition(parts, "origin").sortWithinPartitions("origin", "segment")
    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string()),
    ])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for rows in slices(batch, "block"):
                done = []
                for row in rows.to_pylist():
                    if held and held[0]["origin"] != row["origin"]:
                        done.append(assembled(held))
                        held = []
                    held.append(row)
                yield pa.RecordBatch.from_pylist(done if with_payload else [d | {"payload": None} for d in done], schema)
        if held:
            yield pa.RecordBatch.from_pylist([assembled(held) | ({} if with_payload else {"payload": None})], schema)

    return ordered.mapInArrow(join, "page_id long, record_type string, refers_to long, payload_bytes long, "
                                    "payload_digest string, payload binary, problem string")
