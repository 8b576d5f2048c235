"""Token ids in files of directly addressable codes.

Each id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id;
a bitmap beside it says which ids continue, and the next level holds one more
chunk for just those.  A rank directory counts the set bits before every block
of 512, so the place of an id's next chunk is found without decoding anything
else: any token is read with a few small lookups.

A file is a run of segments followed by an index: for each segment its place
and the first token of each document.  Files hold documents in ascending
``doc_id`` order, and file numbers ascend likewise.

Defined cases: a missing text has just the end id; documents without a
``doc_id`` sort first; documents with equal ids are ordered by text.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import files
from orderlens.llm.texts import filled, slices
from orderlens.llm.tokenize import ENCODED_BYTES, shared_encoder

RANK_BLOCK = 512
FOOTER = "<QI"
MAGIC = 0x31434144
POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids as levels of (chunks, continuation bitmap, rank directory)."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        padded = np.pad(POPCOUNT[bitmap], (0, -len(bitmap) % (RANK_BLOCK // 8)))
        counts = padded.reshape(-1, RANK_BLOCK // 8).sum(axis=1, dtype=np.uint32)
        levels.append(((rest & 0xFF).astype(np.uint8), bitmap, (np.cumsum(counts) - counts).astype(np.uint32)))
        rest = rest[more] >> 8
    return levels


def pack_segment(ids: np.ndarray) -> bytes:
    """One segment: the number of levels, the length of each, then their arrays."""
    levels = encode_levels(ids)
    sizes = [len(level[0]) for level in levels]
    return b"".join([struct.pack(f"<I{len(sizes)}I", len(sizes), *sizes), *(a.tobytes() for x in levels for a in x)])


class Segment:
    """Reads ids of a packed segment, one at a time or all together."""

    def __init__(self, read):
        """``read(offset, length)`` returns bytes of the segment."""
        (count,) = struct.unpack("<I", read(0, 4))
        self._read, self._sizes = read, struct.unpack(f"<{count}I", read(4, 4 * count))
        self._at, place = [], 4 + 4 * count
        for size in self._sizes:
            bitmap = -(-size // 8)
            ranks = 4 * -(-size // RANK_BLOCK)
            self._at.append((place, place + size, place + size + bitmap))
            place += size + bitmap + ranks

    def __len__(self) -> int:
        return self._sizes[0]

    def __getitem__(self, index: int) -> int:
        """The id at ``index``, from at most a few bytes of each level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self._at):
            value |= self._read(chunks + index, 1)[0] << (8 * level)
            block = index // RANK_BLOCK
            start = block * RANK_BLOCK // 8
            bits = self._read(bitmap + start, index // 8 - start + 1)
            if not bits[-1] >> (index % 8) & 1:
                break
            before = int.from_bytes(bits, "little") & ((1 << (index - block * RANK_BLOCK)) - 1)
            index = struct.unpack("<I", self._read(ranks + 4 * block, 4))[0] + before.bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id of the segment."""
        values, places = np.zeros(len(self), np.uint32), np.arange(len(self))
        for level, (size, (chunks, bitmap, _)) in enumerate(zip(self._sizes, self._at, strict=True)):
            values[places] |= np.frombuffer(self._read(chunks, size), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            packed = np.frombuffer(self._read(bitmap, -(-size // 8)), np.uint8)
            places = places[np.unpackbits(packed, count=size, bitorder="little").astype(bool)]
        return values


@dataclass
class TokenFile:
    """An open token file: its documents and random access to their ids."""

    handle: object

    def __post_init__(self):
        end = self.handle.size() - struct.calcsize(FOOTER)
        at, magic = struct.unpack(FOOTER, self._bytes(end, struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.index = json.loads(zlib.decompress(self._bytes(at, end - at)))

    def _bytes(self, offset: int, length: int) -> bytes:
        self.handle.seek(offset)
        return self.handle.read(length)

    def segment(self, number: int) -> Segment:
        """A segment that fetches single bytes from the file as they are asked for."""
        at = self.index[number]["at"]
        return Segment(lambda offset, length: self._bytes(at + offset, length))

    def loaded(self, number: int) -> Segment:
        """A segment held in memory, for reading all of it."""
        data = self._bytes(self.index[number]["at"], self.index[number]["bytes"])
        return Segment(lambda offset, length: data[offset : offset + length])


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Encodes ``doc_id, text`` into token files and lists them: ``part, path, tokens``.

    ``part`` ascends with ``doc_id``.  The listing is stored beside the files,
    so reading it again doesn't encode again.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select("doc_id", "text").repartitionByRange(parts, "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, place, index, tokens, part = shared_encoder(vocabulary), None, 0, [], 0, None
        for batch in batches:
            for rows in slices(batch, "text", ENCODED_BYTES):
                if out is None:
                    path, out = files.create(folder, ".tokens")
                    part = rows["part"][0].as_py()
                ids, first = encoder.encode(filled(rows["text"]), end_id)
                data = pack_segment(ids)
                out.write(data)
                index.append({"at": place, "bytes": len(data), "docs": rows["doc_id"].to_pylist(), "first": first.tolist()})
                place += len(data)
                tokens += len(ids)
        if out is not None:
            out.write(zlib.compress(json.dumps(index).encode()) + struct.pack(FOOTER, place, MAGIC))
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "tokens": tokens}])

    listing = f"{folder.rstrip('/')}/listing"
    ordered.mapInArrow(write, "part long, path string, tokens long").write.parquet(listing)
    return spark.read.schema("part long, path string, tokens long").parquet(listing)


def read_token_files(listing: DataFrame) -> DataFrame:
    """Documents of listed token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; the checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = listing.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_random(row["path"]) as handle:
                    stored, start = TokenFile(handle), row["start"]
                    for number, entry in enumerate(stored.index):
                        ids, first = stored.loaded(number).all().astype("<u4"), entry["first"]
                        spans = list(zip(first, first[1:], strict=False))
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(entry["docs"], pa.int64()),
                            "start": pa.array([start + a for a, _ in spans], pa.int64()),
                            "n_tokens": pa.array([b - a for a, b in spans], pa.int64()),
                            "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64()),
                        })
                        start += len(ids)

    parts = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
