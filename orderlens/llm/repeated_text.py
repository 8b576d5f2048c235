"""Removes text that repeats: every byte covered by a string of some length (400 bytes) that also starts elsewhere.

Sorted suffixes show repeats as neighbours with a long common prefix.  Sorting a
suffix for every byte would move hundreds of times the corpus, so suffixes start
only at *anchors*: places chosen by the text around them, so that equal strings
have equal anchors.  Each 400-byte string belongs to one anchor, at most 239
bytes after its start.  An anchor's strings lie within its context, and two
equal strings share at least the 161 bytes after the anchor (the core).  Other
lengths are divided in proportion.

1. Anchors are found and hashed; those whose core occurs once can't repeat.
2. Anchors with equal contexts are repeated throughout and go on as one.
3. The others are cut out, sorted within each task, and exchanged as front-coded
   runs, which a loser tree merges by known common prefixes.
4. Suffixes that share a core are neighbours then.  Two of them repeat a string
   when the text they share before and after the anchor adds up to the length.

Defined cases: missing texts are empty; shorter texts can't repeat;
repeats within one document count, overlapping ones too; rows without ``doc_id``
are left out.

``remove_passages`` measures in words instead: it does the same to texts in which
every word is one character, so a passage counts by its words however short they
are, and also if its lines break elsewhere.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.suffix_merge import Suffix, common_suffix, merge_runs, pack_run, read_run
from orderlens.llm.texts import filled, mixed, per_slice, slices, word_hashes
from orderlens.sources import storage

LENGTH = 400
SLICE = 1 << 20
RUN_BYTES = 24 << 20
#: Contexts merged together in one task at most, but for a larger group with one core.
BUCKET = 20_000
PAIRWISE = 24
#: Groups with more different contexts are resolved by hashes of their strings, spread over all tasks.
LARGE_GROUP = 100_000
SPAN = "doc_id long, start long, end long"
#: Least number of words in a passage that is removed where it repeats.
PASSAGE_WORDS = 51
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reach(length: int) -> int:
    """Strings of this length start fewer bytes than that before their anchor."""
    return length * 3 // 5


def core(length: int) -> int:
    """Bytes after an anchor that two equal strings share at least."""
    return length - reach(length) + 1


def anchors(texts: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, memoryview]:
    """Text number, anchor, and first and last string start of each anchor, as places in the joined bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    lengths = np.maximum(np.diff(offsets) - length + 1, 0)
    if not lengths.sum():
        none = np.zeros(0, np.int64)
        return none, none, none, none, data
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    rank = mixed(eight[:-8] + mixed(eight[8:]))
    rank = (rank & ~np.uint64((1 << 32) - 1)) | np.arange(len(rank), dtype=np.uint64)
    span, width = 1, reach(length)
    while 2 * span <= width:
        rank = np.minimum(rank[:-span], rank[span:])
        span *= 2
    rank = np.minimum(rank[: len(rank) - (width - span)], rank[width - span :])
    owner = np.repeat(np.arange(len(texts)), lengths)
    starts = np.arange(len(owner)) + np.repeat(offsets[:-1] - (np.cumsum(lengths) - lengths), lengths)
    chosen = (rank[starts] & np.uint64((1 << 32) - 1)).astype(np.int64)
    first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    last = np.concatenate((first[1:], [len(starts)])) - 1
    return owner[first], chosen[first], starts[first], starts[last], data


def find_anchors(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, at, before, after, core, context``: each anchor, its context's extent and two hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                texts = filled(rows["text"])
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
                owner, at, low, high, data = anchors(texts, length)
                after = high + length
                cores = [xxhash.xxh3_64_intdigest(data[a : a + core(length)]) for a in at.tolist()]
                context = [xxhash.xxh3_64_intdigest(data[a:b], c) for a, b, c in
                           zip(low.tolist(), after.tolist(), (at - low).tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"].take(pa.array(owner)), "at": at - offsets[owner],
                    "before": (at - low).astype(np.int32), "after": (after - at).astype(np.int32),
                    "core": np.array(cores, np.uint64).view(np.int64), "context": np.array(context, np.uint64).view(np.int64),
                })

    return documents.mapInArrow(find, "doc_id long, at long, before int, after int, core long, context long")


def cut_suffixes(row: dict) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of one document at its listed anchors, each with its core's hash."""
    data = (row["text"] or "").encode()
    for a in row["anchors"]:
        at = a["at"]
        yield a["core"], Suffix(data[at : at + a["after"]], data[at - a["before"] : at], row["doc_id"], at, a["copied"])


def sorted_runs(cut: DataFrame, buckets: int) -> DataFrame:
    """``bucket, run``: front-coded runs of sorted suffixes; equal cores are in equal buckets."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Suffix]] = {}
        size = 0

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"bucket": pa.array(list(held), pa.int64()),
                                               "run": pa.array([pack_run(s) for s in held.values()], pa.binary())})

        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                for row in rows.to_pylist():
                    for core, suffix in cut_suffixes(row):
                        held.setdefault(core % buckets, []).append(suffix)
                        size += len(suffix.right) + len(suffix.left) + 200
                if size >= RUN_BYTES:
                    yield flushed()
                    held, size = {}, 0
        yield flushed()

    return cut.mapInArrow(sort, "bucket long, run binary")


def repeats_in_group(shared: list[int], group: list[Suffix], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeated stretches around the anchors of suffixes with one core: document, start, end.

    ``shared[i]`` is the prefix that suffix ``i`` has in common with the one before.
    Copied contexts take part as partners only.
    """
    if len(group) < 2:
        return
    left, right = [-1] * len(group), [-1] * len(group)
    if len(group) <= PAIRWISE:
        for i, one in enumerate(group):
            after = len(one.right)
            for j in range(i + 1, len(group)):
                after = min(after, shared[j])
                other = group[j]
                if after + min(len(one.left), len(other.left)) < length:
                    continue
                before = common_suffix(one.left, other.left)
                if before + after >= length:
                    for k in (i, j):
                        left[k], right[k] = max(left[k], before), max(right[k], after)
    else:
        _by_rank(shared, group, left, right, length)
    for suffix, before, after in zip(group, left, right, strict=True):
        if before >= 0 and not suffix.copied:
            yield suffix.doc_id, suffix.at - before, suffix.at + after


def _by_rank(shared: list[int], group: list[Suffix], left: list[int], right: list[int], length: int) -> None:
    """Fills ``left`` and ``right`` for a large group, one string length before the anchor at a time.

    Suffixes with equal ranks among the texts before and after the anchor hold the same string.
    """
    size, backwards = len(group), [s.left[::-1] for s in group]
    order = sorted(range(size), key=backwards.__getitem__)
    after = np.array(shared)
    before = np.array([0, *(common_suffix(group[a].left, group[b].left) for a, b in zip(order, order[1:], strict=False))])
    order = np.array(order)
    room_left, room_right = (np.array([len(x) for x in side]) for side in (backwards, [s.right for s in group]))
    rank = np.zeros(size, np.int64)
    for taken in range(reach(length)):
        fits = np.flatnonzero((room_left >= taken) & (room_right >= length - taken))
        rank[order] = np.cumsum(before < taken)
        key = (np.cumsum(after < length - taken) * (size + 1) + rank)[fits]
        _, place, times = np.unique(key, return_inverse=True, return_counts=True)
        for k in fits[times[place] > 1].tolist():
            left[k], right[k] = taken, max(right[k], length - taken)


def merged_repeats(runs: DataFrame, parts: int, length: int) -> DataFrame:
    """Repeated stretches found by merging the runs of each bucket."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(runs: list[bytes]) -> pa.RecordBatch:
            found, common, group = [], [], []
            for shared, suffix in merge_runs([read_run(r) for r in runs]):
                if shared < core(length):
                    found += repeats_in_group(common, group, length)
                    common, group = [], []
                common.append(shared)
                group.append(suffix)
            found += repeats_in_group(common, group, length)
            table = np.array(found, np.int64).reshape(-1, 3)
            return pa.RecordBatch.from_pydict({"doc_id": table[:, 0], "start": table[:, 1], "end": table[:, 2]})

        bucket, held = None, []
        for batch in batches:
            for number, run in zip(batch["bucket"].to_pylist(), batch["run"].to_pylist(), strict=True):
                if number != bucket and held:
                    yield spans(held)
                    held = []
                bucket = number
                held.append(run)
        if held:
            yield spans(held)

    return runs.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, SPAN)


def hashed_repeats(cut: DataFrame, length: int) -> DataFrame:
    """The same stretches for groups of any size: equal strings meet by hash, one row each."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                for row in rows.to_pylist():
                    found = [
                        (xxhash.xxh3_128_digest((s.left[len(s.left) - k :] + s.right)[:length]), s.doc_id, s.at, k, s.copied)
                        for _, s in cut_suffixes(row) for k in range(max(length - len(s.right), 0), len(s.left) + 1)
                    ]
                    if found:
                        names = ("string", "doc_id", "at", "taken", "copied")
                        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found, strict=True)), strict=True)))

    rows = cut.mapInArrow(strings, "string binary, doc_id long, at long, taken long, copied boolean")
    often = rows.groupBy("string").agg(F.count("*").alias("times")).where("times > 1")
    return rows.join(often, "string").where("NOT copied").groupBy("doc_id", "at").agg(
        F.max("taken").alias("most"), F.min("taken").alias("least")
    ).selectExpr("doc_id", "at - most AS start", f"at + {length} - least AS end")


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, end`` of repeated stretches in bytes; they may overlap."""
    spark = documents.sparkSession
    place, parts = storage.work_location(spark, "repeated_text"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    anchors = find_anchors(documents, length)
    anchors.write.parquet(f"{place}/anchors")
    anchors = spark.read.schema(anchors.schema).parquet(f"{place}/anchors")
    cores = anchors.groupBy("core").agg(
        F.count("*").alias("times"), (F.min("context") != F.max("context")).alias("mixed")
    ).where("times > 1").drop("times")
    # One key of both hashes: by columns, Spark would keep all contexts of a core in one task.
    repeated = anchors.join(cores, "core").withColumn("context", F.struct("core", "context"))
    contexts = repeated.groupBy("context").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), (F.count("*") > 1).alias("copied")
    )
    known = repeated.join(contexts, "context").withColumn("first", F.expr("struct(doc_id, at) = first")).drop("context")
    known.write.parquet(f"{place}/known")
    known = spark.read.schema(known.schema).parquet(f"{place}/known")
    copies = known.where("copied").selectExpr("doc_id", "at - before AS start", "at + after AS end")

    asked = known.where("first AND mixed")
    sizes = asked.groupBy("core").agg(F.count("*").alias("contexts"))
    large = sizes.where(F.col("contexts") > LARGE_GROUP).select("core")
    total = asked.count()
    listed = lambda rows: documents.join(
        rows.groupBy("doc_id").agg(F.collect_list(F.struct("at", "before", "after", "core", "copied")).alias("anchors")), "doc_id"
    ).select("doc_id", "text", "anchors")
    found = copies
    if large.isEmpty():
        ordinary = asked
    else:
        ordinary = asked.join(large, "core", "left_anti")
        found = found.unionByName(hashed_repeats(listed(asked.join(F.broadcast(large), "core", "left_semi")), length))
    runs = sorted_runs(listed(ordinary), max(parts, -(-total // BUCKET)))
    return found.unionByName(merged_repeats(runs, parts, length))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds what is left of each document's ``text``: ``kept_text, n_bytes, n_removed, n_spans, kept_sha256``.

    All counts and the digest are of bytes; where removing cuts a character in
    two, ``kept_text`` leaves its remains out.  Columns that already have one of
    these names are replaced.
    """
    added = StructType.fromDDL("kept_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    documents = documents.drop(*added.names).where("doc_id IS NOT NULL")
    found = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans")
    spans = repeated_spans(documents.select("doc_id", "text"), length).groupBy("doc_id").agg(found)

    def remaining(text: str | None, spans: list[dict] | None) -> tuple:
        data, kept, reached, runs = (text or "").encode(), [], -1, 0
        for span in spans or ():
            if span["start"] > reached:
                runs += 1
                kept.append(data[max(reached, 0) : span["start"]])
            reached = max(reached, span["end"])
        rest = b"".join([*kept, data[max(reached, 0) :]])
        return rest.decode(errors="ignore"), len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                done = [remaining(*pair) for pair in zip(rows["text"].to_pylist(), rows["_spans"].to_pylist(), strict=True)]
                own = rows.drop_columns(["_spans"])
                new = [pa.array(list(column)) for column in zip(*done, strict=True)]
                yield pa.RecordBatch.from_arrays([*own.columns, *new], [*own.schema.names, *added.names])

    listed = documents.join(spans, "doc_id", "left").select(*documents.columns, "_spans")
    return listed.mapInArrow(remove, StructType([*documents.schema.fields, *added.fields]))


def words_as_characters(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with every word as one character of four bytes, chosen by the word's hash."""

    def code(rows: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = word_hashes(filled(rows["text"]))
        points = (hashes >> np.uint64(44)).astype(np.uint32) + 0x10000
        data = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        offsets = (4 * first).astype(np.int32)
        text = pa.StringArray.from_buffers(rows.num_rows, pa.py_buffer(offsets), pa.py_buffer(data))
        return pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "text": text})

    return documents.select("doc_id", "text").mapInArrow(per_slice("text", code), "doc_id long, text string")


def without_words(text: str, spans: list[dict]) -> str:
    """The text without these runs of words; white space around a run stays."""
    places, kept, reached = [m.span() for m in WORD.finditer(text)], [], 0
    for span in spans:
        start, end = places[span["start"]][0], places[span["end"] - 1][1]
        kept.append(text[reached : max(start, reached)])
        reached = max(reached, end)
    return "".join([*kept, text[reached:]])


def remove_passages(documents: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Replaces ``text`` by what is left without passages of so many words or more that also occur elsewhere.

    Other columns stay; none of them may be called ``_spans``.
    """
    documents = documents.where("doc_id IS NOT NULL")
    spark, place = documents.sparkSession, storage.work_location(documents.sparkSession, "coded_words")
    words_as_characters(documents).write.parquet(place)
    found = repeated_spans(spark.read.schema("doc_id long, text string").parquet(place), 4 * words)
    # Only whole words count: a stretch may end within a character.
    whole = found.selectExpr("doc_id", "(start + 3) div 4 AS start", "end div 4 AS end").where(F.col("end") - F.col("start") >= words)
    spans = whole.distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    names = documents.columns

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                pairs = zip(rows["text"].to_pylist(), rows["_spans"].to_pylist(), strict=True)
                text = pa.array([without_words(t, spans) if spans else t for t, spans in pairs], pa.string())
                yield pa.RecordBatch.from_arrays([text if name == "text" else rows[name] for name in names], names)

    return documents.join(spans, "doc_id", "left").select(*names, "_spans").mapInArrow(remove, documents.schema)
