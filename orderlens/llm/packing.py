"""Packs token sequences into as few training sequences as possible.

Documents longer than a sequence are cut; full-length pieces are sequences of
their own.  The other pieces are dealt into blocks of bounded size, and each
block is packed by a grouping genetic algorithm: a crossover copies whole
well-filled bins of one parent into the other, drops the bins that now repeat a
piece, and puts the displaced pieces back best-fit.  Several islands evolve each
block from different seeds; between generations the best packing of every island
migrates to the next one.  An island stops as soon as it reaches the lower bound
(total length over capacity, or the pieces longer than half of it), which nothing
can beat.  Bins that stay badly
filled are then pooled across blocks and packed again.

Only piece lengths take part; texts and ids never move.

Defined cases: a missing text is one piece holding the end id; documents with
equal ids are packed as separate pieces; an empty table gives no rows.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import filled, per_slice
from orderlens.llm.tokenize import ENCODED_BYTES, shared_encoder
from orderlens.sources import storage

BLOCK_PIECES = 4096
ISLANDS = 3
MIGRATIONS = 2
GENERATIONS = 8
POPULATION = 4
WELL_FILLED = 0.97

Bins = list[list[int]]


def token_pieces(documents: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's ids, cut at ``capacity``."""
    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, first = shared_encoder(vocabulary).encode(filled(rows["text"]), end_id)
        ids = ids.astype("<u4")
        found = [
            (doc, number, start, min(capacity, size - start), zlib.crc32(ids[at + start : at + min(start + capacity, size)]))
            for doc, at, size in zip(rows["doc_id"].to_pylist(), first.tolist(), (first[1:] - first[:-1]).tolist(), strict=False)
            for number, start in enumerate(range(0, size, capacity))
        ]
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*found, strict=True) if found else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(per_slice("text", cut, ENCODED_BYTES), schema)


def best_fit(items: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Adds ``items``, longest first, each to the bin it leaves fullest, opening bins as needed."""
    rooms = sorted((capacity - sum(lengths[i] for i in b), n) for n, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(rooms, (lengths[item], -1))
        if at == len(rooms):
            bins.append([item])
            insort(rooms, (capacity - lengths[item], len(bins) - 1))
        else:
            room, n = rooms.pop(at)
            bins[n].append(item)
            insort(rooms, (room - lengths[item], n))
    return bins


def fitness(bins: Bins, lengths: list[int], capacity: int) -> float:
    """Fewer bins first; among equals, the packing whose bins are more unequal leaves more room to merge."""
    return -len(bins) + sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins) / (len(bins) + 1)


def crossover(one: Bins, other: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """Injects well-filled bins of ``other`` into ``one`` and best-fits what they displace."""
    full = [b for b in other if sum(lengths[i] for i in b) >= WELL_FILLED * capacity] or other
    injected = rng.sample(full, max(1, len(full) // 2))
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in one:
        if taken.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(displaced, lengths, capacity, [list(b) for b in injected + kept])


def evolve(lengths: list[int], capacity: int, elites: list[Bins], seed: int) -> Bins:
    """The best packing an island finds from ``elites`` and its own random starts."""
    bound = max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))
    rank = lambda bins: fitness(bins, lengths, capacity)
    people = [*elites, best_fit(list(range(len(lengths))), lengths, capacity, [])]
    best = max(people, key=rank)
    rng = random.Random(seed)
    while len(best) > bound and len(people) < POPULATION:
        start = rng.sample(range(len(lengths)), len(lengths) // 3)
        early = best_fit(start, lengths, capacity, [])
        chosen = set(start)
        people.append(best_fit([i for i in range(len(lengths)) if i not in chosen], lengths, capacity, early))
    for _ in range(GENERATIONS):
        best = max(people, key=rank)
        if len(best) <= bound:
            break
        one, other = rng.sample(people, 2)
        people[people.index(min(people, key=rank))] = crossover(one, other, lengths, capacity, rng)
    return max(people, key=rank)


def pack_blocks(pieces: DataFrame, capacity: int) -> DataFrame:
    """Packs rows of a unique ``key`` and a ``length``: ``key, length, fill, sequence_id``.

    ``fill`` is the total length of the sequence, which is named by its smallest key.
    """
    spark = pieces.sparkSession
    count = pieces.count()
    blocks = max(1, -(-count // BLOCK_PIECES))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    block = dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("items"))
    islands = block.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).withColumn(
        "elite", F.lit(None).cast("array<array<int>>")
    )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                lengths = [x["length"] for x in row["items"]]
                found = evolve(lengths, capacity, [row["elite"]] if row["elite"] else [], row["block"] * ISLANDS + row["island"])
                elite = pa.array([found], pa.list_(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    [batch["block"].slice(at, 1), batch["items"].slice(at, 1), batch["island"].slice(at, 1), elite,
                     pa.array([fitness(found, lengths, capacity)])],
                    ["block", "items", "island", "elite", "score"],
                )

    schema = "block long, items array<struct<length:long,key:long>>, island int, elite array<array<int>>, score double"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ring = Window.partitionBy("block")
    for generation in range(MIGRATIONS):
        if generation:
            neighbour = F.element_at(F.array_sort(F.collect_list(F.struct("island", "elite")).over(ring)),
                                     F.pmod(F.col("island") + 1, F.lit(ISLANDS)) + 1)
            islands = islands.withColumn("elite", neighbour.elite)
        islands = islands.select("block", "items", "island", "elite").repartition(parts, "block", "island").mapInArrow(settle, schema)
    best = islands.groupBy("block").agg(F.max_by(F.struct("items", "elite"), F.struct("score", "island")).alias("won"))
    bins = best.select("block", "won.items", F.posexplode("won.elite").alias("bin", "members"))
    packed = bins.select("block", "bin", F.explode(F.transform("members", lambda m: F.get("items", m))).alias("item"))
    together = Window.partitionBy("block", "bin")
    return packed.select(
        "item.key", "item.length",
        F.sum("item.length").over(together).alias("fill"),
        F.min("item.key").over(together).alias("sequence_id"),
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, which carry a ``length`` up to ``capacity``.

    Sequence numbers are arbitrary; offsets are gapless from 0 within each.
    """
    spark = pieces.sparkSession
    kept = storage.work_location(spark, "packing")
    pieces.withColumn("key", F.monotonically_increasing_id()).write.parquet(f"{kept}/pieces")
    pieces = spark.read.parquet(f"{kept}/pieces")
    short = pieces.where(F.col("length") < capacity).select("key", "length")
    pack_blocks(short, capacity).write.parquet(f"{kept}/first")
    first = spark.read.parquet(f"{kept}/first")
    loose = first.where(F.col("fill") < WELL_FILLED * capacity).select("key", "length")
    sequences = first.where(F.col("fill") >= WELL_FILLED * capacity).unionByName(pack_blocks(loose, capacity))
    placed = pieces.join(sequences.select("key", "sequence_id"), "key", "left").withColumn(
        "sequence_id", F.coalesce("sequence_id", "key")
    )
    before = Window.partitionBy("sequence_id").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("key")
