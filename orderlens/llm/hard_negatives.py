"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Components become whole numbers, so scores (inner products) are exact.  Anchors are
compared with all rows in blocks: rows are dealt into groups that fit a task, and
every block of anchors visits every group.  Within a block, anchors form a spanning
tree of short edges.  A row's score at an anchor differs from that at its parent by
at most the edge's length times the row's norm.  So each anchor but the root has
bounds for all rows and scores only rows whose bounds overlap the window that it
still looks for.

Defined cases: rows with a missing id, label, vector or component, or a component
that isn't finite, take no part; of rows that share a ``vec_id``, the one with the
smallest label and vector counts; shorter vectors are filled up with zeros; ties go
to the smaller ``vec_id``; other columns are not looked at.  Components should stay
below 2**20, so that scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources import storage

SCALE = 256
#: Rows that a task holds at a time, and anchors that visit them together.
GROUP_ROWS = 100_000
BLOCK_ANCHORS = 500
#: Bounds are kept for the anchors between the root and the current one, so trees stay shallow.
DEPTH = 4
NEAREST = 5
#: Least score of a negative, in percent of the positive's.
SHARE = 80


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part; components are multiplied by ``scale`` and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    whole = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    found = whole.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector)).alias("row"))
    return found.select("vec_id", "row.label", "row.vector")


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """``anchor, depth, edge`` in an order in which each anchor's parent is the last one before it that is less deep.

    The next anchor to join is always the one closest to the tree.
    """
    squares = (anchors * anchors).sum(1)
    apart = lambda i: np.sqrt(np.maximum(squares + squares[i] - 2 * anchors @ anchors[i], 0))
    children: list[list[int]] = [[] for _ in anchors]
    depth, edge = np.zeros(len(anchors), int), apart(0)
    parent, waiting = np.zeros(len(anchors), int), np.ones(len(anchors), bool)
    waiting[0] = False
    while waiting.any():
        one = int(np.argmin(np.where(waiting, edge, np.inf)))
        waiting[one] = False
        children[parent[one]].append(one)
        depth[one] = depth[parent[one]] + 1
        if depth[one] < DEPTH:
            away = apart(one)
            closer = waiting & (away < edge)
            parent[closer], edge[closer] = one, away[closer]
    found, stack = [], [0]
    while stack:
        one = stack.pop()
        found.append((one, int(depth[one]), float(edge[one]) if depth[one] else 0.0))
        stack += children[one]
    return found


def best(values: np.ndarray, count: int) -> float:
    """The ``count``-th largest value, or minus infinity if there are fewer."""
    return float(np.partition(values, -count)[-count]) if len(values) >= count else -np.inf


class Rows:
    """A group of rows with their norms, against which anchors are scored."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that the first of equal scores has the smallest id
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.norms = np.sqrt((self.vectors**2).sum(1))

    def matches(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, goals: list) -> Iterator[tuple]:
        """``anchor, goal, id, score``: the first few rows of this group for each anchor and goal.

        Without goals, an anchor looks for rows of its own label.  A goal is the id
        and score of such a row; then it looks for rows of other labels that score
        at most as much, and at least ``SHARE`` percent of it.
        """
        path: list[tuple[np.ndarray, np.ndarray]] = []
        for anchor, depth, edge in spanning_tree(vectors):
            del path[depth:]
            if path:
                reach = edge * self.norms * (1 + 1e-9) + 1e-3  # with room for rounding
                low, high = path[-1][0] - reach, path[-1][1] + reach
            else:
                low = high = self.vectors @ vectors[anchor]
            same = self.labels == labels[anchor]
            if goals[anchor] is None:
                fits = same & (self.ids != ids[anchor])
                windows = [(None, -np.inf, np.inf)]
            else:
                fits = ~same
                windows = [(g["id"], SHARE * g["score"] / 100, g["score"]) for g in goals[anchor]]
            wanted = np.zeros(len(fits), bool)
            for _, least, most in windows:
                # Rows that surely lie in the window raise its lower end.
                sure = low[fits & (high <= most) & (low >= least)]
                wanted |= fits & (low <= most) & (high >= max(least - 1e-3, best(sure, NEAREST)))
            places = np.flatnonzero(wanted)
            scores = self.vectors[places] @ vectors[anchor]
            low, high = low.copy(), high.copy()
            low[places] = high[places] = scores
            path.append((low, high))
            for goal, _, most in windows:
                inside = scores <= most
                if goal is not None:
                    inside &= 100 * scores >= SHARE * most
                for k in np.flatnonzero(inside)[np.argsort(-scores[inside], kind="stable")[:NEAREST]].tolist():
                    yield int(ids[anchor]), goal, int(self.ids[places[k]]), int(scores[k])


def compared(rows: DataFrame, anchors: DataFrame, width: int, groups: int, blocks: int) -> DataFrame:
    """``anchor_id, goal, found, score``: each group's first rows for every anchor and goal.

    A task holds one group's rows; blocks of anchors pass by one at a time.
    """
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    both = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), F.lit(-1).alias("block"), "vec_id", "label", "vector",
        F.lit(None).cast("array<struct<id: long, score: long>>").alias("goals"),
    ).unionByName(anchors.select(
        everywhere.alias("group"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "label",
        "vector", "goals",
    ))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held = None, -1
        for (group, block), table in whole_blocks(batches):
            vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), width)
            columns = table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors
            if block < 0:
                here, held = Rows(*columns), group
            elif group == held:
                found = list(here.matches(*columns, table["goals"].to_pylist()))
                names = ("anchor_id", "goal", "found", "score")
                arrays = [pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ((), (), (), ()))]
                yield pa.RecordBatch.from_arrays(arrays, names)

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = both.repartition(max(parts, groups), "group").sortWithinPartitions("group", "block")
    return dealt.mapInArrow(compare, "anchor_id long, goal long, found long, score long")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    """Rows with equal ``group`` and ``block``, which follow one another, as one table."""
    held, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        pairs = np.stack((batch["group"].to_numpy(), batch["block"].to_numpy()), 1)
        starts = np.flatnonzero(np.r_[True, (np.diff(pairs, axis=0) != 0).any(1)])
        for start, end in zip(starts, [*starts[1:], len(pairs)], strict=True):
            if held and key != tuple(pairs[start]):
                yield key, pa.Table.from_batches(held)
                held = []
            key = tuple(pairs[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield key, pa.Table.from_batches(held)


def hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors of ``embeddings``.

    An anchor's positives are its first five other rows of the same label, by
    score.  Each positive has up to five negatives: the first rows of other labels
    that score at most as much as it, and at least ``SHARE`` percent of that.
    """
    spark = embeddings.sparkSession
    place = storage.work_location(spark, "hard_negatives")
    whole = whole_vectors(embeddings)
    whole.write.parquet(f"{place}/rows")
    rows = spark.read.schema(whole.schema).parquet(f"{place}/rows")
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filler = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", filler))
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // GROUP_ROWS))
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1

    ranked = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "found"))
    same = compared(rows, anchors.withColumn("goals", F.lit(None).cast("array<struct<id: long, score: long>>")), width, groups, blocks)
    same = same.withColumn("place", ranked("anchor_id")).where(F.col("place") <= NEAREST)
    same.select("anchor_id", "found", "score").write.parquet(f"{place}/positives")
    positives = spark.read.schema("anchor_id long, found long, score long").parquet(f"{place}/positives")
    goals = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found").alias("id"), "score")).alias("goals")
    )
    others = compared(rows, anchors.join(goals, "vec_id"), width, groups, blocks)
    others = others.withColumn("rank", ranked("anchor_id", "goal")).where(F.col("rank") <= NEAREST)
    scored = positives.select("anchor_id", F.col("found").alias("goal"), F.col("score").alias("positive_score"))
    return others.join(scored, ["anchor_id", "goal"]).select(
        "anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
