"""Near-duplicate documents: an exact Jaccard join on word shingles over a token-group matrix.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8; the result names each document's connected
component.  Documents with equal sets are one from the start.

Only a document's *prefix* takes part in the search: its first fifth of
shingles in a global order, rare ones first, in which linked documents must
have a computable number in common (``least_common``).  Similar documents are
put into groups of bounded size, and the matrix holds each group's token union.
A document's overlap with a union bounds its overlap with every member, so only
groups that reach the bound are opened, and their members compared exactly.

Links within families of copies are found first, against one hub per family.
Groups are then searched only across components, and a document that has linked
to a component isn't compared with the rest of it.  So a family of thousands
costs a comparison each, not one per pair, and no link between components is
lost.

Defined cases: a text with fewer than five words has its word sequence as its
one shingle; missing and empty texts have none and link with nothing; rows
without ``doc_id`` are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import component_labels
from orderlens.llm.texts import filled, per_slice, shingles, slices, word_hashes
from orderlens.sources import storage

WIDTH = 5
GROUP_SIZE = 64
#: The most rows (of about 60 bytes) that are broadcast.
BROADCAST_ROWS = 1_000_000
#: A shingle found in more than one of so many documents is common and comes last in the order.
COMMON_SHARE = 2000
COMMON_BIT = np.uint64(1 << 62)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    return shingles(*word_hashes(pc.ascii_lower(texts)), WIDTH)


def common_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles in more than one of ``COMMON_SHARE`` documents, sorted.

    There are at most ``COMMON_SHARE`` times the mean number of shingles of a
    document, however many documents there are.  Counts below four in a slice
    of documents are not passed on.
    """

    def count(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(filled(rows["text"]))
        found, times = np.unique(np.concatenate(sets), return_counts=True)
        often = times >= 4
        return pa.RecordBatch.from_pydict({"shingle": found[often].view(np.int64), "times": times[often]})

    counted = documents.select("text").mapInArrow(per_slice("text", count), "shingle long, times long")
    least = documents.count() / COMMON_SHARE
    rows = counted.groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") > least).select("shingle")
    return np.sort(np.fromiter((r.shingle for r in rows.toLocalIterator()), np.int64).view(np.uint64))


def prefixes(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """``doc_id, n, set_key, prefix`` of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def sign(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets, late = shingle_sets(filled(rows["text"])), shared.value
        joined = np.concatenate(sets)
        at = np.minimum(np.searchsorted(late, joined), max(len(late) - 1, 0))
        coded = (joined >> np.uint64(2)) | np.where(late[at] == joined if len(late) else False, COMMON_BIT, np.uint64(0))
        kept, end = [], 0
        for own in sets:
            start, end = end, end + len(own)
            size = len(own) - (4 * len(own) + 4) // 5 + 1 if len(own) else 0
            kept.append(np.sort(np.partition(coded[start:end], size - 1)[:size]) if size else coded[:0])
        return pa.RecordBatch.from_pydict({
            "doc_id": rows["doc_id"], "n": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "prefix": pa.ListArray.from_arrays(np.cumsum([0, *map(len, kept)]).astype(np.int32), np.concatenate(kept).view(np.int64)),
        })

    return documents.select("doc_id", "text").mapInArrow(
        per_slice("text", sign), "doc_id long, n long, set_key binary, prefix array<long>"
    )


def least_common(size: Column, least: Column, most: Column) -> Column:
    """How many prefix shingles a set of this size has in common, at least, with a linked one of ``least`` to ``most``."""

    def with_one(other: Column) -> Column:
        overlap = F.ceil((size + other) * 4 / 9 - 1e-9)
        return overlap - F.ceil(F.greatest(size, other) * 4 / 5 - 1e-9) + 1

    # The number rises up to equal sizes and falls beyond, so it is smallest at an end or, by rounding, one before the upper.
    low, high = F.greatest(least, F.ceil(size * 4 / 5 - 1e-9)), F.least(most, F.floor(size * 5 / 4 + 1e-9))
    return F.greatest(F.least(with_one(low), with_one(F.greatest(low, high - 1)), with_one(high)), F.lit(1))


def linked(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted shingle sets have a Jaccard similarity of at least 0.8."""
    small, large = sorted((len(one), len(other)))
    if not small or 5 * small < 4 * large:
        return False
    common = len(one) + len(other) - len(np.union1d(one, other))
    return 5 * common >= 4 * (small + large - common)


def sent_if_small(table: DataFrame) -> DataFrame:
    """A stored table of short rows, marked for broadcast if it has few enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def sent_to_groups(members: DataFrame, queries: DataFrame) -> DataFrame:
    """Members of groups and the queries that open them, both with ``group, node, component``."""
    return members.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))


def open_groups(sent: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a, b``) between the queries sent to a group and its members.

    A query is compared with members of other components, until it has linked to
    each of them.  ``sent`` is a stored table; while it is small it goes to the
    texts, so that only the texts it names are moved.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = texts.join(sent_if_small(sent), "node").repartition(parts, "group").sortWithinPartitions("group", "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, inside = None, []
        for batch in batches:
            for rows in slices(batch, "text"):
                found = []
                sets = shingle_sets(filled(rows["text"]))
                columns = (rows[c].to_pylist() for c in ("group", "node", "component", "asks"))
                for own, at, node, component, asks in zip(sets, *columns, strict=True):
                    if at != group:
                        group, inside = at, []
                    if not asks:
                        inside.append((node, component, own))
                        continue
                    done = {component}
                    for other, theirs, members_set in inside:
                        if theirs not in done and linked(own, members_set):
                            found.append((node, other))
                            done.add(theirs)
                pairs = np.array(found, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return held.select("group", "node", "component", "asks", "text").mapInArrow(compare, "a long, b long")


def spread(size: Column, most: int) -> Column:
    """Deals the nodes of a set of ``size`` into parts of about ``most``."""
    return F.pmod(F.xxhash64("node"), F.ceil(size / most))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document with ``doc_id, text``."""
    spark = documents.sparkSession
    place = storage.work_location(spark, "ngram_join")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{place}/{name}")
        return spark.read.schema(df.schema).parquet(f"{place}/{name}")

    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = stored("signed", prefixes(documents, common_shingles(documents)))
    classes = stored("classes", signed.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n").alias("n")))

    # Prefix shingles that several documents have, each with its smallest document: the hub.
    within = Window.partitionBy("shingle").orderBy("node")
    tokens = (
        signed.join(sent_if_small(classes.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), "n", F.explode("prefix").alias("shingle"))
        .withColumn("hub", F.first("node").over(within)).withColumn("after", F.lead("node").over(within))
    )
    matrix = stored("shared", tokens.where("hub != node OR after IS NOT NULL").drop("after"))
    near = stored("near", matrix.groupBy("node", "n", "hub").agg(F.count("*").alias("common")).groupBy("node", "n").agg(
        F.max(F.struct("common", (-F.col("hub")).alias("hub"))).alias("best")
    ).select("node", "n", (-F.col("best.hub")).alias("hub"), "best.common"))
    texts = documents.withColumnRenamed("doc_id", "node")

    # Families first: each document against the hub with which it has most in common, if that is enough for sets
    # of equal size.  A large family's hub is sent to several tasks.
    close = near.where((F.col("hub") != F.col("node")) & (F.col("common") >= least_common(F.col("n"), F.col("n"), F.col("n"))))
    asked = close.join(close.groupBy("hub").agg(F.count("*").alias("size")), "hub").select(
        F.struct("hub", spread(F.col("size"), 8 * GROUP_SIZE).alias("part")).alias("group"), "node",
        F.col("node").alias("component"),
    )
    hubs = asked.select("group").distinct().select("group", F.col("group.hub").alias("node"), F.col("group.hub").alias("component"))
    family = stored("family_links", open_groups(stored("families", sent_to_groups(hubs, asked)), texts))
    known = component_labels(family)

    # Then every group that may hold a link to another component.  Groups lie within components, and the
    # documents of a smaller component are looked up among the groups of a larger one.
    placed = near.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("size"))
    placed = stored("placed", placed.join(sizes, "component").select(
        "node", "n", "component", F.struct("size", "component").alias("rank"),
        F.struct("component", spread(F.col("size"), GROUP_SIZE).alias("part")).alias("group"),
    ))
    entries = matrix.select("shingle", "node").join(placed, "node")
    unions = entries.groupBy("shingle", "group").agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.first("rank").alias("their_rank")
    )
    wanted = (
        entries.select("shingle", "node", "n", "component", "rank").join(unions, "shingle")
        .where("rank < their_rank AND 5 * n >= 4 * least_n AND 5 * most_n >= 4 * n")
        .groupBy("node", "n", "component", "group")
        .agg(F.count("*").alias("common"), F.min("least_n").alias("least_n"), F.max("most_n").alias("most_n"))
        .where(F.col("common") >= least_common(F.col("n"), F.col("least_n"), F.col("most_n")))
    )
    wanted = stored("wanted", wanted.select("group", "node", "component"))
    opened = placed.join(wanted.select("group").distinct(), "group", "left_semi").select("group", "node", "component")
    across = open_groups(stored("opened", sent_to_groups(opened, wanted)), texts)
    final = component_labels(family.unionByName(across))

    named = classes.join(final, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
