"""How quality filters interact: what each removes, at every place in every order of application.

Every document becomes a 32-bit *survival word*: bit ``s`` is set if the document
passes all filters of subset ``s``.  Adding words up bit by bit gives the survivors
of all 32 subsets, per part of the corpus and label, and every figure of all 120
orders follows from these counts.  The words are added in carry-save form: three
words of one weight become a sum and a carry of twice the weight, 32 positions at
a time.

A document fails

* A with fewer than 200 words,
* B if under half of its words are distinct,
* C if over a fiftieth of its characters are capitals A to Z,
* D if it holds one of ``# $ % & * |``,
* E if a document with a smaller id has the same text.

Defined cases: missing texts are empty; a document without words passes B; rows
without ``doc_id`` pass E, have no labels and count as documents; a missing
``source`` is the part ``''``; a label given more than once holds if one row says
so; an empty table has no parts.  Columns other than ``doc_id``, ``text`` and
``source`` are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources import storage

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
SPACE = r"[\x20\x09-\x0D]+"
#: Survival word of a document, by the filters that it fails (a bit each).
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)
GOOD, TOXIC = 1, 2
FIGURES = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(documents: DataFrame) -> DataFrame:
    """``doc_id, part, digest, failed``: the text's digest, and a bit for each of the filters A to D that it fails."""
    text = F.coalesce("text", F.lit(""))
    whole = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    words = whole.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    counted = words.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.size("words").alias("words"), F.size(F.array_distinct("words")).alias("distinct"),
        F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"), F.char_length("text").alias("chars"),
        F.col("text").rlike("[#$%&*|]").alias("marked"),
    )
    fails = ["words < 200", "100L * distinct < 50L * words", "100L * capitals > 2L * chars", "marked"]
    bits = " + ".join(f"int({condition}) * {1 << i}" for i, condition in enumerate(fails))
    return counted.select("doc_id", "part", "digest", F.expr(bits).alias("failed"))


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, label, failed`` of every document, all five filters judged.

    The first document of each text is known by its id, so copies are looked up
    by id too, and one text with very many copies isn't gathered in a task.
    """
    place = storage.work_location(documents.sparkSession, "filter_audit")
    found = text_failures(documents)
    found.write.parquet(place)
    found = documents.sparkSession.read.schema(found.schema).parquet(place)
    firsts = found.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    known = labels.groupBy("doc_id").agg(
        F.max(F.expr(f"if(quality = 1, {GOOD}, 0)")).alias("good"), F.max(F.expr(f"if(toxic = 1, {TOXIC}, 0)")).alias("toxic")
    )
    copied = f"if(first IS NULL AND doc_id IS NOT NULL, {1 << FILTERS.index('E')}, 0)"
    return found.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left").selectExpr(
        "part", "coalesce(good, 0) + coalesce(toxic, 0) AS label", f"failed + {copied} AS failed"
    )


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) >= 3:
            third = len(words) // 3
            one, two, three = words[: 3 * third].reshape(3, third)
            odd = one ^ two
            carries.append((one & two) | (odd & three))
            words = np.concatenate((odd ^ three, words[3 * third :]))
        counts += weight * (words[:, None] >> np.arange(SUBSETS, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(documents: DataFrame) -> DataFrame:
    """``part, label, survivors``: how many documents pass each subset of filters, from ``part, label, failed``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch["part"].dictionary_encode()
            key = parts.indices.to_numpy() * 4 + batch["label"].to_numpy()
            order = np.argsort(key, kind="stable")
            keys, starts = np.unique(key[order], return_index=True)
            words = SURVIVAL[batch["failed"].to_numpy()[order]]
            sums = [positional_counts(group).tolist() for group in np.split(words, starts[1:])]
            yield pa.RecordBatch.from_pydict({
                "part": parts.dictionary.take(pa.array(keys // 4)), "label": pa.array(keys % 4, pa.int32()), "survivors": sums,
            })

    partial = documents.mapInArrow(count, "part string, label int, survivors array<long>")
    totals = F.array(*(F.sum(F.get("survivors", F.lit(s))) for s in range(SUBSETS)))
    return partial.groupBy("part", "label").agg(totals.alias("survivors"))


def order_figures(everyone: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple]:
    """The figures of every step of every order, from the survivors of each subset."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | bits[name]
            removed, good_lost, toxic_lost = (int(n[before] - n[after]) for n in (everyone, good, toxic))
            shapley[name] += removed
            steps.append(("".join(order), step, name, int(everyone[after]), removed, good_lost, toxic_lost))
            before = after
    for order, step, name, kept, removed, good_lost, toxic_lost in steps:
        failing = int(everyone[0] - everyone[bits[name]])
        alone = int(everyone[SUBSETS - 1 - bits[name]] - everyone[SUBSETS - 1])
        yield order, step, kept, removed, failing - removed, alone, good_lost, toxic_lost, shapley[name]


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of filters and step; the step's filter is the letter at its place in the order.

    ``kept`` and ``removed`` count documents at the step, ``redundant`` those that
    fail its filter but were removed earlier, ``unique_fails`` those that fail no
    other filter, ``good_lost`` and ``toxic_lost`` the labelled ones removed, and
    ``shapley`` what the filter removes in all 120 orders together.
    """

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[kind])
                            for name, kind in (column.split() for column in FIGURES.split(", "))])
        for row in (row for batch in batches for row in batch.to_pylist()):
            counts = np.zeros((4, SUBSETS), np.int64)
            for label in row["labels"]:
                counts[label["label"]] = label["survivors"]
            steps = order_figures(counts.sum(0), counts[GOOD] + counts[GOOD + TOXIC], counts[TOXIC] + counts[GOOD + TOXIC])
            columns = zip(*((row["part"], *step) for step in steps), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    survivors = subset_survivors(judged(documents, labels))
    parts = survivors.groupBy("part").agg(F.collect_list(F.struct("label", "survivors")).alias("labels"))
    return parts.mapInArrow(figures, FIGURES)
