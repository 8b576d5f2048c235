"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source)`` and returns a DataFrame; all but the
last return the columns of ``documents``.  Rows without ``doc_id`` are not
compared with others for repeats, and stay as they are.  ``run`` writes every stage's result
to the shared work folder and reads it again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontaminate, language, ngram_join, packing, queries, repeated_text
from orderlens.sources import storage


def _renamed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the other columns under neutral names, so that those an operator adds can't replace them."""
    others = [F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *others)


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a table made of ``_renamed(docs)``."""
    return found.select(*(c if c in ("doc_id", "text") else F.col(f"other_{i}").alias(c) for i, c in enumerate(docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that resemble none of the labelled languages."""
    judged = language.identify(_renamed(docs), language.learn(docs))
    return _restored(judged.where("NOT rejected"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, once if its row is repeated."""
    kept = ngram_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns).unionByName(
        docs.where("doc_id IS NULL")
    )


def cut_repeated_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cuts passages of over 50 words that occur more than once; every document stays."""
    cut = _restored(repeated_text.remove_passages(_renamed(docs)), docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    known = _renamed(docs).withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))  # without an id, by the text
    found = decontaminate.find_contaminated(
        known.select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{source}/benchmark.parquet")
    )
    leaks = found.select(F.col("doc_id").alias("key")).distinct()
    return _restored(known.join(leaks, "key", "left_anti"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Assigns every token piece its place in a training sequence."""
    pieces = packing.token_pieces(docs, queries.vocabulary_path(), queries.END_ID, queries.SEQUENCE_TOKENS)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the documents of ``source``."""
    docs, place = spark.read.parquet(f"{source}/documents.parquet"), storage.work_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
