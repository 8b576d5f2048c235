"""The operators applied to whole stored tables: each function takes ``(spark, source)``.

``source`` is a folder with ``documents.parquet``, ``labels.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``conversations.parquet``.  The folder of tokenizer
vocabularies is named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontaminate,
    filter_audit,
    fingerprints,
    language,
    line_dedup,
    ngram_join,
    packing,
    repeated_text,
    token_codes,
    warc,
)
from orderlens.sources import storage

VOCABULARY, END_ID, SEQUENCE_TOKENS = "word_bpe_49k.json", 1, 4096


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archives all pages and reads them back: payload size and digest, and what each revisit refers to."""
    listing = warc.write_archives(_table(spark, source, "pages"), storage.work_location(spark, "warc"))
    read = warc.reassemble(warc.read_segments(listing), with_payload=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Writes all documents as token files and reads them back: place, size and checksum of each."""
    folder = storage.work_location(spark, "tokens")
    listing = token_codes.write_token_files(_table(spark, source, "documents"), folder, vocabulary_path(), END_ID)
    return token_codes.read_token_files(listing)


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Packs all documents into training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, source, "documents"), vocabulary_path(), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold a benchmark item, plain or re-parameterised."""
    return decontaminate.find_contaminated(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicts every document's language; a quarter of the ids is held out of learning."""
    documents = _table(spark, source, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    )
    dictionaries = language.learn(documents.where("NOT held_out"))
    found = language.identify(documents.select("doc_id", "held_out", "text"), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def edited_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints every document and an edited form of it, and compares both and the next document."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.compare_with_edits(_table(spark, source, "documents"), parts)


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Names each document's class of near duplicates, linked by five-word shingles at 0.8 or more."""
    return ngram_join.near_duplicates(_table(spark, source, "documents"))


def text_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Removes text that repeats anywhere in 400 bytes or more, and sums up what is left of each document."""
    return repeated_text.remove_repeats(_table(spark, source, "documents").select("doc_id", "text")).drop("text", "kept_text")


def documents_without_common_lines(spark: SparkSession, source: str) -> DataFrame:
    """Removes lines that ten documents or more hold, and sums up what is left of each document."""
    documents = _table(spark, source, "documents")
    return line_dedup.without_common_lines(documents, storage.work_location(spark, "lines")).drop("kept_text")


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What five quality filters remove from each source, at every place in each of their 120 orders."""
    return filter_audit.audit(_table(spark, source, "documents"), _table(spark, source, "labels"))
