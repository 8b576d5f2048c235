"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch holds what changed: new documents count positively, deleted ones
negatively, and a revised document gives its old count back and adds the new
one.  A batch is summed before it is stored, so reading the totals costs a few
rows per batch, however many documents there are.  A batch is committed under
its own id: committing it again, after a lost answer or a restarted job, changes
nothing.

Defined cases: a missing text counts zero tokens; missing sources and languages
are groups of their own; groups that fall to zero documents and tokens leave the
totals.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import filled, per_slice
from orderlens.llm.tokenize import ENCODED_BYTES, shared_encoder
from orderlens.sources import storage

GROUPS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(documents: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` for each document; ``tokenizer`` names the version."""
    def count(rows: pa.RecordBatch) -> pa.RecordBatch:
        _, first = shared_encoder(vocabulary).encode(filled(rows["text"]))
        kept = [rows[c] for c in ("doc_id", "source", "lang")]
        return pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(first))], ["doc_id", "source", "lang", "tokens"])

    counted = documents.select("doc_id", "source", "lang", "text").mapInArrow(
        per_slice("text", count, ENCODED_BYTES), "doc_id long, source string, lang string, tokens long"
    )
    return counted.withColumn("tokenizer", F.lit(tokenizer))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed changes from the counts of affected documents before and after.

    Inserts have no ``before`` rows and deletes no ``after`` rows.
    """
    signed = [df.select(*GROUPS, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens"))
              for df, sign in ((before, -1), (after, 1)) if df is not None]
    return reduce(DataFrame.unionByName, signed)


def commit(batch: DataFrame, location: str, batch_id: str) -> bool:
    """Stores a batch of signed changes; returns False if that batch was committed before."""
    spark, place = batch.sparkSession, f"{location.rstrip('/')}/batch={batch_id}"
    if storage.complete_copies(spark, place):
        return False
    summed = batch.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    storage.write_dataset(summed, place)
    return True


def totals(spark: SparkSession, location: str, batch_ids: list[str]) -> DataFrame:
    """Current totals from the committed batches; an id that was never committed adds nothing."""
    stored = [spark.createDataFrame([], TOTALS)]
    for batch_id in dict.fromkeys(batch_ids):
        place = f"{location.rstrip('/')}/batch={batch_id}"
        if copies := storage.complete_copies(spark, place):
            stored.append(spark.read.schema(TOTALS).parquet(f"{place}/{copies[0]}"))
    summed = reduce(DataFrame.unionByName, stored).groupBy(*GROUPS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return summed.where("documents != 0 OR tokens != 0")
