"""Merge the export into the stored clean layer one export day at a time.

The stored table is an append log (``orderlens.sources.storage``): every merge
commits one batch folder, tagged with the last export day it covers, and the
table is the union of all committed batches.  A merge normalises and filters the new
rows exactly as the clean job does, removes lines already in the table by a
128-bit key of their 18 canonical columns, and commits the rest.  So:

* after the last day the table equals a full rebuild, because a line is added
  the first time it appears and never again;
* merging a day that is already merged adds nothing (every line is known), so
  a rerun after a stop is harmless;
* a restart resumes at the last merged day, so rows exported later on that day
  are merged too.

Each commit is partitioned by order year and month.  A re-sent line keeps its
order date, so a batch can only repeat lines of the months it touches; a merge
reads just those partitions of the stored table (the month list is bounded by the
calendar), so a daily merge does not rescan years of history.  New lines and the
keys of stored ones are shuffled once, by order month, and written where they are.

All pending days are merged in one commit.  Each line keeps the export day that
first brought it, so the additions of every day are known as if the days had
been merged one by one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from orderlens.operators.cleaning import ORDER_COLUMNS, add_clean_columns, drop_incomplete_lines, normalise_lines
from orderlens.schema import CANONICAL_COLUMNS, CLEAN_SCHEMA, CRITICAL_COLUMNS, DOUBLE_COLUMNS
from orderlens.sources import storage

log = logging.getLogger("orderlens.incremental")

_DAY_TAG = "through"
_AGAIN_TAG = "again"
FIRST_DAY = "first_exported_on"


@dataclass(frozen=True)
class MergeResult:
    """The lines that an export day added."""

    day: str
    rows_added: int


MONTH_COLUMNS = ["order_year", "order_month"]
MERGED_SCHEMA = StructType([
    *CLEAN_SCHEMA.fields,
    StructField(FIRST_DAY, DateType()),
    *(StructField(c, IntegerType()) for c in MONTH_COLUMNS),
])


def _stored(spark: SparkSession, table: str, versions: list[str] | None = None) -> DataFrame:
    return storage.read_append_log(spark, table, MERGED_SCHEMA, versions=versions)


def read_merged_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean table built so far: every committed merge, with the 21 clean columns."""
    return _stored(spark, table).select(*CLEAN_SCHEMA.fieldNames())


def day_tag(day: str) -> str:
    """Tag of a commit that holds the export through this day."""
    return f"{_DAY_TAG}_{day}"


def merged_through(spark: SparkSession, table: str) -> str | None:
    """The last export day already merged, or None for an empty table."""
    versions = storage.committed_batches(spark, table) + storage.compactions(spark, table)
    tags = [storage.version_tag(v) for v in versions]
    days = [t.split("_", 1)[1] for t in tags if t.startswith(_DAY_TAG + "_")]
    return max(days) if days else None


#: The lines of a month are dealt over at most this many tasks, and so written as few files.
PARTS_PER_MONTH = 8


def _line_key() -> list[Column]:
    """128 bits that tell lines apart, as two hashes with different seeds.  Hashes skip NULLs, so their places count too."""
    line = F.struct(*CANONICAL_COLUMNS, *(F.isnull(c).alias(f"no_{c}") for c in CANONICAL_COLUMNS if c not in CRITICAL_COLUMNS))
    return [F.xxhash64(line), F.xxhash64(F.lit(1), line)]


def unseen_lines(lines: DataFrame, stored: DataFrame, since: list[str]) -> DataFrame:
    """The distinct complete lines that the stored table lacks, each with its least values of ``since``.

    Reads only the stored partitions of the order months that occur, and of their lines
    moves only the keys.  The result lies together by order month.
    """
    month = F.col("order_year") * 100 + F.col("order_month")
    part = F.pmod(F.xxhash64(*ORDER_COLUMNS), F.lit(PARTS_PER_MONTH)).alias("_part")
    lines = lines.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    found = drop_incomplete_lines(lines).select(*CANONICAL_COLUMNS, *since, *MONTH_COLUMNS, part)
    here, there = _line_key()
    known = stored.select(*MONTH_COLUMNS, part, here.alias("_here"), there.alias("_there"))
    if stored.isEmpty():  # a first load has nothing to be compared with
        known = known.limit(0)
    else:
        known = known.where(month.isin([r["m"] for r in lines.select(month.alias("m")).distinct().dropna().collect()]))
    together = found.unionByName(known, allowMissingColumns=True).repartition(*MONTH_COLUMNS, "_part")
    keyed = together.withColumns({
        "_known": F.col("_here").isNotNull(), "_here": F.coalesce("_here", here), "_there": F.coalesce("_there", there)
    })
    same_line = Window.partitionBy(*MONTH_COLUMNS, "_part", "_here", "_there")
    place = F.row_number().over(same_line.orderBy(F.desc("_known"), *(F.asc_nulls_last(c) for c in since)))
    unseen = keyed.withColumn("_place", place).where("_place = 1 AND NOT _known")
    # 0.0 and -0.0 make equal lines, which are kept as 0.0.
    zeros = {c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in DOUBLE_COLUMNS}
    return unseen.withColumns(zeros).select(*CANONICAL_COLUMNS, *since, *MONTH_COLUMNS)


def fresh_lines(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """The clean lines of raw export rows that the table lacks, each with the day that first brought it."""
    new_lines = unseen_lines(normalise_lines(raw, keep=["exported_at"]), _stored(spark, table), ["exported_at"])
    return add_clean_columns(new_lines.withColumn(FIRST_DAY, F.to_date("exported_at"))).select(*MERGED_SCHEMA.fieldNames())


def commit_lines(lines: DataFrame, table: str, tag: str, gathered: bool = False) -> storage.WriteResult:
    """Add lines that the table lacks as one commit; ``gathered`` lines already lie together by order month."""
    return storage.append_batch(lines, table, tag=tag, partition_by=MONTH_COLUMNS, gathered=gathered)


def merge_rows(spark: SparkSession, raw: DataFrame, table: str, tag: str) -> storage.WriteResult:
    """Merge raw export rows into the table as one commit."""
    return commit_lines(fresh_lines(spark, raw, table), table, tag, gathered=True)


def exported_from(day: str):
    """exported_at on a calendar day or later, as a plain comparison that reaches the Parquet scan."""
    return F.col("exported_at") >= F.lit(f"{day} 00:00:00").cast("timestamp_ntz")


def exported_until(day: str):
    return F.col("exported_at") < F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")


def read_merged_lines(spark: SparkSession, table: str, versions: list[str] | None = None) -> DataFrame:
    """The merged table, or some of its commits, with the export day that first brought each line."""
    return _stored(spark, table, versions)


def merge_export_by_day(spark: SparkSession, raw: DataFrame, table: str, until_day: str | None = None) -> list[MergeResult]:
    """Merge all export rows from the last merged day on; returns what each day added, in order."""
    done = merged_through(spark, table)
    pending = raw.filter(exported_from(done)) if done else raw
    pending = pending.filter(exported_until(until_day)) if until_day else pending
    last_day = pending.agg(F.to_date(F.max("exported_at")).cast("string")).first()[0]
    if last_day is None:
        return []
    written = merge_rows(spark, pending, table, day_tag(last_day))
    batch = _stored(spark, table, [written.version]).groupBy(F.col(FIRST_DAY).cast("string").alias("day")).count()
    results = [MergeResult(r["day"], r["count"]) for r in batch.orderBy("day").collect()]
    log.info("merged the export through %s: %d new lines", last_day, written.rows_written)
    return results


def remerge_day(spark: SparkSession, raw: DataFrame, table: str, day: str) -> int:
    """Merge one export day again; adds nothing if it was merged before, and doesn't move the point of restart."""
    rows = raw.filter(exported_from(day) & exported_until(day))
    return merge_rows(spark, rows, table, f"{_AGAIN_TAG}_{day}").rows_written
