"""Keep the merged clean layer in few files over years of daily merges.

Every merge adds a folder of small files, one or more per order month.  After each
calendar month of exports the layer is compacted: full files stay as they are for
good, and the month's lines join the one file that isn't full yet.

A run removes what its compactions replaced, but only folders that it wrote itself,
and only one month later, so that a reader who has just opened the layer can finish.
Folders that a stopped run leaves behind are ignored by readers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import COMPLETE_SQL, normalised_sql
from orderlens.plans import incremental
from orderlens.schema import CANONICAL_COLUMNS
from orderlens.sources import storage


@dataclass(frozen=True)
class LayerSize:
    """The stored layer after a month's compaction."""

    export_year: int
    export_month: int
    lines: int
    files: int


def compact_clean_layer(spark: SparkSession, table: str, rows_per_file: int = storage.DEFAULT_ROWS_PER_FILE) -> list[str]:
    """Compact what was merged since the last time; returns the folders that this replaced."""
    through = incremental.merged_through(spark, table)
    tag = incremental.day_tag(through) if through else None
    return storage.compact_append_log(spark, table, incremental.MERGED_SCHEMA, rows_per_file, tag)


def _added(one: tuple[int, int], other: tuple[int, int]) -> tuple[int, int]:
    return one[0] + other[0], one[1] + other[1]


def merge_and_compact_by_month(
    spark: SparkSession, raw: DataFrame, table: str, rows_per_file: int = storage.DEFAULT_ROWS_PER_FILE
) -> list[LayerSize]:
    """Merge the export from the last merged day on, and compact after each calendar month; returns a row per month."""
    done = incremental.merged_through(spark, table)
    pending = raw.where(incremental.exported_from(done)) if done else raw
    day = F.to_date("exported_at")
    months = pending.where("exported_at IS NOT NULL").groupBy(F.year(day), F.month(day)).agg(F.max(day)).collect()
    # The export is cleaned once; each line waits in the folder of the month that first brought it.
    stage = storage.work_location(spark, "months_to_merge")
    first_month = F.year(incremental.FIRST_DAY) * 100 + F.month(incremental.FIRST_DAY)
    fresh = incremental.fresh_lines(spark, pending, table).withColumn("first_month", first_month)
    # A month with many lines is written by several tasks, and so read by several.
    fresh.hint("rebalance", "first_month").write.partitionBy("first_month").parquet(f"{stage}/months")
    waiting = spark.read.schema(fresh.schema).parquet(f"{stage}/months")

    sizes, replaced, counted, full_size = [], [], set(), (0, 0)
    found = set(storage.committed_batches(spark, table) + storage.compactions(spark, table))
    for year, month, last_day in sorted(tuple(m) for m in months):
        lines = waiting.where(F.col("first_month") == year * 100 + month).drop("first_month")
        incremental.commit_lines(lines, table, incremental.day_tag(str(last_day)))
        storage.remove_own_folders(spark, [f for f in replaced if not any(version in f for version in found)])
        replaced = compact_clean_layer(spark, table, rows_per_file)
        # Full files never change, so each is counted once, in the month that wrote it.
        parts = storage.log_parts(spark, table)
        full = storage.LogParts(full=[f for f in parts.full if f not in counted])
        rest = storage.LogParts(rest=parts.rest, batches=parts.batches)
        full_size = _added(full_size, storage.log_size(spark, table, incremental.MERGED_SCHEMA, full))
        counted.update(full.full)
        sizes.append(LayerSize(year, month, *_added(full_size, storage.log_size(spark, table, incremental.MERGED_SCHEMA, rest))))
    storage.remove_own_folders(spark, [stage])
    return sizes


# Reference SQL (DuckDB) for the layer's size after each month, with the default cap.
LAYER_SIZES_SQL = f"""
WITH lines AS (SELECT date_trunc('month', min(exported_at)) AS first_month FROM ({normalised_sql(keep=["exported_at"])})
               WHERE {COMPLETE_SQL} GROUP BY {", ".join(CANONICAL_COLUMNS)}),
months AS (SELECT date_trunc('month', exported_at) AS month FROM order_export GROUP BY ALL),
sizes AS (SELECT month, count(first_month) AS lines FROM months LEFT JOIN lines ON first_month <= month GROUP BY month)
SELECT CAST(year(month) AS INTEGER) AS export_year, CAST(month(month) AS INTEGER) AS export_month, lines,
  CAST(ceil(lines / {storage.DEFAULT_ROWS_PER_FILE}) AS BIGINT) AS files
FROM sizes
"""
