"""Ranks and running totals over tables of any size, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import work_location


def with_places(rows: DataFrame, order: list[Column], within: list[str] = [], running: str | None = None) -> DataFrame:
    """Add each row's ``place``, from 1, in the given order; with ``within``, each group is ranked by itself.

    ``running`` names a column to add up: ``running_total`` is its sum up to the
    row, and ``whole_total`` that of all rows (of the group).

    The rows are stored in contiguous ranges of the order.  Each task ranks its own
    range, and what all earlier ranges hold is added from a table with one row per
    range and group.  So that ranges can be of even size, no two rows may tie, and
    there should be far fewer groups than rows.
    """
    spark = rows.sparkSession
    stage = work_location(spark, "places")
    groups = [F.asc_nulls_first(c) for c in within]
    rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()).write.parquet(stage)
    stored = spark.read.parquet(stage)

    summed = F.sum(running) if running else F.lit(0)
    ranges = stored.groupBy(*within, "_range").agg(F.count("*").alias("_rows"), summed.alias("_sum"))
    whole = Window.partitionBy(*within)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(
        *(F.col(c).alias(f"_of_{c}") for c in within),
        F.col("_range").alias("_at"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(whole).alias("whole_total"),
    )
    same = [F.col("_range") == F.col("_at"), *(F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in within)]
    own = Window.partitionBy(*within, "_range").orderBy(*order)
    added = {"place": F.row_number().over(own) + F.col("_rows_before")}
    if running:
        so_far = F.sum(running).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        added["running_total"] = F.coalesce(so_far, F.lit(0)) + F.col("_sum_before")
    totals = ["running_total", "whole_total"] if running else []
    return stored.join(before, same).withColumns(added).select(*rows.columns, "place", *totals)
