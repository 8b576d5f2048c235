"""The order table: one row per order, from the latest export of each of its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import duckdb_half_up
from orderlens.operators.cleaning import (
    COMPLETE_SQL,
    NORMALISED_LINES_WITH_ORDER_SQL,
    drop_incomplete_lines,
    meet_by,
    normalise_lines,
)
from orderlens.operators.measures import row_count, rounded_sum


def order_table(raw: DataFrame) -> DataFrame:
    """Date, line count, values, lateness and statuses of every order with a complete line.

    Lines are re-sent, sometimes with another status: only a line's latest export
    counts.  Equal lines of one order are the same line under a new id.
    """
    latest = Window.partitionBy("order_item_id").orderBy(F.desc("exported_at"))
    # Without this, each task would sort its whole input before the exchange too, to drop the few re-sent lines.
    current = meet_by(raw, "order_item_id").withColumn("_place", F.row_number().over(latest)).where("_place = 1")
    lines = drop_incomplete_lines(normalise_lines(current, keep=["order_id"]))
    # An order's lines meet once, to drop repeats and to be added up.
    lines = meet_by(lines, "order_id").dropDuplicates()
    late = F.count_if(F.col("late_delivery_risk") == 1)
    return lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        row_count("lines"),
        rounded_sum("order_item_total", 2, "order_value"),
        rounded_sum("sales_per_customer", 2, "total_sales"),
        late.alias("late_lines"),
        (late > 0).cast("int").alias("is_late"),
        F.sort_array(F.collect_set("order_status")).alias("order_statuses"),
    )


# Reference SQL (DuckDB) over a view named order_export.
ORDER_TABLE_SQL = f"""
WITH latest AS (
  SELECT * FROM ({NORMALISED_LINES_WITH_ORDER_SQL})
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY exported_at DESC) = 1),
lines AS (SELECT DISTINCT * EXCLUDE (order_item_id, exported_at) FROM latest WHERE {COMPLETE_SQL})
SELECT order_id, min(order_date) AS order_date, count(*) AS lines,
  {duckdb_half_up('sum(order_item_total)', 2)} AS order_value, {duckdb_half_up('sum(sales_per_customer)', 2)} AS total_sales,
  count(*) FILTER (late_delivery_risk = 1) AS late_lines,
  CAST(coalesce(bool_or(late_delivery_risk = 1), false) AS INTEGER) AS is_late,
  coalesce(list_sort(list(DISTINCT order_status) FILTER (order_status IS NOT NULL)), []) AS order_statuses
FROM lines GROUP BY order_id
"""
