"""How much of all sales hangs on few customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.rounding import duckdb_half_up
from orderlens.operators.cleaning import COMPLETE_SQL, drop_incomplete_lines, normalise_lines, normalised_sql
from orderlens.operators.measures import exact_sum, row_count
from orderlens.operators.ranking import with_places

CUSTOMER = "order_customer_id"


def sales_concentration(raw: DataFrame) -> DataFrame:
    """Every customer's lines, sales and place by sales, and the share of all sales that it and all larger ones bring.

    The clean layer has no customer ids, so this starts from the export; equal
    lines of different customers all count.  Customers with equal sales are placed
    by id.  The share is NULL where all sales add up to nothing.
    """
    lines = drop_incomplete_lines(normalise_lines(raw, keep=[CUSTOMER]).dropDuplicates())
    sold = F.round(exact_sum("sales_per_customer").cast("decimal(38,14)"), 2).cast("decimal(28,2)")
    customers = lines.groupBy(CUSTOMER).agg(row_count("lines"), sold.alias("total_sales"))
    placed = with_places(customers, [F.desc("total_sales"), F.asc(CUSTOMER)], running="total_sales")
    # Decimals of this type divide to six decimals, rounded half away from zero.
    so_far, whole = (F.col(c).cast("decimal(38,2)") for c in ("running_total", "whole_total"))
    return placed.select(
        CUSTOMER,
        "lines",
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("place").cast("long").alias("sales_rank"),
        (so_far / F.nullif(whole, F.lit(0))).cast("double").alias("cumulative_share"),
    )


# Reference SQL (DuckDB) over a view named order_export.
SALES_CONCENTRATION_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM ({normalised_sql(keep=[CUSTOMER])}) WHERE {COMPLETE_SQL}),
customers AS (
  SELECT {CUSTOMER}, count(*) AS lines,
    round(sum(CAST(CAST(sales_per_customer AS VARCHAR) AS DECIMAL(28,8))), 2) AS sales
  FROM lines GROUP BY ALL)
SELECT {CUSTOMER}, lines, CAST(sales AS DOUBLE) AS total_sales,
  row_number() OVER (ORDER BY sales DESC, {CUSTOMER}) AS sales_rank,
  {duckdb_half_up(f"CAST(sum(sales) OVER (ORDER BY sales DESC, {CUSTOMER}) AS DOUBLE) / nullif(sum(sales) OVER (), 0)", 6)} AS cumulative_share
FROM customers
"""
