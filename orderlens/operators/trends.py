"""Late-delivery rates by market and over time, and how many customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_order_time, trim_spaces
from orderlens.functions.rounding import duckdb_half_up, half_up
from orderlens.operators.cleaning import (
    COMPLETE_SQL,
    NORMALISED_LINES_WITH_REGION_SQL,
    ORDER_DATES_SQL,
    drop_incomplete_lines,
    normalise_lines,
)
from orderlens.operators.measures import rounded_mean, row_count

REGION_COLUMNS = ("market", "order_region")


def late_rate_by_region(raw: DataFrame) -> DataFrame:
    """Distinct complete lines and their late rate per sales market and order region.

    The clean layer has neither field, so this starts from the export; lines that
    differ only in market or region count separately.
    """
    lines = normalise_lines(raw, keep=REGION_COLUMNS).withColumns({c: trim_spaces(c) for c in REGION_COLUMNS})
    complete = drop_incomplete_lines(lines.dropDuplicates())
    return complete.groupBy(*REGION_COLUMNS).agg(
        row_count("total_orders"), rounded_mean("late_delivery_risk", 3, "late_delivery_rate")
    )


def trailing_late_rate(features: DataFrame, days: int = 28) -> DataFrame:
    """Each destination country's order lines and late rate over the ``days`` days up to each order day.

    Lines are summed per country and day before the window, which so holds a row
    per calendar day, however many lines a country has.
    """
    daily = features.groupBy("order_country", F.to_date("order_date").alias("order_day")).agg(
        F.count("*").alias("lines"), F.count("late_delivery_risk").alias("known"), F.sum("late_delivery_risk").alias("late")
    )
    recent = Window.partitionBy("order_country").orderBy(F.unix_date("order_day")).rangeBetween(1 - days, 0)
    return daily.select(
        "order_country",
        "order_day",
        F.sum("lines").over(recent).alias("orders"),
        half_up(F.sum("late").over(recent) / F.sum("known").over(recent), 4).alias("late_delivery_rate"),
    )


def customer_retention(raw: DataFrame) -> DataFrame:
    """Customers active per month of first order and number of months since, and their share of the cohort."""
    ordered = parse_order_time("order_date_dateorders")
    month = (F.year(ordered) * 12 + F.month(ordered) - 1).alias("month")
    active = raw.select("order_customer_id", month).where("month IS NOT NULL").distinct()
    first = active.groupBy("order_customer_id").agg(F.min("month").alias("cohort"))
    counted = active.join(first, "order_customer_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("customers")
    )
    everyone = F.max("customers").over(Window.partitionBy("cohort"))  # all are active in their first month
    return counted.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since",
        "customers",
        half_up(F.col("customers") / everyone, 4).alias("retention_rate"),
    )


# Reference SQL (DuckDB); ``{features}`` stands for the feature rows.
LATE_RATE_BY_REGION_SQL = f"""
SELECT market, order_region, count(*) AS total_orders, {duckdb_half_up('avg(late_delivery_risk)', 3)} AS late_delivery_rate
FROM (SELECT DISTINCT * REPLACE (trim(market, ' ') AS market, trim(order_region, ' ') AS order_region)
      FROM ({NORMALISED_LINES_WITH_REGION_SQL}))
WHERE {COMPLETE_SQL} GROUP BY ALL
"""
TRAILING_LATE_RATE_SQL = f"""
WITH lines AS (SELECT order_country, CAST(order_date AS DATE) AS day, late_delivery_risk AS late FROM ({{features}}))
SELECT d.order_country, d.day AS order_day, count(*) AS orders, {duckdb_half_up('avg(late)', 4)} AS late_delivery_rate
FROM (SELECT DISTINCT order_country, day FROM lines) d
JOIN lines l ON l.order_country IS NOT DISTINCT FROM d.order_country AND l.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL
"""
CUSTOMER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT order_customer_id AS c, year(order_date) * 12 + month(order_date) - 1 AS m
  FROM ({ORDER_DATES_SQL}) JOIN order_export USING (order_item_id, exported_at) WHERE order_date IS NOT NULL),
first AS (SELECT c, min(m) AS f FROM active GROUP BY c)
SELECT CAST(f // 12 AS INTEGER) AS cohort_year, CAST(f % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(m - f AS INTEGER) AS months_since, count(*) AS customers,
  {duckdb_half_up('count(*) / (SELECT count(*) FROM first g WHERE g.f = first.f)', 4)} AS retention_rate
FROM active JOIN first USING (c) GROUP BY f, m
"""
