"""Which delivery promise would have been kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import duckdb_half_up, half_up

ROUTE = ["order_country", "shipping_mode"]


def delivery_promise_days(features: DataFrame, percent: int = 95) -> DataFrame:
    """Per destination country and shipping mode, the fewest days within which ``percent`` % of the lines arrived.

    ``kept_rate`` is the share of lines that kept today's promise, of those with
    a known delay.  Lines are counted per number of days first, so the window
    holds a row per number of days, however many lines a route has.
    """
    days = features.where("real_shipping_days IS NOT NULL").groupBy(*ROUTE, "real_shipping_days").agg(
        F.count("*").alias("lines"), F.count("shipping_delay").alias("known"), F.count_if(F.col("shipping_delay") <= 0).alias("kept")
    )
    route = Window.partitionBy(*ROUTE)
    reached = F.sum("lines").over(route.orderBy("real_shipping_days")) * 100 >= F.sum("lines").over(route) * percent
    return days.withColumn("reached", reached).groupBy(*ROUTE).agg(
        F.sum("lines").alias("lines"),
        half_up(F.sum("kept") / F.nullif(F.sum("known"), F.lit(0)), 4).alias("kept_rate"),
        F.min(F.when(F.col("reached"), F.col("real_shipping_days"))).alias("promise_days"),
    )


# Reference SQL (DuckDB); ``{features}`` stands for the feature rows.
DELIVERY_PROMISE_SQL = f"""
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY order_country, shipping_mode ORDER BY real_shipping_days) AS place,
    count(*) OVER (PARTITION BY order_country, shipping_mode) AS n
  FROM ({{features}}) WHERE real_shipping_days IS NOT NULL)
SELECT order_country, shipping_mode, count(*) AS lines,
  {duckdb_half_up('count(*) FILTER (shipping_delay <= 0) / nullif(count(shipping_delay), 0)', 4)} AS kept_rate,
  min(real_shipping_days) FILTER (place * 100 >= n * 95) AS promise_days
FROM placed GROUP BY ALL
"""
