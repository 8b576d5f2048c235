"""How far the late-delivery model's inputs have moved from the rows it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.rounding import duckdb_half_up, half_up
from orderlens.operators.ranking import with_places
from orderlens.schema import MODEL_CATEGORICAL_INPUTS, MODEL_NUMERIC_INPUTS
from orderlens.sources.storage import work_location

MONTH = ["order_year", "order_month"]
NUMBERS = [c for c in MODEL_NUMERIC_INPUTS if c not in ("order_month", "order_quarter")]


def _value_counts(features: DataFrame, inputs: list[str], kind: str, past: Column) -> DataFrame:
    """Rows per month, input and value, and how many of them are of the baseline, stored; a missing value is NULL."""
    rows = features.select(*MONTH, past.alias("_past"), *(F.col(c).cast(kind).alias(c) for c in inputs))
    long = rows.unpivot([*MONTH, "_past"], inputs, "input_name", "value")
    if kind == "double":
        long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    counts = long.groupBy(*MONTH, "input_name", "value").agg(F.count("*").alias("rows"), F.count_if("_past").alias("past"))
    stage = work_location(features.sparkSession, "input_values")
    counts.write.parquet(stage)
    return features.sparkSession.read.schema(counts.schema).parquet(stage)


def _gap(own: str, own_all: str, base: str, base_all: str) -> Column:
    """The difference of two shares times both totals: a whole number, so that no rounding creeps in."""
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    return F.abs(whole(own) * whole(base_all) - whole(base) * whole(own_all))


def _largest_gaps(counts: DataFrame) -> DataFrame:
    """Per month and input, the largest difference between the shares of rows up to any number.

    A month's share only changes at its own values, and the baseline's never
    falls.  So the difference is largest at one of the month's values or just before it.
    """
    base = with_places(
        counts.groupBy("input_name", "value").agg(F.sum("past").alias("past")), [F.asc("value")], ["input_name"], "past"
    ).select("input_name", "value", F.col("running_total").alias("base"), F.col("past").alias("base_here"), F.col("whole_total").alias("base_all"))
    month = with_places(counts.drop("past"), [F.asc("value")], [*MONTH, "input_name"], "rows")
    both = month.withColumnsRenamed({"running_total": "own", "whole_total": "own_all"}).join(base, ["input_name", "value"])
    both = both.withColumns({"own_before": F.col("own") - F.col("rows"), "base_before": F.col("base") - F.col("base_here")})
    gap = F.greatest(_gap("own", "own_all", "base", "base_all"), _gap("own_before", "own_all", "base_before", "base_all"))
    return both.groupBy(*MONTH, "input_name", "own_all", "base_all").agg(F.max(gap).cast("double").alias("gap"))


def _moved_shares(counts: DataFrame) -> DataFrame:
    """Per month and input, half the sum of the differences between the values' shares.

    Values that a month lacks add their share of the baseline, which is what the
    month's own values leave of it.
    """
    base = counts.groupBy("input_name", "value").agg(F.sum("past").alias("base"))
    whole = counts.groupBy("input_name").agg(F.sum("past").alias("base_all"))
    total = counts.groupBy(*MONTH, "input_name").agg(F.sum("rows").alias("own_all"))
    both = counts.join(base, ["input_name", "value"]).join(whole, "input_name").join(total, [*MONTH, "input_name"])
    absent = (F.col("base_all") - F.sum("base")).cast("decimal(19,0)") * F.col("own_all").cast("decimal(19,0)")
    return both.groupBy(*MONTH, "input_name", "own_all", "base_all").agg(
        ((F.sum(_gap("rows", "own_all", "base", "base_all")).cast("double") + absent.cast("double")) / 2).alias("gap")
    )


def input_drift(features: DataFrame, trained_until: str = "2018-01-01") -> DataFrame:
    """Per order month and model input, the share of rows without it and its drift from the rows before ``trained_until``.

    Drift lies between 0 (as in training) and 1 (nothing in common): for numbers
    the Kolmogorov-Smirnov distance, for categories the total variation distance.
    It is NULL where the month or the baseline has no value.  NULL and NaN are missing.
    """
    past = F.col("order_date") < F.lit(trained_until).cast("timestamp_ntz")
    numbers = _value_counts(features, NUMBERS, "double", past)
    categories = _value_counts(features, list(MODEL_CATEGORICAL_INPUTS), "string", past)
    missing = F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0))
    rates = [c.groupBy(*MONTH, "input_name").agg(half_up(missing / F.sum("rows"), 4).alias("missing_rate")) for c in (numbers, categories)]
    gaps = _largest_gaps(numbers.where("value IS NOT NULL")).unionByName(_moved_shares(categories.where("value IS NOT NULL")))
    both = F.nullif(F.col("own_all").cast("double") * F.col("base_all"), F.lit(0.0))
    drift = gaps.select(*MONTH, "input_name", half_up(F.col("gap") / both, 4).alias("drift"))
    return rates[0].unionByName(rates[1]).join(drift, [*MONTH, "input_name"], "left")


def _long_sql(inputs: list[str], kind: str) -> str:
    value = "CASE WHEN NOT isnan(CAST({0} AS DOUBLE)) THEN CAST({0} AS DOUBLE) END" if kind == "DOUBLE" else "{0}"
    return " UNION ALL ".join(
        f"SELECT order_year, order_month, order_date < TIMESTAMP '2018-01-01' AS past, '{c}' AS input_name, {value.format(c)} AS value FROM f"
        for c in inputs
    )


# Reference SQL (DuckDB); ``{features}`` stands for the feature rows.  It compares every month with every value there is.
INPUT_DRIFT_SQL = f"""
WITH f AS MATERIALIZED ({{features}}),
numbers AS ({_long_sql(NUMBERS, "DOUBLE")}),
categories AS ({_long_sql(list(MODEL_CATEGORICAL_INPUTS), "VARCHAR")}),
months AS (SELECT DISTINCT order_year, order_month FROM f),
number_grid AS (
  SELECT order_year, order_month, input_name, value, coalesce(n, 0) AS n, b
  FROM months CROSS JOIN (SELECT input_name, value, count(*) FILTER (past) AS b FROM numbers WHERE value IS NOT NULL GROUP BY ALL)
  LEFT JOIN (SELECT order_year, order_month, input_name, value, count(*) AS n FROM numbers GROUP BY ALL) USING (order_year, order_month, input_name, value)),
number_sums AS (
  SELECT order_year, order_month, input_name, sum(n) OVER upto AS n, sum(b) OVER upto AS b, sum(n) OVER whole AS all_n, sum(b) OVER whole AS all_b
  FROM number_grid WINDOW whole AS (PARTITION BY order_year, order_month, input_name), upto AS (PARTITION BY order_year, order_month, input_name ORDER BY value)),
category_grid AS (
  SELECT order_year, order_month, input_name, value, coalesce(n, 0) AS n, b
  FROM months CROSS JOIN (SELECT input_name, value, count(*) FILTER (past) AS b FROM categories WHERE value IS NOT NULL GROUP BY ALL)
  LEFT JOIN (SELECT order_year, order_month, input_name, value, count(*) AS n FROM categories GROUP BY ALL) USING (order_year, order_month, input_name, value)),
category_sums AS (
  SELECT *, sum(n) OVER whole AS all_n, sum(b) OVER whole AS all_b
  FROM category_grid WINDOW whole AS (PARTITION BY order_year, order_month, input_name)),
drifts AS (
  SELECT order_year, order_month, input_name, CAST(max(abs(n * all_b - b * all_n)) AS DOUBLE) / nullif(any_value(all_n * all_b), 0) AS drift
  FROM number_sums GROUP BY ALL
  UNION ALL
  SELECT order_year, order_month, input_name, CAST(sum(abs(n * all_b - b * all_n)) AS DOUBLE) / 2 / nullif(any_value(all_n * all_b), 0)
  FROM category_sums GROUP BY ALL),
rates AS (
  SELECT order_year, order_month, input_name, count(*) FILTER (value IS NULL) / count(*) AS rate FROM numbers GROUP BY ALL
  UNION ALL SELECT order_year, order_month, input_name, count(*) FILTER (value IS NULL) / count(*) FROM categories GROUP BY ALL)
SELECT order_year, order_month, input_name, {duckdb_half_up('rate', 4)} AS missing_rate, {duckdb_half_up('drift', 4)} AS drift
FROM rates LEFT JOIN drifts USING (order_year, order_month, input_name)
"""
