"""Dashboard panels: filter options, one selection, and the eight panels over it.

The selection is an AND of three IN-lists where an empty list means "no
restriction".  ``isin`` with literal lists is pushed into the Parquet scan as
an ``In``/``InSet`` filter.  Top-k panels keep ``orderBy`` right before
``limit`` so Spark plans them as ``TakeOrderedAndProject``: every map task keeps
its own k best rows and only those reach the final merge, so a top-25 over any
number of lines moves 25 rows per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.rounding import duckdb_half_up, half_up
from orderlens.operators import measures as m

TOP_LINE_COLUMNS = [
    "order_date",
    "category_name",
    "order_country",
    "shipping_mode",
    "delivery_status",
    "sales_per_customer",
    "shipping_delay",
    "profit_margin",
]
# Tie order below sales for the top order lines: the other seven columns.
TOP_LINE_TIES = [c for c in TOP_LINE_COLUMNS if c != "sales_per_customer"]


def filter_options(features: DataFrame) -> DataFrame:
    """Distinct non-NULL countries, categories and years, one (option, value) row each."""
    options = features.select(
        F.col("order_country").alias("country"),
        F.col("category_name").alias("category"),
        F.col("order_year").cast("string").alias("year"),
    ).unpivot([], ["country", "category", "year"], "option", "value")
    rank = F.when(F.col("option") == "country", 0).when(F.col("option") == "category", 1).otherwise(2)
    return (
        options.dropna(subset=["value"])
        .distinct()
        .orderBy(rank, F.when(F.col("option") == "year", F.col("value").cast("int")), F.col("value"))
    )


def _clean_list(values: Iterable | None) -> list:
    return [v for v in dict.fromkeys(values or ()) if v is not None]


def selection(countries: Iterable = (), categories: Iterable = (), years: Iterable = ()) -> Column:
    """Boolean filter for one dashboard selection; an empty list is no restriction."""
    cond = F.lit(True)
    for column, values in (("order_country", countries), ("category_name", categories), ("order_year", years)):
        values = list(values or ())
        if values:
            kept = _clean_list(values)
            cond = cond & (F.col(column).isin(kept) if kept else F.lit(False))
    return cond


def select_orders(features: DataFrame, countries: Iterable = (), categories: Iterable = (), years: Iterable = ()) -> DataFrame:
    """Feature rows matching the three lists exactly; empty lists select everything."""
    return features.filter(selection(countries, categories, years))


def kpi_totals(features: DataFrame) -> DataFrame:
    """One row of headline figures; each reads 0 over an empty selection."""
    return features.agg(
        F.count(F.lit(1)).alias("total_orders"),
        m.zero_if_null(half_up(m.exact_sum("sales_per_customer"), 2), "total_sales"),
        m.zero_if_null(half_up(F.avg("late_delivery_risk"), 4), "late_delivery_rate"),
        m.zero_if_null(half_up(F.avg("shipping_delay"), 2), "avg_shipping_delay"),
        m.zero_if_null(half_up(m.exact_mean("profit_margin"), 4), "avg_profit_margin"),
    ).select(
        "total_orders",
        *[F.col(c).cast("double").alias(c) for c in ("total_sales", "late_delivery_rate", "avg_shipping_delay", "avg_profit_margin")],
    )


def country_count(features: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL destination countries."""
    return features.agg(F.count_distinct("order_country").cast("bigint").alias("country_count"))


def top_categories(features: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest rounded sales; ties by name."""
    return (
        features.groupBy("category_name")
        .agg(m.rounded_sum("sales_per_customer", 2, "sales"))
        .orderBy(F.desc("sales"), F.asc_nulls_first("category_name"))
        .limit(k)
    )


def delivery_status_mix(features: DataFrame) -> DataFrame:
    """Lines per delivery status, most frequent first."""
    return (
        features.groupBy("delivery_status")
        .agg(m.row_count("orders"))
        .orderBy(F.desc("orders"), F.asc_nulls_first("delivery_status"))
    )


def country_performance(features: DataFrame, k: int = 12) -> DataFrame:
    """The k countries with the most lines, with sales and late rate; NULL is a group."""
    return (
        features.groupBy("order_country")
        .agg(
            m.row_count("orders"),
            m.rounded_sum("sales_per_customer", 2, "sales"),
            m.rounded_mean("late_delivery_risk", 4, "late_delivery_rate"),
        )
        .orderBy(F.desc("orders"), F.asc_nulls_first("order_country"))
        .limit(k)
    )


def monthly_trend(features: DataFrame) -> DataFrame:
    """Lines and sales per order month, in calendar order."""
    return (
        features.groupBy("order_year", "order_month")
        .agg(m.row_count("orders"), m.rounded_sum("sales_per_customer", 2, "sales"))
        .orderBy(F.asc_nulls_first("order_year"), F.asc_nulls_first("order_month"))
    )


def risk_by_mode(features: DataFrame) -> DataFrame:
    """Late rate and mean delay per shipping mode, riskiest first."""
    return (
        features.groupBy("shipping_mode")
        .agg(
            m.row_count("orders"),
            m.rounded_mean("late_delivery_risk", 4, "late_delivery_rate"),
            m.rounded_mean("shipping_delay", 2, "avg_delay"),
        )
        .orderBy(F.desc("late_delivery_rate"), F.asc_nulls_first("shipping_mode"))
    )


def top_line_order() -> list[Column]:
    """Sort order of the top order lines: sales descending, then the fixed tie order."""
    return [F.desc("sales_per_customer")] + [F.asc_nulls_first(c) for c in TOP_LINE_TIES]


def top_order_lines(features: DataFrame, k: int = 25) -> DataFrame:
    """The k lines with the highest sales, unrounded, ties broken on the other columns."""
    return features.select(*TOP_LINE_COLUMNS).orderBy(*top_line_order()).limit(k)


PANELS = {
    "kpi_totals": kpi_totals,
    "country_count": country_count,
    "top_categories": top_categories,
    "delivery_status_mix": delivery_status_mix,
    "country_performance": country_performance,
    "monthly_trend": monthly_trend,
    "risk_by_mode": risk_by_mode,
    "top_order_lines": top_order_lines,
}


#: The feature columns that the panels read.
PANEL_COLUMNS = [
    "order_country", "category_name", "order_year", "order_month", "sales_per_customer", "late_delivery_risk",
    "shipping_delay", "profit_margin", "delivery_status", "shipping_mode", "order_date",
]


@contextmanager
def snapshot(
    features: DataFrame,
    countries: Iterable = (),
    categories: Iterable = (),
    years: Iterable = (),
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> Iterator[dict[str, DataFrame]]:
    """All eight panels of one selection, answered from one persisted slice.

    The slice keeps only the columns the panels read and is released when the
    ``with`` block ends.
    """
    sliced = select_orders(features, countries, categories, years).select(*PANEL_COLUMNS).persist(storage)
    try:
        yield {name: panel(sliced) for name, panel in PANELS.items()}
    finally:
        sliced.unpersist()


# Reference SQL (DuckDB); ``{features}`` is a query yielding the feature rows.
KPI_TOTALS_SQL = f"""
SELECT count(*) AS total_orders,
  coalesce({duckdb_half_up('sum(sales_per_customer)', 2)}, 0.0) AS total_sales,
  coalesce({duckdb_half_up('avg(late_delivery_risk)', 4)}, 0.0) AS late_delivery_rate,
  coalesce({duckdb_half_up('avg(shipping_delay)', 2)}, 0.0) AS avg_shipping_delay,
  coalesce({duckdb_half_up('avg(profit_margin)', 4)}, 0.0) AS avg_profit_margin
FROM ({{features}})
"""
COUNTRY_COUNT_SQL = "SELECT CAST(count(DISTINCT order_country) AS BIGINT) AS country_count FROM ({features})"
TOP_CATEGORIES_SQL = f"""
SELECT category_name, {duckdb_half_up('sum(sales_per_customer)', 2)} AS sales
FROM ({{features}}) GROUP BY category_name
ORDER BY sales DESC, category_name ASC NULLS FIRST LIMIT 10
"""
DELIVERY_STATUS_MIX_SQL = "SELECT delivery_status, count(*) AS orders FROM ({features}) GROUP BY delivery_status"
COUNTRY_PERFORMANCE_SQL = f"""
SELECT order_country, count(*) AS orders,
  {duckdb_half_up('sum(sales_per_customer)', 2)} AS sales,
  {duckdb_half_up('avg(late_delivery_risk)', 4)} AS late_delivery_rate
FROM ({{features}}) GROUP BY order_country
ORDER BY orders DESC, order_country ASC NULLS FIRST LIMIT 12
"""
MONTHLY_TREND_SQL = f"""
SELECT order_year, order_month, count(*) AS orders, {duckdb_half_up('sum(sales_per_customer)', 2)} AS sales
FROM ({{features}}) GROUP BY order_year, order_month
"""
RISK_BY_MODE_SQL = f"""
SELECT shipping_mode, count(*) AS orders,
  {duckdb_half_up('avg(late_delivery_risk)', 4)} AS late_delivery_rate,
  {duckdb_half_up('avg(shipping_delay)', 2)} AS avg_delay
FROM ({{features}}) GROUP BY shipping_mode
"""
TOP_ORDER_LINES_SQL = """
SELECT order_date, category_name, order_country, shipping_mode, delivery_status,
       sales_per_customer, shipping_delay, profit_margin
FROM ({features})
ORDER BY sales_per_customer DESC, order_date ASC NULLS FIRST, category_name ASC NULLS FIRST,
         order_country ASC NULLS FIRST, shipping_mode ASC NULLS FIRST, delivery_status ASC NULLS FIRST,
         shipping_delay ASC NULLS FIRST, profit_margin ASC NULLS FIRST
LIMIT 25
"""
FILTER_OPTIONS_SQL = """
SELECT DISTINCT 'country' AS option, order_country AS value FROM ({features}) WHERE order_country IS NOT NULL
UNION ALL
SELECT DISTINCT 'category', category_name FROM ({features}) WHERE category_name IS NOT NULL
UNION ALL
SELECT DISTINCT 'year', CAST(order_year AS VARCHAR) FROM ({features}) WHERE order_year IS NOT NULL
"""
SELECT_ORDERS_SQL = """
SELECT * FROM ({features})
WHERE order_country IN ('Valdoria', 'M\u00e9ridia') AND order_year IN (2016, 2017)
"""

#: A selection of three countries, leisure and household categories, and two years.
EXAMPLE_SELECTION = {
    "countries": ["Valdoria", "Ostmark Republic", "M\u00e9ridia"],
    "categories": [
        "Trail Packs", "Tent Shelters", "Paddle Gear", "Climbing Ropes", "Bike Parts", "Rowing Machines", "Tabletop Games",
        "Garden Hoses", "Cookware", "Espresso Makers", "Desk Lamps",
    ],
    "years": [2016, 2017],
}
_SELECTED_SQL = "SELECT * FROM ({{features}}) WHERE order_country IN ({}) AND category_name IN ({}) AND order_year IN ({})".format(
    *(", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values) for values in EXAMPLE_SELECTION.values())
)
_PANEL_SQL = {
    "kpi_totals": (KPI_TOTALS_SQL, "1"),
    "country_count": (COUNTRY_COUNT_SQL, "1"),
    "top_categories": (TOP_CATEGORIES_SQL, "sales DESC, category_name NULLS FIRST"),
    "delivery_status_mix": (DELIVERY_STATUS_MIX_SQL, "orders DESC, delivery_status NULLS FIRST"),
    "country_performance": (COUNTRY_PERFORMANCE_SQL, "orders DESC, order_country NULLS FIRST"),
    "monthly_trend": (MONTHLY_TREND_SQL, "order_year NULLS FIRST, order_month NULLS FIRST"),
    "risk_by_mode": (RISK_BY_MODE_SQL, "late_delivery_rate DESC NULLS LAST, shipping_mode NULLS FIRST"),
    "top_order_lines": (
        TOP_ORDER_LINES_SQL,
        "sales_per_customer DESC, " + ", ".join(f"{c} NULLS FIRST" for c in TOP_LINE_TIES),
    ),
}
SNAPSHOT_TABLE_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS panel, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, * "
    f"FROM ({sql.replace('{features}', _SELECTED_SQL)})"
    for name, (sql, order) in _PANEL_SQL.items()
)
