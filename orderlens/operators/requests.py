"""Dashboard panels for many selections at once, without a pass per selection.

A selection is an AND of three IN-lists over (order_country, category_name,
order_year); an empty list is a wildcard.  Instead of filtering the feature
rows once per request, or pairing every request with every row, the work runs
in three distributed steps:

1. **Cells.**  Feature rows are pre-aggregated once per (country, category,
   year) and the panel keys (month, delivery status, shipping mode) into
   partial sums and counts.  Partial aggregation happens map-side, so the
   shuffle carries one row per cell and task; the cell count is bounded by the
   dimension values, not by the number of order lines, and a hot country only
   makes its cells larger numbers.
2. **Membership.**  Each request is exploded into the (country, category, year)
   combinations it names, with ``NULL`` standing for a wildcard dimension.
   Each cell key is offered in the eight wildcard shapes, so membership is a
   plain null-safe equi-join: no cross join and no per-request scan.
3. **Roll-up.**  Cells joined to their requests are summed per request and
   panel key; means are sums over counts, so they equal a direct average.

Requests are a small parameter table; Spark's adaptive execution broadcasts
the smaller join side when its measured size is under the broadcast threshold
and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rounding import duckdb_half_up, half_up
from orderlens.operators.dashboard import PANEL_COLUMNS, PANELS, TOP_LINE_COLUMNS, select_orders, top_line_order
from orderlens.operators.measures import exact_parts, joined
from orderlens.sources.storage import shared_dir

SELECTION_KEYS = ["order_country", "category_name", "order_year"]
_LISTS = {"order_country": "countries", "category_name": "categories", "order_year": "years"}


def request_patterns(requests: DataFrame) -> DataFrame:
    """One row per request and named (country, category, year) combination.

    A wildcard dimension has ``<key>_any`` true and a NULL value.  NULL list
    elements never match; a list holding only NULLs matches nothing.
    """
    out = requests.select("request_id", *_LISTS.values())
    for key, lst in _LISTS.items():
        named = F.array_distinct(F.filter(F.col(lst), lambda x: x.isNotNull()))
        wildcard = F.size(F.col(lst)) == 0
        null_value = F.array(F.lit(None).cast("int" if key == "order_year" else "string"))
        out = out.withColumn(f"{key}_any", wildcard).withColumn(
            key, F.explode(F.when(wildcard, null_value).otherwise(named))
        )
    return out.select("request_id", *[c for key in SELECTION_KEYS for c in (f"{key}_any", key)])


def _wildcard_shapes(cells: DataFrame) -> DataFrame:
    """Offer each cell key in all eight wildcard shapes (value kept or replaced by NULL)."""
    shapes = []
    for flags in itertools.product([False, True], repeat=len(SELECTION_KEYS)):
        fields = []
        for key, wildcard in zip(SELECTION_KEYS, flags):
            fields.append(F.lit(wildcard).alias(f"{key}_any"))
            fields.append((F.lit(None).cast(cells.schema[key].dataType) if wildcard else F.col(key)).alias(f"{key}_match"))
        shapes.append(F.struct(*fields))
    return cells.select("*", F.explode(F.array(*shapes)).alias("shape")).select("*", "shape.*").drop("shape")


def request_membership(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, order_country, category_name, order_year) for every cell of ``rows`` each request selects.

    ``rows`` may be feature rows or cells already aggregated on the selection keys.
    """
    cells = rows.select(*SELECTION_KEYS).distinct()
    shaped = _wildcard_shapes(cells).alias("cell")
    patterns = request_patterns(requests).alias("want")
    cond = [F.col(f"cell.{k}_any") == F.col(f"want.{k}_any") for k in SELECTION_KEYS] + [
        F.col(f"cell.{k}_match").eqNullSafe(F.col(f"want.{k}")) for k in SELECTION_KEYS
    ]
    return shaped.join(patterns, cond, "inner").select("want.request_id", *[F.col(f"cell.{k}") for k in SELECTION_KEYS])


def _attach(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Rows keyed by the selection keys, paired with every request whose membership lists their cell."""
    renamed = members.select("request_id", *[F.col(k).alias(f"_sel_{k}") for k in SELECTION_KEYS])
    cond = [F.col(k).eqNullSafe(F.col(f"_sel_{k}")) for k in SELECTION_KEYS]
    return rows.join(renamed, cond, "inner").select("request_id", *rows.columns)


# Finest cell grain any panel needs: the selection keys plus the panel keys.
CELL_KEYS = SELECTION_KEYS + ["order_month", "delivery_status", "shipping_mode"]


def _partials() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        *exact_parts("sales_per_customer", "sales_sum"),
        F.sum("late_delivery_risk").alias("late_sum"),
        F.count("late_delivery_risk").alias("late_n"),
        F.sum("shipping_delay").alias("delay_sum"),
        F.count("shipping_delay").alias("delay_n"),
        *exact_parts("profit_margin", "margin_sum"),
        F.count("profit_margin").alias("margin_n"),
    ]


_PARTIAL_NAMES = [
    "n", "sales_sum", "sales_sum_rest", "late_sum", "late_n", "delay_sum", "delay_n", "margin_sum", "margin_sum_rest", "margin_n"
]


def selection_cells(features: DataFrame) -> DataFrame:
    """Partial sums and counts per finest cell; every per-request panel rolls up from these.

    One aggregation with map-side combining; the result is bounded by the
    number of dimension-value combinations, not by the number of lines.
    """
    return features.groupBy(*CELL_KEYS).agg(*_partials())


@dataclass(frozen=True)
class PreparedRequests:
    """Shared inputs of the per-request panels: cells, request membership and top-line candidates."""

    cells: DataFrame
    members: DataFrame
    candidates: DataFrame


def prepare(features: DataFrame, requests: DataFrame, k_lines: int = 25, checkpoint: bool = False) -> PreparedRequests:
    """Build the shared inputs once; with ``checkpoint`` the cells and candidates are materialised in the checkpoint folder.

    Membership is computed from the cells (cheap once they are materialised),
    and it also serves the candidates, whose cells are a subset of them.
    """
    cells = selection_cells(features)
    candidates = top_line_candidates(features, k_lines)
    if checkpoint:
        shared_dir(features.sparkSession)
        cells, candidates = cells.checkpoint(), candidates.checkpoint()
    members = request_membership(cells, requests)
    return PreparedRequests(cells=cells, members=members, candidates=candidates)


def _selected(prepared: PreparedRequests, panel_keys: list[str]) -> DataFrame:
    """Cells rolled up to the selection keys plus ``panel_keys``, attached to every request that selects them."""
    rolled = prepared.cells.groupBy(*SELECTION_KEYS, *panel_keys).agg(*[F.sum(c).alias(c) for c in _PARTIAL_NAMES])
    return _attach(rolled, prepared.members)


def _mean(total: str, n: str) -> Column:
    return F.when(F.sum(n) > 0, F.sum(total).cast("double") / F.sum(n))


def _exact(total: str) -> Column:
    return joined(F.sum(total), F.sum(f"{total}_rest"))


def _per_request(features, requests, panel_keys, selection_keys=(), prepared=None):
    """Selected cells grouped per request, by the panel's own keys and any selection keys it reports."""
    prepared = prepared or prepare(features, requests)
    return _selected(prepared, panel_keys).groupBy("request_id", *selection_keys, *panel_keys)


def kpis_per_request(features: DataFrame, requests: DataFrame, prepared: PreparedRequests | None = None) -> DataFrame:
    """Headline figures and distinct country count per request; an empty selection gives zeros."""
    figures = _per_request(features, requests, [], prepared=prepared).agg(
        F.sum("n").alias("total_orders"),
        half_up(_exact("sales_sum"), 2).alias("total_sales"),
        half_up(_mean("late_sum", "late_n"), 4).alias("late_delivery_rate"),
        half_up(_mean("delay_sum", "delay_n"), 2).alias("avg_shipping_delay"),
        half_up(_exact("margin_sum") / F.nullif(F.sum("margin_n"), F.lit(0)), 4).alias("avg_profit_margin"),
        F.count_distinct("order_country").alias("country_count"),
    )
    zero = F.lit(0.0)
    return (
        requests.select("request_id")
        .join(figures, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce("total_sales", zero).alias("total_sales"),
            F.coalesce("late_delivery_rate", zero).alias("late_delivery_rate"),
            F.coalesce("avg_shipping_delay", zero).alias("avg_shipping_delay"),
            F.coalesce("avg_profit_margin", zero).alias("avg_profit_margin"),
            F.coalesce("country_count", F.lit(0)).cast("bigint").alias("country_count"),
        )
    )


def _top_per_request(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= k).drop("_rank")


def top_categories_per_request(features: DataFrame, requests: DataFrame, k: int = 10, prepared: PreparedRequests | None = None) -> DataFrame:
    """Each request's k categories with the highest rounded sales; ties by name."""
    sales = _per_request(features, requests, [], ["category_name"], prepared=prepared).agg(
        half_up(_exact("sales_sum"), 2).alias("sales")
    )
    return _top_per_request(sales, k, [F.desc("sales"), F.asc_nulls_first("category_name")]).select(
        "request_id", "category_name", "sales"
    )


def delivery_status_mix_per_request(features: DataFrame, requests: DataFrame, prepared: PreparedRequests | None = None) -> DataFrame:
    """Selected lines per delivery status for each request."""
    return _per_request(features, requests, ["delivery_status"], prepared=prepared).agg(F.sum("n").cast("bigint").alias("orders"))


def country_performance_per_request(features: DataFrame, requests: DataFrame, k: int = 12, prepared: PreparedRequests | None = None) -> DataFrame:
    """Each request's k countries with the most selected lines, with sales and late rate."""
    perf = _per_request(features, requests, [], ["order_country"], prepared=prepared).agg(
        F.sum("n").cast("bigint").alias("orders"),
        half_up(_exact("sales_sum"), 2).alias("sales"),
        half_up(_mean("late_sum", "late_n"), 4).alias("late_delivery_rate"),
    )
    return _top_per_request(perf, k, [F.desc("orders"), F.asc_nulls_first("order_country")])


def monthly_trend_per_request(features: DataFrame, requests: DataFrame, prepared: PreparedRequests | None = None) -> DataFrame:
    """Selected lines and sales per order month for each request."""
    return _per_request(features, requests, ["order_month"], ["order_year"], prepared=prepared).agg(
        F.sum("n").cast("bigint").alias("orders"), half_up(_exact("sales_sum"), 2).alias("sales")
    ).select("request_id", "order_year", "order_month", "orders", "sales")


def risk_by_mode_per_request(features: DataFrame, requests: DataFrame, prepared: PreparedRequests | None = None) -> DataFrame:
    """Late rate and mean delay per shipping mode for each request."""
    return _per_request(features, requests, ["shipping_mode"], prepared=prepared).agg(
        F.sum("n").cast("bigint").alias("orders"),
        half_up(_mean("late_sum", "late_n"), 4).alias("late_delivery_rate"),
        half_up(_mean("delay_sum", "delay_n"), 2).alias("avg_delay"),
    )


def top_line_candidates(features: DataFrame, k: int = 25) -> DataFrame:
    """Each (country, category, year) cell's own k best lines: the only lines any request's top k can hold."""
    in_cell = Window.partitionBy(*SELECTION_KEYS).orderBy(*top_line_order())
    return (
        features.select(*dict.fromkeys(SELECTION_KEYS + TOP_LINE_COLUMNS))
        .withColumn("_cell_rank", F.row_number().over(in_cell))
        .filter(F.col("_cell_rank") <= k)
        .drop("_cell_rank")
    )


def top_order_lines_per_request(
    features: DataFrame, requests: DataFrame, k: int = 25, prepared: PreparedRequests | None = None
) -> DataFrame:
    """Each request's k highest-sales lines, unrounded, with the fixed tie order.

    Only a cell's own k best lines can be among a request's k best, so each
    cell is cut to k candidates first; ``row_number() <= k`` over the cell
    lets Spark apply a partial per-task limit before the shuffle.
    """
    if prepared is None:
        candidates = top_line_candidates(features, k)
        members = request_membership(candidates, requests)
    else:
        candidates, members = prepared.candidates, prepared.members
    joined = _attach(candidates, members)
    return _top_per_request(joined, k, top_line_order()).select("request_id", *TOP_LINE_COLUMNS)


# Reference SQL (DuckDB): a brute-force match of every request against every feature row.
SELECTED_ROWS_SQL = """
SELECT r.request_id, f.* FROM dashboard_requests r JOIN ({features}) f
  ON (len(r.countries) = 0 OR list_contains(r.countries, f.order_country))
 AND (len(r.categories) = 0 OR list_contains(r.categories, f.category_name))
 AND (len(r.years) = 0 OR list_contains(r.years, f.order_year))
"""
KPIS_PER_REQUEST_SQL = f"""
WITH s AS ({SELECTED_ROWS_SQL}),
a AS (
  SELECT request_id, count(*) AS n,
    {duckdb_half_up('sum(sales_per_customer)', 2)} AS total_sales,
    {duckdb_half_up('avg(late_delivery_risk)', 4)} AS late_delivery_rate,
    {duckdb_half_up('avg(shipping_delay)', 2)} AS avg_shipping_delay,
    {duckdb_half_up('avg(profit_margin)', 4)} AS avg_profit_margin,
    count(DISTINCT order_country) AS country_count
  FROM s GROUP BY request_id)
SELECT r.request_id, CAST(coalesce(a.n, 0) AS BIGINT) AS total_orders,
  coalesce(a.total_sales, 0.0) AS total_sales, coalesce(a.late_delivery_rate, 0.0) AS late_delivery_rate,
  coalesce(a.avg_shipping_delay, 0.0) AS avg_shipping_delay, coalesce(a.avg_profit_margin, 0.0) AS avg_profit_margin,
  CAST(coalesce(a.country_count, 0) AS BIGINT) AS country_count
FROM dashboard_requests r LEFT JOIN a USING (request_id)
"""
TOP_CATEGORIES_PER_REQUEST_SQL = f"""
WITH s AS ({SELECTED_ROWS_SQL}),
g AS (SELECT request_id, category_name, {duckdb_half_up('sum(sales_per_customer)', 2)} AS sales
      FROM s GROUP BY request_id, category_name)
SELECT request_id, category_name, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sales DESC, category_name ASC NULLS FIRST) AS rk
  FROM g) WHERE rk <= 10
"""
DELIVERY_STATUS_MIX_PER_REQUEST_SQL = f"""
WITH s AS ({SELECTED_ROWS_SQL})
SELECT request_id, delivery_status, count(*) AS orders FROM s GROUP BY request_id, delivery_status
"""
COUNTRY_PERFORMANCE_PER_REQUEST_SQL = f"""
WITH s AS ({SELECTED_ROWS_SQL}),
g AS (SELECT request_id, order_country, count(*) AS orders,
        {duckdb_half_up('sum(sales_per_customer)', 2)} AS sales,
        {duckdb_half_up('avg(late_delivery_risk)', 4)} AS late_delivery_rate
      FROM s GROUP BY request_id, order_country)
SELECT request_id, order_country, orders, sales, late_delivery_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY orders DESC, order_country ASC NULLS FIRST) AS rk
  FROM g) WHERE rk <= 12
"""
MONTHLY_TREND_PER_REQUEST_SQL = f"""
WITH s AS ({SELECTED_ROWS_SQL})
SELECT request_id, order_year, order_month, count(*) AS orders,
  {duckdb_half_up('sum(sales_per_customer)', 2)} AS sales
FROM s GROUP BY request_id, order_year, order_month
"""
RISK_BY_MODE_PER_REQUEST_SQL = f"""
WITH s AS ({SELECTED_ROWS_SQL})
SELECT request_id, shipping_mode, count(*) AS orders,
  {duckdb_half_up('avg(late_delivery_risk)', 4)} AS late_delivery_rate,
  {duckdb_half_up('avg(shipping_delay)', 2)} AS avg_delay
FROM s GROUP BY request_id, shipping_mode
"""
TOP_ORDER_LINES_PER_REQUEST_SQL = f"""
WITH s AS ({SELECTED_ROWS_SQL})
SELECT request_id, order_date, category_name, order_country, shipping_mode, delivery_status,
       sales_per_customer, shipping_delay, profit_margin FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sales_per_customer DESC,
      order_date ASC NULLS FIRST, category_name ASC NULLS FIRST, order_country ASC NULLS FIRST,
      shipping_mode ASC NULLS FIRST, delivery_status ASC NULLS FIRST, shipping_delay ASC NULLS FIRST,
      profit_margin ASC NULLS FIRST) AS rk
  FROM s) WHERE rk <= 25
"""


def once_per_selection(panel: Callable[[DataFrame, DataFrame], DataFrame], features: DataFrame, requests: DataFrame) -> DataFrame:
    """A per-request table whose every distinct selection is worked out once, however many requests repeat it.

    The order and repeats of the values in a list don't matter.  The smallest
    ``request_id`` of a selection stands for it, and its rows are then given to
    the others.
    """
    lists = {c: F.array_sort(F.array_distinct(c)) for c in _LISTS.values()}
    asked = requests.select("request_id", *(kept.alias(c) for c, kept in lists.items()))
    distinct = asked.groupBy(*lists).agg(F.min("request_id").alias("request_id"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"d.{c}")) for c in lists]
    answered_by = asked.alias("a").join(distinct.alias("d"), same).select(
        F.col("a.request_id").alias("_asked"), F.col("d.request_id").alias("request_id")
    )
    answers = panel(features, distinct.select("request_id", *lists))
    return answered_by.join(answers, "request_id").select(F.col("_asked").alias("request_id"), *answers.columns[1:])


def panel_order(panel: str) -> list[Column]:
    """Sort order of a panel's rows within a request, as shown on the page."""
    orders = {
        "kpi_totals": lambda: [F.lit(1)],
        "country_count": lambda: [F.lit(1)],
        "top_categories": lambda: [F.desc("sales"), F.asc_nulls_first("category_name")],
        "delivery_status_mix": lambda: [F.desc("orders"), F.asc_nulls_first("delivery_status")],
        "country_performance": lambda: [F.desc("orders"), F.asc_nulls_first("order_country")],
        "monthly_trend": lambda: [F.asc_nulls_first("order_year"), F.asc_nulls_first("order_month")],
        "risk_by_mode": lambda: [F.desc("late_delivery_rate"), F.asc_nulls_first("shipping_mode")],
        "top_order_lines": top_line_order,
    }
    return orders[panel]()


def snapshot_table(features: DataFrame, countries=(), categories=(), years=()) -> DataFrame:
    """All eight panels of one selection as one table: ``panel, position``, then the panels' own columns.

    Columns that a panel lacks are NULL.  The selected rows are stored once and
    every panel reads them; a panel has few rows, so one task can number them.
    """
    shared_dir(features.sparkSession)
    selected = select_orders(features, countries, categories, years).select(*PANEL_COLUMNS).checkpoint()
    parts = []
    for name, panel in PANELS.items():
        rows = panel(selected)
        position = F.row_number().over(Window.orderBy(*panel_order(name))).alias("position")
        parts.append(rows.select(F.lit(name).alias("panel"), position, *rows.columns))
    return functools.reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


def snapshot_per_request(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Every panel of every request in long form: (request_id, panel, position, row as JSON).

    The headline figures and the country count share one row (panel
    ``kpi_totals``); each other panel keeps its own rows in display order.
    The shared cells and top-line candidates are computed once and
    checkpointed to the session's checkpoint folder, so the feature rows are
    scanned twice in all rather than once per panel.
    """
    prepared = prepare(features, requests, checkpoint=True)
    panels = {
        "kpi_totals": kpis_per_request(features, requests, prepared=prepared),
        "top_categories": top_categories_per_request(features, requests, prepared=prepared),
        "delivery_status_mix": delivery_status_mix_per_request(features, requests, prepared=prepared),
        "country_performance": country_performance_per_request(features, requests, prepared=prepared),
        "monthly_trend": monthly_trend_per_request(features, requests, prepared=prepared),
        "risk_by_mode": risk_by_mode_per_request(features, requests, prepared=prepared),
        "top_order_lines": top_order_lines_per_request(features, requests, prepared=prepared),
    }
    parts = []
    for name, table in panels.items():
        values = [c for c in table.columns if c != "request_id"]
        position = F.row_number().over(Window.partitionBy("request_id").orderBy(*panel_order(name)))
        parts.append(
            table.select(
                "request_id",
                F.lit(name).alias("panel"),
                position.cast("int").alias("position"),
                F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("row"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
