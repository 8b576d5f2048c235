"""The four reports kept current by sums, and their editions at the end of each export month.

Every measure of the reports is a count or a sum, or a ratio of the two.  So each
merge adds one small batch of sums over its new lines, and a report is worked out
from those batches without reading a line again.  The sums remember the month that
first brought their lines: an edition adds up the months until its own, and is stored
for good.  Later exports change later editions only.

A stored batch of sums has the version name of the merge that it describes.  A run
that stops between the two leaves nothing to undo: the next one adds what is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from orderlens.functions.rounding import duckdb_half_up, half_up
from orderlens.operators.cleaning import CLEAN_ORDERS_SQL, COMPLETE_SQL, DISTINCT_LINES_SQL, normalised_sql
from orderlens.operators.features import FEATURES_FROM_CLEAN_SQL, order_features
from orderlens.operators.measures import exact_parts, joined
from orderlens.operators.reports import report_order
from orderlens.plans import incremental
from orderlens.schema import CANONICAL_COLUMNS, CLEAN_SCHEMA
from orderlens.sources import storage

GROUPED_BY = {
    "orders_by_country": ["order_country"],
    "sales_by_category": ["category_name"],
    "delivery_by_mode": ["delivery_status", "shipping_mode"],
    "monthly_sales": ["order_year", "order_month"],
}
KEYS = [column for columns in GROUPED_BY.values() for column in columns]
SUMMED = ["order_item_total", "sales_per_customer", "shipping_delay", "profit_margin", "late_delivery_risk", "is_loss_order"]
#: Figure, summed column, whether it is a mean, decimals, and the reports that show it.
FIGURES = [
    ("total_order_value", "order_item_total", False, 2, ["orders_by_country"]),
    ("total_sales", "sales_per_customer", False, 2, ["sales_by_category", "monthly_sales"]),
    ("avg_shipping_delay", "shipping_delay", True, 2, ["orders_by_country", "delivery_by_mode"]),
    ("avg_profit_margin", "profit_margin", True, 4, ["sales_by_category"]),
    ("late_delivery_rate", "late_delivery_risk", True, 3, ["orders_by_country", "delivery_by_mode"]),
    ("loss_order_rate", "is_loss_order", True, 3, ["monthly_sales"]),
]


def _fields(names: list[str], kind: DataType) -> list[StructField]:
    return [StructField(name, kind) for name in names]


_GROUP = [StructField("report_name", StringType()), *_fields(KEYS[:4], StringType()), *_fields(KEYS[4:], IntegerType())]
SUMS_SCHEMA = StructType([
    StructField("first_month", IntegerType()), *_GROUP, StructField("total_orders", LongType()),
    *_fields([f"{c}_sum" for c in SUMMED], DecimalType(38, 14)), *_fields([f"{c}_sum_rest" for c in SUMMED], DoubleType()),
    *_fields([f"{c}_known" for c in SUMMED], LongType()),
])
EDITIONS_SCHEMA = StructType([
    *_fields(["edition_year", "edition_month"], IntegerType()), *_GROUP, StructField("total_orders", LongType()),
    *_fields([name for name, *_ in FIGURES], DoubleType()),
])


def month_number(day: Column) -> Column:
    """Calendar months counted through, so that later ones are larger."""
    return F.year(day) * 12 + F.month(day) - 1


def report_sums(features: DataFrame) -> DataFrame:
    """The reports' counts and sums over feature rows that carry ``first_month``, in one pass: a row per group and month."""
    sets = [[F.col("first_month"), *map(F.col, keys)] for keys in GROUPED_BY.values()]
    name = F.coalesce(*(F.when(F.grouping(keys[0]) == 0, report) for report, keys in GROUPED_BY.items()))
    sums = [figure for c in SUMMED for figure in (*exact_parts(c, f"{c}_sum"), F.count(c).alias(f"{c}_known"))]
    found = features.groupingSets(sets, "first_month", *KEYS).agg(
        name.alias("report_name"), F.count("*").alias("total_orders"), *sums
    )
    return found.select(*(F.col(f.name).cast(f.dataType) for f in SUMS_SCHEMA.fields))


def reports_from_sums(sums: DataFrame, by: list[str]) -> DataFrame:
    """All four reports as one table, a set for each value of ``by``; columns that a report lacks are NULL."""
    added = [F.sum(c).alias(c) for c in SUMS_SCHEMA.names if c.endswith(("_sum", "_rest", "_known", "total_orders"))]
    total = sums.groupBy(*by, "report_name", *KEYS).agg(*added)

    def figure(name: str, column: str, mean: bool, digits: int, reports: list[str]) -> Column:
        known = F.col(f"{column}_known")
        value = joined(F.col(f"{column}_sum"), F.col(f"{column}_sum_rest")) / (F.nullif(known, F.lit(0)) if mean else 1)
        shown = F.col("report_name").isin(reports) & (known > 0)
        return F.when(shown, half_up(value, digits)).alias(name)

    return total.select(*by, "report_name", *KEYS, "total_orders", *(figure(*f) for f in FIGURES))


def report_from_sums(sums: DataFrame, name: str) -> DataFrame:
    """One of the reports, with its own columns, sorted as published in a single partition."""
    figures = [figure for figure, *_, reports in FIGURES if name in reports]
    report = reports_from_sums(sums.where(F.col("report_name") == name), []).select(*GROUPED_BY[name], "total_orders", *figures)
    return report.coalesce(1).sortWithinPartitions(*report_order(name))


def read_sums(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_append_log(spark, f"{root}/sums", SUMS_SCHEMA)


def add_missing_sums(spark: SparkSession, root: str) -> None:
    """Sum up the merges into ``root/lines`` that have no sums yet; reads only their lines."""
    summed = set(storage.committed_batches(spark, f"{root}/sums"))
    for version in storage.committed_batches(spark, f"{root}/lines"):
        if version not in summed:
            lines = incremental.read_merged_lines(spark, f"{root}/lines", [version])
            features = order_features(lines.select(*CLEAN_SCHEMA.names, month_number(F.col(incremental.FIRST_DAY)).alias("first_month")))
            storage.append_batch(report_sums(features).coalesce(1), f"{root}/sums", version=version)


def publish_editions(spark: SparkSession, raw: DataFrame, root: str, until_day: str | None = None) -> list[tuple[int, int]]:
    """Merge new export rows, and store the editions of the months after the last stored one; returns those months.

    ``until_day`` leaves out later exports; give a month's last day once the month
    is over, since a stored edition never changes.  The editions of one run
    become current together.
    """
    incremental.merge_export_by_day(spark, raw, f"{root}/lines", until_day)
    add_missing_sums(spark, root)
    stored = [int(storage.version_tag(v)) for v in storage.committed_batches(spark, f"{root}/editions")]
    exported = raw.where(incremental.exported_until(until_day)) if until_day else raw
    months = exported.select(month_number(F.col("exported_at")).alias("m")).distinct().dropna().collect()
    missing = sorted(r["m"] for r in months if r["m"] > max(stored, default=0))
    if not missing:
        return []
    later = F.filter(F.array(*map(F.lit, missing)), lambda month: month >= F.col("first_month"))
    found = reports_from_sums(read_sums(spark, root).withColumn("edition", F.explode(later)), ["edition"])
    found = found.withColumns({"edition_year": F.expr("int(edition div 12)"), "edition_month": F.expr("int(edition % 12 + 1)")})
    storage.append_batch(found.select(*EDITIONS_SCHEMA.names), f"{root}/editions", tag=str(missing[-1]))
    return [(m // 12, m % 12 + 1) for m in missing]


def read_editions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored edition, a row per report row."""
    return storage.read_append_log(spark, f"{root}/editions", EDITIONS_SCHEMA)


# Reference SQL (DuckDB) for the editions of the whole export.
_FIRST_SEEN = (
    f"SELECT {', '.join(CANONICAL_COLUMNS)}, date_trunc('month', min(exported_at)) AS first_month "
    f"FROM ({normalised_sql(keep=['exported_at'])}) WHERE {COMPLETE_SQL} GROUP BY {', '.join(CANONICAL_COLUMNS)}"
)
_FEATURES = FEATURES_FROM_CLEAN_SQL.replace("{clean}", CLEAN_ORDERS_SQL.replace(DISTINCT_LINES_SQL, _FIRST_SEEN))
EDITIONS_SQL = " UNION ALL BY NAME ".join(
    f"""
SELECT CAST(year(edition) AS INTEGER) AS edition_year, CAST(month(edition) AS INTEGER) AS edition_month, '{report}' AS report_name,
  {", ".join(c if c in keys else f"NULL AS {c}" for c in KEYS)}, count(*) AS total_orders,
  {", ".join(
      (duckdb_half_up(f"{'avg' if mean else 'sum'}({column})", digits) if report in reports else "CAST(NULL AS DOUBLE)") + f" AS {name}"
      for name, column, mean, digits, reports in FIGURES
  )}
FROM (SELECT DISTINCT date_trunc('month', exported_at) AS edition FROM order_export) JOIN ({_FEATURES}) ON first_month <= edition
GROUP BY edition, {", ".join(keys)}
"""
    for report, keys in GROUPED_BY.items()
)
