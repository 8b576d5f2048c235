"""Data-quality figures: profiles, duplicate and NULL audits, and a quarantine of bad values.

Every figure is a single aggregate over the data (no driver-side loop and no
extra pass per column), so a profile of a 100-column table is still one scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parsing import lenient_double, lenient_int, parse_order_time, trim_spaces
from orderlens.functions.rounding import duckdb_half_up
from orderlens.operators import cleaning as c
from orderlens.schema import CANONICAL_COLUMNS, CRITICAL_COLUMNS, DOUBLE_COLUMNS, EXPORT_TO_CANONICAL, INT_COLUMNS


@dataclass(frozen=True)
class Profile:
    """A table's shape: one row per column with row and column counts, and a short preview."""

    summary: DataFrame
    preview: DataFrame


def dataset_profile(df: DataFrame, preview: int = 5) -> Profile:
    """Row count, column count and schema as rows (column_name, ordinal, data_type, row_count, column_count).

    The column list comes from the schema; the row count is one aggregate, and
    the per-column rows are produced by exploding a literal array next to it,
    so the whole profile is one lazy scan.
    """
    columns = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("ordinal"), F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    summary = (
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.explode(F.array(*columns)).alias("c"), "row_count")
        .select(
            "c.column_name",
            F.col("c.ordinal").cast("int").alias("ordinal"),
            "c.data_type",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(len(columns)).cast("int").alias("column_count"),
        )
    )
    return Profile(summary=summary, preview=df.limit(preview))


def is_incomplete(critical: Iterable[str] = CRITICAL_COLUMNS) -> Column:
    """Whether a line lacks any critical value."""
    cond = F.lit(False)
    for c in critical:
        missing = F.col(c).isNull()
        if c in DOUBLE_COLUMNS:
            missing = missing | F.isnan(c)
        cond = cond | missing
    return cond


def line_counts(lines: DataFrame, columns: Iterable[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Distinct lines with how often each occurs (column ``copies``); one shuffle."""
    columns = list(columns)
    return c.meet_by_line(lines, columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def distinct_measures(columns: Iterable[str] = CANONICAL_COLUMNS, critical: Iterable[str] = CRITICAL_COLUMNS) -> list[Column]:
    """Aggregates over distinct lines: rows, incomplete rows and NULLs per column."""
    return [
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
        F.count_if(is_incomplete(critical)).cast("bigint").alias("incomplete"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}") for c in columns],
    ]


def audit_measures(columns: Iterable[str] = CANONICAL_COLUMNS, critical: Iterable[str] = CRITICAL_COLUMNS) -> list[Column]:
    """Aggregates over ``line_counts`` rows: rows read, and those of ``distinct_measures``."""
    return [F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"), *distinct_measures(columns, critical)]


def duplicate_audit(lines: DataFrame, columns: Iterable[str] = CANONICAL_COLUMNS) -> DataFrame:
    """One row: rows before, distinct rows after, and the duplicates whole-row dedup removes."""
    counted = line_counts(lines, columns)
    return counted.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))


def null_profile(lines: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row with the NULL count of every column, named as the column (NaN is not NULL)."""
    cols = list(columns) if columns is not None else lines.columns
    return lines.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])


def clean_audit_counts(lines: DataFrame) -> DataFrame:
    """Rows read, duplicates removed, incomplete lines dropped and rows kept, from one shuffle."""
    figures = line_counts(lines).agg(*audit_measures()[:3])
    return figures.select(
        F.col("rows_before").alias("rows_read"),
        (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"),
        F.col("incomplete").alias("incomplete_dropped"),
        (F.col("rows_after") - F.col("incomplete")).alias("rows_kept"),
    )


# Export fields checked by the quarantine report, with the parser the clean stage applies.
def _parser(canonical: str):
    if canonical in INT_COLUMNS:
        return lenient_int
    if canonical in DOUBLE_COLUMNS:
        return lenient_double
    return parse_order_time


QUARANTINE_FIELDS = [src for src, dst in EXPORT_TO_CANONICAL.items() if dst in INT_COLUMNS + DOUBLE_COLUMNS + ["order_date"]]


def malformed_values(raw: DataFrame, ids: Iterable[str] = ("order_item_id", "exported_at")) -> DataFrame:
    """One row per export row and field whose text is present but does not parse.

    All eight checks run in one projection; failing fields are collected into
    an array and exploded, so the report is a narrow, shuffle-free pass.
    """
    checks = [
        F.struct(
            F.lit(src).alias("column_name"),
            F.col(src).alias("raw_value"),
            (F.col(src).isNotNull() & _parser(EXPORT_TO_CANONICAL[src])(src).isNull()).alias("bad"),
        )
        for src in QUARANTINE_FIELDS
    ]
    failing = F.filter(F.array(*checks), lambda s: s["bad"])
    return raw.select(*ids, F.explode(failing).alias("f")).select(*ids, "f.column_name", "f.raw_value")


def export_lag_profile(raw: DataFrame, late_after_days: int = 20) -> DataFrame:
    """Per order month: export rows, rows exported more than ``late_after_days`` days after the order, and the longest lag.

    Every export row counts, re-sends included, because each one reaches the
    streaming jobs; rows whose order time does not parse are left out.  The
    longest lag says how long a month's figures can still change, which is why
    the streaming reports never close a month.
    """
    rows = raw.select(parse_order_time("order_date_dateorders").alias("order_date"), "exported_at")
    rows = rows.filter(F.col("order_date").isNotNull())
    lag = F.datediff(F.to_date("exported_at"), F.to_date("order_date"))
    late = lag > late_after_days
    return (
        rows.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("export_rows"),
            F.count_if(late).cast("bigint").alias("late_exports"),
            F.round(F.avg(late.cast("double")), 4).alias("late_export_share"),
            F.max(lag).alias("max_lag_days"),
        )
        .orderBy("order_year", "order_month")
    )


def status_change_audit(raw: DataFrame) -> DataFrame:
    """Export lines whose order status changed between their first and last export, per status pair.

    Such re-sends differ in a canonical column, so deduplication keeps both
    versions and every report counts the line twice.  Statuses are compared
    after trimming; exports without a status are ignored.  Each line id is
    reduced with aggregates (first and last status by export time), which
    Spark combines map-side, so even a line id exported millions of times
    stays one small group.
    """
    rows = raw.select("order_item_id", "exported_at", trim_spaces("order_status").alias("status")).filter(
        F.col("status").isNotNull()
    )
    per_line = rows.groupBy("order_item_id").agg(
        F.min_by("status", "exported_at").alias("from_status"),
        F.max_by("status", "exported_at").alias("to_status"),
    )
    changed = per_line.filter(F.col("from_status") != F.col("to_status"))
    return (
        changed.groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("order_lines"))
        .orderBy(F.desc("order_lines"), "from_status", "to_status")
    )


# Reference SQL (DuckDB) over a view named order_export.
def _reference_sql():
    incomplete = " OR ".join(
        f"{col} IS NULL" + (f" OR isnan({col})" if col in DOUBLE_COLUMNS else "") for col in CRITICAL_COLUMNS
    )
    duplicate = (
        "SELECT rows_before, rows_after, rows_before - rows_after AS duplicates_removed FROM ("
        f"SELECT CAST((SELECT count(*) FROM ({c.NORMALISED_LINES_SQL})) AS BIGINT) AS rows_before, "
        f"CAST((SELECT count(*) FROM ({c.DISTINCT_LINES_SQL})) AS BIGINT) AS rows_after)"
    )
    nulls = "SELECT " + ", ".join(
        f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS {col}" for col in CANONICAL_COLUMNS
    ) + f" FROM ({c.DISTINCT_LINES_SQL})"
    audit = (
        f"WITH d AS ({c.DISTINCT_LINES_SQL}) SELECT "
        f"CAST((SELECT count(*) FROM order_export) AS BIGINT) AS rows_read, "
        f"CAST((SELECT count(*) FROM order_export) - (SELECT count(*) FROM d) AS BIGINT) AS duplicates_removed, "
        f"CAST((SELECT count(*) FROM d WHERE {incomplete}) AS BIGINT) AS incomplete_dropped, "
        f"CAST((SELECT count(*) FROM d WHERE NOT ({incomplete})) AS BIGINT) AS rows_kept"
    )
    parsed = {}
    for src, dst in EXPORT_TO_CANONICAL.items():
        if dst in INT_COLUMNS:
            parsed[src] = c._sql_int(src)
        elif dst in DOUBLE_COLUMNS:
            parsed[src] = c._sql_double(src)
        elif dst == "order_date":
            parsed[src] = c._sql_time(src)
    malformed = " UNION ALL ".join(
        f"SELECT order_item_id, exported_at, '{src}' AS column_name, {src} AS raw_value FROM order_export "
        f"WHERE {src} IS NOT NULL AND ({expr}) IS NULL"
        for src, expr in parsed.items()
    )
    return duplicate, nulls, audit, malformed


DUPLICATE_AUDIT_SQL, NULL_PROFILE_SQL, CLEAN_AUDIT_COUNTS_SQL, MALFORMED_VALUES_SQL = _reference_sql()

STATUS_CHANGE_AUDIT_SQL = """
WITH r AS (
  SELECT order_item_id, exported_at, trim(order_status, ' ') AS status FROM order_export WHERE order_status IS NOT NULL),
l AS (
  SELECT order_item_id, arg_min(status, exported_at) AS from_status, arg_max(status, exported_at) AS to_status
  FROM r GROUP BY order_item_id)
SELECT from_status, to_status, count(*) AS order_lines FROM l WHERE from_status <> to_status GROUP BY 1, 2
"""

EXPORT_LAG_PROFILE_SQL = f"""
WITH r AS (
  SELECT {c._sql_time('order_date_dateorders')} AS order_date, exported_at FROM order_export),
l AS (
  SELECT order_date, date_diff('day', CAST(order_date AS DATE), CAST(exported_at AS DATE)) AS lag
  FROM r WHERE order_date IS NOT NULL)
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
  count(*) AS export_rows, CAST(count(*) FILTER (WHERE lag > 20) AS BIGINT) AS late_exports,
  {duckdb_half_up('avg(CASE WHEN lag > 20 THEN 1.0 ELSE 0.0 END)', 4)} AS late_export_share,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1, 2
"""
