"""The clean stage: conform, trim, type, deduplicate and filter exported order lines.

Every step is a lazy ``DataFrame -> DataFrame`` function.  ``clean_orders``
chains them in the required order; the order matters, because deduplication
runs on the normalised 18 columns, so lines that differ only in a dropped id,
in surrounding spaces or in number spelling merge into one.

Scale notes: conforming, trimming and typing are one narrow projection that
Catalyst collapses into the scan (only the 18 needed export fields are read).
Deduplication is the only shuffle.  Nearly all lines are distinct, so merging
repeats before the exchange would hold a whole input split in memory, many times
larger than its file, and save little; equal lines are brought together first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderlens.functions.derived import high_risk_delivery, profit_category, shipping_delay
from orderlens.functions.parsing import lenient_double, lenient_int, parse_order_time, trim_spaces
from orderlens.schema import (
    CANONICAL_COLUMNS,
    CRITICAL_COLUMNS,
    DOUBLE_COLUMNS,
    EXPORT_TO_CANONICAL,
    INT_COLUMNS,
    TEXT_COLUMNS,
)


class MissingFieldError(ValueError):
    """A required input field is absent."""


def require_fields(df: DataFrame, fields: Iterable[str], what: str = "input") -> None:
    """Fail with an error naming every required field that ``df`` lacks."""
    present = set(df.columns)
    missing = [f for f in fields if f not in present]
    if missing:
        raise MissingFieldError(f"{what} is missing required field(s): {', '.join(missing)}")


def conform_columns(
    df: DataFrame,
    mapping: Mapping[str, str] = EXPORT_TO_CANONICAL,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Keep the 18 canonical fields in canonical order under canonical names.

    ``mapping`` goes from input field to canonical column; ``keep`` names extra
    input columns (such as row ids) to carry in front, unchanged.
    """
    require_fields(df, list(mapping) + list(keep))
    return df.select(*[F.col(k) for k in keep], *[F.col(src).alias(dst) for src, dst in mapping.items()])


def trim_text_columns(df: DataFrame, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from the text columns."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def cast_numeric_columns(df: DataFrame, strict: bool = False) -> DataFrame:
    """Type the four int and three double columns; text that is not a plain number becomes NULL."""
    casts = {c: lenient_int(c, strict) for c in INT_COLUMNS if c in df.columns}
    casts.update({c: lenient_double(c, strict) for c in DOUBLE_COLUMNS if c in df.columns})
    return df.withColumns(casts)


def parse_order_dates(df: DataFrame, column: str = "order_date", strict: bool = False) -> DataFrame:
    """Parse the order-time text in place into a wall-clock TIMESTAMP_NTZ."""
    return df.withColumn(column, parse_order_time(column, strict=strict))


def normalise_lines(df: DataFrame, strict: bool = False, keep: Iterable[str] = ()) -> DataFrame:
    """Conform, trim, type and parse raw export rows; no row is dropped."""
    conformed = conform_columns(df, keep=keep)
    return parse_order_dates(cast_numeric_columns(trim_text_columns(conformed), strict), strict=strict)


#: Lines of one order agree in these, so they stay side by side and pack well.
ORDER_COLUMNS = ["order_date", "customer_city", "order_city"]


def meet_by(df: DataFrame, *columns: str) -> DataFrame:
    """Deal the rows so that those with equal values meet in one task, for grouping by these and more columns.

    There are as many tasks as ``spark.sql.shuffle.partitions`` says, however well the rows pack.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def meet_by_line(df: DataFrame, columns: Iterable[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Deal the rows so that lines equal in ``columns`` meet in one task."""
    columns = list(columns)
    # Grouping takes 0.0 and -0.0 as equal, which dealing by doubles wouldn't.
    exact = [c for c in ORDER_COLUMNS if c in columns] or [c for c in columns if df.schema[c].dataType != DoubleType()]
    return meet_by(df, *exact) if exact else df


def drop_duplicate_lines(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct line; NULL equals NULL and NaN equals NaN."""
    cols = list(columns) if columns is not None else list(df.columns)
    return meet_by_line(df, cols).dropDuplicates(cols)


def drop_incomplete_lines(df: DataFrame, critical: Iterable[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Drop lines with NULL (or NaN, for doubles) in any critical column; '' counts as present."""
    return df.dropna(how="any", subset=list(critical))


def add_clean_columns(df: DataFrame) -> DataFrame:
    """Add shipping_delay, high_risk_delivery and profit_category."""
    return df.withColumns(
        {
            "shipping_delay": shipping_delay(),
            "high_risk_delivery": high_risk_delivery(),
            "profit_category": profit_category(),
        }
    )


def clean_typed_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and filter lines that already carry the 18 typed canonical columns, then derive."""
    canonical = lines.select(*CANONICAL_COLUMNS)
    return add_clean_columns(drop_incomplete_lines(drop_duplicate_lines(canonical, CANONICAL_COLUMNS)))


def clean_orders(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The whole clean stage: 21-column clean order lines from raw export rows."""
    return clean_typed_lines(normalise_lines(raw, strict))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the clean stage, over a view named order_export.
# ---------------------------------------------------------------------------

_SQL_NUMBER = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _sql_double(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, {_SQL_NUMBER}) THEN CAST(trim({field}, ' ') AS DOUBLE) "
        f"WHEN regexp_full_match({field}, ' *NaN *') THEN CAST('NaN' AS DOUBLE) END"
    )


def _sql_int(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, {_SQL_NUMBER}) "
        f"THEN TRY_CAST(trunc(CAST(trim({field}, ' ') AS DOUBLE)) AS INTEGER) END"
    )


def _sql_time(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN try_strptime({field}, '%m/%d/%Y %H:%M') END"
    )


def normalised_sql(table: str = "order_export", keep: Iterable[str] = ()) -> str:
    items = [f"{k}" for k in keep]
    for src, dst in EXPORT_TO_CANONICAL.items():
        if dst in TEXT_COLUMNS:
            items.append(f"trim({src}, ' ') AS {dst}")
        elif dst in INT_COLUMNS:
            items.append(f"{_sql_int(src)} AS {dst}")
        elif dst in DOUBLE_COLUMNS:
            items.append(f"{_sql_double(src)} AS {dst}")
        else:
            items.append(f"CAST({_sql_time(src)} AS TIMESTAMP) AS {dst}")
    return "SELECT " + ", ".join(items) + f" FROM {table}"


NORMALISED_LINES_SQL = normalised_sql()
NORMALISED_LINES_WITH_IDS_SQL = normalised_sql(keep=("order_item_id", "exported_at"))
NORMALISED_LINES_WITH_REGION_SQL = normalised_sql(keep=("market", "order_region"))
NORMALISED_LINES_WITH_ORDER_SQL = normalised_sql(keep=("order_item_id", "order_id", "exported_at"))
DISTINCT_LINES_SQL = f"SELECT DISTINCT * FROM ({NORMALISED_LINES_SQL})"
COMPLETE_SQL = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in DOUBLE_COLUMNS else "") for c in CRITICAL_COLUMNS
)
COMPLETE_LINES_SQL = f"SELECT * FROM ({NORMALISED_LINES_SQL}) WHERE {COMPLETE_SQL}"
CLEAN_ORDERS_SQL = f"""
SELECT *,
  CAST(real_shipping_days - scheduled_shipping_days AS INTEGER) AS shipping_delay,
  CASE WHEN late_delivery_risk = 1 THEN 'Yes' ELSE 'No' END AS high_risk_delivery,
  CASE WHEN benefit_per_order > 100 THEN 'High Profit'
       WHEN benefit_per_order > 0 THEN 'Medium Profit' ELSE 'Low Profit' END AS profit_category
FROM ({DISTINCT_LINES_SQL}) WHERE {COMPLETE_SQL}
"""
CONFORMED_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{src} AS {dst}" for src, dst in EXPORT_TO_CANONICAL.items()
) + " FROM order_export"
CONFORMED_COLUMNS_EMPTY_AS_NULL_SQL = "SELECT " + ", ".join(
    f"nullif({src}, '') AS {dst}" for src, dst in EXPORT_TO_CANONICAL.items()
) + " FROM order_export"
TRIMMED_TEXT_SQL = "SELECT order_item_id, exported_at, " + ", ".join(
    f"trim({c}, ' ') AS {c}" for c in TEXT_COLUMNS
) + " FROM order_export"
TYPED_NUMBERS_SQL = (
    "SELECT order_item_id, exported_at, "
    + ", ".join(
        f"{_sql_int(src) if dst in INT_COLUMNS else _sql_double(src)} AS {dst}"
        for src, dst in EXPORT_TO_CANONICAL.items()
        if dst in INT_COLUMNS + DOUBLE_COLUMNS
    )
    + " FROM order_export"
)
ORDER_DATES_SQL = (
    "SELECT order_item_id, exported_at, order_date_dateorders AS order_date_text, "
    f"CAST({_sql_time('order_date_dateorders')} AS TIMESTAMP) AS order_date FROM order_export"
)
