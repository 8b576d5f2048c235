"""Load a drop of monthly CSV exports into the clean layer, and account for every month.

The drop has a folder per export month, ``export_year=.../export_month=...``, with
one or more headered CSV files.  Each file is read by its own header, so column
order doesn't matter.  A month with a file that lacks a required field is set aside
whole: its files are copied unchanged to a quarantine folder, and it adds no line.

The clean lines of the other months and the ledger of all months are stored as one
copy, so readers see both or neither.  All months are counted by one shuffle: its
rows are the distinct lines of each month with their number of copies.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import (
    add_clean_columns,
    cast_numeric_columns,
    drop_duplicate_lines,
    meet_by_line,
    parse_order_dates,
    trim_text_columns,
)
from orderlens.schema import CANONICAL_COLUMNS, CRITICAL_COLUMNS, EXPORT_TO_CANONICAL
from orderlens.sources import storage
from orderlens.sources.export import by_field_name, csv_layouts, read_csv_layout

MONTH = ["export_year", "export_month"]
MONTH_FOLDER = re.compile(r"export_year=(\d+)/export_month=(\d+)/[^/]*$")
LEDGER_COLUMNS = [*MONTH, "status", "missing_field", "rows_read", "clean_lines", "total_sales"]


def month_of(file: str) -> tuple[int, int]:
    found = MONTH_FOLDER.search(file)
    if not found:
        raise ValueError(f"{file} is not in a folder export_year=.../export_month=...")
    return int(found[1]), int(found[2])


def missing_fields(layouts: Mapping[tuple[str, ...], list[str]], headers: Mapping[str, str]) -> dict[tuple[int, int], str]:
    """The first required field, by canonical name and order, that each incomplete month lacks in one of its files."""
    lacking: dict[tuple[int, int], set[str]] = {}
    for names, files in layouts.items():
        absent = {column for header, column in headers.items() if header not in names}
        for month in {month_of(f) for f in files} if absent else ():
            lacking.setdefault(month, set()).update(absent)
    return {month: next(c for c in headers.values() if c in absent) for month, absent in lacking.items()}


def load_csv_drop(
    spark: SparkSession, drop: str, location: str, quarantine: str, headers: Mapping[str, str] = EXPORT_TO_CANONICAL
) -> DataFrame:
    """Store ``orders_clean`` and ``ledger`` as one new copy at ``location``; returns the stored ledger.

    It has a row per month with rows: ``status`` (``loaded`` or ``quarantined``),
    the ``missing_field``, the rows read with repeats, the distinct clean lines and
    their sales.  A line sent in two months counts in both and is stored once.
    """
    layouts = csv_layouts(spark, drop)
    missing = missing_fields(layouts, headers)
    apart = [f for files in layouts.values() for f in files if month_of(f) in missing]
    target = storage.version_folder(quarantine)
    storage.copy_files(spark, {f: f"{target}/{f[MONTH_FOLDER.search(f).start():]}" for f in apart})

    lines, aside = [], []
    for files in layouts.values():
        for group, ready in ((lines, True), (aside, False)):
            chosen = [f for f in files if (month_of(f) not in missing) == ready]
            if chosen:
                raw = read_csv_layout(spark, chosen, base=drop)
                group.append(by_field_name(raw, headers, keep=MONTH) if ready else raw.select(*MONTH))
    empty = spark.createDataFrame([], ", ".join([*(f"{c} int" for c in MONTH), *(f"{c} string" for c in CANONICAL_COLUMNS)]))
    typed = parse_order_dates(cast_numeric_columns(trim_text_columns(reduce(DataFrame.unionByName, lines, empty))))
    counted = meet_by_line(typed).groupBy(*MONTH, *CANONICAL_COLUMNS).agg(F.count("*").alias("copies"))
    stage = storage.work_location(spark, "csv_drop")
    counted.write.parquet(stage)
    counted = spark.read.schema(counted.schema).parquet(stage)

    complete = counted.dropna(how="any", subset=CRITICAL_COLUMNS)
    sold = complete.groupBy(*MONTH).agg(F.count("*").alias("clean_lines"), F.sum(exact("sales_per_customer")).alias("total_sales"))
    loaded = counted.groupBy(*MONTH).agg(F.sum("copies").alias("rows_read")).join(sold, MONTH, "left").select(
        *MONTH, F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("missing_field"), "rows_read",
        F.coalesce("clean_lines", F.lit(0)).cast("long").alias("clean_lines"),
        F.coalesce(F.round("total_sales", 2).cast("double"), F.lit(0.0)).alias("total_sales"),
    )
    reasons = spark.createDataFrame([(*month, field) for month, field in missing.items()], "export_year int, export_month int, missing_field string")
    held = reduce(DataFrame.unionByName, aside, empty.select(*MONTH)).groupBy(*MONTH).agg(F.count("*").alias("rows_read"))
    quarantined = held.join(F.broadcast(reasons), MONTH).select(
        *MONTH, F.lit("quarantined").alias("status"), "missing_field", "rows_read",
        F.lit(0).cast("long").alias("clean_lines"), F.lit(0.0).alias("total_sales"),
    )
    clean = add_clean_columns(drop_duplicate_lines(complete.select(*CANONICAL_COLUMNS)))
    ledger = loaded.unionByName(quarantined).coalesce(1).sortWithinPartitions(*MONTH)
    storage.write_together({"orders_clean": clean, "ledger": ledger}, location)
    return storage.read_together(spark, location, "ledger")


def exact(column: str):
    """Money as a decimal, so that its sum doesn't depend on the order of rows."""
    return F.col(column).cast("decimal(28,8)")
