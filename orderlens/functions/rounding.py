"""Rounding of reported figures.

Spark's ``round`` on a double rounds the value's shortest decimal text half
away from zero (0.285 -> 0.29), which is the rule every report uses.  Rounding
is applied once, after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column | str, digits: int) -> Column:
    """Round a numeric column to ``digits`` decimals, half away from zero, as double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("double"), digits)


def duckdb_half_up(expr: str, digits: int) -> str:
    """The same rounding written for DuckDB SQL text, used by the reference SQL of the queries."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"
