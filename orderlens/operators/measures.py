"""Named aggregate measures shared by the reports and the dashboard panels.

Every measure is a built-in aggregate, so Spark can compute it partially on
each map task before the shuffle.  Rounding is applied once, to the final value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.rounding import half_up


def row_count(name: str) -> Column:
    """Order lines in the group (every line counts, whatever its NULLs)."""
    return F.count(F.lit(1)).alias(name)


#: Holds amounts below 10^18 with 14 decimals, and 10^6 times that as a sum.
EXACT = "decimal(32,14)"


def exact_parts(column: str, name: str) -> list[Column]:
    """Two sums that can be added up further: ``name`` as a decimal, and ``name_rest`` of what no decimal holds.

    Decimals add up to the same sum in any order, which doubles don't.  NaN,
    infinite and huge values are rare, and are added as doubles beside them.
    """
    value = F.col(column).cast("double")
    exact = value.try_cast(EXACT)
    return [F.sum(exact).alias(name), F.sum(F.when(exact.isNull(), value)).alias(f"{name}_rest")]


def joined(exact: Column, rest: Column) -> Column:
    """The double that two sums made by ``exact_parts`` stand for; NULL when no value is known."""
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)


def exact_sum(column: str) -> Column:
    """Sum skipping NULLs that doesn't depend on the order of rows; NULL when no value is known."""
    return joined(*exact_parts(column, "total"))


def exact_mean(column: str) -> Column:
    """Mean skipping NULLs that doesn't depend on the order of rows; NULL when no value is known."""
    return exact_sum(column) / F.nullif(F.count(column), F.lit(0))


def rounded_sum(column: str, digits: int, name: str) -> Column:
    """Exact sum skipping NULLs, rounded half away from zero; NULL when no value is known."""
    return half_up(exact_sum(column), digits).alias(name)


def rounded_mean(column: str, digits: int, name: str) -> Column:
    """Mean of whole numbers skipping NULLs, rounded half away from zero; NULL when no value is known."""
    return half_up(F.avg(column), digits).alias(name)


def rounded_exact_mean(column: str, digits: int, name: str) -> Column:
    """Mean of numbers with a fraction, otherwise as ``rounded_mean``."""
    return half_up(exact_mean(column), digits).alias(name)


def zero_if_null(c: Column, name: str) -> Column:
    """A figure that reads 0 instead of NULL, as over an empty selection."""
    return F.coalesce(c, F.lit(0)).alias(name)
