"""Derived order-line columns: delays, flags, segments and ratios.

A NULL input always falls through to the last branch of a ``when`` chain, as
the rules below state; that is deliberate, not an accident of translation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shipping_delay(real: Column | str = "real_shipping_days", scheduled: Column | str = "scheduled_shipping_days") -> Column:
    """Real minus scheduled shipping days; negative is early, NULL if either is NULL."""
    return (_col(real) - _col(scheduled)).cast("int")


def high_risk_delivery(risk: Column | str = "late_delivery_risk") -> Column:
    """'Yes' when the late-delivery flag is 1, otherwise 'No' (NULL included)."""
    return F.when(_col(risk) == 1, F.lit("Yes")).otherwise(F.lit("No"))


def profit_category(benefit: Column | str = "benefit_per_order") -> Column:
    """'High Profit' above 100, 'Medium Profit' above 0, else 'Low Profit'. NaN counts as above every number."""
    b = _col(benefit)
    return F.when(b > 100, F.lit("High Profit")).when(b > 0, F.lit("Medium Profit")).otherwise(F.lit("Low Profit"))


def calendar_parts(ts: Column | str = "order_date") -> dict[str, Column]:
    """Order year, month (1-12) and quarter (1-4) of a timestamp."""
    t = _col(ts)
    return {"order_year": F.year(t), "order_month": F.month(t), "order_quarter": F.quarter(t)}


def delivery_performance(delay: Column | str = "shipping_delay") -> Column:
    """'On or Ahead' when the delay is at most 0, otherwise 'Delayed' (NULL included)."""
    return F.when(_col(delay) <= 0, F.lit("On or Ahead")).otherwise(F.lit("Delayed"))


def order_value_segment(total: Column | str = "order_item_total") -> Column:
    """'High Value' from 500, 'Medium Value' from 100, else 'Low Value' (NULL included)."""
    t = _col(total)
    return F.when(t >= 500, F.lit("High Value")).when(t >= 100, F.lit("Medium Value")).otherwise(F.lit("Low Value"))


def profit_margin(benefit: Column | str = "benefit_per_order", sales: Column | str = "sales_per_customer") -> Column:
    """Benefit over sales; 0.0 when sales is 0 or NULL, NULL when only the benefit is NULL."""
    b, s = _col(benefit), _col(sales)
    return F.when(s != 0, F.try_divide(b, s)).otherwise(F.lit(0.0)).cast("double")


def shipping_efficiency(real: Column | str = "real_shipping_days", scheduled: Column | str = "scheduled_shipping_days") -> Column:
    """Real over scheduled days as double; NULL when scheduled is 0 or either is NULL."""
    r, s = _col(real), _col(scheduled)
    return F.when(s != 0, r.cast("double") / s.cast("double")).cast("double")


def is_loss_order(benefit: Column | str = "benefit_per_order") -> Column:
    """1 when the benefit is negative, otherwise 0 (NULL included)."""
    return F.when(_col(benefit) < 0, F.lit(1)).otherwise(F.lit(0))
