"""Column -> Column building blocks: parsing, derived columns and rounding."""

from orderlens.functions.derived import (
    calendar_parts,
    delivery_performance,
    high_risk_delivery,
    is_loss_order,
    order_value_segment,
    profit_category,
    profit_margin,
    shipping_delay,
    shipping_efficiency,
)
from orderlens.functions.parsing import lenient_double, lenient_int, parse_order_time, trim_spaces
from orderlens.functions.rounding import half_up

__all__ = [
    "calendar_parts",
    "delivery_performance",
    "half_up",
    "high_risk_delivery",
    "is_loss_order",
    "lenient_double",
    "lenient_int",
    "order_value_segment",
    "parse_order_time",
    "profit_category",
    "profit_margin",
    "shipping_delay",
    "shipping_efficiency",
    "trim_spaces",
]
