"""Column names, roles and declared schemas of every order-line layer.

The export delivers every business field as text.  The clean stage keeps 18
canonical fields, types seven of them and adds three derived columns; the
feature stage adds eight more.  Each stored layer is read back with the schema
declared here, never with inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Export field -> canonical column, in canonical order.
EXPORT_TO_CANONICAL: dict[str, str] = {
    "category_name": "category_name",
    "customer_city": "customer_city",
    "customer_country": "customer_country",
    "customer_segment": "customer_segment",
    "order_city": "order_city",
    "order_country": "order_country",
    "order_item_quantity": "order_item_quantity",
    "order_item_total": "order_item_total",
    "order_status": "order_status",
    "shipping_mode": "shipping_mode",
    "delivery_status": "delivery_status",
    "late_delivery_risk": "late_delivery_risk",
    "days_for_shipping_real": "real_shipping_days",
    "days_for_shipment_scheduled": "scheduled_shipping_days",
    "benefit_per_order": "benefit_per_order",
    "sales_per_customer": "sales_per_customer",
    "payment_type": "payment_type",
    "order_date_dateorders": "order_date",
}

# Title-case CSV headers of the original order-line download -> canonical column.
TITLE_CASE_HEADERS: dict[str, str] = {
    "Category Name": "category_name",
    "Customer City": "customer_city",
    "Customer Country": "customer_country",
    "Customer Segment": "customer_segment",
    "Order City": "order_city",
    "Order Country": "order_country",
    "Order Item Quantity": "order_item_quantity",
    "Order Item Total": "order_item_total",
    "Order Status": "order_status",
    "Shipping Mode": "shipping_mode",
    "Delivery Status": "delivery_status",
    "Late_delivery_risk": "late_delivery_risk",
    "Days for shipping (real)": "real_shipping_days",
    "Days for shipment (scheduled)": "scheduled_shipping_days",
    "Benefit per order": "benefit_per_order",
    "Sales per customer": "sales_per_customer",
    "Type": "payment_type",
    "order date (DateOrders)": "order_date",
}

CANONICAL_COLUMNS: list[str] = list(EXPORT_TO_CANONICAL.values())

# The ten free-text fields that are trimmed.
TEXT_COLUMNS: list[str] = [
    "category_name",
    "customer_city",
    "customer_country",
    "customer_segment",
    "order_city",
    "order_country",
    "order_status",
    "shipping_mode",
    "delivery_status",
    "payment_type",
]

INT_COLUMNS: list[str] = [
    "order_item_quantity",
    "late_delivery_risk",
    "real_shipping_days",
    "scheduled_shipping_days",
]
DOUBLE_COLUMNS: list[str] = ["order_item_total", "benefit_per_order", "sales_per_customer"]
NUMERIC_COLUMNS: list[str] = [c for c in CANONICAL_COLUMNS if c in INT_COLUMNS + DOUBLE_COLUMNS]

# A line missing any of these is incomplete and leaves the clean layer.
CRITICAL_COLUMNS: list[str] = [
    "category_name",
    "customer_country",
    "sales_per_customer",
    "delivery_status",
    "late_delivery_risk",
    "order_date",
]

CLEAN_DERIVED_COLUMNS: list[str] = ["shipping_delay", "high_risk_delivery", "profit_category"]
FEATURE_DERIVED_COLUMNS: list[str] = [
    "order_year",
    "order_month",
    "order_quarter",
    "delivery_performance",
    "order_value_segment",
    "profit_margin",
    "shipping_efficiency",
    "is_loss_order",
]

# Default model inputs, in feature-vector order.
MODEL_NUMERIC_INPUTS: list[str] = [
    "order_item_quantity",
    "order_item_total",
    "real_shipping_days",
    "scheduled_shipping_days",
    "benefit_per_order",
    "sales_per_customer",
    "shipping_delay",
    "profit_margin",
    "shipping_efficiency",
    "order_month",
    "order_quarter",
]
MODEL_CATEGORICAL_INPUTS: list[str] = [
    "category_name",
    "customer_segment",
    "order_country",
    "shipping_mode",
    "payment_type",
]
MODEL_LABEL = "late_delivery_risk"

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def struct(spec: list[tuple[str, str]]) -> StructType:
    """Build a nullable StructType from (name, type name) pairs."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in spec])


EXPORT_SCHEMA = struct(
    [
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("order_customer_id", "bigint"),
        ("product_card_id", "bigint"),
        ("payment_type", "string"),
        ("days_for_shipping_real", "string"),
        ("days_for_shipment_scheduled", "string"),
        ("benefit_per_order", "string"),
        ("sales_per_customer", "string"),
        ("delivery_status", "string"),
        ("late_delivery_risk", "string"),
        ("category_name", "string"),
        ("customer_city", "string"),
        ("customer_country", "string"),
        ("customer_segment", "string"),
        ("order_city", "string"),
        ("order_country", "string"),
        ("order_item_quantity", "string"),
        ("order_item_total", "string"),
        ("order_status", "string"),
        ("shipping_mode", "string"),
        ("order_date_dateorders", "string"),
        ("shipping_date_dateorders", "string"),
        ("market", "string"),
        ("order_region", "string"),
        ("product_name", "string"),
        ("exported_at", "timestamp_ntz"),
    ]
)


def _canonical_type(name: str) -> str:
    if name in INT_COLUMNS:
        return "int"
    if name in DOUBLE_COLUMNS:
        return "double"
    if name == "order_date":
        return "timestamp_ntz"
    return "string"


CANONICAL_TEXT_SCHEMA = struct([(c, "string") for c in CANONICAL_COLUMNS])
CANONICAL_SCHEMA = struct([(c, _canonical_type(c)) for c in CANONICAL_COLUMNS])
CLEAN_SCHEMA = struct(
    [(c, _canonical_type(c)) for c in CANONICAL_COLUMNS]
    + [("shipping_delay", "int"), ("high_risk_delivery", "string"), ("profit_category", "string")]
)
FEATURE_SCHEMA = struct(
    [(f.name, f.dataType.simpleString()) for f in CLEAN_SCHEMA.fields]
    + [
        ("order_year", "int"),
        ("order_month", "int"),
        ("order_quarter", "int"),
        ("delivery_performance", "string"),
        ("order_value_segment", "string"),
        ("profit_margin", "double"),
        ("shipping_efficiency", "double"),
        ("is_loss_order", "int"),
    ]
)
