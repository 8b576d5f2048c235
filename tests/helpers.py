"""Small builders for hand-written test rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import EXPORT_SCHEMA

# Made-up values given to every export field a test does not set.
EXPORT_DEFAULTS = {
    "order_item_id": 1,
    "order_id": 1,
    "order_customer_id": 7,
    "product_card_id": 3,
    "payment_type": "CARD",
    "days_for_shipping_real": "2",
    "days_for_shipment_scheduled": "2",
    "benefit_per_order": "5",
    "sales_per_customer": "10",
    "delivery_status": "Delivered on time",
    "late_delivery_risk": "0",
    "category_name": "Boots",
    "customer_city": "Alder",
    "customer_country": "Valdoria",
    "customer_segment": "Retail",
    "order_city": "Zanre",
    "order_country": "Valdoria",
    "order_item_quantity": "1",
    "order_item_total": "10",
    "order_status": "COMPLETE",
    "shipping_mode": "Standard Class",
    "order_date_dateorders": "7/2/2018 1:00",
    "shipping_date_dateorders": "7/4/2018 1:00",
    "market": "North Realm",
    "order_region": "North Realm Inner",
    "product_name": "Trail Boot 1",
    "exported_at": None,
}


def export_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw export rows with the declared schema; unspecified fields take EXPORT_DEFAULTS."""
    import datetime

    full = []
    for i, row in enumerate(rows):
        values = dict(EXPORT_DEFAULTS, order_item_id=i + 1, exported_at=datetime.datetime(2018, 8, 1, 0, 0))
        values.update(row)
        full.append(tuple(values[f.name] for f in EXPORT_SCHEMA.fields))
    return spark.createDataFrame(full, EXPORT_SCHEMA)


def multiset(df_or_rows) -> Counter:
    rows = df_or_rows.collect() if isinstance(df_or_rows, DataFrame) else df_or_rows
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else float(f"{v:.10g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def columns_and_types(schema) -> list[tuple[str, str]]:
    """A schema's names and type names, ignoring nullability."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
