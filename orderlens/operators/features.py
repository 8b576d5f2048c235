"""The feature stage: calendar, delivery, value, margin, efficiency and loss columns.

One ``withColumns`` projection over the clean layer: no shuffle, and Catalyst
prunes any feature a downstream query does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.derived import (
    calendar_parts,
    delivery_performance,
    is_loss_order,
    order_value_segment,
    profit_margin,
    shipping_efficiency,
)
from orderlens.functions.parsing import parse_order_time
from orderlens.operators.cleaning import CLEAN_ORDERS_SQL


def restore_order_time(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Turn an order time stored as text back into TIMESTAMP_NTZ; typed values pass through.

    Only layers stored in a text format need this, and only when they were read
    without their declared schema.
    """
    if dict(df.dtypes).get(column) == "string":
        text = F.substring(F.col(column), 1, 19)
        return df.withColumn(column, parse_order_time(text, "yyyy-MM-dd'T'HH:mm:ss"))
    return df


def order_features(clean: DataFrame) -> DataFrame:
    """21 clean columns in, 29 feature columns out."""
    cols = calendar_parts("order_date")
    cols.update(
        {
            "delivery_performance": delivery_performance(),
            "order_value_segment": order_value_segment(),
            "profit_margin": profit_margin(),
            "shipping_efficiency": shipping_efficiency(),
            "is_loss_order": is_loss_order(),
        }
    )
    return restore_order_time(clean).withColumns(cols)


FEATURES_FROM_CLEAN_SQL = """
SELECT *,
  CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month,
  CAST(quarter(order_date) AS INTEGER) AS order_quarter,
  CASE WHEN shipping_delay <= 0 THEN 'On or Ahead' ELSE 'Delayed' END AS delivery_performance,
  CASE WHEN order_item_total >= 500 THEN 'High Value'
       WHEN order_item_total >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS order_value_segment,
  CASE WHEN sales_per_customer <> 0 THEN benefit_per_order / sales_per_customer ELSE 0.0 END AS profit_margin,
  CASE WHEN scheduled_shipping_days <> 0
       THEN CAST(real_shipping_days AS DOUBLE) / scheduled_shipping_days END AS shipping_efficiency,
  CASE WHEN benefit_per_order < 0 THEN 1 ELSE 0 END AS is_loss_order
FROM ({clean})
"""


def over_features(template: str) -> str:
    """Fill the ``{features}`` slot of a reference SQL template with the feature rows of the export."""
    return template.replace("{features}", FEATURES_FROM_CLEAN_SQL.replace("{clean}", CLEAN_ORDERS_SQL))
