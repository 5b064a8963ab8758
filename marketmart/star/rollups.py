"""Aggregate line items and payments to one row per order.

Child tables are aggregated before they are joined to orders or to each other; otherwise join
fan-out would inflate the amounts. Partial aggregation also reduces very large orders within each
task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, when

from marketmart.functions.numbers import money_or_zero, money_sum, money_total
from marketmart.functions.orders import delivery_days, late_flag

# Derived payment types for orders with multiple payment types or no known type.
MIXED = "mixed"
NOT_DEFINED = "not_defined"


def line_total_aggregates() -> list[Column]:
    """Return the line item aggregates ``item_count``, ``gmv_items`` and ``freight_total``."""
    return [
        count("*").alias("item_count"),
        money_total("price").alias("gmv_items"),
        money_total("freight_value").alias("freight_total"),
    ]


def order_item_rollup(lines: DataFrame) -> DataFrame:
    """Compute :func:`line_total_aggregates` for each order that has line items."""
    return lines.groupBy("order_id").agg(*line_total_aggregates())


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Return the payment count and total (0 if all values are null) per order with payments.

    ``payment_type_count`` and ``min_payment_type`` are the count and minimum of the order's
    distinct non-null payment types.
    """
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        money_total("payment_value").alias("payment_total"),
        count_distinct("payment_type").alias("payment_type_count"),
        F.min("payment_type").alias("min_payment_type"),
    )


def summarize_order_payments(payments: DataFrame) -> DataFrame:
    """Return ``payment_count``, ``payment_total`` and ``payment_type`` per order with payments.

    The type is the order's single payment type, or ``mixed`` if it has several. The type and the
    total are each null if all of their inputs are null.
    """
    min_type = F.min("payment_type")
    max_type = F.max("payment_type")
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        money_sum("payment_value").alias("payment_total"),
        when(min_type != max_type, MIXED).otherwise(min_type).alias("payment_type"),
    )


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add :func:`line_total_aggregates` to each order, defaulting to 0 if it has no line items."""
    return orders.join(order_item_rollup(lines), "order_id", "left").withColumns(
        {
            "item_count": coalesce("item_count", lit(0)),
            "gmv_items": money_or_zero("gmv_items"),
            "freight_total": money_or_zero("freight_total"),
        }
    )


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join :func:`summarize_order_payments` to orders, filling nulls with 0 or ``not_defined``."""
    return orders.join(
        summarize_order_payments(payments), "order_id", "left"
    ).withColumns(
        {
            "payment_count": coalesce("payment_count", lit(0)),
            "payment_total": money_or_zero("payment_total"),
            "payment_type": coalesce("payment_type", lit(NOT_DEFINED)),
        }
    )


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add ``delivery_days`` and ``late_flag`` to each order."""
    return orders.withColumns(
        {"delivery_days": delivery_days(), "late_flag": late_flag()}
    )
