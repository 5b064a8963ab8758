"""Build individual star schema tables and intermediate results from the base tables in a folder.

Each table is overwritten in ``target`` (or written to scratch space if none is given), then read
back and returned. Use :func:`marketmart.plans.star_build.build_star_layer` for a full build.
"""

from pyspark.sql import DataFrame, SparkSession

from marketmart.schema.star import (
    D_CUSTOMER,
    D_DATE,
    D_PAYMENT_TYPE,
    D_PRODUCT,
    D_SELLER,
    F_ORDER,
    F_ORDER_ITEM,
    F_ORDER_SELLER,
)
from marketmart.sources.warehouse import Warehouse, open_base
from marketmart.star import bridges, dimensions, facts, rollups
from marketmart.star.storage import build_partial_star


def dim_date(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the date dimension over all order dates. Fails if no order has a purchase timestamp."""
    dimensions.require_purchase_times(open_base(spark, folder)["market_orders"])
    return build_partial_star(spark, folder, D_DATE, target=target).read(D_DATE)


def dim_customer(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension."""
    return build_partial_star(spark, folder, D_CUSTOMER, target=target).read(D_CUSTOMER)


def dim_seller(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the seller dimension."""
    return build_partial_star(spark, folder, D_SELLER, target=target).read(D_SELLER)


def dim_product(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension, with English category names."""
    return build_partial_star(spark, folder, D_PRODUCT, target=target).read(D_PRODUCT)


def dim_payment_type(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the payment type dimension."""
    return build_partial_star(spark, folder, D_PAYMENT_TYPE, target=target).read(
        D_PAYMENT_TYPE
    )


def fact_order(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the order fact and return it with natural keys for customer and payment type."""
    star = build_partial_star(spark, folder, F_ORDER, target=target)
    return facts.with_natural_keys(star, F_ORDER)


def fact_order_item(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the order item fact and return it with customer, seller and product natural keys."""
    star = build_partial_star(spark, folder, F_ORDER_ITEM, target=target)
    return facts.with_natural_keys(star, F_ORDER_ITEM)


def fact_order_seller(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build ``f_order_seller``, with sales and delivery measures per order and seller."""
    fact_df = facts.fact_order_seller(open_base(spark, folder))
    return Warehouse(spark, target).replace(F_ORDER_SELLER, fact_df)


def order_category_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order and product category."""
    return bridges.order_category_bridge(open_base(spark, folder))


def order_seller_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order and seller."""
    return bridges.order_seller_bridge(open_base(spark, folder)["order_items"])


def calendar_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last dates that the calendar must cover."""
    return dimensions.calendar_bounds(open_base(spark, folder)["market_orders"])


def order_item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item count, GMV and freight total for each order that has line items."""
    return rollups.order_item_rollup(open_base(spark, folder)["order_items"])


def order_payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment count, total, distinct type count and minimum type per paid order."""
    return rollups.order_payment_rollup(open_base(spark, folder)["order_payments"])


def order_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resolved payment type and payment total per order, including unpaid orders."""
    base = open_base(spark, folder)
    orders = rollups.with_payment_totals(base["market_orders"], base["order_payments"])
    return orders.select("order_id", "payment_type", "payment_total")


def order_delivery_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery time in days and the late flag for each order."""
    orders = rollups.with_delivery_metrics(open_base(spark, folder)["market_orders"])
    return orders.select("order_id", "delivery_days", "late_flag")
