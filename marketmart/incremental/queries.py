"""Queries showing the effect of a folder's update feeds on the orders and the star schema.

The input folder is not modified: its orders and star schema are written to scratch space and the
feed is applied there. The ``apply-updates`` command applies the same changes to a warehouse in
place.
"""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from marketmart.incremental import history, restatement
from marketmart.incremental.facts import refresh_facts, find_stale_order_facts
from marketmart.incremental.lines import current_lines
from marketmart.incremental.orders import (
    current_orders,
    upsert_orders,
    with_change_type,
)
from marketmart.schema import Tables
from marketmart.schema.base import MARKET_ORDERS
from marketmart.schema.star import F_ORDER, F_ORDER_ITEM
from marketmart.sources.warehouse import Warehouse, open_base
from marketmart.star.facts import with_natural_keys
from marketmart.star.storage import open_star_for_audit, build_partial_star


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders after merging the feed, each with its version and change type."""
    base = open_base(spark, folder)
    warehouse = Warehouse(spark)
    warehouse.replace(MARKET_ORDERS, base["market_orders"])
    merged = upsert_orders(warehouse, base["order_updates"])
    return with_change_type(
        merged.select(*MARKET_ORDERS.columns, "update_id"), base["market_orders"]
    )


def fact_order_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order fact table after merging only the orders changed by the feed."""
    base = open_base(spark, folder)
    star = build_partial_star(spark, folder, F_ORDER)
    refresh_facts(_apply_order_updates(base), star, base["order_updates"])
    return with_natural_keys(star, F_ORDER).select(
        "order_id",
        "customer_id",
        "purchase_date_key",
        "order_status",
        "item_count",
        "gmv_items",
        "payment_total",
        "delivery_days",
        "late_flag",
    )


def fact_order_item_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line fact table after merging only orders changed by the order or line feed."""
    base = open_base(spark, folder)
    star = build_partial_star(spark, folder, F_ORDER_ITEM)
    line_updates = base["order_item_updates"]
    overrides = {"order_items": current_lines(base["order_items"], line_updates)}
    changed_ids = (
        base["order_updates"].select("order_id").union(line_updates.select("order_id"))
    )
    refresh_facts(ChainMap(overrides, _apply_order_updates(base)), star, changed_ids)
    return with_natural_keys(star, F_ORDER_ITEM)


def stale_star_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Find order fact rows that are missing, obsolete or changed once the feed is applied."""
    star = open_star_for_audit(spark, folder, F_ORDER)
    return find_stale_order_facts(_apply_order_updates(open_base(spark, folder)), star)


def gmv_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's GMV restatement by added, dropped, moved and repriced lines."""
    return restatement.gmv_restatement(open_base(spark, folder))


def buyer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's addresses with their validity periods."""
    return history.buyer_address_history(open_base(spark, folder))


def _apply_order_updates(base: Tables) -> Tables:
    orders = current_orders(base["market_orders"], base["order_updates"])
    return ChainMap({"market_orders": orders}, base)
