"""Order upserts. Each update is a complete new version of an order and replaces every column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, struct, when

from marketmart.incremental.upsert import upsert
from marketmart.operators.key_sets import KeySet
from marketmart.operators.ranking import first_per_group
from marketmart.schema.base import MARKET_ORDERS, VERSIONED_ORDERS
from marketmart.sources.warehouse import Warehouse


def latest_version_ordering() -> list[Column]:
    """Return the latest-first sort order. Initially loaded rows have no version and sort last."""
    return [desc_nulls_last("updated_at"), desc_nulls_last("update_id")]


def upsert_orders(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge updates into the stored orders and return all orders with their current versions."""
    upsert(warehouse, VERSIONED_ORDERS, updates, latest_version_ordering())
    return warehouse.read(VERSIONED_ORDERS)


def current_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the orders with the updates applied, without writing to the warehouse."""
    updated = first_per_group(updates, ["order_id"], latest_version_ordering())
    unchanged = KeySet(updates.select("order_id")).others(orders)
    return unchanged.unionByName(updated.select(*MARKET_ORDERS.columns))


def with_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``change`` to each order: ``inserted``, ``updated`` or ``unchanged`` since ``before``."""
    order_struct = struct(*MARKET_ORDERS.columns)
    previous = col("_earlier")
    change_type = when(previous.isNull(), "inserted").when(
        previous != order_struct, "updated"
    )
    return (
        after.join(
            before.select("order_id", order_struct.alias("_earlier")),
            "order_id",
            "left",
        )
        .withColumn("change", change_type.otherwise("unchanged"))
        .drop("_earlier")
    )
