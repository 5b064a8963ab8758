"""Extract a referentially consistent sample of the base tables for development and tests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from marketmart.concurrency import map_concurrently
from marketmart.errors import WarehouseError
from marketmart.operators.sampling import stratified_sample
from marketmart.schema import SPECS, Tables
from marketmart.scratch import materialize
from marketmart.sources.warehouse import Warehouse

_ORDER_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews")


def extract_sample(
    base: Warehouse, target: Warehouse, percent: int = 10, seed: int = 0
) -> None:
    """Write a ``percent`` sample of the orders, stratified by status, with their related rows.

    This includes their lines, payments and reviews, and only the customers, sellers and products
    they reference, so a foreign key that resolves in the source also resolves in the extract.
    """
    if target.root == base.root:
        raise WarehouseError(
            "An extract needs a folder of its own; it would replace its source"
        )
    orders = base["market_orders"].select("order_id", "order_status")
    sampled_orders = materialize(
        stratified_sample(orders, "order_id", "order_status", percent, seed),
        "drawn-orders",
    )

    def write_subset(job: tuple[str, DataFrame]) -> None:
        table, keys_df = job
        target.replace(SPECS[table], base[table].join(keys_df, keys_df.columns, "semi"))

    order_ids = sampled_orders.select("order_id")
    map_concurrently(
        target.spark, write_subset, [(table, order_ids) for table in _ORDER_TABLES]
    )
    parent_keys = [
        (foreign_key.parent, target[table].select(foreign_key.column).distinct())
        for table in _ORDER_TABLES
        for foreign_key in SPECS[table].foreign_keys
        if foreign_key.parent not in _ORDER_TABLES
    ]
    map_concurrently(target.spark, write_subset, parent_keys)


def extract_coverage(base: Tables, extract: Tables) -> DataFrame:
    """Return each source order with a ``sampled`` flag and its source and extract line counts."""

    def count_lines(tables: Tables, count_col: str) -> DataFrame:
        return (
            tables["order_items"].groupBy("order_id").agg(count("*").alias(count_col))
        )

    sampled_orders = extract["market_orders"].select(
        "order_id", lit(True).alias("sampled")
    )
    return (
        base["market_orders"]
        .select("order_id", "order_status")
        .join(count_lines(base, "lines"), "order_id", "left")
        .join(sampled_orders, "order_id", "left")
        .join(count_lines(extract, "extract_lines"), "order_id", "left")
        .fillna({"lines": 0, "sampled": False, "extract_lines": 0})
    )
