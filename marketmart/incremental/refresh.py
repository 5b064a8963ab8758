"""Incremental warehouse refresh from batches of order and line updates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from marketmart.concurrency import run_concurrently
from marketmart.functions.numbers import money_total
from marketmart.incremental.facts import refresh_facts
from marketmart.incremental.lines import upsert_lines
from marketmart.incremental.orders import upsert_orders
from marketmart.operators.frames import union_all
from marketmart.quality.reconcile import reconcile
from marketmart.schema import Tables, TableSpec
from marketmart.sources.warehouse import Warehouse
from marketmart.star.freshness import changed_sources, record_sources

log = logging.getLogger(__name__)

# The orders whose fact rows may lag behind the base tables.
_PENDING_ORDERS = TableSpec("pending_orders", {"order_id": "string"})
_FEED_TARGET_TABLES = ("market_orders", "order_items")


def apply_updates(
    warehouse: Warehouse, order_updates: DataFrame, line_updates: DataFrame
) -> DataFrame | None:
    """Merge a batch of both feeds into the stored orders, lines and facts, and reconcile them.

    Batches may overlap, be replayed or arrive out of order. If a run is interrupted, reapply the
    same batch; reports on the star schema are blocked until then.

    Returns the four reconciliation checks. If the star schema is missing, or stale for another
    reason such as a new load, only the base tables are updated and the result is None.
    """
    warehouse.require_readable("base", "star")
    should_refresh_star = warehouse.is_complete("star")
    if should_refresh_star and (
        changed := changed_sources(warehouse, count_catching_up=False)
    ):
        log.warning(
            "The star needs a rebuild, as it lags behind %s", ", ".join(changed)
        )
        should_refresh_star = False

    backlog = Warehouse(warehouse.spark, f"{warehouse.root}/_backlog")
    if should_refresh_star:
        changed_ids = order_updates.select("order_id").union(
            line_updates.select("order_id")
        )
        backlog.append(_PENDING_ORDERS, changed_ids.distinct())
        record_sources(warehouse, warehouse, catching_up=_FEED_TARGET_TABLES)
    run_concurrently(
        warehouse.spark,
        lambda: upsert_orders(warehouse, order_updates),
        lambda: upsert_lines(warehouse, line_updates),
    )
    if not should_refresh_star:
        return None
    refresh_facts(warehouse, warehouse, backlog.read(_PENDING_ORDERS))
    record_sources(warehouse, warehouse)
    backlog.clear(_PENDING_ORDERS)
    return reconcile(warehouse, warehouse)


def control_totals(tables: Tables) -> DataFrame:
    """Compute row count, GMV, freight and late row count for the four tables that updates affect."""

    def compute_totals(
        table: str, gmv_col: str | None = None, freight_col: str | None = None
    ) -> DataFrame:
        df = tables[table]
        measures = [count("*").alias("row_count")]
        if gmv_col:
            measures += [
                money_total(gmv_col).alias("gmv"),
                money_total(freight_col).alias("freight"),
            ]
        if "late_flag" in df.columns:
            measures.append(count_if("late_flag").alias("late_rows"))
        return df.agg(lit(table).alias("table_name"), *measures)

    return union_all(
        [
            compute_totals("market_orders"),
            compute_totals("order_items", "price", "freight_value"),
            compute_totals("f_order", "gmv_items", "freight_total"),
            compute_totals("f_order_item", "item_price", "freight_value"),
        ]
    )
