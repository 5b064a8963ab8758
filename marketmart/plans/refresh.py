"""Run a full warehouse refresh, from CSV exports to a reconciled star layer."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from marketmart.functions.numbers import MONEY_TOTAL, money_total
from marketmart.operators.frames import create_literal_df, union_all
from marketmart.plans.base_load import LoadResult, is_loaded_from, load_base_layer
from marketmart.plans.star_build import StarResult, build_star_layer
from marketmart.schema import TableSpec
from marketmart.schema.base import BASE_TABLES
from marketmart.schema.star import STAR_TABLES
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The amount column summed as each table's control total in the inventory.
CONTROL_TOTALS = {
    "order_items": "price",
    "order_payments": "payment_value",
    "f_order": "gmv_items",
    "f_order_item": "item_price",
}


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a warehouse refresh.

    Attributes:
        load: None if an earlier, interrupted run had already loaded the same files.
        star: None if the load failed validation.
    """

    load: LoadResult | None
    star: StarResult | None


def refresh_warehouse(
    source_dir: str,
    target: CatalogWarehouse,
    file_names: Mapping[str, str] | None = None,
) -> RefreshResult:
    """Load the base layer, rebuild the star layer and reconcile them; stop at the first failure.

    An interrupted run can be retried without cleanup, because every stage overwrites its tables.
    If the star build was interrupted and the exports are unchanged, the retry skips the load, and
    also skips the dimensions if all of them were written.
    """
    load_result = None
    if target.is_interrupted("star") and is_loaded_from(source_dir, target, file_names):
        log.info("The base layer is current; resuming with the star build")
    else:
        load_result = load_base_layer(source_dir, target, file_names)
        if not load_result.published:
            return RefreshResult(load_result, None)
    return RefreshResult(
        load_result, build_star_layer(target, target, resume=load_result is None)
    )


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each existing base or star table."""

    def summarize_table(layer: str, spec: TableSpec) -> DataFrame:
        amount_col = CONTROL_TOTALS.get(spec.name)
        return warehouse.read(spec).agg(
            lit(layer).alias("layer"),
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            (money_total(amount_col) if amount_col else lit(None)).alias("amount"),
        )

    schema = f"layer string, table_name string, row_count bigint, amount {MONEY_TOTAL}"
    summaries = [
        summarize_table(layer, spec)
        for layer, specs in (("base", BASE_TABLES), ("star", STAR_TABLES))
        for spec in specs
        if spec.name in warehouse
    ]
    return union_all([create_literal_df(warehouse.spark, [], schema), *summaries])
