"""Source-to-target reconciliation between the base layer and the star layer.

Fact tables exclude rows that lack a required dimension, so the layers can differ even after a
successful build. Mismatches are therefore reported and explained rather than raised as errors.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from marketmart.functions.numbers import MONEY_TOTAL, money_or_zero, money_total
from marketmart.functions.orders import has_purchase_time, purchase_month
from marketmart.operators.frames import explode_records, record, union_all
from marketmart.schema import Tables
from marketmart.scratch import materialize
from marketmart.star.rollups import order_item_rollup, with_line_totals
from marketmart.views import with_purchase_month

log = logging.getLogger(__name__)

# Check name -> {base table: column to sum, fact table: column to sum}. None means count rows.
_COUNT_CHECKS = {
    "orders_vs_f_order": {"market_orders": None, "f_order": None},
    "order_items_vs_f_order_item": {"order_items": None, "f_order_item": None},
}
_SUM_CHECKS = {
    "gmv_compare": {"order_items": "price", "f_order": "gmv_items"},
    "payment_compare": {"order_payments": "payment_value", "f_order": "payment_total"},
}


def reconcile_counts(base: Tables, star: Tables) -> DataFrame:
    """Compare base order and order item row counts with those of their fact tables."""
    return _run_checks(base, star, _COUNT_CHECKS)


def reconcile_sums(base: Tables, star: Tables) -> DataFrame:
    """Compare base GMV and payment totals with those of the order fact table."""
    return _run_checks(base, star, _SUM_CHECKS)


def reconcile(base: Tables, star: Tables) -> DataFrame:
    """Eagerly run the count and sum checks, log a warning per failure, and return all results."""
    results = materialize(
        _run_checks(base, star, _COUNT_CHECKS | _SUM_CHECKS), "checks"
    )
    for check in results.filter(~col("passed")).collect():
        log.warning(
            "Reconciliation check %s is off by %s", check["check_name"], check["delta"]
        )
    return results


def reconcile_by_month(base: Tables, star: Tables) -> DataFrame:
    """Compare item count, GMV and freight per purchase month across base and both fact tables."""

    def sum_by_month(
        df: DataFrame, value_col: str, qty: str, gmv: str, freight: str
    ) -> DataFrame:
        sums = {"lines": F.sum(qty), "gmv": F.sum(gmv), "freight": F.sum(freight)}
        return _aggregate_measures(df, value_col, sums, ["purchase_month"])

    months = base["market_orders"].select(
        "order_id", purchase_month().alias("purchase_month")
    )
    base_orders = order_item_rollup(base["order_items"]).join(
        months, "order_id", "left"
    )
    fact_orders = with_purchase_month(
        star["f_order"].filter(col("item_count") > 0), star
    )
    fact_items = with_purchase_month(star["f_order_item"], star)
    monthly_totals = [
        sum_by_month(
            base_orders, "base_value", "item_count", "gmv_items", "freight_total"
        ),
        sum_by_month(
            fact_orders, "order_fact_value", "item_count", "gmv_items", "freight_total"
        ),
        sum_by_month(
            fact_items, "item_fact_value", "qty", "item_price", "freight_value"
        ),
    ]
    value_cols = ("base_value", "order_fact_value", "item_fact_value")
    return (
        union_all(monthly_totals)
        .groupBy("purchase_month", "measure")
        .agg(*(money_total(column).alias(column) for column in value_cols))
        .withColumn("passed", least(*value_cols) == greatest(*value_cols))
    )


def find_dropped_rows(base: Tables) -> DataFrame:
    """Return the orders and order items excluded from the fact tables.

    Each row includes the first matching exclusion reason and the lost GMV.
    """

    def flag_matches(
        df: DataFrame, table: str, join_key: str, flag_col: str
    ) -> DataFrame:
        return df.join(
            base[table].select(join_key, lit(True).alias(flag_col)), join_key, "left"
        )

    orders = flag_matches(
        base["market_orders"], "customers", "customer_id", "has_customer"
    ).select(
        "order_id",
        when(col("has_customer").isNull(), "no_customer")
        .when(~has_purchase_time(), "no_purchase_time")
        .alias("reason"),
    )
    dropped_orders = with_line_totals(
        orders.dropna(subset="reason"), base["order_items"]
    ).select(
        lit("f_order").alias("fact_table"),
        "order_id",
        lit(None).cast("int").alias("order_item_id"),
        "reason",
        col("gmv_items").alias("lost_gmv"),
    )

    items = flag_matches(base["order_items"], "sellers", "seller_id", "has_seller")
    items = flag_matches(items, "products", "product_id", "has_product")
    item_audit = items.join(
        orders.withColumn("has_order", lit(True)), "order_id", "left"
    ).select(
        lit("f_order_item").alias("fact_table"),
        "order_id",
        "order_item_id",
        when(col("has_order").isNull(), "no_order")
        .when(col("reason").isNotNull(), col("reason"))
        .when(col("has_seller").isNull(), "no_seller")
        .when(col("has_product").isNull(), "no_product")
        .alias("reason"),
        money_or_zero("price").alias("lost_gmv"),
    )
    return dropped_orders.unionByName(item_audit.dropna(subset="reason"))


def _aggregate_measures(
    df: DataFrame,
    value_col: str,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate and unpivot to one row per group and ``measure``, with values in ``value_col``."""
    totals = df.groupBy(*group_by).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    records = (
        record(measure=name, **{value_col: money_or_zero(name)}) for name in measures
    )
    return totals.select(*group_by, explode_records(records))


def _run_checks(base: Tables, star: Tables, checks: Mapping[str, Mapping]) -> DataFrame:
    """Run the checks with a single aggregation per table."""
    measures = defaultdict(dict)
    for check_name, tables in checks.items():
        for side, (table, column) in zip(
            ("source_value", "target_value"), tables.items()
        ):
            measures[side, table][check_name] = F.sum(column) if column else count("*")
    table_totals = (
        _aggregate_measures(
            (base if side == "source_value" else star)[table], side, table_measures
        )
        for (side, table), table_measures in measures.items()
    )
    delta = (col("target_value") - col("source_value")).cast(MONEY_TOTAL)
    return (
        union_all(table_totals)
        .groupBy(col("measure").alias("check_name"))
        .agg(
            *(
                money_total(side).alias(side)
                for side in ("source_value", "target_value")
            )
        )
        .withColumns({"delta": delta, "passed": delta == 0})
    )
