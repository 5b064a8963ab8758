"""Incremental fact table refresh for changed orders, and detection of stale fact rows."""

from collections import ChainMap
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from marketmart.concurrency import map_concurrently
from marketmart.functions.dates import date_key, day_of
from marketmart.functions.orders import (
    delivery_day,
    estimated_day,
    has_purchase_time,
    purchase_day,
)
from marketmart.incremental.dimensions import PendingDateRanges, extend_calendar
from marketmart.operators.key_sets import KeySet, staged_keys
from marketmart.schema import Tables, TableSpec
from marketmart.schema.star import F_ORDER, FACTS
from marketmart.scratch import staged
from marketmart.sources.warehouse import Warehouse
from marketmart.star.facts import FACT_BUILDERS
from marketmart.star.rollups import with_delivery_metrics
from marketmart.views import customer_orders

# Fact columns derived from the order record, which become stale when it changes.
WATCHED_COLUMNS = (
    "customer_id",
    "delivery_days",
    "late_flag",
    "order_status",
    "purchase_date_key",
)


def refresh_facts(base: Tables, star: Warehouse, changed_orders: DataFrame) -> None:
    """Recompute the stored fact rows for ``changed_orders`` from the base tables.

    An order's rows may be inserted, deleted or moved to another month. Only month partitions with
    changed rows are rewritten. The date dimension is extended to cover new dates and never shrinks,
    and all other dimension keys are unchanged.
    """
    facts = [fact for fact in FACTS if fact.name in star]
    for fact in facts:
        star.finish_merge(fact)
    with ExitStack() as stack:
        order_ids = stack.enter_context(staged_keys(changed_orders.select("order_id")))
        extend_calendar(star, order_ids.matching(base["market_orders"]))
        pending_dates = PendingDateRanges(star)
        if pending_dates.ranges:
            affected_ids = order_ids.keys.union(
                _find_orders_on_new_dates(pending_dates, base)
            )
            order_ids = stack.enter_context(staged_keys(affected_ids))
        orders = stack.enter_context(
            staged(order_ids.matching(base["market_orders"]), "orders")
        )
        customer_ids = stack.enter_context(staged_keys(orders.select("customer_id")))

        def merge_fact(fact: TableSpec) -> None:
            dimensions = ChainMap(
                {"d_customer": customer_ids.matching(star["d_customer"])}, star
            )
            with _order_details(base, fact, order_ids) as details:
                fact_df = FACT_BUILDERS[fact.name](
                    details | {"market_orders": orders}, dimensions
                )
                star.merge(fact, order_ids.keys, fact_df)

        map_concurrently(star.spark, merge_fact, facts)
    pending_dates.clear()


def find_stale_order_facts(base: Tables, star: Tables) -> DataFrame:
    """Return orders whose stored fact row is out of sync with the base tables.

    ``finding`` is ``missing``, ``obsolete`` or ``changed``. For changed rows, ``changed_columns``
    lists the ``WATCHED_COLUMNS`` that differ. Reconciling totals would miss most of these.
    """
    watched = struct(*WATCHED_COLUMNS)
    actual = star["f_order"].join(star["d_customer"], "customer_key")
    expected = with_delivery_metrics(
        customer_orders(base).filter(has_purchase_time())
    ).withColumn("purchase_date_key", date_key(purchase_day()))
    joined = actual.select("order_id", watched.alias("old")).join(
        expected.select("order_id", watched.alias("new")), "order_id", "full"
    )
    old, new = col("old"), col("new")
    changed_cols = (
        when(~old[name].eqNullSafe(new[name]), name) for name in WATCHED_COLUMNS
    )
    finding = (
        when(old.isNull(), "missing")
        .when(new.isNull(), "obsolete")
        .otherwise("changed")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "order_id",
        finding.alias("finding"),
        when(finding == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )


def _find_orders_on_new_dates(
    pending_dates: PendingDateRanges, base: Tables
) -> DataFrame:
    """Return IDs of orders with a date key that was null before the date dimension was extended."""
    orders = base["market_orders"].filter(
        pending_dates.include(delivery_day()) | pending_dates.include(estimated_day())
    )
    order_items = base["order_items"].filter(
        pending_dates.include(day_of("shipping_limit_date"))
    )
    return orders.select("order_id").union(order_items.select("order_id"))


@contextmanager
def _order_details(
    base: Tables, fact: TableSpec, order_ids: KeySet
) -> Iterator[dict[str, DataFrame]]:
    """Yield the items, payments and reviews needed to build fact rows for the given orders."""
    tables = ("order_items", "order_payments", "order_reviews")
    dfs = {table: order_ids.matching(base[table]) for table in tables}
    with ExitStack() as stack:
        if fact is F_ORDER:
            # Load all versions of each review: a newer one may reassign it to a different order.
            review_ids = stack.enter_context(
                staged_keys(dfs["order_reviews"].select("review_id"))
            )
            dfs["order_reviews"] = review_ids.matching(base["order_reviews"])
        yield dfs
