"""Incremental merges must match a full rebuild regardless of update order or batching."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from marketmart.concurrency import map_concurrently
from marketmart.incremental import queries_sql
from marketmart.incremental.dimensions import add_members
from marketmart.incremental.facts import find_stale_order_facts
from marketmart.incremental.queries import buyer_address_history
from marketmart.incremental.refresh import apply_updates
from marketmart.schema.base import BASE_TABLES, MARKET_ORDERS, VERSIONED_ORDERS
from marketmart.schema.star import D_CUSTOMER, F_ORDER, F_ORDER_ITEM
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse
from marketmart.star.facts import with_natural_keys
from marketmart.star.freshness import record_sources
from marketmart.star.queries_sql import LINE_FACT_ROWS, ORDER_FACT_ROWS
from marketmart.star.storage import store_star_tables
from tests.rough_data import generate_edge_case_tables
from tests.shop import at, shop_tables, update
from tests.support import (
    collect_as_strings,
    assert_matches_sql,
    assert_numbered_from_one,
    list_data_files,
    make_dataframe,
    collect_rows,
    write_tables,
)


def make_catalog_warehouse(
    spark, folder: str, buckets: int | None = None
) -> CatalogWarehouse:
    source = Warehouse(spark, folder)
    warehouse = CatalogWarehouse(spark, buckets=buckets)
    map_concurrently(
        spark, lambda spec: warehouse.replace(spec, source.read(spec)), BASE_TABLES
    )
    with warehouse.rebuilding("star"):
        record_sources(warehouse, warehouse)
        store_star_tables(warehouse, warehouse)
    return warehouse


def apply(warehouse, orders=(), lines=()):
    feeds = {"order_updates": orders, "order_item_updates": lines}
    return apply_updates(
        warehouse, *(make_dataframe(warehouse.spark, *feed) for feed in feeds.items())
    )


def assert_facts_are_current(warehouse, folder):
    for fact, fact_sql in ((F_ORDER, ORDER_FACT_ROWS), (F_ORDER_ITEM, LINE_FACT_ROWS)):
        fact_df = with_natural_keys(warehouse, fact)
        assert_matches_sql(fact_df, folder, queries_sql.FULLY_CURRENT_VIEWS + fact_sql)
    assert find_stale_order_facts(warehouse, warehouse).collect() == []


def test_overlapping_out_of_order_batches_match_full_rebuild(spark, rough):
    warehouse = make_catalog_warehouse(spark, rough, buckets=2)
    customers_before = collect_rows(warehouse["d_customer"])

    feeds = [
        sorted(generate_edge_case_tables()[name], key=lambda row: row["updated_at"])
        for name in ("order_updates", "order_item_updates")
    ]
    apply(warehouse, *(feed[len(feed) // 3 :] for feed in feeds))
    apply(warehouse, *(feed[: len(feed) // 2] for feed in feeds))
    files_before_replay = list_data_files(warehouse)
    apply(warehouse, *(feed[::2] for feed in feeds))
    assert list_data_files(warehouse) == files_before_replay

    orders_df = warehouse.read(VERSIONED_ORDERS).select(
        *MARKET_ORDERS.columns, "update_id"
    )
    assert_matches_sql(orders_df, rough, queries_sql.CURRENT_ORDERS)
    assert_matches_sql(warehouse["order_items"], rough, queries_sql.CURRENT_LINES)
    assert_facts_are_current(warehouse, rough)
    assert collect_rows(warehouse["d_customer"]) == customers_before


def test_date_dimension_retains_unreferenced_dates(spark, tmp_path):
    feed = [update(1, "03-01", "o3", "c2", "canceled", "01-25 08:00")]
    warehouse = make_catalog_warehouse(spark, write_tables(tmp_path, shop_tables()))
    apply(warehouse, feed)
    assert collect_as_strings(warehouse["d_date"].agg(count("*"), F.max("date"))) == [
        "42 2018-02-15"
    ]


def test_new_dimension_members_get_sequential_surrogate_keys(spark, rough):
    customers_df = Warehouse(spark, rough)["customers"]
    star = Warehouse(spark)
    add_members(star, D_CUSTOMER, customers_df.filter(lit(False)))
    first_load = collect_rows(
        add_members(star, D_CUSTOMER, customers_df.filter("customer_state = 'SP'"))
    )
    second_load = collect_rows(add_members(star, D_CUSTOMER, customers_df))

    assert_numbered_from_one(key for key, *_ in first_load)
    assert_numbered_from_one(key for key, *_ in second_load)
    assert set(first_load) < set(second_load)
    assert_matches_sql(star["d_customer"].drop("customer_key"), rough, "FROM customers")
    assert sorted(collect_rows(add_members(star, D_CUSTOMER, customers_df))) == sorted(
        second_load
    )


def test_address_history_handles_buyer_spanning_all_range_slices(
    spark, tmp_path, many_partitions
):
    rng = random.Random(4)
    addresses = [("01", "SP"), ("01", None), (None, None)]
    customers = [
        {
            "customer_id": f"c{i}",
            "customer_unique_id": "reseller",
            "customer_zip_code_prefix": prefix,
            "customer_state": state,
        }
        for i, (prefix, state) in enumerate(addresses)
    ]
    accounts = [
        n % 3 for n in range(90) for _ in range(rng.choice([1, 1, 1, 1, 2, 40]))
    ]
    accounts += [n % 2 for n in range(400)]
    orders = [
        {
            "order_id": f"o{i:05}",
            "customer_id": f"c{account}",
            "order_purchase_timestamp": at("01-01") + timedelta(days=i // 50),
        }
        for i, account in enumerate(accounts)
    ]
    folder = write_tables(tmp_path, {"customers": customers, "market_orders": orders})
    history_df = buyer_address_history(spark, folder)
    assert_matches_sql(history_df, folder, queries_sql.BUYER_ADDRESS_HISTORY)
