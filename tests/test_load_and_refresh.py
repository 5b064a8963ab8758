"""Tests for the base layer load, the star schema build and the refresh that runs both."""

import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from marketmart import views_sql
from marketmart.errors import (
    ConstraintError,
    EmptyCalendarError,
    MalformedRecordError,
    MissingInputError,
)
from marketmart.plans import queries_sql
from marketmart.plans.base_load import load_base_layer
from marketmart.plans.queries import business_reports_publish
from marketmart.plans.refresh import build_inventory, refresh_warehouse
from marketmart.plans.star_build import build_star_layer
from marketmart.quality.queries import reconcile_sums
from marketmart.reports.queries import monthly_gmv_base
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse
from marketmart.star.facts import with_natural_keys
from tests.shop import line, order, shop_tables
from tests.support import (
    collect_as_strings,
    assert_matches_sql,
    assert_numbered_from_one,
    export_csv,
    make_dataframes,
    write_exports,
)


class SimulatedFailure(Exception):
    pass


def make_failing_warehouse_class(failing_table: str):
    class FailingWarehouse(CatalogWarehouse):
        def replace(self, spec, rows):
            if spec.name == failing_table:
                raise SimulatedFailure
            return super().replace(spec, rows)

    return FailingWarehouse


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Path:
    """Return a shared warehouse path with the shop's base layer. Tests must not modify it."""
    folder = tmp_path_factory.mktemp("loaded")
    source = write_exports(tmp_path_factory.mktemp("exports"), shop_tables())
    assert load_base_layer(source, Warehouse(spark, str(folder))).published
    return folder


def test_load_preserves_values_and_is_idempotent(spark, loadable, tmp_path):
    source = export_csv(spark, loadable, tmp_path / "exports")
    target = Warehouse(spark, str(tmp_path / "new" / "warehouse"))
    load_base_layer(source, target)
    unrelated_file = tmp_path / "new" / "warehouse" / "other.parquet"
    unrelated_file.write_text("not ours")

    assert_matches_sql(
        load_base_layer(source, target).report, loadable, queries_sql.LOAD_REPORT
    )
    assert unrelated_file.read_text() == "not ours"
    for table in (
        "customers",
        "products",
        "market_orders",
        "order_items",
        "order_payments",
    ):
        assert_matches_sql(target[table], loadable, f"FROM {table}")
    assert_matches_sql(target["order_reviews"], loadable, views_sql.LATEST_REVIEWS)
    assert_matches_sql(
        target["geolocation"].drop("geolocation_id"), loadable, "FROM geolocation"
    )
    assert_numbered_from_one(
        row["geolocation_id"] for row in target["geolocation"].collect()
    )


def test_refresh_writes_nothing_on_foreign_key_violations(spark, rough, tmp_path):
    target = CatalogWarehouse(spark, str(tmp_path / "warehouse"))
    result = refresh_warehouse(export_csv(spark, rough, tmp_path / "exports"), target)
    assert result.star is None
    assert_matches_sql(result.load.report, rough, queries_sql.LOAD_REPORT)
    assert build_inventory(target).collect() == []
    assert not (tmp_path / "warehouse").exists()


def test_missing_input_error_lists_all_missing_files(spark, loaded, tmp_path):
    tables = shop_tables()
    del tables["sellers"], tables["geolocation"]
    files_before = snapshot_files(loaded)
    with pytest.raises(MissingInputError, match="geolocation.csv, sellers.csv$"):
        load_base_layer(write_exports(tmp_path, tables), Warehouse(spark, str(loaded)))
    assert snapshot_files(loaded) == files_before


@pytest.mark.parametrize(
    ("table", "row", "column"),
    [("order_items", 4, "price"), ("order_reviews", 3, "review_score")],
)
def test_malformed_record_leaves_warehouse_unchanged(
    spark, loaded, tmp_path, table, row, column
):
    """The malformed review must fail the load even though deduplication would drop it."""
    tables = shop_tables()
    tables[table][row][column] = "n/a"
    files_before = snapshot_files(loaded)
    with pytest.raises(MalformedRecordError, match=f"{table}, {column}"):
        load_base_layer(write_exports(tmp_path, tables), Warehouse(spark, str(loaded)))
    assert snapshot_files(loaded) == files_before


def test_load_reports_constraint_violations_and_counts_bad_rows_once(
    spark, loaded, tmp_path
):
    tables = shop_tables()
    tables["order_items"].append(line("o1", 1, "p9", "s9", None, 1, 1))
    tables["market_orders"].append(order(None, "c9", None, None))
    tables["sellers"][0]["seller_state"] = "ABC"
    tables["sellers"][1]["seller_state"] = "MG   "
    files_before = snapshot_files(loaded)
    result = load_base_layer(
        write_exports(tmp_path, tables), Warehouse(spark, str(loaded))
    )
    assert result.broken_constraints == {
        "fk_order_items_product_id": 1,
        "fk_order_items_seller_id": 1,
        "fk_orders_customer_id": 1,
        "max_length_sellers_seller_state": 1,
        "not_null_market_orders_order_id": 1,
        "pk_order_items": 2,
    }
    assert sorted(collect_as_strings(result.report.filter("bad_rows > 0"))) == [
        "market_orders 5 1 False",
        "order_items 6 2 False",
        "sellers 2 1 False",
    ]
    assert snapshot_files(loaded) == files_before


@pytest.mark.parametrize(
    ("table", "row", "column", "deltas"),
    [
        ("market_orders", 3, "order_status", {}),
        ("order_items", 4, "seller_id", {"order_items_vs_f_order_item": -1}),
        (
            "market_orders",
            2,
            "order_purchase_timestamp",
            {
                "orders_vs_f_order": -1,
                "order_items_vs_f_order_item": -1,
                "gmv_compare": -40,
                "payment_compare": -44,
            },
        ),
    ],
)
def test_dropped_fact_rows_warn_without_failing_build(
    spark, caplog, table, row, column, deltas
):
    tables = shop_tables()
    tables[table][row][column] = None
    result = build_star_layer(make_dataframes(spark, tables), CatalogWarehouse(spark))
    failed_checks = result.reconciliation.filter(~col("passed")).collect()
    assert {check["check_name"]: check["delta"] for check in failed_checks} == deltas
    warnings = [
        record.args for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert dict(warnings) == deltas


def test_star_build_fails_on_duplicate_key(spark):
    tables = shop_tables()
    target = CatalogWarehouse(spark)
    tables["sellers"].append(tables["sellers"][0])
    with pytest.raises(ConstraintError, match="pk_f_order_item.*uq_d_seller_seller_id"):
        build_star_layer(make_dataframes(spark, tables), target)
    assert target.is_interrupted("star")


def test_star_build_without_purchase_timestamps_fails_before_writing(spark, tmp_path):
    tables = shop_tables() | {"market_orders": [order("o1", "c1", None, None, "01-10")]}
    with pytest.raises(EmptyCalendarError):
        build_star_layer(
            make_dataframes(spark, tables), CatalogWarehouse(spark, str(tmp_path))
        )
    assert snapshot_files(tmp_path) == {}
