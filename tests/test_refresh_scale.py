"""A full refresh skips completed work and validates keys without shuffling every full key value."""

import pytest
from pyspark.sql.functions import col, lit, lpad

from marketmart.plans.refresh import refresh_warehouse
from marketmart.quality.constraints import union_tables, find_violations
from marketmart.schema.base import SELLERS
from marketmart.schema.spec import ForeignKey, TableSpec
from marketmart.schema.star import D_SELLER, FACTS
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse
from marketmart.star import freshness
from tests.support import list_data_files, export_csv, sum_shuffle_metric


class FailingFactWriteWarehouse(CatalogWarehouse):
    def replace(self, spec, df):
        if spec in FACTS:
            raise InterruptedError
        return super().replace(spec, df)


def test_restart_reuses_completed_dimensions(spark, loadable, tmp_path):
    source = export_csv(spark, loadable, tmp_path)
    target = CatalogWarehouse(spark)
    with pytest.raises(InterruptedError):
        refresh_warehouse(source, FailingFactWriteWarehouse(spark, target.root))
    files_before_restart = list_data_files(target)
    refresh_warehouse(source, target)
    assert target.is_complete("star") and files_before_restart < list_data_files(target)


@pytest.mark.parametrize("changed", [SELLERS, D_SELLER], ids=lambda spec: spec.name)
def test_table_change_invalidates_dimensions(spark, changed):
    warehouse = Warehouse(spark)
    freshness.record_sources(warehouse, warehouse)
    assert not freshness.has_current_dimensions(warehouse)
    freshness.record_dimensions(warehouse)
    assert freshness.has_current_dimensions(warehouse)
    warehouse.clear(changed)
    assert not freshness.has_current_dimensions(warehouse)


def test_full_keys_are_shuffled_only_for_duplicate_candidates(spark):
    shop_fk = ForeignKey("fk_shop", "shop", "shops")
    specs = [
        TableSpec("shops", {"shop": "bigint"}, ("shop",)),
        TableSpec(
            "sales",
            {"id": "string", "shop": "bigint"},
            ("id",),
            foreign_keys=(shop_fk,),
        ),
    ]
    long_id = lpad((col("id") % 2000).cast("string"), 500, "x").alias("id")
    tables = {
        "shops": spark.range(1).toDF("shop"),
        "sales": spark.range(2001).select(long_id, lit(0).cast("long").alias("shop")),
    }
    violations_df = find_violations(union_tables(tables, specs), specs)
    assert sum_shuffle_metric(violations_df, "dataSize") < 2000 * 500 / 10
    assert [(row.constraint_name, row.bad_rows) for row in violations_df.collect()] == [
        ("pk_sales", 2)
    ]
