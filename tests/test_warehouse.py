"""Test table storage: layout, merges, the catalog and scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, expr

from marketmart import filesystem
from marketmart.errors import IncompleteLayerError, WarehouseError
from marketmart.incremental.upsert import upsert
from marketmart.plans import layout
from marketmart.plans.queries import fact_table_layout
from marketmart.plans.star_build import refresh_statistics
from marketmart.quality.audits import audit_star_keys
from marketmart.schema import TableSpec
from marketmart.schema.star import F_ORDER, STAR_TABLES
from marketmart.scratch import Staging, scratch_path, staged
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse
from marketmart.star.facts import with_natural_keys
from marketmart.star.queries import dim_customer, fact_order
from marketmart.star.storage import store_star_tables
from tests.shop import shop_tables
from tests.support import (
    collect_as_strings,
    assert_same_rows,
    list_data_files,
    get_final_plan,
    make_dataframes,
    collect_rows,
    settings,
    write_tables,
)

EVENTS = TableSpec(
    "events",
    {"id": "string", "day": "int"},
    ("id",),
    partition_by="day",
    cluster_by="id",
)
INITIAL_ROWS = [
    ("a", 20240105),
    ("b", 20240120),
    ("c", 20240201),
    ("d", 20240301),
    ("e", None),
]


@pytest.fixture(params=["files", "catalog", "buckets"])
def warehouse(request, spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    if request.param == "files":
        target = Warehouse(spark, root)
    else:
        target = CatalogWarehouse(
            spark, root, buckets=3 if request.param == "buckets" else None
        )
    target.replace(EVENTS, events(spark, INITIAL_ROWS))
    return target


@pytest.fixture(scope="module")
def bucketed_star(spark):
    star = CatalogWarehouse(spark, buckets=4)
    store_star_tables(make_dataframes(spark, shop_tables()), star)
    return star


def events(spark, rows):
    return spark.createDataFrame(rows, EVENTS.ddl)


def ids(spark, event_ids):
    return spark.createDataFrame([(event_id,) for event_id in event_ids], "id string")


def list_partition_files(folder: Path, month: int) -> set[Path]:
    return set(folder.rglob(f"month_key={month}/*.parquet"))


def test_replace_removes_stale_partitions(spark, warehouse):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert (
            collect_rows(warehouse.replace(EVENTS, events(spark, INITIAL_ROWS[:1])))
            == INITIAL_ROWS[:1]
        )


def test_month_filter_prunes_other_partitions(warehouse, tmp_path):
    for path in list_partition_files(tmp_path, 202402):
        path.write_text("made unreadable for the test")
    assert (
        sorted(collect_rows(warehouse.read(EVENTS, months=[202401])))
        == INITIAL_ROWS[:2]
    )


def test_merge_rewrites_only_changed_partitions(spark, warehouse, tmp_path):
    """Update a, delete c (emptying February), resend d unchanged, move e to April and insert f."""
    march_files = list_partition_files(tmp_path, 202403)
    upsert_rows = [("a", 20240106), ("e", 20240401), ("f", None), INITIAL_ROWS[3]]
    snapshots = []
    for _ in range(2):
        warehouse.merge(EVENTS, ids(spark, "aacdef"), events(spark, upsert_rows))
        assert_same_rows(
            collect_rows(warehouse.read(EVENTS)), [INITIAL_ROWS[1], *upsert_rows]
        )
        snapshots.append(list_data_files(warehouse))
    assert (
        list_partition_files(tmp_path, 202403) == march_files
        and march_files < snapshots[0] == snapshots[1]
    )


def test_table_emptied_by_merge_can_be_repopulated(spark, warehouse):
    warehouse.merge(EVENTS, ids(spark, ""), events(spark, []))
    assert_same_rows(collect_rows(warehouse.read(EVENTS)), INITIAL_ROWS)
    warehouse.merge(EVENTS, ids(spark, "abcde"), events(spark, []))
    assert collect_rows(warehouse.read(EVENTS)) == []
    warehouse.merge(EVENTS, ids(spark, "a"), events(spark, INITIAL_ROWS[:1]))
    assert collect_rows(warehouse.read(EVENTS)) == INITIAL_ROWS[:1]


@pytest.fixture
def half_merged(spark, warehouse, tmp_path, monkeypatch):
    """Interrupt a merge that moves row a to April, just after January's files are deleted."""

    def interrupt_overwrite(*_, **__):
        for path in list_partition_files(tmp_path, 202401):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_overwrite", interrupt_overwrite)
        warehouse.merge(EVENTS, ids(spark, "a"), events(spark, [("a", 20240401)]))
    return warehouse


def test_interrupted_merge_recovers_without_data_loss(spark, half_merged):
    with pytest.raises(IncompleteLayerError):
        half_merged.read(EVENTS)
    upsert(half_merged, EVENTS, events(spark, [("a", 20240331)]), [desc("day")])
    assert_same_rows(
        collect_rows(half_merged.read(EVENTS)), [("a", 20240401), *INITIAL_ROWS[1:]]
    )


def test_replace_discards_interrupted_merge(spark, half_merged):
    half_merged.replace(EVENTS, events(spark, INITIAL_ROWS[2:]))
    half_merged.finish_merge(EVENTS)
    assert_same_rows(collect_rows(half_merged.read(EVENTS)), INITIAL_ROWS[2:])


def test_merge_rejects_table_without_month_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    events(spark, INITIAL_ROWS).write.parquet(warehouse.path("events"))
    with pytest.raises(WarehouseError, match="not stored by month"):
        warehouse.merge(EVENTS, ids(spark, "a"), events(spark, []))
    assert (
        sorted(collect_rows(warehouse.read(EVENTS, months=[202401])))
        == INITIAL_ROWS[:2]
    )


def test_merge_preserves_existing_bucket_count(spark, tmp_path):
    CatalogWarehouse(spark, str(tmp_path), buckets=3).replace(
        EVENTS, events(spark, INITIAL_ROWS)
    )
    reopened = CatalogWarehouse(spark, str(tmp_path), buckets=7)
    reopened.merge(EVENTS, ids(spark, "b"), events(spark, [("b", 20240121)]))
    lookup_df = reopened.read(EVENTS).filter(col("id") == "b").groupBy("id").max("day")
    assert collect_rows(lookup_df) == [("b", 20240121)]
    assert "SelectedBucketsCount: 1 out of 3" in get_final_plan(lookup_df)


def test_replace_rejects_table_registered_at_another_location(spark, tmp_path):
    original = CatalogWarehouse(spark, str(tmp_path / "first"), database="taken")
    original.replace(EVENTS, events(spark, INITIAL_ROWS))
    copy_root = str(shutil.copytree(tmp_path / "first", tmp_path / "copy"))
    with pytest.raises(WarehouseError, match="another database"):
        CatalogWarehouse(spark, copy_root, database="taken").replace(
            EVENTS, events(spark, [])
        )
    assert (
        collect_rows(
            CatalogWarehouse(spark, copy_root).replace(EVENTS, events(spark, []))
        )
        == []
    )
    assert_same_rows(collect_rows(original.read(EVENTS)), INITIAL_ROWS)


def test_facts_are_bucketed_only_on_request(spark, tmp_path):
    source = write_tables(tmp_path / "shop", shop_tables())
    target = str(tmp_path / "star")
    for num_buckets in (None, 2):
        fact_table_layout(spark, source, target, num_buckets)
        assert CatalogWarehouse(spark, target).stored_buckets(F_ORDER) == num_buckets


def test_dimension_rebuild_preserves_surrogate_keys_used_by_facts(spark, tmp_path):
    tables = shop_tables()
    target = str(tmp_path / "star")
    orders = collect_rows(
        fact_order(spark, write_tables(tmp_path / "before", tables), target)
    )
    tables["customers"] += [{"customer_id": f"new{n}"} for n in range(20)]
    assert (
        dim_customer(spark, write_tables(tmp_path / "after", tables), target).count()
        == 23
    )
    assert_same_rows(
        collect_rows(with_natural_keys(Warehouse(spark, target), F_ORDER)), orders
    )


def test_bucketed_facts_join_without_a_shuffle(spark, bucketed_star):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(layout.monthly_fact_totals(bucketed_star))
    assert "SortMergeJoin [order_id" in plan
    assert "hashpartitioning(order_id" not in plan


def test_refresh_statistics_updates_catalog_for_unregistered_tables(
    spark, bucketed_star
):
    star = CatalogWarehouse(spark, bucketed_star.root, database="seen_by_sql")
    refresh_statistics(star)
    table_info = dict(
        row[:2] for row in spark.sql("DESCRIBE EXTENDED seen_by_sql.f_order").collect()
    )
    column_stats = dict(
        spark.sql("DESCRIBE EXTENDED seen_by_sql.f_order gmv_items").collect()
    )
    assert table_info["Statistics"].endswith("4 rows")
    assert (column_stats["min"], column_stats["max"]) == ("0.00", "180.00")


def test_key_audit_detects_null_and_orphan_keys(bucketed_star):
    star = {spec.name: bucketed_star.read(spec) for spec in STAR_TABLES}
    corrupted_key = expr(
        "CASE order_id WHEN 'o1' THEN NULL WHEN 'o2' THEN 99 ELSE customer_key END"
    )
    star["f_order"] = star["f_order"].withColumn("customer_key", corrupted_key)
    violations_df = audit_star_keys(star).filter(
        "orphan_rows > 0 OR (required AND null_keys > 0)"
    )
    assert collect_as_strings(violations_df) == ["f_order customer_key True 4 1 3 1"]


def test_staged_data_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with staged(spark.range(3), "test") as staged_df:
        path = staged_df.inputFiles()[0]
        assert staged_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert filesystem.qualify_path(spark, path).startswith(
        filesystem.qualify_path(spark, checkpoint_dir)
    )
    assert not filesystem.exists(spark, path)


def test_staging_deletes_previous_step_files(spark):
    with Staging(spark, "test") as staging:
        first_df = staging.store(spark.range(3))
        second_df = staging.store(first_df.filter("id > 0"))
        assert second_df.count() == 2 and not filesystem.exists(
            spark, first_df.inputFiles()[0]
        )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
