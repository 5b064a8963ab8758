"""Check physical plans for large, skewed tables, using very low thresholds to simulate scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, rand, when, xxhash64

from marketmart import scratch
from marketmart.analytics.payments import allocate_payments
from marketmart.incremental.facts import refresh_facts
from marketmart.models.recommendations import recommend_products
from marketmart.operators.frames import broadcast_if_small
from marketmart.reports import from_base
from marketmart.schema.star import DIMENSIONS, F_ORDER_ITEM
from marketmart.scratch import materialize
from marketmart.sources.warehouse import Warehouse
from marketmart.star.facts import fact_order, fact_order_item
from marketmart.star.storage import build_partial_star, store_star_tables
from tests.support import INPUT_TABLES, get_final_plan, get_sample_folder, settings

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
HIGH_CARDINALITY_KEYS = {"order_id", "customer_id", "seller_id", "product_id"}


@pytest.fixture(scope="module")
def base(spark):
    warehouse = Warehouse(spark, get_sample_folder("sf0.01"))
    return {name: warehouse[name] for name in INPUT_TABLES}


@pytest.fixture(scope="module")
def dimensions(spark):
    return build_partial_star(spark, get_sample_folder("sf0.01"), *DIMENSIONS)


@pytest.mark.parametrize(
    ("fact", "table", "column"),
    [
        (fact_order, "market_orders", "customer_id"),
        (fact_order_item, "order_items", "order_id"),
        (fact_order_item, "order_items", "seller_id"),
        (fact_order_item, "order_items", "product_id"),
    ],
)
def test_fact_build_uses_skew_join_for_hot_key(
    spark, base, dimensions, fact, table, column
):
    hot_key = base[table].agg(F.min(column)).first()[0]
    skewed_df = base[table].withColumn(
        column, when(rand(1) < 1 / 3, hot_key).otherwise(col(column))
    )
    tables = base | {table: materialize(skewed_df.repartition(8), "skewed")}
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(fact(tables, dimensions))
    assert f"SortMergeJoin(skew=true) [{column}" in plan
    assert set(re.findall(r"SortMergeJoin\S* \[(\w+)", plan)) <= HIGH_CARDINALITY_KEYS


@pytest.fixture
def stored_plans(monkeypatch) -> dict[str, str]:
    """Record the physical plan of each subsequently materialized DataFrame, keyed by label."""
    plans = {}
    original_write = scratch._write_and_read

    def record_plan_and_write(df, path, partition_by):
        plans[path.rpartition("/")[2].rpartition("-")[0]] = get_final_plan(df)
        return original_write(df, path, partition_by)

    monkeypatch.setattr(scratch, "_write_and_read", record_plan_and_write)
    return plans


@pytest.fixture(scope="module")
def with_a_giant_order(base):
    hot_order_id = base["order_payments"].agg(F.min("order_id")).first()[0]
    lines_df = base["order_items"].withColumns(
        {
            "order_id": when(rand(1) < 1 / 3, hot_order_id).otherwise(col("order_id")),
            "order_item_id": monotonically_increasing_id().cast("int"),
        }
    )
    return base | {"order_items": materialize(lines_df.repartition(8), "giant")}


def test_fact_merge_uses_skew_join_for_large_order(
    spark, with_a_giant_order, stored_plans
):
    star = Warehouse(spark)
    store_star_tables(with_a_giant_order, star, [F_ORDER_ITEM])
    with settings(spark, LARGE_SCALE_CONF):
        refresh_facts(with_a_giant_order, star, with_a_giant_order["market_orders"])
    skew_join_pattern = re.compile(
        r"SortMergeJoin\(skew=true\) \[order_id\S+ \S+ (\w+)"
    )
    assert set(skew_join_pattern.findall(stored_plans["old-rows"])) == {"LeftSemi"}
    assert set(skew_join_pattern.findall(stored_plans["new-rows"])) == {
        "LeftSemi",
        "Inner",
    }


def test_payment_allocation_uses_skew_join_for_large_order(
    spark, with_a_giant_order, stored_plans
):
    with settings(spark, LARGE_SCALE_CONF):
        allocate_payments(with_a_giant_order)
    assert "SortMergeJoin(skew=true) [order_id" in stored_plans["ranges"]


def test_shared_recommendation_list_uses_skew_joins(spark, base):
    recommendations_df = recommend_products(base)
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(recommendations_df)
    assert plan.count("SortMergeJoin(skew=true) [list") == 2


def test_large_lookup_table_is_not_broadcast(spark):
    large_df = materialize(
        spark.range(2_000_000).select(xxhash64("id").alias("id")), "large"
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(
            spark.range(9).join(broadcast_if_small(large_df), "id", "left")
        )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_order_fact_prunes_review_text_columns(base, dimensions):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(fact_order(base, dimensions))
    )
    assert any("review_score" in scan for scan in scans)
    assert not any("review_comment" in scan for scan in scans)


def test_top_n_report_avoids_global_sort(base):
    plan = get_final_plan(from_base.seller_share(base))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
