"""Joining every buyer to the bestseller list must not bottleneck on a single task."""

from pyspark.sql.functions import col, format_string, lit

from marketmart.models.recommendations import recommend_products
from tests.support import NO_BROADCASTS, collect_rows, settings, get_shuffle_stages


def test_bestseller_page_join_is_distributed_across_partitions(spark):
    """Each of 60,000 buyers purchased one of three products and is recommended the other two."""
    purchases_df = spark.range(60_000).select(
        *(col("id").cast("string").alias(key) for key in ("order_id", "customer_id")),
        format_string("p%d", col("id") % 3).alias("product_id"),
        lit("2024-01-01").cast("timestamp_ntz").alias("order_purchase_timestamp"),
    )
    base = {
        "order_items": purchases_df.select("order_id", "product_id"),
        "market_orders": purchases_df.drop("product_id"),
        "customers": purchases_df.selectExpr(
            "customer_id", "customer_id AS customer_unique_id"
        ),
    }
    rec_counts_df = recommend_products(base).groupBy("rec_rank", "product_id").count()
    with settings(spark, NO_BROADCASTS):
        stages = get_shuffle_stages(rec_counts_df)

    page_stages = [
        stage for stage in stages if "page#" in stage.outputPartitioning().toString()
    ]
    partition_sizes = max(
        (list(stage.mapStats().get().bytesByPartitionId()) for stage in page_stages),
        key=sum,
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2
    expected = [
        (1, "p0", 40_000),
        (1, "p1", 20_000),
        (2, "p1", 20_000),
        (2, "p2", 40_000),
    ]
    assert sorted(collect_rows(rec_counts_df)) == expected
