"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from marketmart.functions.orders import purchase_month
from marketmart.schema import Tables, TableSpec
from marketmart.sources.warehouse import Warehouse
from marketmart.views import buyer_orders, categorized_lines

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    {
        "customer_uf": "string",
        "purchase_month": "date",
        "orders": "bigint",
        "buyers": "binary",
    },
    primary_key=("customer_uf", "purchase_month"),
)

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Per-task frequent-items sketches are combined into this many groups before the final merge.
MERGE_GROUPS = 256


def store_buyer_sketches(base: Tables, target: Warehouse) -> DataFrame:
    """Write the order count and an HLL sketch of distinct buyers per customer state and month."""
    # Hash first so that empty-string IDs are counted; the sketch would otherwise skip them.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_unique_id"), HLL_LG_CONFIG_K)
    sketches = (
        buyer_orders(base)
        .dropna(subset="customer_uf")
        .groupBy("customer_uf", purchase_month().alias("purchase_month"))
        .agg(count("*").alias("orders"), buyer_sketch.alias("buyers"))
    )
    return target.replace(BUYER_SKETCHES, sketches)


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Build a cube of order counts and approximate distinct buyers over state and month."""
    level = lit(["state_month", "state", "month", "total"])[grouping_id().cast("int")]
    return (
        sketches.cube("customer_uf", "purchase_month")
        .agg(
            level.alias("level"),
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("level", "customer_uf", "purchase_month", "orders", "approx_buyers")
    )


def price_quantiles(base: Tables) -> DataFrame:
    """Return approximate price quantiles per category, with the exact count, min and max."""
    quantiles = approx_percentile(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        categorized_lines(base)
        .dropna(subset="price")
        .groupBy("category")
        .agg(
            count("*").alias("lines"),
            F.min("price").alias("min_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
            F.max("price").alias("max_price"),
        )
    )


def frequent_products(order_items: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return products that account for at least ``1 / one_in`` of all units, with estimated counts.

    There are no false negatives, and no product below half the threshold is returned: with 20
    counters per candidate, the frequent-items sketch's error is under a quarter of the threshold.
    """
    max_tracked = lit(20 * one_in)
    partial_sketches = (
        order_items.dropna(subset="product_id")
        .select(
            "product_id", pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group")
        )
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", "product_id", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("units"),
        )
    )
    # Group by a constant to handle empty input: Spark fails when combining zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("units").alias("total_units"),
    )
    top_products = call_function("approx_top_k_estimate", "sketch", lit(2 * one_in))
    return merged.select(
        inline(top_products).alias("product_id", "approx_units"), "total_units"
    ).filter(col("approx_units") * 4 * one_in >= col("total_units") * 3)
