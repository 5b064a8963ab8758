"""Market basket analysis. A basket is the set of products, or categories, in an order.

Two products are *linked* in the co-purchase graph if they co-occur in at least two baskets.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, size, zeroifnull

from marketmart.operators.graph import (
    to_bidirectional_arcs,
    connected_components,
    pagerank,
)
from marketmart.operators.itemsets import frequent_itemsets
from marketmart.operators.pairs import count_cooccurring_pairs
from marketmart.schema import Tables
from marketmart.scratch import materialize
from marketmart.views import categorized_lines


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """Return linked product pairs with their ``lift`` (observed over expected co-occurrence)."""
    basket_items = _get_basket_items(order_lines, "product_id")
    item_counts = materialize(basket_items.groupBy("item").count(), "popularity")
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return (
        count_cooccurring_pairs(basket_items)
        .toDF("product_a", "product_b", "orders_both")
        .join(item_counts.toDF("product_a", "orders_a"), "product_a")
        .join(item_counts.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b")
        .withColumn(
            "lift",
            col("orders_both") * float(_count_baskets(basket_items)) / lift_denominator,
        )
    )


def product_affinity_groups(order_lines: DataFrame) -> DataFrame:
    """Assign each sold product to its connected component in the co-purchase graph.

    The ``group_id`` is the smallest product id in the component.
    """
    basket_items = _get_basket_items(order_lines, "product_id")
    edges = _build_copurchase_edges(basket_items)
    degrees = edges.groupBy(col("source").alias("node")).agg(count("*").alias("links"))
    products = materialize(
        basket_items.select(col("item").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .withColumn("component", coalesce("component", "node")),
        "components",
    )
    groups = products.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    # Materialize both sides so Spark can split a skewed join on one large group across tasks.
    return products.join(materialize(groups, "groups"), "component").select(
        col("node").alias("product_id"),
        "group_id",
        "group_size",
        zeroifnull("links").alias("links"),
    )


def product_copurchase_rank(order_lines: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each linked product, weighting edges by co-occurrence count."""
    edges = _build_copurchase_edges(_get_basket_items(order_lines, "product_id"))
    return pagerank(edges, iterations).withColumnRenamed("node", "product_id")


def frequent_category_sets(
    base: Tables,
    max_size: int = 4,
    min_orders: int = 3,
    min_support_denominator: int = 2000,
) -> DataFrame:
    """Find frequent itemsets of categories.

    An itemset must appear in at least ``min_orders`` baskets and have a support of at least
    ``1 / min_support_denominator``.
    """
    basket_items = _get_basket_items(categorized_lines(base), "category")
    basket_count = _count_baskets(basket_items)
    min_support_count = max(
        min_orders, math.ceil(basket_count / min_support_denominator)
    )
    return frequent_itemsets(basket_items, min_support_count, max_size).select(
        col("itemset").alias("categories"),
        size("itemset").alias("set_size"),
        col("baskets").alias("orders"),
        (col("baskets") / basket_count).alias("support"),
    )


def _get_basket_items(order_lines: DataFrame, item_column: str) -> DataFrame:
    return materialize(
        order_lines.select("order_id", item_column)
        .toDF("basket", "item")
        .dropna()
        .distinct(),
        "members",
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def _build_copurchase_edges(basket_items: DataFrame) -> DataFrame:
    pairs = count_cooccurring_pairs(basket_items).withColumnRenamed("baskets", "weight")
    return materialize(to_bidirectional_arcs(pairs, "item_a", "item_b"), "links")
