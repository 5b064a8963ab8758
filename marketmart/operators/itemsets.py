"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large, similar baskets produce an exponential number
of itemsets. This module builds itemsets level by level, extending only frequent prefixes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    posexplode,
    size,
    sort_array,
)

from marketmart.operators.frames import broadcast_if_small, union_all
from marketmart.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return each sorted ``itemset`` whose support count (``baskets``) is at least ``min_baskets``.

    Args:
        basket_items: Distinct, non-null rows of ``basket`` and ``item``. Scanned twice.
    """
    is_frequent = col("baskets") >= min_baskets
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent),
        "itemsets",
    )
    # Collect only frequent items to bound basket size, and collapse identical baskets into one row.
    baskets = (
        basket_items.join(broadcast_if_small(frequent_items), "item", "semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )
    prefixes = (
        materialize(baskets, "baskets")
        .select("*", posexplode("items").alias("last", "item"))
        .select("items", "baskets", "last", array("item").alias("itemset"))
    )
    levels = [frequent_items.select(array("item").alias("itemset"), "baskets")]
    for _ in range(1, max_size):
        candidates = _extend_itemsets(prefixes)
        support_counts = candidates.groupBy("itemset").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(materialize(support_counts.filter(is_frequent), "itemsets"))
        prefixes = candidates.join(
            broadcast_if_small(levels[-1]).select("itemset"), "itemset", "semi"
        )
    return union_all(levels)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset by one item, emitting a row for each basket item after index ``last``."""
    remaining_items = F.slice("items", col("last") + 2, size("items"))
    return prefixes.select(
        "*", posexplode(remaining_items).alias("step", "item")
    ).select(
        "items",
        "baskets",
        (col("last") + 1 + col("step")).alias("last"),
        concat("itemset", array("item")).alias("itemset"),
    )
