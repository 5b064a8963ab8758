"""Exact co-occurrence counts for item pairs that share at least two baskets of any size.

Pair generation is quadratic in basket size, so only baskets up to a size threshold are fully
expanded. Larger ones use a prefix filter (Chaudhuri, Ganti and Kaushik, 2006): each item is
excluded from its largest basket. Two items can share at most one basket that either is excluded
from, so a pair that shares two is still generated, and one lookup corrects its count. A single
oversized basket is therefore never expanded, and several are expanded only where they overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketmart.operators.ranking import first_per_group
from marketmart.scratch import materialize

LARGE_BASKET_THRESHOLD = 256


def count_cooccurring_pairs(
    basket_items: DataFrame, size_threshold: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Count shared ``baskets`` for each pair ``item_a`` < ``item_b``, keeping counts of at least 2.

    Args:
        basket_items: Distinct, non-null rows of ``basket`` and ``item``. Scanned several times.
        size_threshold: Size above which a basket is large. Affects performance, never the result.
    """
    large_baskets = _find_large_baskets(basket_items, size_threshold)
    if large_baskets.isEmpty():
        return _count_pairs_by_tile(basket_items.withColumn("chunks", lit(1))).filter(
            "baskets >= 2"
        )

    large_basket_items = basket_items.join(large_baskets, "basket")
    largest = first_per_group(
        large_basket_items, ["item"], [desc("size"), desc("basket")]
    )
    excluded = materialize(largest, "set-aside")
    included = basket_items.join(excluded, ["basket", "item"], "anti")
    num_chunks = coalesce(ceil(col("size") / size_threshold), lit(1))
    remaining_large = _find_large_baskets(included, size_threshold)
    chunked = included.join(remaining_large, "basket", "left").withColumn(
        "chunks", num_chunks
    )
    pairs = _add_excluded_basket_counts(
        _count_pairs_by_tile(chunked), excluded, large_basket_items
    )
    return pairs.filter("baskets >= 2")


def _find_large_baskets(basket_items: DataFrame, size: int) -> DataFrame:
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    return materialize(basket_sizes.filter(col("size") > size), "large-baskets")


def _count_pairs_by_tile(basket_items: DataFrame) -> DataFrame:
    """Count item pairs by splitting baskets into ``chunks`` and expanding each chunk pair (tile).

    Tile size is on the order of the size threshold, so a large basket is spread across many tasks.
    """
    chunk, other_chunk = col("own"), col("other")
    tiles = (
        basket_items.withColumn("own", pmod(xxhash64("item"), "chunks"))
        .withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
        .groupBy(
            "basket",
            least(chunk, other_chunk).alias("low"),
            greatest(chunk, other_chunk).alias("high"),
        )
        .agg(
            collect_list(when(chunk <= other_chunk, col("item"))).alias("lefts"),
            collect_list(when(chunk >= other_chunk, col("item"))).alias("rights"),
        )
    )
    left, right = col("left"), col("right")
    return (
        tiles.withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .filter((col("low") < col("high")) | (left < right))
        .groupBy(
            least(left, right).alias("item_a"), greatest(left, right).alias("item_b")
        )
        .agg(count("*").alias("baskets"))
    )


def _add_excluded_basket_counts(
    pairs: DataFrame, excluded: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add 1 to the count of each pair that shares a basket from which either item was excluded.

    Only the smaller of the two excluded baskets can be shared: if the other item were in the
    larger one, that would be its excluded basket too.
    """

    def get_exclusions(side: str) -> DataFrame:
        return excluded.select(
            col("item").alias(f"item_{side}"),
            struct("size", "basket").alias(f"aside_{side}"),
        )

    basket_a = col("aside_a")
    basket_b = col("aside_b")
    memberships = large_basket_items.select("basket", "item", lit(1).alias("shared"))
    return (
        pairs.join(get_exclusions("a"), "item_a", "left")
        .join(get_exclusions("b"), "item_b", "left")
        .withColumn("basket", least(basket_a, basket_b)["basket"])
        .withColumn(
            "item",
            when(basket_a <= basket_b, col("item_b")).when(
                basket_a > basket_b, col("item_a")
            ),
        )
        .join(memberships, ["basket", "item"], "left")
        .select(
            "item_a", "item_b", (col("baskets") + zeroifnull("shared")).alias("baskets")
        )
    )
