"""Product recommendations based on co-purchases.

Each product has a candidate list of co-purchased products, scored by the fraction of its orders
that contain them. A global popularity list, used for every buyer, scores all products by their
share of all orders. A product's score for a buyer is its maximum across that buyer's lists.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketmart.functions.numbers import integer_divide
from marketmart.functions.orders import purchase_day
from marketmart.operators.frames import broadcast_if_small, record, union_all
from marketmart.operators.graph import to_bidirectional_arcs
from marketmart.operators.pairs import count_cooccurring_pairs
from marketmart.operators.ranking import first_per_group, top_per_group
from marketmart.operators.running import sorted_running_sums
from marketmart.schema import Tables
from marketmart.scratch import materialize
from marketmart.views import buyer_orders

CUTOFF = date(2024, 3, 1)

# Smoothing term added to each score's denominator to discount scores based on few orders.
PRIOR_ORDERS = 5
# Candidate lists are joined in pages of this many entries.
PAGE_SIZE = 16
# Target number of buyers per page replica. Hot pages are salted to avoid join skew.
READERS_PER_REPLICA = 5000


def recommend_products(
    base: Tables, cutoff: date = CUTOFF, top_k: int = 10
) -> DataFrame:
    """Return each buyer's ``top_k`` unpurchased products, based on purchases before ``cutoff``.

    For a buyer who has purchased m products, the best ``top_k`` new ones are within the first
    ``top_k + m`` entries of their candidate lists. Reading only those pages gives the exact result
    without joining every buyer of a bestseller to all of its co-purchased products.
    """
    order_products = (
        base["order_items"].select("order_id", "product_id").dropna().distinct()
    )
    purchases = materialize(
        order_products.join(
            buyer_orders(base).filter(purchase_day() < cutoff), "order_id"
        )
        .select("customer_unique_id", "order_id", "product_id")
        .toDF("buyer", "basket", "item"),
        "purchases",
    )
    purchased_items = materialize(purchases.select("buyer", "item").distinct(), "owned")
    entries = _build_candidate_lists(purchases.select("basket", "item"))
    scored_items = _join_buyer_candidates(
        _pages_to_read(purchased_items, entries, top_k), entries
    )
    # Spark sizes tasks by the join's inputs, but its output is far larger, so repartition before
    # any operator buffers it. Purchased items have null scores, so they sort first and are dropped.
    repartitioned = union_all([scored_items, purchased_items]).repartition(
        "buyer", "item"
    )
    candidates = first_per_group(
        repartitioned, ["buyer", "item"], [desc_nulls_first("score")]
    ).dropna()
    top_items = top_per_group(
        candidates, ["buyer"], [desc("score"), "item"], top_k, "rec_rank"
    )
    return top_items.select(
        col("buyer").alias("customer_unique_id"),
        "rec_rank",
        col("item").alias("product_id"),
        "score",
    )


def _candidate_list_key(product: Column | None) -> Column:
    """Build a null-safe struct join key for a product's list, or the global list if ``None``."""
    return record(product=lit(product).cast("string")).alias("list")


def _page_index(position: Column) -> Column:
    return integer_divide(position - 1, PAGE_SIZE)


def _build_candidate_lists(basket_items: DataFrame) -> DataFrame:
    """Build all candidate lists, ranked by descending score.

    Columns: ``list``, ``item``, ``score``, ``position``, ``page`` and ``length``.
    """
    sales = materialize(
        basket_items.groupBy("item").agg(count("*").alias("orders")), "sales"
    )
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    popularity_scores = sales.select(
        _candidate_list_key(None),
        "item",
        (col("orders") / (total_orders + PRIOR_ORDERS)).alias("score"),
    )
    copurchase_scores = (
        to_bidirectional_arcs(count_cooccurring_pairs(basket_items), "item_a", "item_b")
        .join(sales, col("source") == col("item"))
        .select(
            _candidate_list_key(col("source")),
            col("target").alias("item"),
            (col("baskets") / (col("orders") + PRIOR_ORDERS)).alias("score"),
        )
    )
    entries = sorted_running_sums(
        popularity_scores.unionByName(copurchase_scores),
        {"position": lit(1)},
        group_by=["list"],
        order_by=[desc("score"), "item"],
    ).withColumnRenamed("position_total", "length")
    return materialize(
        entries.withColumn("page", _page_index(col("position"))), "lists"
    )


def _pages_to_read(
    purchased_items: DataFrame, entries: DataFrame, top_k: int
) -> DataFrame:
    """Return one row per ``buyer``, ``list`` and ``page``, up to the buyer's required ``depth``."""
    depths = purchased_items.groupBy("buyer").agg((count("*") + top_k).alias("depth"))
    depths = materialize(depths, "depths")
    buyer_lists = (
        purchased_items.join(depths, "buyer")
        .select("buyer", "depth", _candidate_list_key(col("item")))
        .unionByName(depths.select("buyer", "depth", _candidate_list_key(None)))
    )
    lengths = entries.filter(col("position") == 1).select("list", "length")
    pages = sequence(lit(0), _page_index(least("depth", "length")))
    return (
        buyer_lists.join(lengths, "list")
        .withColumn("page", explode(pages))
        .drop("length")
    )


def _join_buyer_candidates(buyer_pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``buyer``, ``item`` and ``score`` for each buyer's candidates, using a salted join."""
    keys = ["list", "page"]
    replicas = buyer_pages.groupBy(*keys).agg(
        ceil(count("*") / READERS_PER_REPLICA).alias("copies")
    )
    hot_pages = broadcast_if_small(
        materialize(replicas.filter("copies > 1"), "crowded-pages")
    )
    num_replicas = coalesce("copies", lit(1))
    buyer_salt = pmod(xxhash64("buyer"), num_replicas)
    all_salts = explode(sequence(lit(0), num_replicas - 1))
    return (
        buyer_pages.join(hot_pages, keys, "left")
        .withColumn("copy", buyer_salt)
        .join(
            entries.join(hot_pages, keys, "left").withColumn("copy", all_salts),
            [*keys, "copy"],
        )
        .filter(col("position") <= col("depth"))
        .select("buyer", "item", "score")
    )
