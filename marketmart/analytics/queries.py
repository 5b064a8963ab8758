"""Entry points that run each analytics query on the base tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.analytics import (
    baskets,
    buyers,
    cities,
    fulfilment,
    geography,
    payments,
    reviews,
    sales,
    sellers,
    sketches,
)
from marketmart.sources.warehouse import Warehouse, open_base


def gmv_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate GMV by every combination of month, category and customer state, with subtotals."""
    return sales.gmv_cube(open_base(spark, folder))


def daily_gmv_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily GMV per customer state, with rolling, cumulative and prior-year values."""
    return sales.daily_gmv_trend(open_base(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three best-selling products per category and month."""
    return sales.top_products_per_category(open_base(spark, folder))


def installment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the installment amount due per month and payment type."""
    return sales.installment_schedule(open_base(spark, folder))


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each payment to its order's lines, exact to the cent."""
    return payments.allocate_payments(open_base(spark, folder))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return GMV, cancellations, missed deadlines, late rate and review score per seller."""
    return sellers.seller_scorecard(open_base(spark, folder))


def seller_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers by GMV, with cumulative share and ABC class."""
    return sellers.seller_concentration(open_base(spark, folder))


def buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first-purchase month."""
    return buyers.cohort_retention(open_base(spark, folder))


def buyer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return buyers.rfm_scores(open_base(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with support and lift."""
    return baskets.products_bought_together(open_base(spark, folder)["order_items"])


def product_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products by connected component in the graph of repeated co-purchases."""
    return baskets.product_affinity_groups(open_base(spark, folder)["order_items"])


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.product_copurchase_rank(open_base(spark, folder)["order_items"])


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of up to four categories bought in the same order."""
    return baskets.frequent_category_sets(open_base(spark, folder))


def order_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact duration percentiles per fulfilment stage and customer state."""
    return fulfilment.stage_durations(open_base(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return fulfilment.open_order_backlog(open_base(spark, folder)["market_orders"])


def city_name_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """Map each city spelling variant to its standard name."""
    return cities.standardize_city_names(open_base(spark, folder))


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return one location, city and state per zip prefix."""
    return geography.zip_centroids(open_base(spark, folder)["geolocation"])


def freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return freight cost and late rate by seller-to-customer distance."""
    return geography.freight_by_distance(open_base(spark, folder))


def delivery_hub_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer zip prefix to the nearest of eight proposed delivery hubs."""
    return geography.cluster_delivery_hubs(open_base(spark, folder))


def review_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return review counts and mean score for each term in the review comments."""
    return reviews.review_terms(open_base(spark, folder)["order_reviews"])


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price quantiles per category."""
    return sketches.price_quantiles(open_base(spark, folder))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter products by units sold, with approximate counts."""
    return sketches.frequent_products(open_base(spark, folder)["order_items"])


def approx_distinct_buyers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by state and month, rolled up from persisted sketches."""
    buyer_sketches = sketches.store_buyer_sketches(
        open_base(spark, folder), Warehouse(spark, target)
    )
    return sketches.roll_up_buyers(buyer_sketches)
