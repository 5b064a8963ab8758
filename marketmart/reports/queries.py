"""Business reports on the tables in a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.reports import from_base
from marketmart.schema.star import F_ORDER, F_ORDER_ITEM
from marketmart.sources.warehouse import open_base
from marketmart.star.storage import open_star


def monthly_gmv_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly order count and gross merchandise value (GMV) from the base layer."""
    return from_base.monthly_gmv(open_base(spark, folder))


def top_categories_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 categories by revenue from the base layer."""
    return from_base.top_categories(open_base(spark, folder))


def freight_ratio_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 categories by ratio of freight to item value from the base layer."""
    return from_base.freight_ratio(open_base(spark, folder))


def seller_state_sla_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean delivery days and late rate per seller state from the base layer."""
    return from_base.seller_state_sla(open_base(spark, folder))


def top_routes_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 state-to-state routes by revenue from the base layer."""
    return from_base.top_routes(open_base(spark, folder))


def seller_share_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 sellers by GMV and their share of the total from the base layer."""
    return from_base.seller_share(open_base(spark, folder))


def review_by_lateness_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean review score per delivery status from the base layer."""
    return from_base.review_by_lateness(open_base(spark, folder))


def cancel_rate_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cancellation rate per month and category from the base layer."""
    return from_base.cancel_rate(open_base(spark, folder))


def payment_mix_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return order counts and amounts per payment type from the base layer."""
    return from_base.payment_mix(open_base(spark, folder))


def state_reviews_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review rate and mean review score per customer state from the base layer."""
    return from_base.state_reviews(open_base(spark, folder))
