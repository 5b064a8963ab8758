"""Entry points that train and apply each model on the base tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.models import (
    demand,
    freight,
    late_delivery,
    recommendations,
    sentiment,
    topics,
)
from marketmart.sources.warehouse import open_base


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent order's late delivery probability from purchase-time features."""
    return late_delivery.predict_late_deliveries(open_base(spark, folder))


def freight_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each order line's freight using a tariff fitted on weight, volume and route."""
    return freight.expected_freight(open_base(spark, folder))


def review_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each recent review is negative, using only its text."""
    return sentiment.predict_bad_reviews(open_base(spark, folder)["order_reviews"])


def review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a complaint topic to each negative review."""
    return topics.assign_complaint_topics(open_base(spark, folder)["order_reviews"])


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return eight weeks of forecast and actual units per category."""
    return demand.category_demand_forecast(open_base(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per buyer, excluding those already purchased."""
    return recommendations.recommend_products(open_base(spark, folder))
