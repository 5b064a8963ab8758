"""Joined and deduplicated views of the stored tables, shared across jobs.

A "line" is a row of ``order_items``. A "buyer" is a person, identified by ``customer_unique_id``,
with one or more customer accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc_nulls_last

from marketmart.functions.dates import month_start
from marketmart.functions.orders import has_purchase_time
from marketmart.operators.frames import broadcast_if_small
from marketmart.operators.ranking import first_per_group
from marketmart.schema import Tables

_REVIEW_TIMESTAMP_COLUMNS = ("review_answer_timestamp", "review_creation_date")
_REVIEW_SCORE_COLUMNS = ("order_id", "review_id", "review_score")
_REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")


def latest_review_ordering(compare_texts: bool = True) -> list[Column]:
    """Return the review deduplication order: latest first, with other columns as tie-breakers."""
    tie_breakers = (
        _REVIEW_SCORE_COLUMNS + _REVIEW_TEXT_COLUMNS
        if compare_texts
        else _REVIEW_SCORE_COLUMNS
    )
    return [
        *map(desc_nulls_last, _REVIEW_TIMESTAMP_COLUMNS),
        *map(asc_nulls_last, tie_breakers),
    ]


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest row for each review ID."""
    return first_per_group(reviews, ["review_id"], latest_review_ordering())


def latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Like :func:`latest_reviews`, but prune comment columns to avoid reading or shuffling them."""
    scores = reviews.select(*_REVIEW_SCORE_COLUMNS, *_REVIEW_TIMESTAMP_COLUMNS)
    return first_per_group(
        scores, ["review_id"], latest_review_ordering(compare_texts=False)
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each order: ``order_id``, ``review_id``, ``review_score``.

    Deduplicates by review ID first, then by order. The steps cannot be merged: a review ID that
    appears under two orders must be assigned to only one of them.
    """
    order_reviews = latest_review_scores(reviews).filter(col("order_id").isNotNull())
    latest = first_per_group(
        order_reviews, ["order_id"], latest_review_ordering(compare_texts=False)
    )
    return latest.select(*_REVIEW_SCORE_COLUMNS)


def translated_products(tables: Tables) -> DataFrame:
    """Return all products with their English category name, or null if there is no translation."""
    translations = broadcast_if_small(tables["category_translation"])
    return tables["products"].join(translations, "product_category_name", "left")


def category_label() -> Column:
    """Return the reporting ``category``: the English name, falling back to the original name."""
    return coalesce("product_category_name_english", "product_category_name").alias(
        "category"
    )


def product_categories(tables: Tables) -> DataFrame:
    """Return ``product_id`` and ``category`` for products that have a category."""
    categorized = translated_products(tables).filter(
        col("product_category_name").isNotNull()
    )
    return categorized.select("product_id", category_label())


def categorized_lines(tables: Tables) -> DataFrame:
    """Join order lines to their product's ``category``, dropping lines without one."""
    return tables["order_items"].join(product_categories(tables), "product_id")


def customer_orders(tables: Tables) -> DataFrame:
    """Inner join orders to customers, renaming ``customer_state`` to ``customer_uf``."""
    customers = tables["customers"].withColumnRenamed("customer_state", "customer_uf")
    return tables["market_orders"].join(customers, "customer_id")


def buyer_orders(tables: Tables) -> DataFrame:
    """Return the :func:`customer_orders` that have a buyer and a purchase timestamp."""
    has_buyer = col("customer_unique_id").isNotNull()
    return customer_orders(tables).filter(has_buyer & has_purchase_time())


def with_purchase_month(fact: DataFrame, star_tables: Tables) -> DataFrame:
    """Join fact rows to the date dimension to add ``purchase_month``, the month's first day."""
    months = broadcast_if_small(star_tables["d_date"]).select(
        col("date_key").alias("purchase_date_key"),
        month_start(col("date")).alias("purchase_month"),
    )
    return fact.join(months, "purchase_date_key")
