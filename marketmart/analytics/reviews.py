"""Text analysis of review comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, count_if, explode

from marketmart.functions.numbers import mean
from marketmart.functions.reviews import has_valid_score, is_bad_review
from marketmart.functions.text import normalize_text, words
from marketmart.views import latest_reviews


def get_commented_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest record of each review, if it has a valid score and a comment.

    The normalized comment is added as ``text``.
    """
    return (
        latest_reviews(reviews)
        .filter(has_valid_score() & col("review_comment_message").isNotNull())
        .withColumn("text", normalize_text("review_comment_message"))
    )


def review_terms(
    reviews: DataFrame, min_term_length: int = 3, min_reviews: int = 5
) -> DataFrame:
    """Return the review count, bad review count and mean review score for each term."""
    terms = explode(array_distinct(words("text", min_term_length)))
    return (
        get_commented_reviews(reviews)
        .select(terms.alias("term"), "review_score")
        .groupBy("term")
        .agg(
            count("*").alias("reviews"),
            count_if(is_bad_review()).alias("bad_reviews"),
            mean("review_score", 4).alias("avg_review_score"),
        )
        .filter(col("reviews") >= min_reviews)
    )
