"""Predicates on review scores, which range from 1 (worst) to 5 (best)."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def has_valid_score() -> Column:
    return col("review_score").between(1, 5)


def is_bad_review() -> Column:
    return col("review_score").between(1, 2)
