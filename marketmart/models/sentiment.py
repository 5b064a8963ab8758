"""Sentiment classification that detects negative reviews using only their text."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from marketmart.analytics.reviews import get_commented_reviews
from marketmart.functions.dates import day_of
from marketmart.functions.reviews import is_bad_review
from marketmart.functions.text import words
from marketmart.models.classifier import fit_predict_probability
from marketmart.scratch import materialize

CUTOFF = date(2024, 3, 1)

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**16


def predict_bad_reviews(reviews: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return ``bad_probability`` and the actual ``is_bad`` for reviews created from ``cutoff`` on.

    Fits a logistic regression on the unigrams and bigrams of earlier reviews. Bigrams distinguish
    "sem defeito" (flawless) from "com defeito" (faulty).
    """
    messages = get_commented_reviews(reviews).select(
        "review_id",
        is_bad_review().alias("label"),
        day_of("review_creation_date").alias("created"),
        words("text").alias("words"),
    )
    examples = _with_features(materialize(messages, "messages"))
    predictions = fit_predict_probability(
        examples.filter(col("created") < cutoff),
        examples.filter(col("created") >= cutoff),
        LogisticRegression(regParam=3e-4, standardization=False, maxIter=40, tol=1e-4),
        "bad_probability",
    )
    return predictions.select(
        "review_id", col("label").alias("is_bad"), "bad_probability"
    )


def _with_features(messages: DataFrame) -> DataFrame:
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(messages)
    vectorizer = PipelineModel(
        [
            HashingTF(
                numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="counts"
            ),
            Normalizer(inputCol="counts", outputCol="features"),
        ]
    )
    return vectorizer.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
