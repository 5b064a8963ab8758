"""Topic clustering of complaints in review comments.

Comments are short and usually cover one topic, so they are clustered by shared words (k-means on
the cosine similarity of TF-IDF vectors) rather than modelled as topic mixtures. No minimum or
maximum document frequency is applied.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    desc,
    explode,
    lit,
    size,
    when,
)

from marketmart.concurrency import map_concurrently
from marketmart.functions.reviews import is_bad_review
from marketmart.functions.text import normalize_text, words
from marketmart.operators.frames import broadcast_if_small, create_literal_df, union_all
from marketmart.operators.ranking import top_per_group
from marketmart.scratch import materialize
from marketmart.views import latest_reviews

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**16
WORDS_PER_LABEL = 5
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
NUM_KMEANS_RUNS = 6

_TOPIC_SCHEMA = "prediction int, topic int, topic_terms string"


def assign_complaint_topics(
    reviews: DataFrame, num_topics: int = 6, seed: int = 0
) -> DataFrame:
    """Assign a topic to each negative review based on its comment.

    Columns: ``review_id``, ``order_id``, ``review_score``, ``topic`` (1 is the most common) and
    ``topic_terms`` (the topic's most representative words). The last two are null only when the
    comment is missing or contains no words.
    """
    complaints = materialize(
        latest_reviews(reviews)
        .filter(is_bad_review())
        .withColumn("text", normalize_text("review_comment_message"))
        .select(
            "review_id",
            "order_id",
            "review_score",
            _extract_keywords("text").alias("words"),
        ),
        "complaints",
    )
    has_words = size("words") > 0
    topic_rows = []
    assignments = complaints.withColumn("prediction", lit(None).cast("int"))
    if not complaints.filter(has_words).isEmpty():
        comments = _with_features(complaints.filter(has_words))
        model = _fit_best_kmeans(comments, num_topics, seed)
        clustered = model.transform(comments).drop("counts", "features")
        topic_rows = _label_clusters(clustered, model.summary.clusterSizes)
        assignments = union_all([clustered, assignments.filter(~has_words)])
    labels = create_literal_df(reviews.sparkSession, topic_rows, _TOPIC_SCHEMA)
    return assignments.join(broadcast_if_small(labels), "prediction", "left").select(
        "review_id", "order_id", "review_score", "topic", "topic_terms"
    )


def _extract_keywords(text_col: str) -> Column:
    """Return the distinct words, removing stop words unless that would leave none."""
    tokens = coalesce(array_distinct(words(text_col)), array())
    keywords = array_except(
        tokens, lit(StopWordsRemover.loadDefaultStopWords("portuguese"))
    )
    return when(size(keywords) > 0, keywords).otherwise(tokens)


def _with_features(comments: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="words", outputCol="counts"
    )
    term_counts = hashing_tf.transform(comments)
    # Add 1 so that a word appearing in every comment still has a non-zero weight.
    idf_weights = IDF(inputCol="counts", outputCol="features").fit(term_counts).idf + 1
    scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    return scaler.transform(term_counts)


def _fit_best_kmeans(comments: DataFrame, num_topics: int, seed: int) -> KMeansModel:
    estimators = [
        KMeans(k=num_topics, seed=seed + n, distanceMeasure="cosine")
        for n in range(NUM_KMEANS_RUNS)
    ]
    models = map_concurrently(
        comments.sparkSession, lambda kmeans: kmeans.fit(comments), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _label_clusters(clustered: DataFrame, sizes: list[int]) -> list[dict]:
    """Number the clusters by descending size and label each with its most distinctive words."""
    word_counts = clustered.select("prediction", explode("words").alias("word"))
    word_counts = word_counts.groupBy("prediction", "word").count()
    totals = word_counts.groupBy("word").agg(F.sum("count").alias("overall"))
    relevance_order = [desc(col("count") * (col("count") / col("overall"))), "word"]
    top_terms = top_per_group(
        word_counts.join(totals, "word"),
        ["prediction"],
        relevance_order,
        WORDS_PER_LABEL,
        "place",
    )
    terms = sorted(top_terms.select("place", "prediction", "word").collect())
    clusters_by_size = sorted(range(len(sizes)), key=lambda cluster: -sizes[cluster])
    return [
        {
            "prediction": cluster,
            "topic": topic_id,
            "topic_terms": ", ".join(
                word for _, prediction, word in terms if prediction == cluster
            ),
        }
        for topic_id, cluster in enumerate(clusters_by_size, 1)
    ]
