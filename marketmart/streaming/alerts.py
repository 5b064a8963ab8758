"""Alerts for bad reviews submitted shortly after delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_dt_interval,
    pmod,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from marketmart.functions.dates import elapsed_seconds
from marketmart.functions.orders import late_flag
from marketmart.functions.reviews import is_bad_review
from marketmart.schema import TableSpec
from marketmart.schema.base import TIMESTAMP
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.runner import AVAILABLE_NOW, StreamOptions, start

ALERT_WITHIN_HOURS = 168

# The join state is keyed by shard, so the shard count must stay the same across restarts.
_SHARDS_METADATA_KEY = "review_alerts_shards"

REVIEW_ALERTS = TableSpec(
    "review_alerts",
    {
        "order_id": "string",
        "review_id": "string",
        "review_answer_timestamp": TIMESTAMP,
        "review_score": "int",
        "seconds_after_delivery": "bigint",
        "late_flag": "boolean",
    },
    primary_key=("order_id", "review_id", "review_answer_timestamp", "review_score"),
)


def review_alerts(
    orders: DataFrame, reviews: DataFrame, num_shards: int = AVAILABLE_NOW.key_shards
) -> DataFrame:
    """Return the distinct bad reviews submitted within a week after their order's delivery.

    Either input may be a stream. Both are filtered and projected, and reviews are deduplicated,
    before entering the join state. The join key is salted to spread an order's reviews over
    ``num_shards`` tasks, at the cost of replicating each delivery that many times.
    """
    delivered_at = "order_delivered_customer_date"
    answered_at = "review_answer_timestamp"
    deliveries = orders.dropna(subset=delivered_at).select(
        "order_id", delivered_at, late_flag().alias("late_flag")
    )
    bad_reviews = (
        reviews.filter(is_bad_review()).select(*REVIEW_ALERTS.primary_key).dropna()
    )
    shard_ids = explode(lit(list(range(num_shards))))
    deadline = col(delivered_at) + make_dt_interval(hours=lit(ALERT_WITHIN_HOURS))
    return (
        # Streaming distinct has no partial aggregation, so deduplicate per input partition first.
        bad_reviews.withColumn("origin", spark_partition_id())
        .distinct()
        .drop("origin")
        .distinct()
        .withColumn("shard", pmod(F.hash(*REVIEW_ALERTS.primary_key), lit(num_shards)))
        .join(deliveries.withColumn("shard", shard_ids), ["order_id", "shard"])
        .filter(col(answered_at).between(col(delivered_at), deadline))
        .withColumn(
            "seconds_after_delivery", elapsed_seconds(delivered_at, answered_at)
        )
        .select(*REVIEW_ALERTS.columns)
    )


def start_review_alerts(
    orders: DataFrame,
    reviews: DataFrame,
    target: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append an alert as soon as both the order and its review have arrived, in either order."""
    if not target.read_note(_SHARDS_METADATA_KEY):
        target.write_note(_SHARDS_METADATA_KEY, str(options.key_shards))
    num_shards = int(target.read_note(_SHARDS_METADATA_KEY))
    writer = review_alerts(orders, reviews, num_shards).writeStream.format("parquet")
    writer = writer.option("path", target.path(REVIEW_ALERTS.name))
    return start(writer, target, "review_alerts", options)
