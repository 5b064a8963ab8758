"""Buyer retention and RFM scores, aggregated across each buyer's accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, unix_date

from marketmart.functions.dates import calendar_months_between
from marketmart.functions.numbers import money_total, ratio
from marketmart.functions.orders import purchase_day, purchase_month
from marketmart.operators.frames import explode_records, record
from marketmart.operators.quantiles import nearest_rank, order_statistics
from marketmart.schema import Tables
from marketmart.scratch import materialize
from marketmart.star.rollups import with_line_totals
from marketmart.views import buyer_orders

_BUYER_ID_COLUMN = "customer_unique_id"
_QUINTILES = {f"p{percent}": nearest_rank(percent) for percent in (20, 40, 60, 80)}


def cohort_retention(base: Tables) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first-purchase month."""
    # Pre-aggregate to one row per buyer and month, regardless of order count.
    monthly_activity = (
        buyer_orders(base)
        .groupBy(_BUYER_ID_COLUMN, purchase_month().alias("month"))
        .agg(count("*").alias("orders"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(_BUYER_ID_COLUMN))
        )
    )
    months_since = calendar_months_between(col("cohort_month"), col("month"))
    # Every buyer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"), F.sum("orders").alias("orders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio(col("active_buyers"), col("cohort_size"), 4))
    )


def rfm_scores(base: Tables) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 (best).

    A score is ``1 + floor(5 * p)``, where ``p`` is the fraction of buyers with a strictly worse
    value. This equals 1 plus the number of exact quintile boundaries below the buyer's value, so
    scoring needs only twelve boundaries and no global ranking of buyers.
    """
    buyers = materialize(
        with_line_totals(buyer_orders(base), base["order_items"])
        .groupBy(_BUYER_ID_COLUMN)
        .agg(
            F.max(purchase_day()).alias("last_day"),
            count("*").alias("orders"),
            money_total("gmv_items").alias("gmv_items"),
        ),
        "buyers",
    )
    measures = {
        "r_score": unix_date("last_day"),
        "f_score": col("orders"),
        "m_score": col("gmv_items"),
    }
    measure_values = buyers.select(
        explode_records(
            record(score=score_name, value=value)
            for score_name, value in measures.items()
        )
    )
    quintiles = materialize(
        order_statistics(measure_values, ["score"], "value", _QUINTILES), "quintiles"
    )

    def build_score_column(score_name: str) -> Column:
        boundaries = (
            quintiles.filter(col("score") == score_name)
            .select(array(*_QUINTILES))
            .scalar()
        )
        exceeded_flags = (
            (measures[score_name] > boundaries[i]).cast("int")
            for i in range(len(_QUINTILES))
        )
        return sum(exceeded_flags, start=lit(1)).alias(score_name)

    as_of_date = buyers.agg(F.max("last_day")).scalar()
    return buyers.select(
        _BUYER_ID_COLUMN,
        datediff(as_of_date, "last_day").alias("recency_days"),
        "orders",
        "gmv_items",
        *map(build_score_column, measures),
    )
