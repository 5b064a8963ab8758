"""Seller performance and revenue concentration metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from marketmart.functions.numbers import MONEY_TOTAL, mean, money_sum, ratio, true_rate
from marketmart.functions.orders import is_canceled, late_flag
from marketmart.operators.running import sorted_running_sums
from marketmart.schema import Tables
from marketmart.scratch import materialize
from marketmart.views import latest_review_per_order

# ABC thresholds: exclusive upper bounds on the cumulative GMV share of all higher-ranked sellers.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def seller_scorecard(base: Tables) -> DataFrame:
    """Return sales, cancellation, missed deadline, late delivery and review metrics per seller.

    Each order is counted once per seller. It misses its shipping deadline if it reached the carrier
    after the earliest shipping limit date among that seller's lines.
    """
    sales = (
        base["order_items"]
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("price").alias("gmv_items"),
            F.min("shipping_limit_date").alias("deadline"),
        )
    )
    # Materialize this side so Spark can split skewed join partitions (orders with many sellers).
    orders = materialize(
        base["market_orders"]
        .join(latest_review_per_order(base["order_reviews"]), "order_id", "left")
        .select(
            "order_id",
            col("order_delivered_carrier_date").alias("shipped_at"),
            is_canceled().alias("is_canceled"),
            late_flag().alias("late_flag"),
            "review_score",
        ),
        "order-outcomes",
    )
    seller_metrics = (
        sales.join(orders, "order_id")
        .groupBy("seller_id")
        .agg(
            money_sum("gmv_items").alias("gmv_items"),
            count("*").alias("orders"),
            count_if("is_canceled").alias("canceled_orders"),
            count_if(col("shipped_at") > col("deadline")).alias(
                "missed_deadline_orders"
            ),
            true_rate("late_flag").alias("late_rate"),
            mean("review_score", 4).alias("avg_review_score"),
        )
    )
    return (
        base["sellers"]
        .select("seller_id")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, ["gmv_items", "orders", "canceled_orders", "missed_deadline_orders"])
    )


def seller_concentration(base: Tables) -> DataFrame:
    """Rank sellers with positive sales by GMV and add their cumulative share and ABC class."""
    gmv = col("gmv_items")
    sellers = (
        base["order_items"]
        .dropna(subset="seller_id")
        .groupBy("seller_id")
        .agg(money_sum("price").alias("gmv_items"))
        .filter(gmv > 0)
    )
    ranked = sorted_running_sums(
        sellers, {"seller_rank": lit(1), "gmv": gmv}, order_by=[gmv.desc(), "seller_id"]
    )
    cumulative_gmv = col("gmv").cast(MONEY_TOTAL)
    total_gmv = col("gmv_total").cast(MONEY_TOTAL)
    scaled_preceding_gmv = (cumulative_gmv - gmv) * 100
    return ranked.select(
        "seller_id",
        "seller_rank",
        "gmv_items",
        cumulative_gmv.alias("cumulative_gmv"),
        ratio(cumulative_gmv * 100, total_gmv, 4).alias("cumulative_share_pct"),
        when(scaled_preceding_gmv < total_gmv * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_gmv < total_gmv * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
