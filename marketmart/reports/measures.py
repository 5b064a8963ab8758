"""Final aggregation, sort and limit for each report, shared by the base and star layers.

GMV (gross merchandise value) is the sum of item prices, excluding freight, for all order statuses.
Null revenue (all prices in the group are null) sorts first to make missing data visible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    when,
)

from marketmart.functions.numbers import mean, money_sum, ratio, true_rate
from marketmart.functions.orders import is_canceled


def monthly_gmv(orders: DataFrame) -> DataFrame:
    """Compute order count and GMV per purchase month.

    Expects one row per order, with ``purchase_month`` and ``gmv_items``.
    """
    return (
        orders.groupBy("purchase_month")
        .agg(count("*").alias("orders"), money_sum("gmv_items").alias("gmv_items"))
        .orderBy(asc_nulls_last("purchase_month"))
    )


def top_categories(order_categories: DataFrame, limit: int) -> DataFrame:
    """Return the top categories by revenue.

    Expects one row per ``order_id`` and ``category``, with ``price``.
    """
    avg_order_value = ratio(col("revenue_items"), col("orders_in_category"), 2)
    return (
        order_categories.groupBy("category")
        .agg(
            money_sum("price").alias("revenue_items"),
            count("order_id").alias("orders_in_category"),
        )
        .withColumn("avg_ticket_per_order_in_category", avg_order_value)
        .orderBy(desc_nulls_first("revenue_items"), "category")
        .limit(limit)
    )


def freight_ratio(
    items: DataFrame, categories: DataFrame, join_key: str, limit: int
) -> DataFrame:
    """Return the categories with the highest ratio of freight to item value.

    Expects order items with ``price`` and ``freight_value``, and a product-to-``category`` lookup.
    ``join_key`` identifies the product in both.
    """
    # Pre-aggregate so the join processes one row per product, regardless of sales volume.
    product_totals = items.groupBy(join_key).agg(
        F.sum("freight_value").alias("freight"), F.sum("price").alias("price")
    )
    freight_to_items = ratio(col("freight_total"), col("items_total"), 4)
    return (
        product_totals.join(categories, join_key)
        .groupBy("category")
        .agg(
            money_sum("freight").alias("freight_total"),
            money_sum("price").alias("items_total"),
        )
        .filter(col("items_total") > 0)
        .withColumn("freight_to_items_ratio", freight_to_items)
        .orderBy(desc_nulls_first("freight_to_items_ratio"), "category")
        .limit(limit)
    )


def seller_state_sla(
    order_sellers: DataFrame, sellers: DataFrame, join_key: str
) -> DataFrame:
    """Compute mean delivery days and late rate per seller state.

    Expects one row per order and seller (``join_key``), with ``delivery_days`` and ``late_flag``.
    """
    # Pre-aggregate so the join processes one row per seller, regardless of order volume.
    seller_totals = order_sellers.groupBy(join_key).agg(
        count("*").alias("pairs"),
        F.sum("delivery_days").alias("days"),
        count("delivery_days").alias("with_days"),
        count_if("late_flag").alias("late"),
        count("late_flag").alias("with_flag"),
    )
    return (
        seller_totals.join(sellers.filter(col("seller_state").isNotNull()), join_key)
        .groupBy(col("seller_state").alias("seller_uf"))
        .agg(
            ratio(F.sum("days"), F.sum("with_days"), 2).alias("avg_delivery_days"),
            ratio(F.sum("late"), F.sum("with_flag"), 4).alias("late_rate"),
            F.sum("pairs").alias("order_seller_pairs"),
        )
        .orderBy(
            desc_nulls_last("late_rate"),
            desc_nulls_last("avg_delivery_days"),
            "seller_uf",
        )
    )


def top_routes(shipments: DataFrame, limit: int) -> DataFrame:
    """Return the top routes (seller state to customer state) by revenue.

    Expects one row per order and ``seller_uf``, with ``customer_uf`` and ``revenue``.
    """
    return (
        shipments.filter(col("seller_uf").isNotNull() & col("customer_uf").isNotNull())
        .groupBy("seller_uf", "customer_uf")
        .agg(money_sum("revenue").alias("revenue_items"), count("*").alias("orders"))
        .orderBy(
            desc_nulls_first("revenue_items"),
            desc("orders"),
            "seller_uf",
            "customer_uf",
        )
        .limit(limit)
    )


def seller_share(sellers: DataFrame, items: DataFrame, limit: int) -> DataFrame:
    """Return the top sellers by GMV, with their percentage of total GMV.

    Expects one row per ``seller_id`` with ``seller_gmv_items``, and all order items with ``price``.
    """
    total_gmv = items.agg(money_sum("price")).scalar()
    gmv = col("seller_gmv_items")
    return (
        sellers.select(
            "seller_id", gmv, ratio(gmv * 100, total_gmv, 4).alias("seller_share_pct")
        )
        .orderBy(gmv.desc_nulls_first(), asc_nulls_last("seller_id"))
        .limit(limit)
    )


def review_by_lateness(reviewed_orders: DataFrame) -> DataFrame:
    """Compute reviewed order count and mean review score per delivery status.

    Expects one row per reviewed order, with ``late_flag`` and ``review_score``.
    """
    is_late = col("late_flag")
    status = when(is_late, "late").when(~is_late, "on_time").otherwise("unknown")
    return (
        reviewed_orders.groupBy(status.alias("delivery_status"))
        .agg(
            count("*").alias("reviewed_orders"),
            mean("review_score", 4).alias("avg_review_score"),
        )
        .orderBy("delivery_status")
    )


def cancel_rate(order_categories: DataFrame) -> DataFrame:
    """Compute the cancellation rate per purchase month and category.

    Expects one row per order and ``category``, with ``purchase_month`` and ``order_status``.
    """
    return (
        order_categories.groupBy("purchase_month", "category")
        .agg(
            count("*").alias("orders_in_category"),
            count_if(is_canceled()).alias("canceled_orders"),
            true_rate(is_canceled()).alias("cancel_rate"),
        )
        .orderBy(
            asc_nulls_last("purchase_month"),
            desc("cancel_rate"),
            desc("orders_in_category"),
            "category",
        )
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """Compute order count and the mean and total amount paid per payment type.

    Expects one row per order, with ``payment_type`` and ``payment_total``.
    """
    return (
        orders.groupBy("payment_type")
        .agg(
            count("*").alias("orders"),
            mean("payment_total", 2).alias("avg_paid_per_order"),
            money_sum("payment_total").alias("total_paid"),
        )
        .orderBy(desc("orders"), desc_nulls_first("total_paid"), "payment_type")
    )


def state_reviews(orders: DataFrame) -> DataFrame:
    """Compute the review rate and mean review score per customer state.

    Expects one row per order, with ``customer_uf``, ``has_review`` and ``review_score``.
    """
    return (
        orders.filter(col("customer_uf").isNotNull())
        .groupBy("customer_uf")
        .agg(
            count("*").alias("orders"),
            true_rate("has_review").alias("review_rate"),
            mean("review_score", 4).alias("avg_review_score_among_reviewed"),
        )
        .orderBy(desc_nulls_last("avg_review_score_among_reviewed"), "customer_uf")
    )
