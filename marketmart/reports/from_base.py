"""Base layer implementations of the ten business reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketmart.functions.numbers import money_sum
from marketmart.functions.orders import purchase_month
from marketmart.operators.sharing import shared
from marketmart.reports import measures
from marketmart.schema import Tables
from marketmart.star.bridges import (
    category_sales,
    order_category_bridge,
    order_seller_bridge,
)
from marketmart.star.rollups import (
    MIXED,
    summarize_order_payments,
    with_delivery_metrics,
)
from marketmart.views import (
    customer_orders,
    product_categories,
    latest_review_per_order,
)


@shared
def _order_outcomes(base: Tables) -> DataFrame:
    """Return each order's ``customer_id``, ``late_flag``, ``has_review`` and ``review_score``."""
    orders = with_delivery_metrics(base["market_orders"])
    has_review = col("review_id").isNotNull().alias("has_review")
    return orders.join(
        latest_review_per_order(base["order_reviews"]), "order_id", "left"
    ).select("customer_id", "late_flag", has_review, "review_score")


SHARED_STEPS = (category_sales, _order_outcomes)


def monthly_gmv(base: Tables) -> DataFrame:
    """Return order count and GMV per purchase month, for orders with at least one item.

    Orders without a purchase timestamp are grouped under a null month.
    """
    sales = (
        base["order_items"].groupBy("order_id").agg(F.sum("price").alias("gmv_items"))
    )
    orders = base["market_orders"].withColumn("purchase_month", purchase_month())
    return measures.monthly_gmv(orders.join(sales, "order_id"))


def top_categories(base: Tables, limit: int = 10) -> DataFrame:
    """Return the top categories by revenue. An order counts once in each of its categories."""
    return measures.top_categories(category_sales(base), limit)


def freight_ratio(base: Tables, limit: int = 10) -> DataFrame:
    """Return the categories with the highest ratio of total freight to total item value."""
    categories = product_categories(base)
    return measures.freight_ratio(base["order_items"], categories, "product_id", limit)


def seller_state_sla(base: Tables) -> DataFrame:
    """Return mean delivery days and late rate per seller state, over order-seller pairs."""
    orders = with_delivery_metrics(base["market_orders"])
    order_sellers = order_seller_bridge(base["order_items"]).join(orders, "order_id")
    return measures.seller_state_sla(order_sellers, base["sellers"], "seller_id")


def top_routes(base: Tables, limit: int = 20) -> DataFrame:
    """Return the top routes (seller state to customer state) by revenue."""
    shipments = (
        base["order_items"]
        .join(base["sellers"], "seller_id")
        .groupBy("order_id", col("seller_state").alias("seller_uf"))
        .agg(F.sum("price").alias("revenue"))
    )
    return measures.top_routes(shipments.join(customer_orders(base), "order_id"), limit)


def seller_share(base: Tables, limit: int = 10) -> DataFrame:
    """Return the top sellers by GMV, with their share of total GMV.

    Items with a null ``seller_id`` are grouped and ranked as a single seller.
    """
    items = base["order_items"]
    seller_gmv = items.groupBy("seller_id").agg(
        money_sum("price").alias("seller_gmv_items")
    )
    return measures.seller_share(seller_gmv, items, limit)


def review_by_lateness(base: Tables) -> DataFrame:
    """Return the mean review score per delivery status: late, on time or unknown."""
    return measures.review_by_lateness(_order_outcomes(base).filter("has_review"))


def cancel_rate(base: Tables) -> DataFrame:
    """Return the order cancellation rate per purchase month and category."""
    return measures.cancel_rate(order_category_bridge(base))


def payment_mix(base: Tables) -> DataFrame:
    """Return paid order counts and amounts per payment type, treating a null type as mixed."""
    orders = summarize_order_payments(base["order_payments"])
    return measures.payment_mix(orders.fillna({"payment_type": MIXED}))


def state_reviews(base: Tables) -> DataFrame:
    """Return the review rate and mean review score per customer state."""
    customers = base["customers"].withColumnRenamed("customer_state", "customer_uf")
    return measures.state_reviews(_order_outcomes(base).join(customers, "customer_id"))
