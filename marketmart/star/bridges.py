"""Bridge tables at order-seller or order-category grain, so rates aren't weighted by line count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketmart.functions.orders import purchase_month
from marketmart.operators.sharing import shared
from marketmart.schema import Tables
from marketmart.views import categorized_lines


def order_seller_bridge(
    lines_df: DataFrame, seller_col: str = "seller_id"
) -> DataFrame:
    """Return distinct order-seller pairs, excluding null sellers."""
    return (
        lines_df.filter(col(seller_col).isNotNull())
        .select("order_id", seller_col)
        .distinct()
    )


@shared
def category_sales(base: Tables) -> DataFrame:
    """Sum the order line ``price`` per ``order_id`` and ``category``."""
    grouped_lines = categorized_lines(base).groupBy("order_id", "category")
    return grouped_lines.agg(F.sum("price").alias("price"))


def order_category_bridge(base: Tables) -> DataFrame:
    """Return distinct order-category pairs with purchase month and status, excluding orphans."""
    category_sales_df = category_sales(base)
    return category_sales_df.join(base["market_orders"], "order_id").select(
        "order_id", "category", purchase_month().alias("purchase_month"), "order_status"
    )
