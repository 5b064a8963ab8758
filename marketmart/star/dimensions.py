"""Builders for the five dimension tables. Each takes the base tables and returns a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    element_at,
    explode,
    greatest,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from marketmart.errors import EmptyCalendarError
from marketmart.functions.dates import date_key
from marketmart.functions.numbers import checked_cast
from marketmart.functions.orders import has_purchase_time, purchase_day
from marketmart.operators.frames import create_literal_df
from marketmart.operators.keys import add_surrogate_keys
from marketmart.schema import Tables
from marketmart.schema.base import ORDER_TIMESTAMPS
from marketmart.star.rollups import MIXED, NOT_DEFINED
from marketmart.views import translated_products

# English month and day names, starting from January and Monday.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def require_purchase_times(orders: DataFrame) -> None:
    """Raise :class:`EmptyCalendarError` if no order has a purchase timestamp."""
    if orders.filter(has_purchase_time()).isEmpty():
        raise EmptyCalendarError(
            "The calendar has no bounds: no order has a purchase time"
        )


def order_span(orders: DataFrame) -> DataFrame:
    """Return one row with ``min_date`` (first purchase) and ``max_date`` (last order event)."""
    return orders.agg(
        F.min(purchase_day()).alias("min_date"),
        F.max(greatest(*ORDER_TIMESTAMPS)).cast("date").alias("max_date"),
    )


def calendar_bounds(orders: DataFrame) -> DataFrame:
    """Return the :func:`order_span`, raising if no order has a purchase timestamp."""
    require_purchase_times(orders)
    return order_span(orders)


def calendar_days(bounds: DataFrame) -> DataFrame:
    """Generate one calendar row per day from ``min_date`` to ``max_date``, inclusive."""
    day = col("date")
    iso_weekday = weekday(day) + 1

    def lookup_name(names: list[str], position: Column) -> Column:
        return element_at(lit(names), position)

    return bounds.select(
        explode(sequence("min_date", "max_date")).alias("date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        year(day).cast("smallint").alias("year"),
        month(day).cast("smallint").alias("month"),
        quarter(day).cast("smallint").alias("quarter"),
        lookup_name(MONTH_NAMES, month(day)).alias("month_name"),
        lookup_name(DAY_NAMES, iso_weekday).alias("day_name"),
        weekofyear(day).cast("smallint").alias("week_of_year"),
        dayofmonth(day).cast("smallint").alias("day_of_month"),
        iso_weekday.cast("smallint").alias("day_of_week"),
        (iso_weekday >= 6).alias("is_weekend"),
    )


def dim_date(base: Tables) -> DataFrame:
    """Build one row per day in the order date range. Shipping deadlines do not extend the range."""
    return calendar_days(order_span(base["market_orders"]))


def dim_customer(base: Tables) -> DataFrame:
    """Build one row per customer account, even if a buyer has multiple accounts."""
    return add_surrogate_keys(base["customers"], "customer_id", "customer_key")


def dim_seller(base: Tables) -> DataFrame:
    """Build one row per seller, including sellers with no sales."""
    return add_surrogate_keys(base["sellers"], "seller_id", "seller_key")


def dim_product(base: Tables) -> DataFrame:
    """Build one row per product, with the English category name where available."""
    return add_surrogate_keys(translated_products(base), "product_id", "product_key")


def payment_types(base: Tables) -> DataFrame:
    """Return the distinct payment types, plus the two derived types used by the order fact."""
    source_types = base["order_payments"].select("payment_type").dropna()
    derived_types = create_literal_df(
        source_types.sparkSession,
        [{"payment_type": MIXED}, {"payment_type": NOT_DEFINED}],
        "payment_type string",
    )
    return source_types.union(derived_types).distinct()


def dim_payment_type(base: Tables) -> DataFrame:
    """Build one row per payment type returned by :func:`payment_types`."""
    keyed_df = add_surrogate_keys(
        payment_types(base), "payment_type", "payment_type_key"
    )
    return keyed_df.select(checked_cast("payment_type_key", "smallint"), "payment_type")


DIMENSION_BUILDERS = {
    "d_date": dim_date,
    "d_customer": dim_customer,
    "d_seller": dim_seller,
    "d_product": dim_product,
    "d_payment_type": dim_payment_type,
}
