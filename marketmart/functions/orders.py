"""Business rules shared by all layers, as column expressions over the orders table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff

from marketmart.functions.dates import day_of, month_start

# Order statuses used by metrics. Matching is exact, so "Canceled" is a different status.
DELIVERED = "delivered"
CANCELED = "canceled"
UNAVAILABLE = "unavailable"


def purchase_day() -> Column:
    return day_of("order_purchase_timestamp")


def purchase_month() -> Column:
    return month_start(purchase_day())


def has_purchase_time() -> Column:
    return col("order_purchase_timestamp").isNotNull()


def delivery_day() -> Column:
    return day_of("order_delivered_customer_date")


def estimated_day() -> Column:
    return day_of("order_estimated_delivery_date")


def delivery_days() -> Column:
    """Return calendar days from purchase to delivery, or null if either date is null."""
    return datediff(delivery_day(), purchase_day())


def late_flag() -> Column:
    """Return whether the delivery date is after the estimated date, or null if either is null."""
    return delivery_day() > estimated_day()


def is_canceled() -> Column:
    return col("order_status").eqNullSafe(CANCELED)
