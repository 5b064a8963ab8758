"""Buyer address history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lag,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from marketmart.operators.running import add_range_slices
from marketmart.schema import Tables
from marketmart.views import buyer_orders

_BUYER_ID_COLUMN = "customer_unique_id"


def buyer_address_history(base: Tables) -> DataFrame:
    """Return one row per run of a buyer's consecutive orders with the same zip prefix and state.

    Each row is valid from its first purchase until the first purchase of the next run. Returning
    to an earlier address starts a new ``version``.
    """
    orders = buyer_orders(base).select(
        _BUYER_ID_COLUMN,
        col("order_purchase_timestamp").alias("purchased_at"),
        "order_id",
        struct(
            "customer_zip_code_prefix", col("customer_uf").alias("customer_state")
        ).alias("address"),
    )
    # Also emit each order under the previous version, since it may set that version's valid_to.
    versions = _with_address_versions(orders).select(
        _BUYER_ID_COLUMN,
        "purchased_at",
        "address",
        posexplode(array("version", col("version") - 1)).alias("behind", "version"),
    )
    is_own_version = col("behind") == 0
    return (
        versions.filter(col("version") > 0)
        .groupBy(_BUYER_ID_COLUMN, "version")
        .agg(
            F.min(when(is_own_version, col("address"))).alias("address"),
            F.min(when(is_own_version, col("purchased_at"))).alias("valid_from"),
            F.min(when(~is_own_version, col("purchased_at"))).alias("valid_to"),
            count_if(is_own_version).alias("orders"),
        )
        .select(
            _BUYER_ID_COLUMN,
            col("version").cast("int"),
            "address.*",
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            "orders",
        )
    )


def _with_address_versions(orders: DataFrame) -> DataFrame:
    """Add ``version``: the running count of the buyer's address changes, plus one.

    To handle skew, a high-volume buyer's orders (e.g. a reseller's) span many range slices. Changes
    are counted within each slice, and one summary row per slice carries the count and the last
    address forward to the next.
    """
    sliced = add_range_slices(
        orders, [_BUYER_ID_COLUMN, "purchased_at", "order_id"], "slice"
    )
    slice_window = Window.partitionBy(_BUYER_ID_COLUMN, "slice").orderBy(
        "purchased_at", "order_id"
    )
    with_change_counts = sliced.withColumn(
        "has_moved", lag("address").over(slice_window) != col("address")
    ).withColumn("moves", count_if("has_moved").over(slice_window))

    buyer_window = Window.partitionBy(_BUYER_ID_COLUMN).orderBy("slice")
    starts_new_version = (
        ~lag("last_address").over(buyer_window).eqNullSafe(col("first_address"))
    )
    start_versions = (
        with_change_counts.groupBy(_BUYER_ID_COLUMN, "slice")
        .agg(
            min_by("address", "moves").alias("first_address"),
            max_by("address", "moves").alias("last_address"),
            F.max("moves").alias("moves"),
        )
        .withColumn("runs", starts_new_version.cast("int") + col("moves"))
        .select(
            _BUYER_ID_COLUMN,
            "slice",
            (F.sum("runs").over(buyer_window) - col("moves")).alias("start"),
        )
    )
    return with_change_counts.join(
        start_versions, [_BUYER_ID_COLUMN, "slice"]
    ).withColumn("version", col("start") + col("moves"))
