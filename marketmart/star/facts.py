"""Builders for the fact tables, using the base tables and the persisted dimensions.

The customer, seller and product dimensions grow with the data, so they get no broadcast hint.
Reading them from storage gives Spark size statistics, so it can shuffle the large ones and split
skewed partitions at runtime.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from marketmart.functions.dates import day_of
from marketmart.functions.numbers import checked_cast
from marketmart.functions.orders import delivery_day, estimated_day, purchase_day
from marketmart.operators.frames import broadcast_if_small
from marketmart.operators.keys import lookup_surrogate_key
from marketmart.schema import SPECS, Tables, TableSpec
from marketmart.schema.star import (
    D_DATE,
    D_PAYMENT_TYPE,
    F_ORDER,
    F_ORDER_ITEM,
    F_ORDER_SELLER,
)
from marketmart.star.rollups import (
    line_total_aggregates,
    with_delivery_metrics,
    with_line_totals,
    with_payment_totals,
)
from marketmart.views import latest_review_per_order


def keyed_orders(base: Tables, star: Tables) -> DataFrame:
    """Select the order columns shared by both facts, using keys and dates to reduce shuffle size."""
    orders = _with_dimension_keys(
        with_delivery_metrics(base["market_orders"]).withColumns(
            {"delivery_day": delivery_day(), "estimated_day": estimated_day()}
        ),
        F_ORDER,
        star,
        purchase_date_key=purchase_day(),
        customer_key=col("customer_id"),
    )
    delivery_cols = ("delivery_day", "estimated_day", "delivery_days", "late_flag")
    return orders.select(
        "order_id", "customer_key", "purchase_date_key", "order_status", *delivery_cols
    )


def fact_order(
    base: Tables, star: Tables, orders: DataFrame | None = None
) -> DataFrame:
    """Build one row per order that has a matching customer and a purchase timestamp.

    Pass ``orders`` to reuse a precomputed :func:`keyed_orders` result.
    """
    orders = _with_dimension_keys(
        keyed_orders(base, star) if orders is None else orders,
        F_ORDER,
        star,
        delivered_date_key=col("delivery_day"),
        estimated_delivery_date_key=col("estimated_day"),
    )
    orders = with_line_totals(orders, base["order_items"])
    orders = with_payment_totals(orders, base["order_payments"])
    orders = orders.join(
        latest_review_per_order(base["order_reviews"]), "order_id", "left"
    )
    keyed_df = _with_dimension_keys(
        orders.withColumn("has_review", col("review_id").isNotNull()),
        F_ORDER,
        star,
        primary_payment_type_key=col("payment_type"),
    )
    return _cast_to_schema(keyed_df, F_ORDER)


def fact_order_item(
    base: Tables, star: Tables, orders: DataFrame | None = None
) -> DataFrame:
    """Build one row per line of the order fact's ``orders`` with a matching seller and product."""
    orders = keyed_orders(base, star) if orders is None else orders
    lines = _with_dimension_keys(
        base["order_items"].withColumns({"item_price": col("price"), "qty": lit(1)}),
        F_ORDER_ITEM,
        star,
        shipping_limit_date_key=day_of("shipping_limit_date"),
        seller_key=col("seller_id"),
        product_key=col("product_id"),
    )
    return _cast_to_schema(lines.join(orders, "order_id"), F_ORDER_ITEM)


def fact_order_seller(base: Tables) -> DataFrame:
    """Build one row per existing order and seller, so each order counts once per seller."""
    sales = (
        base["order_items"]
        .filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(*line_total_aggregates())
    )
    orders = with_delivery_metrics(base["market_orders"])
    return _cast_to_schema(sales.join(orders, "order_id"), F_ORDER_SELLER)


FACT_BUILDERS = {"f_order": fact_order, "f_order_item": fact_order_item}


def with_natural_keys(
    star: Tables, fact: TableSpec, df: DataFrame | None = None
) -> DataFrame:
    """Replace non-date surrogate keys with natural keys in ``df`` (default: the stored fact)."""
    df = star[fact.name] if df is None else df
    columns, column_mapping = df.columns, {}
    for key in fact.foreign_keys:
        dimension = SPECS[key.parent]
        if dimension is D_DATE:
            continue
        column_mapping[key.column] = natural_key = dimension.unique[0]
        dim_df = _get_dimension_for_join(star, dimension).select(
            *dimension.primary_key, natural_key
        )
        df = df.join(dim_df.toDF(key.column, natural_key), key.column)
    return df.select(*(column_mapping.get(name, name) for name in columns))


def _with_dimension_keys(
    df: DataFrame, fact: TableSpec, star: Tables, **natural_keys: Column
) -> DataFrame:
    """Look up the given surrogate keys of ``fact``, dropping rows unmatched on a not-null key."""
    dimensions = {key.column: SPECS[key.parent] for key in fact.foreign_keys}
    for name, value in natural_keys.items():
        dimension = dimensions[name]
        df = lookup_surrogate_key(
            df,
            value,
            _get_dimension_for_join(star, dimension),
            natural_key=dimension.unique[0],
            surrogate_key=dimension.primary_key[0],
            name=name,
            required=name in fact.not_null,
        )
    return df


def _get_dimension_for_join(star: Tables, dimension: TableSpec) -> DataFrame:
    dim_df = star[dimension.name]
    return (
        broadcast_if_small(dim_df) if dimension in (D_DATE, D_PAYMENT_TYPE) else dim_df
    )


def _cast_to_schema(df: DataFrame, fact: TableSpec) -> DataFrame:
    source_dtypes = dict(df.dtypes)
    return df.select(
        *(
            name if source_dtypes[name] == dtype else checked_cast(name, dtype)
            for name, dtype in fact.columns.items()
        )
    )
