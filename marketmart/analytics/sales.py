"""Sales analytics by time period, category and state."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    explode,
    grouping,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from marketmart.functions.numbers import (
    money_or_zero,
    money_sum,
    money_total,
    integer_divide,
)
from marketmart.functions.orders import has_purchase_time, purchase_day, purchase_month
from marketmart.operators.ranking import top_per_group
from marketmart.schema import Tables
from marketmart.scratch import materialize
from marketmart.star.rollups import with_line_totals
from marketmart.views import (
    category_label,
    customer_orders,
    product_categories,
    translated_products,
)

MAX_INSTALLMENTS = 120
# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
DAYS_PER_TRADING_YEAR = 364


def gmv_cube(base: Tables) -> DataFrame:
    """Build a sales cube over month, category and customer state.

    Covers the same lines as the order item fact. Rolled-up dimensions are null; the ``rolled_up``
    bitmask (4 = month, 2 = category, 1 = state) distinguishes subtotals from actual nulls.

    Each order has one month and one state, so distinct order counts are additive across both. Only
    category needs a per-order subtotal, which expands the lines 2x instead of 8x.
    """
    per_order = (
        base["order_items"]
        .join(base["sellers"], "seller_id", "semi")
        .join(
            translated_products(base).select("product_id", category_label()),
            "product_id",
        )
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            grouping("category").alias("all_categories"),
            count("*").alias("lines"),
            lit(1).alias("orders"),
            F.sum("price").alias("gmv_items"),
            F.sum("freight_value").alias("freight_total"),
        )
    )
    agg_exprs = [
        F.sum("lines").alias("lines"),
        F.sum("orders").alias("orders"),
        money_total("gmv_items").alias("gmv_items"),
        money_total("freight_total").alias("freight_total"),
    ]
    category_cols = ["all_categories", "category"]
    month, state = "purchase_month", "customer_uf"
    pre_aggregated = (
        per_order.join(customer_orders(base).filter(has_purchase_time()), "order_id")
        .groupBy(*category_cols, purchase_month().alias(month), state)
        .agg(*agg_exprs)
    )
    grouping_sets = [
        category_cols + cols for cols in ([month, state], [month], [state], [])
    ]
    rolled_up = 4 * grouping(month) + 2 * col("all_categories") + grouping(state)
    return (
        pre_aggregated.groupingSets(grouping_sets, *category_cols, month, state)
        .agg(rolled_up.alias("rolled_up"), *agg_exprs)
        .select(
            "rolled_up",
            month,
            "category",
            state,
            "lines",
            "orders",
            "gmv_items",
            "freight_total",
        )
    )


def daily_gmv_trend(base: Tables) -> DataFrame:
    """Return gap-filled daily GMV by customer state, plus rolling, to-date and prior-year GMV."""
    orders = customer_orders(base).filter(
        has_purchase_time() & col("customer_uf").isNotNull()
    )
    daily_sales = materialize(
        with_line_totals(orders, base["order_items"])
        .groupBy("customer_uf", purchase_day().alias("purchase_day"))
        .agg(count("*").alias("orders"), F.sum("gmv_items").alias("gmv_items")),
        "daily-sales",
    )
    date_spine = daily_sales.agg(
        sequence(F.min("purchase_day"), F.max("purchase_day"))
    ).scalar()
    series = (
        daily_sales.select("customer_uf")
        .distinct()
        .withColumn("days", date_spine)
        .select("customer_uf", explode("days").alias("purchase_day"))
        .join(daily_sales, ["customer_uf", "purchase_day"], "left")
        .withColumns(
            {"orders": zeroifnull("orders"), "gmv_items": money_or_zero("gmv_items")}
        )
    )
    # Each state has one row per day regardless of order volume, so the window is not skewed.
    window = Window.partitionBy("customer_uf").orderBy("purchase_day")

    def sum_gmv_since(start: int) -> Column:
        return money_or_zero(
            F.sum("gmv_items").over(window.rowsBetween(start, Window.currentRow))
        )

    return series.withColumns(
        {
            "gmv_7d": sum_gmv_since(-6),
            "gmv_28d": sum_gmv_since(-27),
            "gmv_to_date": sum_gmv_since(Window.unboundedPreceding),
            "gmv_year_earlier": lag("gmv_items", DAYS_PER_TRADING_YEAR).over(window),
        }
    )


def top_products_per_category(base: Tables, top_n: int = 3) -> DataFrame:
    """Return the top products per month and category, ranked by revenue and then units sold."""
    product_sales = (
        base["order_items"]
        .join(base["market_orders"].filter(has_purchase_time()), "order_id")
        .groupBy(purchase_month().alias("purchase_month"), "product_id")
        .agg(count("*").alias("units"), money_total("price").alias("revenue_items"))
        .join(product_categories(base), "product_id")
    )
    group_cols = ["purchase_month", "category"]
    order_by = [desc("revenue_items"), desc("units"), "product_id"]
    return top_per_group(
        product_sales, group_cols, order_by, top_n, "product_rank"
    ).select(*group_cols, "product_rank", "product_id", "units", "revenue_items")


def installment_schedule(base: Tables) -> DataFrame:
    """Return the installment count and amount due per month and payment type.

    Each payment is split into equal monthly installments, rounded down to the cent and starting in
    the purchase month. The first installment includes the remainder. Payments are aggregated by
    plan before being exploded into installments.
    """
    requested = col("payment_installments")
    num_parts = when(requested.between(1, MAX_INSTALLMENTS), requested).otherwise(1)
    payment_cents = (col("payment_value") * 100).cast("bigint")
    plans = (
        base["order_payments"]
        .filter(col("payment_value") > 0)
        .join(base["market_orders"].filter(has_purchase_time()), "order_id")
        .groupBy(
            purchase_month().alias("purchase_month"),
            "payment_type",
            num_parts.alias("parts"),
        )
        .agg(
            count("*").alias("payments"),
            F.sum(integer_divide(payment_cents, num_parts)).alias("part_cents"),
            F.sum(payment_cents % num_parts).alias("remainder_cents"),
        )
    )
    remainder = when(col("delay") == 0, col("remainder_cents")).otherwise(0)
    return (
        plans.withColumn("delay", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy(
            add_months("purchase_month", "delay").alias("due_month"), "payment_type"
        )
        .agg(
            F.sum("payments").alias("installments"),
            money_sum((col("part_cents") + remainder) * Decimal("0.01")).alias(
                "amount_due"
            ),
        )
    )
