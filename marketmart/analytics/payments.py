"""Allocation of order payments to order lines."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from marketmart.functions.numbers import integer_divide
from marketmart.operators.running import sorted_running_sums
from marketmart.schema import Tables
from marketmart.schema.base import MONEY
from marketmart.scratch import materialize


def allocate_payments(base: Tables) -> DataFrame:
    """Allocate each non-null payment to its order's lines using the largest remainder method.

    A line's weight is its price plus freight, floored at zero. If an order's total weight is zero,
    its lines are weighted equally. Shares are rounded down and the leftover cents go to the largest
    remainders, with ties going to the earlier line, so allocations sum exactly to the payment. A
    payment with no matching lines is returned in full with null line columns.
    """
    order_lines = base["order_items"].withColumn(
        "weight", greatest(_to_cents("price") + _to_cents("freight_value"), lit(0))
    )
    order_totals = order_lines.groupBy("order_id").agg(
        F.sum("weight").alias("total"), count("*").alias("n")
    )
    # Materialize because Spark cannot split a skewed order key in a join with an aggregate.
    payments = materialize(
        base["order_payments"]
        .dropna(subset="payment_value")
        .join(order_totals, "order_id", "left"),
        "weighed-payments",
    )
    has_weight = col("total") > 0
    payment_cents = F.abs(_to_cents("payment_value"))
    weighted_cents = payment_cents.cast("decimal(12,0)") * when(
        has_weight, col("weight")
    ).otherwise(1)
    total_weight = when(has_weight, col("total")).otherwise(coalesce("n", lit(1)))
    output_columns = (
        "order_id",
        "payment_sequential",
        "order_item_id",
        "payment_type",
        "seller_id",
    )
    shares = payments.join(order_lines, "order_id").unionByName(
        payments.filter(isnull("n")), allowMissingColumns=True
    )
    shares = shares.select(
        *output_columns,
        "product_id",
        "payment_value",
        integer_divide(weighted_cents, total_weight).alias("share"),
        (weighted_cents % total_weight).alias("remainder"),
    )
    ranked = sorted_running_sums(
        shares,
        {"place": lit(1), "shares": col("share")},
        order_by=[desc("remainder"), "order_item_id"],
        group_by=["order_id", "payment_sequential"],
    )
    allocated_cents = col("share") + (
        col("place") <= payment_cents - col("shares_total")
    ).cast("int")
    signed_cents = when(col("payment_value") < 0, -allocated_cents).otherwise(
        allocated_cents
    )
    allocated_value = (signed_cents * lit(Decimal("0.01"))).cast(MONEY)
    return ranked.select(
        *output_columns, "product_id", allocated_value.alias("allocated_value")
    )


def _to_cents(amount_column: str) -> Column:
    return (zeroifnull(amount_column) * 100).cast("long")
