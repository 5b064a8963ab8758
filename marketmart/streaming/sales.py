"""Streaming sales metrics: monthly GMV and order volume in sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, window
from pyspark.sql.streaming import StreamingQuery

from marketmart.functions.numbers import MONEY_TOTAL, money_sum
from marketmart.functions.orders import is_canceled, purchase_month
from marketmart.operators.frames import union_all
from marketmart.schema import Tables, TableSpec
from marketmart.schema.base import TIMESTAMP
from marketmart.scratch import staged
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from marketmart.streaming.sinks import RunningTotals
from marketmart.views import customer_orders

LIVE_MONTHLY_GMV = TableSpec(
    "live_monthly_gmv",
    {
        "purchase_month": "date",
        "lines": "bigint",
        "orders": "bigint",
        "gmv_items": MONEY_TOTAL,
    },
    primary_key=("purchase_month",),
)

PURCHASE_WINDOWS = TableSpec(
    "purchase_windows",
    {
        "window_start": TIMESTAMP,
        "window_end": TIMESTAMP,
        "customer_uf": "string",
        "orders": "bigint",
        "canceled_orders": "bigint",
    },
    primary_key=("window_start", "window_end", "customer_uf"),
)


def start_monthly_gmv(
    lines: DataFrame,
    base: Tables,
    target: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update the line count, exact order count and GMV per purchase month.

    Each order is counted once, even if its lines span multiple batches. The state store tracks a
    running line count per order, and an order is new when that equals its count in the current
    batch. A batch therefore only accesses state for its own orders and never rereads earlier ones.
    """
    totals = RunningTotals(target, LIVE_MONTHLY_GMV, counter="lines")
    totals.open()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_line_count = count_if(isnull("lines_so_far"))
        sales = batch_df.groupBy("order_id").agg(
            new_line_count.alias("lines"),
            (new_line_count == F.max("lines_so_far")).cast("int").alias("orders"),
            money_sum("price").alias("gmv_items"),
        )
        months = base["market_orders"].select(
            "order_id", purchase_month().alias("purchase_month")
        )
        # Staging gives Spark size statistics, so it can avoid shuffling orders for a small batch.
        with staged(sales, "sales") as staged_sales:
            totals.add(batch_id, months.join(staged_sales, "order_id"))

    # Spark does not prune a stream's columns based on what foreachBatch uses.
    prices = lines.select("order_id", "price")
    counts = prices.groupBy("order_id").agg(count("*").alias("lines_so_far"))
    writer = (
        union_all([prices, counts])
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(writer, target, "monthly_gmv", options)


def start_purchase_windows(
    orders: DataFrame,
    base: Tables,
    target: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count orders per customer state in 24-hour purchase time windows sliding every six hours.

    There are only four windows per day and state regardless of order volume, so none are expired.
    Each micro-batch is aggregated as a batch query so Spark can handle customer skew in the join,
    which it cannot do in a stateful streaming plan.
    """
    totals = RunningTotals(target, PURCHASE_WINDOWS, counter="orders")
    totals.open()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            customer_orders({"market_orders": batch_df, "customers": base["customers"]})
            .filter(col("customer_uf").isNotNull())
            .groupBy(
                window("order_purchase_timestamp", "24 hours", "6 hours"), "customer_uf"
            )
            .agg(
                count("*").alias("orders"),
                count_if(is_canceled()).alias("canceled_orders"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        totals.add(batch_id, counts)

    purchases = orders.select("customer_id", "order_status", "order_purchase_timestamp")
    return start(
        purchases.writeStream.foreachBatch(process_batch),
        target,
        "purchase_windows",
        options,
    )
