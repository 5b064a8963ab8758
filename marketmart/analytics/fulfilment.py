"""Order fulfilment metrics: stage durations and open order backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when, year

from marketmart.functions.dates import elapsed_seconds
from marketmart.functions.orders import (
    CANCELED,
    UNAVAILABLE,
    delivery_day,
    estimated_day,
    has_purchase_time,
    purchase_day,
)
from marketmart.operators.frames import explode_records, record
from marketmart.operators.quantiles import nearest_rank, order_statistics
from marketmart.operators.running import running_sums
from marketmart.schema import Tables
from marketmart.schema.base import ORDER_LIFECYCLE_TIMESTAMPS
from marketmart.scratch import materialize
from marketmart.views import customer_orders

_PURCHASED, _APPROVED, _SHIPPED, _DELIVERED = ORDER_LIFECYCLE_TIMESTAMPS

# Start and end timestamp columns for each stage.
STAGES = {
    "approval": (_PURCHASED, _APPROVED),
    "handling": (_APPROVED, _SHIPPED),
    "transit": (_SHIPPED, _DELIVERED),
    "total": (_PURCHASED, _DELIVERED),
}


def stage_durations(base: Tables) -> DataFrame:
    """Compute exact p50, p90, p99 and max durations in seconds per stage and customer state.

    An order is included in a stage only if both timestamps are non-null and in chronological order.
    """
    stage_records = (
        record(stage=stage, seconds=elapsed_seconds(*bounds))
        for stage, bounds in STAGES.items()
    )
    orders = customer_orders(base).dropna(subset="customer_uf")
    durations = orders.select("customer_uf", explode_records(stage_records))
    percentiles = {
        "p50_seconds": nearest_rank(50),
        "p90_seconds": nearest_rank(90),
        "p99_seconds": nearest_rank(99),
        "max_seconds": nearest_rank(100),
    }
    duration_stats = order_statistics(
        durations, ["customer_uf", "stage"], "seconds", percentiles
    )
    return duration_stats.withColumnRenamed("size", "orders")


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count new, open and overdue orders at the end of each day, from first to last purchase.

    Canceled and unavailable orders are excluded. To avoid exploding an order into one row per open
    day, it emits +1 on the day it becomes open or overdue and -1 on delivery.
    """
    is_excluded = coalesce(col("order_status").isin(CANCELED, UNAVAILABLE), lit(False))
    purchase_date = purchase_day()
    delivery_date = delivery_day()
    overdue_from = when(estimated_day() < purchase_date, purchase_date).otherwise(
        estimated_day() + 1
    )
    events = [record(backlog_day=purchase_date, measure="new_orders", change=1)]
    for measure, start_date in {
        "open_orders": purchase_date,
        "overdue_orders": overdue_from,
    }.items():
        enters_backlog = start_date.isNotNull() & (
            delivery_date.isNull() | (delivery_date > start_date)
        )
        events.append(
            record(
                backlog_day=when(enters_backlog, start_date), measure=measure, change=1
            )
        )
        events.append(
            record(
                backlog_day=when(enters_backlog, delivery_date),
                measure=measure,
                change=-1,
            )
        )

    measures = ["new_orders", "open_orders", "overdue_orders"]
    deltas = materialize(
        orders.filter(has_purchase_time() & ~is_excluded)
        .select(explode_records(events))
        .dropna()
        .groupBy("backlog_day")
        .pivot("measure", measures)
        .sum("change"),
        "backlog-changes",
    )
    date_spine = deltas.dropna(subset="new_orders").agg(
        explode(sequence(F.min("backlog_day"), F.max("backlog_day"))).alias(
            "backlog_day"
        )
    )
    daily_deltas = date_spine.join(deltas, "backlog_day", "left").fillna(0)
    backlog = running_sums(
        daily_deltas.withColumn("year", year("backlog_day")),
        {"open_orders": col("open_orders"), "overdue_orders": col("overdue_orders")},
        slice_by="year",
        order_by=["backlog_day"],
    )
    return backlog.select("backlog_day", *measures)
