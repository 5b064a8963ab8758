"""Streaming order counts by customer state and current order status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from marketmart.functions.orders import late_flag
from marketmart.operators.frames import union_all
from marketmart.schema import Tables, TableSpec
from marketmart.scratch import staged
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from marketmart.streaming.sinks import RunningTotals
from marketmart.streaming.versions import track_version_changes

STATUS_BOARD = TableSpec(
    "status_board",
    {
        "customer_uf": "string",
        "order_status": "string",
        "orders": "bigint",
        "late_orders": "bigint",
    },
    primary_key=("customer_uf", "order_status"),
)

# Snapshot of the order attributes that the counts depend on, taken when the board is initialized.
_INITIAL_ORDERS = TableSpec(
    "status_board_opening",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "late": "boolean",
    },
)


def start_status_board(
    updates: DataFrame,
    base: Tables,
    target: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Initialize the status board from the base orders, then update it incrementally.

    For each updated order, a micro-batch retracts the previous version and adds the new one.
    Unchanged orders are not recounted and earlier batches are not reread. ``customer_state``
    values must not change during the lifetime of the board.
    """
    order_attributes = struct("customer_id", "order_status", late_flag().alias("late"))
    board = RunningTotals(target, STATUS_BOARD, counter="orders")
    if not target.is_complete(STATUS_BOARD.name):
        orders = base["market_orders"].withColumn("late", late_flag())
        snapshot = target.replace(_INITIAL_ORDERS, orders)
        board.open(_compute_status_deltas(snapshot.withColumn("orders", lit(1)), base))
    initial_orders = target.read(_INITIAL_ORDERS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "moves") as changes:
            initial_versions = initial_orders.join(
                changes.filter(isnull("old")), "order_id", "semi"
            )
            retractions = union_all(
                [initial_versions, changes.dropna(subset="old").select("old.*")]
            )
            additions = changes.select("new.*", lit(1).alias("orders"))
            order_deltas = union_all(
                [retractions.withColumn("orders", lit(-1)), additions]
            )
            board.add(batch_id, _compute_status_deltas(order_deltas, base))

    writer = track_version_changes(
        updates, "order_id", order_attributes
    ).writeStream.outputMode("update")
    return start(writer.foreachBatch(process_batch), target, "status_board", options)


def _compute_status_deltas(order_deltas: DataFrame, base: Tables) -> DataFrame:
    """Compute status board deltas from order additions (``orders`` is 1) and retractions (-1)."""
    late_delta = when(col("late"), col("orders")).otherwise(0)
    enriched_deltas = order_deltas.join(base["customers"], "customer_id", "left")
    return enriched_deltas.withColumns(
        {"customer_uf": col("customer_state"), "late_orders": late_delta}
    )
