"""Streaming results must match batch results regardless of arrival order or micro-batch replay."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from marketmart import views_sql
from marketmart.schema.base import ORDER_REVIEWS
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming import alerts, ingest, results_sql, sales, status_board
from marketmart.streaming.runner import (
    STATE_STORE_DEFAULTS,
    StreamOptions,
    read_file_stream,
)
from marketmart.uploads import queries_sql as uploads_sql
from marketmart.views import latest_reviews
from tests.rough_data import generate_edge_case_tables
from tests.shop import line, order, review, update
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    collect_as_strings,
    assert_matches_sql,
    list_data_files,
    make_dataframes,
    get_sample_folder,
)


class Inbox:
    """File stream source that splits an edge-case table into four files, one of them empty."""

    def __init__(self, spark, folder: Path, table: str):
        self.spec = INPUT_TABLES[table]
        self.folder = folder / table
        self.folder.mkdir()
        rows = generate_edge_case_tables()[table]
        random.Random(table).shuffle(rows)
        self.waiting = [rows[0::3], rows[1::3], [], rows[2::3]]
        self.stream = read_file_stream(
            spark, self.spec, str(self.folder), files_per_batch=1
        )

    def deliver(self) -> None:
        """Write the next batch atomically by renaming a hidden file, which Spark ignores."""
        hidden_path = self.folder / ".arriving"
        pq.write_table(make_arrow_table(self.spec, self.waiting.pop(0)), hidden_path)
        hidden_path.rename(self.folder / f"{len(self.waiting)}.parquet")


@pytest.fixture
def target(spark, tmp_path):
    return CatalogWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(tmp_path):
    def run_with_replay(
        start_query: Callable[[], StreamingQuery], *inboxes: Inbox
    ) -> None:
        """Run two batches, simulate a crash before the second commits, then restart and finish."""
        for simulate_crash in (True, False):
            for inbox in inboxes * 2:
                inbox.deliver()
            start_query().awaitTermination()
            if simulate_crash:
                (commits_dir,) = tmp_path.glob("warehouse/_streams/*/commits")
                for name in ("1", ".1.crc"):
                    (commits_dir / name).unlink()

    return run_with_replay


def test_csv_ingest(spark, rough, tmp_path, target, run):
    records = Inbox(spark, tmp_path, "csv_records")
    run(lambda: ingest.start_csv_ingest(records.stream, target), records)
    assert_matches_sql(ingest.ingest_summary(target), rough, uploads_sql.INGEST_SUMMARY)
    quarantine_df = target.read(ingest.STAGING_QUARANTINE)
    assert_matches_sql(quarantine_df, rough, uploads_sql.CSV_MALFORMED_QUARANTINE)
    for file_name, spec in ingest.STAGING_TABLES.items():
        expected_sql = f"{uploads_sql.UPLOAD_VIEWS} SELECT {', '.join(spec.columns)} FROM good_{file_name}"
        assert_matches_sql(target.read(spec), rough, expected_sql)


def test_reviews_upsert(spark, rough, tmp_path, target, run):
    reviews = Inbox(spark, tmp_path, "order_reviews")
    run(lambda: ingest.start_reviews_upsert(reviews.stream, target), reviews)
    assert_matches_sql(
        ingest.read_current_reviews(target), rough, views_sql.LATEST_REVIEWS
    )
    ingest.compact_review_changes(target)
    assert_matches_sql(target.read(ORDER_REVIEWS), rough, views_sql.LATEST_REVIEWS)


def test_monthly_gmv(spark, rough, tmp_path, target, run):
    order_items = Inbox(spark, tmp_path, "order_items")
    base = Warehouse(spark, rough)
    run(lambda: sales.start_monthly_gmv(order_items.stream, base, target), order_items)
    assert_matches_sql(
        target.read(sales.LIVE_MONTHLY_GMV), rough, results_sql.LIVE_MONTHLY_GMV
    )


def test_purchase_windows(spark, rough, tmp_path, target, run):
    orders = Inbox(spark, tmp_path, "market_orders")
    base = Warehouse(spark, rough)
    run(lambda: sales.start_purchase_windows(orders.stream, base, target), orders)
    assert_matches_sql(
        target.read(sales.PURCHASE_WINDOWS), rough, results_sql.PURCHASE_WINDOWS
    )


def test_status_board(spark, rough, tmp_path, target, run):
    updates = Inbox(spark, tmp_path, "order_updates")
    base = Warehouse(spark, rough)
    run(lambda: status_board.start_status_board(updates.stream, base, target), updates)
    assert_matches_sql(
        target.read(status_board.STATUS_BOARD), rough, results_sql.STATUS_BOARD
    )


def test_review_alerts(spark, rough, tmp_path, target, run):
    orders = Inbox(spark, tmp_path, "market_orders")
    reviews = Inbox(spark, tmp_path, "order_reviews")
    options = StreamOptions(state_partitions=3)

    def start_query() -> StreamingQuery:
        return alerts.start_review_alerts(
            orders.stream, reviews.stream, target, options
        )

    run(start_query, orders, reviews)
    assert_matches_sql(
        target.read(alerts.REVIEW_ALERTS), rough, results_sql.REVIEW_ALERTS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_running_query_processes_new_files(spark, rough, tmp_path, target):
    order_items = Inbox(spark, tmp_path, "order_items")
    options = StreamOptions(every="100 milliseconds")
    query = sales.start_monthly_gmv(
        order_items.stream, Warehouse(spark, rough), target, options
    )
    try:
        assert target.read(sales.LIVE_MONTHLY_GMV).collect() == []
        while order_items.waiting:
            order_items.deliver()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        target.read(sales.LIVE_MONTHLY_GMV), rough, results_sql.LIVE_MONTHLY_GMV
    )


def make_ten_batch_inbox(
    spark, folder: Path, table: str, make_batch: Callable[[int], list[dict]]
) -> Inbox:
    inbox = Inbox(spark, folder, table)
    inbox.waiting = [make_batch(batch_id) for batch_id in range(10)]
    while inbox.waiting:
        inbox.deliver()
    return inbox


@pytest.mark.parametrize(
    ("job", "table", "row", "result", "expected"),
    [
        (
            sales.start_monthly_gmv,
            "order_items",
            lambda n: line(f"o{n}", 1, None, None, None, 1, 0),
            sales.LIVE_MONTHLY_GMV,
            "2018-01-01 50 50 50.00",
        ),
        (
            status_board.start_status_board,
            "order_updates",
            lambda n: update(-n, "1960-01-01", f"o{n}", None, "shipped", "01-01"),
            status_board.STATUS_BOARD,
            "None shipped 50 0",
        ),
    ],
    ids=["monthly gmv", "status board"],
)
def test_batch_updates_state_only_for_its_keys(
    spark, tmp_path, job, table, row, result, expected
):
    inbox = make_ten_batch_inbox(
        spark, tmp_path, table, lambda b: [row(5 * b + n) for n in range(5)]
    )
    orders = [order(f"o{n}", None, "created", "01-01") for n in range(50)]
    base = make_dataframes(spark, {"market_orders": orders, "customers": []})
    target = Warehouse(spark)
    query = job(inbox.stream, base, target, StreamOptions(state_partitions=1))
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [5] * 10
    assert collect_as_strings(target.read(result)) == [expected]
    assert not any("batch_id" in str(path) for path in list_data_files(target))


def test_small_review_batches_do_not_rewrite_large_table(spark, tmp_path):
    reviews_df = latest_reviews(
        Warehouse(spark, get_sample_folder("sf0.1"))["order_reviews"]
    )
    target = Warehouse(spark)
    review_id = target.replace(ORDER_REVIEWS, reviews_df).first()["review_id"]
    row_count = reviews_df.count()
    initial_files = list_data_files(target)
    inbox = make_ten_batch_inbox(
        spark,
        tmp_path,
        "order_reviews",
        lambda b: [review(review_id, "o", b, None, f"203{b}-01-01")],
    )
    ingest.start_reviews_upsert(inbox.stream, target).awaitTermination()
    current_df = ingest.read_current_reviews(target)
    assert initial_files < list_data_files(target) and current_df.count() == row_count
    assert collect_as_strings(
        current_df.filter(current_df.review_id == review_id).select("review_score")
    ) == ["9"]
