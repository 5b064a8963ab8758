"""Test that merging an update feed shuffles the feed but not the base table."""

import pytest
from pyspark.sql.functions import count

from marketmart.incremental.lines import current_lines
from marketmart.incremental.orders import current_orders
from tests.support import (
    NO_BROADCASTS,
    make_dataframe,
    collect_rows,
    settings,
    sum_shuffle_metric,
)


@pytest.mark.parametrize(
    ("current", "table", "feed", "column"),
    [
        (current_lines, "order_items", "order_item_updates", "seller_id"),
        (current_orders, "market_orders", "order_updates", "customer_id"),
    ],
)
def test_rows_without_updates_are_not_shuffled(spark, current, table, feed, column):
    rows = [{"order_id": f"o{i}", "order_item_id": 1} for i in range(4000)]
    updates = [row | {"update_id": 1, column: "new"} for row in rows[:20]]
    with settings(spark, NO_BROADCASTS):
        merged_df = current(
            make_dataframe(spark, table, rows), make_dataframe(spark, feed, updates)
        )
        counts_df = merged_df.agg(count("order_id"), count(column))
        assert sum_shuffle_metric(counts_df) < 1000
    assert collect_rows(counts_df) == [(4000, 20)]
