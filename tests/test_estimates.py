"""Test sketches and the sampled extract against exact values and documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import array_repeat, col, explode

from marketmart.analytics import queries, sketches
from marketmart.plans.queries import order_sample_extract
from marketmart.schema import SPECS
from marketmart.sources.warehouse import Warehouse
from marketmart.views_sql import VIEWS
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def assert_frequent_products(actual, exact_counts: dict[str, int], total: int):
    estimates = {product: units for product, units, _ in actual}
    assert len(estimates) == len(actual)
    assert {reported_total for *_, reported_total in actual} == {total}
    assert {
        product for product, units in exact_counts.items() if units * 1000 >= total
    } <= set(estimates)
    for product, units in estimates.items():
        assert exact_counts[product] * 2000 >= total
        assert abs(units - exact_counts[product]) <= math.ceil(total / 2000)


def test_approx_distinct_buyers(spark, folder):
    exact = fetch_sql_rows(
        folder,
        f"""{VIEWS} SELECT customer_uf, purchase_month, count(*), count(DISTINCT customer_unique_id)
        FROM buyer_orders WHERE customer_uf IS NOT NULL GROUP BY CUBE (customer_uf, purchase_month)
        """,
    )
    actual = {
        row[1:3]: row for row in queries.approx_distinct_buyers(spark, folder).collect()
    }
    assert len(actual) == len(exact)
    for state, month, order_count, buyer_count in exact:
        row = actual[state, month]
        grouping_keys = [
            name
            for name, value in (("state", state), ("month", month))
            if value is not None
        ]
        assert (row["level"], row["orders"]) == (
            "_".join(grouping_keys) or "total",
            order_count,
        )
        assert abs(row["approx_buyers"] - buyer_count) <= max(2, 0.05 * buyer_count)


def test_approx_price_quantiles(spark, folder):
    prices_by_category = dict(
        fetch_sql_rows(
            folder,
            f"""{VIEWS} SELECT category, list(price ORDER BY price) FROM category_lines
            WHERE price IS NOT NULL GROUP BY category""",
        )
    )
    actual = queries.approx_price_quantiles(spark, folder).collect()
    assert len(actual) == len(prices_by_category)
    for category, line_count, min_price, *quantiles, max_price in actual:
        prices = prices_by_category[category]
        assert (line_count, min_price, max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, price in zip(sketches.PRICE_QUANTILES.values(), quantiles):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert (
                min(abs(rank - probability * line_count) for rank in ranks)
                <= 0.005 * line_count + 1
            )


def test_approx_frequent_products(spark, folder):
    exact_counts = Counter(
        row[0] for row in fetch_sql_rows(folder, "SELECT product_id FROM order_items")
    )
    del exact_counts[None]
    actual = collect_rows(queries.approx_frequent_products(spark, folder))
    assert_frequent_products(actual, exact_counts, exact_counts.total())


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    exact_counts = {f"p{units}": units for units in range(100, 1500, 7)}
    frequent_df = spark.createDataFrame(
        exact_counts.items(), "product string, units int"
    ).select(explode(array_repeat("product", "units")).alias("product_id"))
    long_tail_df = spark.range(0, 600_000, numPartitions=5).select(
        col("id").cast("string")
    )
    actual = collect_rows(sketches.frequent_products(frequent_df.union(long_tail_df)))
    assert_frequent_products(actual, exact_counts, 600_000 + sum(exact_counts.values()))


def test_extract_is_stratified_ten_percent_sample_with_related_rows(
    spark, folder, tmp_path
):
    report = order_sample_extract(spark, folder, str(tmp_path)).collect()
    source = Warehouse(spark, folder)
    extract = Warehouse(spark, str(tmp_path))
    line_counts_sql = f"""{VIEWS} SELECT order_id, order_status, ifnull(lines, 0)
        FROM market_orders LEFT JOIN line_sums USING (order_id)"""
    assert_same_rows(
        [row[:3] for row in report], fetch_sql_rows(folder, line_counts_sql)
    )
    assert all(row["extract_lines"] == row["lines"] * row["sampled"] for row in report)
    assert Counter(row["order_status"] for row in report if row["sampled"]) == {
        status: math.ceil(order_count / 10)
        for status, order_count in Counter(
            row["order_status"] for row in report
        ).items()
    }

    def assert_extract_matches_keys(
        table: str, key_column: str, expected_keys: set
    ) -> None:
        expected = [
            tuple(row)
            for row in source[table].collect()
            if row[key_column] in expected_keys
        ]
        assert_same_rows(collect_rows(extract[table]), expected)

    sampled_order_ids = {row["order_id"] for row in report if row["sampled"]}
    for table in ("market_orders", "order_items", "order_payments", "order_reviews"):
        assert_extract_matches_keys(table, "order_id", sampled_order_ids)
        for foreign_key in SPECS[table].foreign_keys:
            if foreign_key.parent != "market_orders":
                referenced_keys = {
                    row[foreign_key.column] for row in extract[table].collect()
                }
                assert_extract_matches_keys(
                    foreign_key.parent, foreign_key.column, referenced_keys
                )
