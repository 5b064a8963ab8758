"""Shared DuckDB SQL fragments for the ``queries_sql`` modules.

Those modules provide a reference implementation of each query, written for clarity rather than
scalability. The tests compare every Spark job against its reference query.
"""


def rounded_ratio(dividend: str, divisor: str, scale: int) -> str:
    """Divide and round half away from zero, using integers to avoid DuckDB's float division."""
    numerator = f"CAST(({dividend}) * 100 AS HUGEINT)"
    denominator = f"nullif(CAST(({divisor}) * 100 AS HUGEINT), 0)"
    magnitude = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // (2 * abs({denominator}))"
    unscaled_value = f"CAST(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL(22, 0))"
    return f"CAST({unscaled_value} * {10**-scale:.{scale}f} AS DECIMAL(22, {scale}))"


def mean(value: str, scale: int) -> str:
    return rounded_ratio(f"sum({value})", f"count({value})", scale)


def rate(flag: str) -> str:
    return mean(f"CAST({flag} AS INT)", 4)


def money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(22, 2))"


def total(amount: str) -> str:
    return money(f"coalesce(sum({amount}), 0)")


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def date_key(day: str) -> str:
    return f"CAST(year({day}) * 10000 + month({day}) * 100 + day({day}) AS INT)"


def calendar_key(timestamp: str) -> str:
    """Build SQL for a timestamp's date key, which is null outside the date dimension's range."""
    return f"""CASE WHEN CAST({timestamp} AS DATE)
        BETWEEN (SELECT min_date FROM span) AND (SELECT max_date FROM span)
        THEN {date_key(timestamp)} END"""


LATEST_REVIEW_ORDERING = """review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
    order_id NULLS LAST, review_id, review_score NULLS LAST,
    review_comment_title NULLS LAST, review_comment_message NULLS LAST"""


def build_shared_ctes(orders: str = "market_orders", lines: str = "order_items") -> str:
    """Build a ``WITH`` clause of shared CTEs over the given order and order line relations.

    The date range in ``span`` also covers the base orders, since a merge never removes dates from
    the date dimension.
    """
    return f"""
WITH RECURSIVE
dated_orders AS (
    SELECT *,
        CAST(order_purchase_timestamp AS DATE) AS purchase_day,
        CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
        CAST(order_delivered_customer_date AS DATE) AS delivery_day,
        CAST(order_estimated_delivery_date AS DATE) AS estimated_day,
        CAST(delivery_day - purchase_day AS INT) AS delivery_days,
        delivery_day > estimated_day AS late_flag,
        order_status IS NOT DISTINCT FROM 'canceled' AS is_canceled
    FROM {orders}),
customer_orders AS (
    SELECT *, customer_state AS customer_uf FROM dated_orders JOIN customers USING (customer_id)),
kept_orders AS (FROM customer_orders WHERE purchase_day IS NOT NULL),
buyer_orders AS (FROM kept_orders WHERE customer_unique_id IS NOT NULL),
labelled_products AS (
    SELECT *, ifnull(product_category_name_english, product_category_name) AS category
    FROM products LEFT JOIN category_translation USING (product_category_name)),
category_lines AS (
    FROM {lines} JOIN labelled_products USING (product_id) WHERE category IS NOT NULL),
kept_lines AS (
    FROM {lines} JOIN kept_orders USING (order_id) JOIN sellers USING (seller_id)
    JOIN labelled_products USING (product_id)),
latest_reviews AS (
    FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {LATEST_REVIEW_ORDERING}) = 1),
order_review AS (
    SELECT order_id, review_id, review_score FROM latest_reviews WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_REVIEW_ORDERING}) = 1),
line_sums AS (
    SELECT order_id, count(*) AS lines, sum(price) AS gmv, sum(freight_value) AS freight
    FROM {lines} GROUP BY ALL),
payment_sums AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS paid,
        if(count(DISTINCT payment_type) > 1, 'mixed', any_value(payment_type)) AS paid_by
    FROM order_payments GROUP BY order_id),
order_facts AS (
    FROM kept_orders LEFT JOIN line_sums USING (order_id) LEFT JOIN payment_sums USING (order_id)
    LEFT JOIN order_review USING (order_id)),
span AS (
    SELECT CAST(min(order_purchase_timestamp) AS DATE) AS min_date,
        CAST(max(list_max([order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date])) AS DATE) AS max_date
    FROM (FROM market_orders UNION ALL BY NAME FROM {orders}))
"""


VIEWS = build_shared_ctes()

LATEST_REVIEWS = f"{VIEWS} FROM latest_reviews"
