"""DuckDB SQL implementations of the business reports, ten each for the base and star layers."""

from marketmart.views_sql import (
    VIEWS,
    count_where,
    mean,
    money,
    rate,
    rounded_ratio,
    total,
)


def _top_categories(lines: str) -> str:
    return f"""{VIEWS}
    SELECT category, {money("sum(price)")} AS revenue_items,
        count(DISTINCT order_id) AS orders_in_category,
        {rounded_ratio("revenue_items", "orders_in_category", 2)} AS avg_ticket_per_order_in_category
    FROM {lines} WHERE category IS NOT NULL GROUP BY category
    ORDER BY revenue_items DESC NULLS FIRST, category LIMIT 10"""


def _freight_ratio(lines: str) -> str:
    return f"""{VIEWS}
    SELECT category, {money("sum(freight_value)")} AS freight_total,
        {money("sum(price)")} AS items_total,
        {rounded_ratio("freight_total", "items_total", 4)} AS freight_to_items_ratio
    FROM {lines} WHERE category IS NOT NULL GROUP BY category HAVING items_total > 0
    ORDER BY freight_to_items_ratio DESC NULLS FIRST, category LIMIT 10"""


def _seller_state_sla(lines: str) -> str:
    return f"""{VIEWS}
    SELECT seller_state AS seller_uf, {mean("delivery_days", 2)} AS avg_delivery_days,
        {rate("late_flag")} AS late_rate, count(*) AS order_seller_pairs
    FROM (SELECT DISTINCT order_id, seller_id, seller_state, delivery_days, late_flag FROM {lines})
    WHERE seller_state IS NOT NULL GROUP BY seller_state
    ORDER BY late_rate DESC NULLS LAST, avg_delivery_days DESC NULLS LAST, seller_uf"""


def _top_routes(lines: str) -> str:
    return f"""{VIEWS}
    SELECT seller_state AS seller_uf, customer_uf, {money("sum(price)")} AS revenue_items,
        count(DISTINCT order_id) AS orders
    FROM {lines} WHERE seller_state || customer_uf IS NOT NULL GROUP BY ALL
    ORDER BY revenue_items DESC NULLS FIRST, orders DESC, seller_uf, customer_uf LIMIT 20"""


def _seller_share(lines: str) -> str:
    return f"""{VIEWS}
    SELECT seller_id, {money("sum(price)")} AS seller_gmv_items,
        {rounded_ratio("100 * sum(price)", "sum(sum(price)) OVER ()", 4)} AS seller_share_pct
    FROM {lines} GROUP BY seller_id
    ORDER BY seller_gmv_items DESC NULLS FIRST, seller_id NULLS LAST LIMIT 10"""


def _review_by_lateness(orders: str) -> str:
    return f"""{VIEWS}
    SELECT CASE late_flag WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown' END
            AS delivery_status,
        count(*) AS reviewed_orders, {mean("review_score", 4)} AS avg_review_score
    FROM {orders} JOIN order_review USING (order_id) GROUP BY late_flag ORDER BY delivery_status"""


def _cancel_rate(lines: str) -> str:
    return f"""{VIEWS}
    SELECT purchase_month, category, count(*) AS orders_in_category,
        {count_where("is_canceled")} AS canceled_orders, {rate("is_canceled")} AS cancel_rate
    FROM (SELECT DISTINCT order_id, category, purchase_month, is_canceled FROM {lines})
    WHERE category IS NOT NULL GROUP BY purchase_month, category
    ORDER BY purchase_month NULLS LAST, cancel_rate DESC, orders_in_category DESC, category"""


def _payment_mix(orders: str, default_type: str, paid_expr: str) -> str:
    return f"""{VIEWS}
    SELECT ifnull(paid_by, '{default_type}') AS payment_type, count(*) AS orders,
        {mean(paid_expr, 2)} AS avg_paid_per_order, {money(f"sum({paid_expr})")} AS total_paid
    FROM {orders} GROUP BY payment_type
    ORDER BY orders DESC, total_paid DESC NULLS FIRST, payment_type"""


def _state_reviews(orders: str) -> str:
    return f"""{VIEWS}
    SELECT customer_uf, count(*) AS orders, {rate("review_id IS NOT NULL")} AS review_rate,
        {mean("review_score", 4)} AS avg_review_score_among_reviewed
    FROM {orders} LEFT JOIN order_review USING (order_id)
    WHERE customer_uf IS NOT NULL GROUP BY customer_uf
    ORDER BY avg_review_score_among_reviewed DESC NULLS LAST, customer_uf"""


_SOLD_LINES = "order_items JOIN sellers USING (seller_id)"

MONTHLY_GMV_BASE = f"""{VIEWS}
SELECT purchase_month, count(*) AS orders, {money("sum(gmv)")} AS gmv_items
FROM dated_orders JOIN line_sums USING (order_id) GROUP BY ALL ORDER BY purchase_month NULLS LAST"""
TOP_CATEGORIES_BASE = _top_categories("category_lines")
FREIGHT_RATIO_BASE = _freight_ratio("category_lines")
SELLER_STATE_SLA_BASE = _seller_state_sla(
    f"{_SOLD_LINES} JOIN dated_orders USING (order_id)"
)
TOP_ROUTES_BASE = _top_routes(f"{_SOLD_LINES} JOIN customer_orders USING (order_id)")
SELLER_SHARE_BASE = _seller_share("order_items")
REVIEW_BY_LATENESS_BASE = _review_by_lateness("dated_orders")
CANCEL_RATE_BASE = _cancel_rate("category_lines JOIN dated_orders USING (order_id)")
PAYMENT_MIX_BASE = _payment_mix("payment_sums", "mixed", "paid")
STATE_REVIEWS_BASE = _state_reviews("customer_orders")

MONTHLY_GMV_STAR = f"""{VIEWS}
SELECT purchase_month, count(*) AS orders, {total("gmv")} AS gmv_items
FROM order_facts GROUP BY ALL ORDER BY purchase_month"""
TOP_CATEGORIES_STAR = _top_categories("kept_lines")
FREIGHT_RATIO_STAR = _freight_ratio("kept_lines")
SELLER_STATE_SLA_STAR = _seller_state_sla("kept_lines")
TOP_ROUTES_STAR = _top_routes("kept_lines")
SELLER_SHARE_STAR = _seller_share("kept_lines")
REVIEW_BY_LATENESS_STAR = _review_by_lateness("kept_orders")
CANCEL_RATE_STAR = _cancel_rate("kept_lines")
PAYMENT_MIX_STAR = _payment_mix("order_facts", "not_defined", "ifnull(paid, 0)")
STATE_REVIEWS_STAR = _state_reviews("kept_orders")
