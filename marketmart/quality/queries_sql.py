"""DuckDB SQL implementations of the data quality reports."""

from marketmart.schema.base import BASE_TABLES
from marketmart.star.queries_sql import LINE_FACT_ROWS, ORDER_FACT_ROWS
from marketmart.views_sql import VIEWS, money, total

_COUNT_CHECKS = """
SELECT 'orders_vs_f_order', (SELECT count(*) FROM market_orders),
    (SELECT count(*) FROM kept_orders)
UNION ALL SELECT 'order_items_vs_f_order_item', (SELECT count(*) FROM order_items),
    (SELECT count(*) FROM kept_lines)"""
_SUM_CHECKS = """
SELECT 'gmv_compare', (SELECT sum(gmv) FROM line_sums), (SELECT sum(gmv) FROM order_facts)
UNION ALL SELECT 'payment_compare', (SELECT sum(paid) FROM payment_sums),
    (SELECT sum(paid) FROM order_facts)"""


def _reconciliation_sql(checks_sql: str) -> str:
    return f"""{VIEWS}
    SELECT check_name, {money("ifnull(base, 0)")} AS source_value,
        {money("ifnull(star, 0)")} AS target_value,
        {money("target_value - source_value")} AS delta, delta = 0 AS passed
    FROM ({checks_sql}) AS checks(check_name, base, star)"""


RECONCILE_COUNTS = _reconciliation_sql(_COUNT_CHECKS)
RECONCILE_SUMS = _reconciliation_sql(_SUM_CHECKS)
RECONCILE_REPORT = _reconciliation_sql(f"{_COUNT_CHECKS} UNION ALL {_SUM_CHECKS}")

RECONCILE_BY_MONTH = f"""{VIEWS},
amounts AS (
    SELECT purchase_month, unnest(['lines', 'gmv', 'freight']) AS measure,
        unnest([1, price, freight_value]) AS amount,
        order_id IN (SELECT order_id FROM kept_orders) AS order_is_kept,
        EXISTS (FROM kept_lines AS k
            WHERE k.order_id = i.order_id AND k.order_item_id = i.order_item_id) AS line_is_kept
    FROM order_items AS i LEFT JOIN dated_orders USING (order_id))
SELECT purchase_month, measure, {total("amount")} AS base_value,
    {total("if(order_is_kept, amount, 0)")} AS order_fact_value,
    {total("if(line_is_kept, amount, 0)")} AS item_fact_value,
    base_value = order_fact_value AND base_value = item_fact_value AS passed
FROM amounts GROUP BY purchase_month, measure"""

FACT_DROPPED_ROWS = f"""{VIEWS},
judged AS (
    SELECT order_id,
        CASE WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN purchase_day IS NULL THEN 'no_purchase_time' END AS why
    FROM dated_orders AS o LEFT JOIN customers AS c ON c.customer_id = o.customer_id),
everything AS (
    SELECT 'f_order' AS fact_table, order_id, NULL::INT AS order_item_id, why AS reason,
        {money("ifnull(gmv, 0)")} AS lost_gmv
    FROM judged LEFT JOIN line_sums USING (order_id)
    UNION ALL
    SELECT 'f_order_item', i.order_id, order_item_id,
        CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN why IS NOT NULL THEN why
            WHEN s.seller_id IS NULL THEN 'no_seller' WHEN p.product_id IS NULL THEN 'no_product'
        END,
        {money("ifnull(price, 0)")}
    FROM order_items AS i LEFT JOIN judged AS o ON o.order_id = i.order_id
    LEFT JOIN sellers AS s ON s.seller_id = i.seller_id
    LEFT JOIN products AS p ON p.product_id = i.product_id)
FROM everything WHERE reason IS NOT NULL"""

# Dimension keys to audit: (fact table, key column, is required, equivalent column in the SQL fact).
_FACT_KEYS = (
    ("f_order", "customer_key", True, "customer_id"),
    ("f_order", "purchase_date_key", True, "purchase_date_key"),
    ("f_order", "primary_payment_type_key", True, "payment_type"),
    ("f_order", "delivered_date_key", False, "delivered_date_key"),
    ("f_order", "estimated_delivery_date_key", False, "estimated_delivery_date_key"),
    ("f_order_item", "customer_key", True, "customer_id"),
    ("f_order_item", "seller_key", True, "seller_id"),
    ("f_order_item", "product_key", True, "product_id"),
    ("f_order_item", "purchase_date_key", True, "purchase_date_key"),
    ("f_order_item", "shipping_limit_date_key", False, "shipping_limit_date_key"),
)
_KEY_AUDITS = " UNION ALL ".join(
    f"""SELECT '{fact}' AS fact_table, '{key}' AS key_column, {required} AS required,
        count(*) AS row_count, count(*) - count({column}) AS null_keys,
        count(DISTINCT {column}) AS distinct_keys, 0::BIGINT AS orphan_rows FROM {fact}"""
    for fact, key, required, column in _FACT_KEYS
)

STAR_KEY_AUDIT = f"""{VIEWS}, f_order AS ({ORDER_FACT_ROWS}), f_order_item AS ({LINE_FACT_ROWS})
{_KEY_AUDITS}"""

AUDIT_NULL_KEYS = (
    f"SELECT * EXCLUDE (distinct_keys, orphan_rows) FROM ({STAR_KEY_AUDIT})"
)

ORDER_PAYMENT_MISMATCH = f"""{VIEWS}
SELECT order_id, order_status, {money("ifnull(gmv, 0) + ifnull(freight, 0)")} AS amount_due,
    {money("ifnull(paid, 0)")} AS amount_paid, {money("amount_paid - amount_due")} AS difference,
    CASE WHEN lines IS NULL THEN 'no_lines' WHEN payments IS NULL THEN 'no_payments'
        WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS kind
FROM market_orders LEFT JOIN line_sums USING (order_id) LEFT JOIN payment_sums USING (order_id)
WHERE difference <> 0"""

ORDER_PLAUSIBILITY_AUDIT = """
SELECT order_id, 'steps_out_of_order' AS "rule" FROM market_orders
WHERE order_approved_at < order_purchase_timestamp
    OR order_delivered_carrier_date < greatest(order_purchase_timestamp, order_approved_at)
    OR order_delivered_customer_date
        < greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date)
UNION ALL SELECT order_id, 'delivered_without_date' FROM market_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'canceled_but_delivered' FROM market_orders
WHERE order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL
UNION ALL SELECT order_id, 'no_lines' FROM market_orders ANTI JOIN order_items USING (order_id)
UNION ALL SELECT order_id, 'no_payments' FROM market_orders
ANTI JOIN order_payments USING (order_id)
UNION ALL SELECT order_id, 'bad_price' FROM market_orders
WHERE order_id IN (SELECT order_id FROM order_items WHERE ifnull(price, 0) <= 0)
UNION ALL SELECT order_id, 'score_out_of_range' FROM market_orders
WHERE order_id IN (SELECT order_id FROM order_reviews WHERE review_score NOT BETWEEN 1 AND 5)"""

ORDER_LATEST_REVIEW = f"""{VIEWS}
SELECT order_id, raw_rows, ifnull(kept, 0) AS kept_reviews, kept IS NOT NULL AS has_review,
    review_id, review_score
FROM (SELECT order_id, count(*) AS raw_rows FROM order_reviews GROUP BY ALL)
LEFT JOIN (SELECT order_id, count(*) AS kept FROM latest_reviews GROUP BY ALL) USING (order_id)
LEFT JOIN order_review USING (order_id)
WHERE order_id IS NOT NULL"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, count(*) AS row_count FROM {spec.name}"
    for spec in BASE_TABLES
)
