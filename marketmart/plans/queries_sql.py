"""DuckDB SQL equivalents of the batch job reports."""

from marketmart.plans.publish import REPORT_BUILDERS
from marketmart.quality.profile import SURROGATE_KEYS
from marketmart.reports import queries_sql as reports
from marketmart.schema.star import STAR_TABLES
from marketmart.star import queries_sql as star
from marketmart.views_sql import VIEWS, count_where, total

# CTEs for the seven star tables. Natural keys replace surrogate keys, whose values are unspecified.
_STAR = f"""{VIEWS},
d_date AS ({star.DIM_DATE}),
d_customer AS (SELECT customer_id AS customer_key, * FROM customers),
d_seller AS (SELECT seller_id AS seller_key, * FROM sellers),
d_product AS (SELECT product_id AS product_key, * FROM labelled_products),
d_payment_type AS (SELECT payment_type AS payment_type_key, * FROM ({star.PAYMENT_TYPE_MEMBERS})),
f_order AS (
    SELECT *, customer_id AS customer_key, payment_type AS primary_payment_type_key
    FROM ({star.ORDER_FACT_ROWS})),
f_order_item AS (
    SELECT *, customer_id AS customer_key, seller_id AS seller_key, product_id AS product_key
    FROM ({star.LINE_FACT_ROWS}))
"""

STAR_LAYER_BUILD = _STAR + " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, count(*) AS row_count FROM {spec.name}"
    for spec in STAR_TABLES
)

STAR_TABLE_STATISTICS = _STAR + " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count("{column}") AS null_count, count(DISTINCT "{column}") AS distinct_count,
        if({column in SURROGATE_KEYS}, NULL, min("{column}")::VARCHAR) AS min_value,
        if({column in SURROGATE_KEYS}, NULL, max("{column}")::VARCHAR) AS max_value
    FROM {spec.name}"""
    for spec in STAR_TABLES
    for column in spec.columns
)

FACT_TABLE_LAYOUT = f"""{VIEWS}
SELECT o.purchase_month, count(DISTINCT o.order_id) AS orders,
    count(DISTINCT l.order_id) AS orders_with_lines, count(l.order_id) AS lines,
    {total("price")} AS item_gmv
FROM kept_orders AS o LEFT JOIN kept_lines AS l ON l.order_id = o.order_id GROUP BY ALL"""

BUSINESS_REPORTS_PUBLISH = " UNION ALL ".join(
    f"""(WITH on_base AS ({getattr(reports, f"{question.upper()}_BASE")}),
    on_star AS ({getattr(reports, f"{question.upper()}_STAR")})
    SELECT *, only_base + only_star = 0 AS agree
    FROM (SELECT '{question}' AS question,
        (SELECT count(*) FROM on_base) AS base_rows, (SELECT count(*) FROM on_star) AS star_rows,
        (SELECT count(*) FROM (FROM on_base EXCEPT FROM on_star)) AS only_base,
        (SELECT count(*) FROM (FROM on_star EXCEPT FROM on_base)) AS only_star))"""
    for question in REPORT_BUILDERS
)


def _is_orphan(column: str, parent_table: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table}))"


def _is_state_too_long(state_col: str) -> str:
    return f"length(rtrim({state_col}, ' ')) > 2"


# Predicates that identify invalid rows, assuming each table's primary key is valid.
_IS_ORDER_ORPHAN = _is_orphan("order_id", "market_orders")
_BAD_ROW_PREDICATES = {
    "customers": _is_state_too_long("customer_state"),
    "sellers": _is_state_too_long("seller_state"),
    "products": "false",
    "category_translation": "false",
    "market_orders": _is_orphan("customer_id", "customers"),
    "order_items": " OR ".join(
        [
            _IS_ORDER_ORPHAN,
            _is_orphan("product_id", "products"),
            _is_orphan("seller_id", "sellers"),
        ]
    ),
    "order_payments": _IS_ORDER_ORPHAN,
    "order_reviews": _IS_ORDER_ORPHAN,
    "geolocation": _is_state_too_long("geolocation_state"),
}
_LOADED_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {count_where(predicate)} AS bad_rows
    FROM {"latest_reviews" if table == "order_reviews" else table}"""
    for table, predicate in _BAD_ROW_PREDICATES.items()
)

LOAD_REPORT = (
    f"{VIEWS} SELECT *, max(bad_rows) OVER () = 0 AS published FROM ({_LOADED_TABLES})"
)

REFRESHED_INVENTORY = f"""{VIEWS}, loaded AS ({LOAD_REPORT})
SELECT layer, table_name, row_count,
    CASE table_name
        WHEN 'order_items' THEN (SELECT {total("gmv")} FROM line_sums)
        WHEN 'order_payments' THEN (SELECT {total("paid")} FROM payment_sums)
        WHEN 'f_order' THEN (SELECT {total("gmv")} FROM order_facts)
        WHEN 'f_order_item' THEN (SELECT {total("price")} FROM kept_lines)
    END AS amount
FROM (SELECT 'base' AS layer, table_name, row_count FROM loaded
    UNION ALL SELECT 'star', * FROM ({STAR_LAYER_BUILD}))
WHERE (SELECT bool_and(published) FROM loaded)"""


def _probe_values_sql(relation: str, key: str) -> str:
    sort_orders = {
        "first": key,
        "last": f"{key} DESC",
        "busiest": f"count(*) DESC, {key}",
    }
    return " UNION ALL ".join(
        f"""(SELECT '{probe}' AS probe, {key} FROM {relation} WHERE {key} IS NOT NULL
        GROUP BY {key} ORDER BY {order_by} LIMIT 1)"""
        for probe, order_by in sort_orders.items()
    )


BASE_TABLE_LAYOUT = VIEWS + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, probe, {key} AS key_value,
        count(*) AS found_rows, {total(amount_col) if amount_col else "NULL"} AS found_amount,
        (SELECT count(*) FROM {relation}) AS table_rows
    FROM {relation} JOIN ({_probe_values_sql(relation, key)}) USING ({key}) GROUP BY probe, {key}"""
    for table, relation, key, amount_col in (
        ("market_orders", "market_orders", "customer_id", None),
        ("order_items", "order_items", "order_id", "price"),
        ("order_items", "order_items", "product_id", "price"),
        ("order_items", "order_items", "seller_id", "price"),
        ("order_payments", "order_payments", "order_id", "payment_value"),
        ("order_reviews", "latest_reviews", "order_id", None),
        ("products", "products", "product_category_name", None),
    )
)

STAR_MEMBER_LOOKUP = _STAR + " UNION ALL ".join(
    f"""SELECT '{kind}' AS member_kind, probe, order_id, order_item_id, customer_id, seller_id,
        product_id, purchase_date_key, order_status, late_flag, item_price, freight_value
    FROM f_order_item JOIN ({_probe_values_sql("f_order_item", f"{kind}_id")}) USING ({kind}_id)"""
    for kind in ("seller", "product", "customer")
)
