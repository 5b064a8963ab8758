"""DuckDB reference queries defining the expected results of the incremental jobs."""

from marketmart.schema.base import MARKET_ORDERS, ORDER_ITEMS
from marketmart.star.queries_sql import FACT_ORDER, LINE_FACT_ROWS, ORDER_FACT_ROWS
from marketmart.views_sql import VIEWS, count_where, total, build_shared_ctes

_LATEST_VERSION_ORDER_BY = "ORDER BY updated_at DESC NULLS LAST, update_id DESC"


def updated_orders_sql(update_filter: str = "true") -> str:
    """Build SQL for the orders after applying the updates that match ``update_filter``."""
    return f"""
SELECT {", ".join(MARKET_ORDERS.columns)}, update_id
FROM (FROM market_orders UNION ALL BY NAME FROM order_updates WHERE {update_filter})
QUALIFY row_number() OVER (PARTITION BY order_id {_LATEST_VERSION_ORDER_BY}) = 1"""


def updated_lines_sql(update_filter: str = "true") -> str:
    return f"""
SELECT {", ".join(ORDER_ITEMS.columns)}
FROM (FROM order_items UNION ALL BY NAME FROM order_item_updates WHERE {update_filter})
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id {_LATEST_VERSION_ORDER_BY}) = 1
    AND removed IS NOT TRUE"""


def control_totals_sql(update_filter: str = "true") -> str:
    orders = f"({updated_orders_sql(update_filter)})"
    lines = f"({updated_lines_sql(update_filter)})"
    return f"""{build_shared_ctes(orders, lines)}
SELECT 'market_orders' AS table_name, count(*) AS row_count, NULL AS gmv, NULL AS freight,
    NULL AS late_rows FROM {orders}
UNION ALL SELECT 'order_items', count(*), {total("price")}, {total("freight_value")}, NULL
    FROM {lines}
UNION ALL SELECT 'f_order', count(*), {total("gmv_items")}, {total("freight_total")},
    {count_where("late_flag")} FROM ({ORDER_FACT_ROWS})
UNION ALL SELECT 'f_order_item', count(*), {total("item_price")}, {total("freight_value")},
    {count_where("late_flag")} FROM ({LINE_FACT_ROWS})"""


CURRENT_ORDERS = updated_orders_sql()
CURRENT_LINES = updated_lines_sql()

# The shared views with only the order feed applied, and with both feeds applied.
CURRENT_VIEWS = build_shared_ctes(f"({CURRENT_ORDERS})")
FULLY_CURRENT_VIEWS = build_shared_ctes(f"({CURRENT_ORDERS})", f"({CURRENT_LINES})")

ORDERS_UPSERT = f"""WITH merged AS ({CURRENT_ORDERS})
SELECT *,
    CASE WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'inserted'
        WHEN order_id IN (SELECT order_id
            FROM (SELECT * EXCLUDE (update_id) FROM merged EXCEPT FROM market_orders))
        THEN 'updated' ELSE 'unchanged' END AS change
FROM merged"""

FACT_ORDER_INCREMENTAL_MERGE = f"""{CURRENT_VIEWS}
SELECT order_id, customer_id, purchase_date_key, order_status, item_count, gmv_items,
    payment_total, delivery_days, late_flag
FROM ({ORDER_FACT_ROWS})"""

FACT_ORDER_ITEM_INCREMENTAL_MERGE = FULLY_CURRENT_VIEWS + LINE_FACT_ROWS

_GMV_LINES = """SELECT order_id, order_item_id, ifnull(price, 0) AS price,
    date_trunc('month', order_purchase_timestamp)::DATE AS "month"
FROM {} JOIN {} USING (order_id) WHERE order_purchase_timestamp IS NOT NULL"""

GMV_RESTATEMENT = f"""
WITH pairs AS (
    SELECT was.month AS m0, now.month AS m1, was.price AS p0, now.price AS p1
    FROM ({_GMV_LINES.format("order_items", "market_orders")}) AS was
    FULL JOIN ({_GMV_LINES.format(f"({CURRENT_LINES})", f"({CURRENT_ORDERS})")}) AS now
    USING (order_id, order_item_id))
SELECT m AS purchase_month, {total("if(m0 = m, p0, 0)")} AS gmv_before,
    {total("if(m0 IS NULL, p1, 0)")} AS added, {total("if(m1 IS NULL, p0, 0)")} AS dropped,
    {total("if(m0 <> m, p0, 0)")} AS moved_in, {total("if(m1 <> m, p0, 0)")} AS moved_out,
    {total("if(m1 = m, p1 - p0, 0)")} AS repriced, {total("if(m1 = m, p1, 0)")} AS gmv_after
FROM (SELECT *, unnest(list_distinct([m0, m1])) AS m FROM pairs) GROUP BY m"""

_CHANGED_COLUMNS = ", ".join(
    f"if(was.{column} IS DISTINCT FROM now.{column}, '{column}', NULL)"
    for column in (
        "customer_id",
        "delivery_days",
        "late_flag",
        "order_status",
        "purchase_date_key",
    )
)

STALE_STAR_DETECTION = f"""
SELECT ifnull(was.order_id, now.order_id) AS order_id,
    CASE WHEN was.order_id IS NULL THEN 'missing' WHEN now.order_id IS NULL THEN 'obsolete'
        ELSE 'changed' END AS finding,
    if(finding = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM ({FACT_ORDER}) AS was
FULL JOIN ({FACT_ORDER_INCREMENTAL_MERGE}) AS now ON was.order_id = now.order_id
WHERE changed_columns IS DISTINCT FROM ''"""

BUYER_ADDRESS_HISTORY = f"""{VIEWS},
marked AS (
    SELECT *, row_number() OVER earlier AS turn,
        turn = 1
            OR lag(customer_zip_code_prefix) OVER earlier IS DISTINCT FROM customer_zip_code_prefix
            OR lag(customer_state) OVER earlier IS DISTINCT FROM customer_state AS opens_run
    FROM buyer_orders
    WINDOW earlier AS (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)),
runs AS (
    SELECT customer_unique_id, "version", customer_zip_code_prefix, customer_state,
        min(order_purchase_timestamp) AS valid_from, count(*) AS orders
    FROM (SELECT *, CAST(sum(opens_run::INT)
        OVER (PARTITION BY customer_unique_id ORDER BY turn) AS INT) AS "version" FROM marked)
    GROUP BY ALL)
SELECT * EXCLUDE (orders),
    lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY "version") AS valid_to,
    valid_to IS NULL AS is_current, orders
FROM runs"""
