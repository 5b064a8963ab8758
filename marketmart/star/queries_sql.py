"""DuckDB SQL equivalents of the star schema tables and their intermediate results."""

from marketmart.views_sql import VIEWS, calendar_key, date_key, money, total

CALENDAR_BOUNDS = f"{VIEWS} FROM span"

DIM_DATE = f"""{VIEWS}
SELECT {date_key("d")} AS date_key, CAST(d AS DATE) AS "date", year(d)::SMALLINT AS "year",
    month(d)::SMALLINT AS "month", quarter(d)::SMALLINT AS "quarter", monthname(d) AS month_name,
    dayname(d) AS day_name, week(d)::SMALLINT AS week_of_year, day(d)::SMALLINT AS day_of_month,
    isodow(d)::SMALLINT AS day_of_week, isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min_date, max_date, INTERVAL 1 DAY)) AS d FROM span)"""

# Surrogate key assignment is unspecified, so these four dimension queries omit the key.
CUSTOMER_MEMBERS = "FROM customers"
SELLER_MEMBERS = "FROM sellers"
PRODUCT_MEMBERS = f"""{VIEWS}
SELECT product_id, product_category_name, product_category_name_english,
    COLUMNS('_(lenght|qty|g|cm)$')
FROM labelled_products"""
PAYMENT_TYPE_MEMBERS = """
SELECT unnest(list_distinct(ifnull(list(payment_type), []) || ['mixed', 'not_defined']))
    AS payment_type
FROM order_payments"""

# Fact queries that can be appended to any WITH clause defining the shared views.
ORDER_FACT_ROWS = f"""
SELECT order_id, customer_id, {date_key("purchase_day")} AS purchase_date_key,
    {calendar_key("delivery_day")} AS delivered_date_key,
    {calendar_key("estimated_day")} AS estimated_delivery_date_key,
    order_status, ifnull(lines, 0)::INT AS item_count, ifnull(gmv, 0)::DECIMAL(12, 2) AS gmv_items,
    ifnull(freight, 0)::DECIMAL(12, 2) AS freight_total,
    ifnull(paid, 0)::DECIMAL(12, 2) AS payment_total,
    ifnull(paid_by, 'not_defined') AS payment_type, review_id IS NOT NULL AS has_review,
    review_score::SMALLINT AS review_score, delivery_days, late_flag
FROM order_facts"""
LINE_FACT_ROWS = f"""
SELECT order_id, order_item_id, customer_id, seller_id, product_id,
    {date_key("purchase_day")} AS purchase_date_key,
    {calendar_key("shipping_limit_date")} AS shipping_limit_date_key, order_status, late_flag,
    price::DECIMAL(12, 2) AS item_price, freight_value::DECIMAL(12, 2) AS freight_value, 1 AS qty
FROM kept_lines"""

FACT_ORDER = VIEWS + ORDER_FACT_ROWS
FACT_ORDER_ITEM = VIEWS + LINE_FACT_ROWS

FACT_ORDER_SELLER = f"""{VIEWS}
SELECT order_id, seller_id, count(*)::INT AS item_count, {total("price")} AS gmv_items,
    {total("freight_value")} AS freight_total, delivery_days, late_flag
FROM order_items JOIN dated_orders USING (order_id) WHERE seller_id IS NOT NULL GROUP BY ALL"""

ORDER_CATEGORY_BRIDGE = f"""{VIEWS}
SELECT DISTINCT order_id, category, purchase_month, order_status
FROM category_lines JOIN dated_orders USING (order_id)"""

ORDER_SELLER_BRIDGE = """
SELECT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL GROUP BY ALL"""

ORDER_ITEM_ROLLUP = f"""{VIEWS}
SELECT order_id, lines AS item_count, {money("ifnull(gmv, 0)")} AS gmv_items,
    {money("ifnull(freight, 0)")} AS freight_total
FROM line_sums"""

ORDER_PAYMENT_ROLLUP = f"""
SELECT order_id, count(*) AS payment_count, {total("payment_value")} AS payment_total,
    count(DISTINCT payment_type) AS payment_type_count, min(payment_type) AS min_payment_type
FROM order_payments GROUP BY order_id"""

ORDER_PAYMENT_TYPE = f"""{VIEWS}
SELECT order_id, ifnull(paid_by, 'not_defined') AS payment_type,
    {money("ifnull(paid, 0)")} AS payment_total
FROM market_orders LEFT JOIN payment_sums USING (order_id)"""

ORDER_DELIVERY_METRICS = (
    f"{VIEWS} SELECT order_id, delivery_days, late_flag FROM dated_orders"
)
