"""DuckDB SQL equivalents of the analytics queries that have exact, deterministic results."""

from marketmart.views_sql import (
    VIEWS,
    count_where,
    mean,
    money,
    rate,
    rounded_ratio,
    total,
)

GMV_CUBE = f"""{VIEWS}
SELECT grouping(purchase_month, category, customer_uf)::INT AS rolled_up,
    purchase_month, category, customer_uf, count(*) AS lines, count(DISTINCT order_id) AS orders,
    {total("price")} AS gmv_items, {total("freight_value")} AS freight_total
FROM kept_lines GROUP BY CUBE (purchase_month, category, customer_uf) HAVING count(*) > 0"""

DAILY_GMV_TREND = f"""{VIEWS},
sold AS (FROM order_facts WHERE customer_uf IS NOT NULL),
grid AS (
    SELECT customer_uf, unnest(generate_series((SELECT min(purchase_day) FROM sold),
        (SELECT max(purchase_day) FROM sold), INTERVAL 1 DAY))::DATE AS purchase_day
    FROM (SELECT DISTINCT customer_uf FROM sold)),
daily AS (
    SELECT customer_uf, purchase_day, count(order_id) AS orders, {total("gmv")} AS gmv_items
    FROM grid LEFT JOIN sold USING (customer_uf, purchase_day) GROUP BY ALL)
SELECT *, {money("sum(gmv_items) OVER (by_day ROWS 6 PRECEDING)")} AS gmv_7d,
    {money("sum(gmv_items) OVER (by_day ROWS 27 PRECEDING)")} AS gmv_28d,
    {money("sum(gmv_items) OVER by_day")} AS gmv_to_date,
    lag(gmv_items, 364) OVER by_day AS gmv_year_earlier
FROM daily WINDOW by_day AS (PARTITION BY customer_uf ORDER BY purchase_day)"""

TOP_PRODUCTS_PER_CATEGORY = f"""{VIEWS}
SELECT purchase_month, category,
    row_number() OVER (PARTITION BY purchase_month, category
        ORDER BY {total("price")} DESC, count(*) DESC, product_id)::INT AS product_rank,
    product_id, count(*) AS units, {total("price")} AS revenue_items
FROM category_lines JOIN dated_orders USING (order_id) WHERE purchase_month IS NOT NULL
GROUP BY purchase_month, category, product_id QUALIFY product_rank <= 3"""

INSTALLMENT_SCHEDULE = f"""{VIEWS},
plans AS (
    SELECT purchase_month, payment_type, (payment_value * 100)::BIGINT AS cents,
        if(payment_installments BETWEEN 1 AND 120, payment_installments, 1) AS n
    FROM order_payments JOIN dated_orders USING (order_id)
    WHERE payment_value > 0 AND purchase_month IS NOT NULL)
SELECT (purchase_month + to_months(k::INT))::DATE AS due_month, payment_type,
    count(*) AS installments,
    {money("sum(cents // n + if(k = 0, cents % n, 0))::BIGINT * 0.01")} AS amount_due
FROM (SELECT *, unnest(range(n)) AS k FROM plans) GROUP BY ALL"""

SELLER_SCORECARD = f"""{VIEWS},
sales AS (
    FROM (SELECT order_id, seller_id, sum(price) AS gmv, min(shipping_limit_date) AS deadline
        FROM order_items GROUP BY ALL)
    JOIN dated_orders USING (order_id) LEFT JOIN order_review USING (order_id))
SELECT seller_id, {total("gmv")} AS gmv_items, count(order_id) AS orders,
    {count_where("is_canceled")} AS canceled_orders,
    {count_where("order_delivered_carrier_date > deadline")} AS missed_deadline_orders,
    {rate("late_flag")} AS late_rate, {mean("review_score", 4)} AS avg_review_score
FROM sellers LEFT JOIN sales USING (seller_id) GROUP BY seller_id"""

SELLER_CONCENTRATION = f"""
SELECT seller_id, row_number() OVER ranking AS seller_rank, gmv_items,
    {money("sum(gmv_items) OVER ranking")} AS cumulative_gmv,
    {rounded_ratio("100 * cumulative_gmv", "everyone", 4)} AS cumulative_share_pct,
    CASE WHEN cumulative_gmv - gmv_items < 0.80 * everyone THEN 'A'
        WHEN cumulative_gmv - gmv_items < 0.95 * everyone THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT seller_id, {money("sum(price)")} AS gmv_items,
        {money("sum(sum(price)) OVER ()")} AS everyone
    FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING gmv_items > 0)
WINDOW ranking AS (ORDER BY gmv_items DESC, seller_id)"""

BUYER_COHORT_RETENTION = f"""{VIEWS},
cohorts AS (
    SELECT customer_unique_id, min(purchase_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM buyer_orders GROUP BY customer_unique_id)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS orders, cohort_size,
    {rounded_ratio("active_buyers", "cohort_size", 4)} AS retention
FROM buyer_orders JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size"""


def _score(order_by: str) -> str:
    """Build the SQL for a 1-5 quintile score. ``order_by`` must sort the worst values first."""
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


BUYER_RFM_SCORES = f"""{VIEWS}
SELECT *, {_score("recency_days DESC")} AS r_score, {_score("orders")} AS f_score,
    {_score("gmv_items")} AS m_score
FROM (
    SELECT customer_unique_id,
        (max(max(purchase_day)) OVER () - max(purchase_day))::INT AS recency_days,
        count(*) AS orders, {total("gmv")} AS gmv_items
    FROM order_facts WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id)"""

_COPURCHASE_CTES = """WITH RECURSIVE
members AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
sales AS (SELECT product_id, count(*) AS orders FROM members GROUP BY ALL),
links AS (
    SELECT a.product_id AS here, b.product_id AS there, count(*) AS weight
    FROM members AS a JOIN members AS b USING (order_id) WHERE a.product_id <> b.product_id
    GROUP BY ALL HAVING weight >= 2)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""{_COPURCHASE_CTES}
SELECT here AS product_a, there AS product_b, weight AS orders_both, a.orders AS orders_a,
    b.orders AS orders_b,
    weight * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM links JOIN sales AS a ON a.product_id = here JOIN sales AS b ON b.product_id = there
WHERE here < there"""

PRODUCT_AFFINITY_GROUPS = f"""{_COPURCHASE_CTES},
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM sales
    WHERE product_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION SELECT there, origin FROM reached JOIN links ON here = product_id WHERE there > origin)
SELECT product_id, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size,
    (SELECT count(*) FROM links WHERE here = product_id) AS links
FROM reached GROUP BY product_id"""

_RANK_ITERATIONS = ", ".join(
    f"""rank_{step + 1} AS MATERIALIZED (
        SELECT there AS here,
            0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * weight / strength) AS score
        FROM rank_{step} JOIN links USING (here) JOIN nodes USING (here) GROUP BY there)"""
    for step in range(20)
)

PRODUCT_COPURCHASE_RANK = f"""{_COPURCHASE_CTES},
nodes AS (SELECT here, count(*) AS links, sum(weight)::BIGINT AS strength FROM links GROUP BY here),
rank_0 AS (SELECT here, 1 / count(*) OVER () AS score FROM nodes),
{_RANK_ITERATIONS}
SELECT here AS product_id, links, strength, score FROM nodes JOIN rank_20 USING (here)"""

FREQUENT_CATEGORY_SETS = f"""{VIEWS},
members AS (SELECT DISTINCT order_id, category FROM category_lines),
subsets(order_id, categories) AS (
    SELECT order_id, [category] FROM members
    UNION ALL
    SELECT order_id, list_append(categories, category) FROM subsets JOIN members USING (order_id)
    WHERE category > categories[-1] AND len(categories) < 4)
SELECT categories, len(categories)::INT AS set_size, count(*) AS orders,
    count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM subsets GROUP BY categories
HAVING count(*) >= 3 AND count(*) * 2000 >= (SELECT count(DISTINCT order_id) FROM members)"""

ORDER_STAGE_DURATIONS = f"""{VIEWS},
stages AS (
    SELECT customer_uf, unnest(['approval', 'handling', 'transit', 'total']) AS stage,
        unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_purchase_timestamp]) AS began,
        unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
            order_delivered_customer_date]) AS ended
    FROM customer_orders WHERE customer_uf IS NOT NULL)
SELECT customer_uf, stage, len(taken) AS orders, taken[(50 * orders + 99) // 100] AS p50_seconds,
    taken[(90 * orders + 99) // 100] AS p90_seconds,
    taken[(99 * orders + 99) // 100] AS p99_seconds, taken[-1] AS max_seconds
FROM (
    SELECT customer_uf, stage,
        list_sort(list((epoch_us(ended) - epoch_us(began)) // 1000000)) AS taken
    FROM stages WHERE ended >= began GROUP BY ALL)"""

OPEN_ORDER_BACKLOG = f"""{VIEWS},
live AS (
    FROM dated_orders WHERE purchase_day IS NOT NULL
    AND ifnull(order_status NOT IN ('canceled', 'unavailable'), true)),
days AS (
    SELECT unnest(generate_series(min(purchase_day), max(purchase_day), INTERVAL 1 DAY))::DATE
        AS backlog_day
    FROM live)
SELECT backlog_day, {count_where("purchase_day = backlog_day")} AS new_orders,
    {count_where("ifnull(delivery_day > backlog_day, true)")} AS open_orders,
    {count_where("ifnull(delivery_day > backlog_day, true) AND estimated_day < backlog_day")}
        AS overdue_orders
FROM days JOIN live ON purchase_day <= backlog_day GROUP BY backlog_day"""

_LOCATION_CTES = f"""{VIEWS},
spots AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat,
        geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state
    FROM geolocation WHERE zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180),
locations AS (
    SELECT zip_code_prefix, count(*) AS points,
        (list_sort(list(lat))[(points + 1) // 2] + list_sort(list(lat))[points // 2 + 1]) / 2
            AS lat,
        (list_sort(list(lng))[(points + 1) // 2] + list_sort(list(lng))[points // 2 + 1]) / 2
            AS lng
    FROM (SELECT DISTINCT zip_code_prefix, lat, lng FROM spots) GROUP BY zip_code_prefix)
"""


def _most_frequent_sql(column: str) -> str:
    return f"""(SELECT {column} FROM spots
        WHERE spots.zip_code_prefix = locations.zip_code_prefix AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


ZIP_CENTROIDS = f"""{_LOCATION_CTES}
SELECT zip_code_prefix, source_rows, points, lat, lng, {_most_frequent_sql("city")} AS city,
    {_most_frequent_sql("state")} AS state
FROM locations
JOIN (SELECT zip_code_prefix, count(*) AS source_rows FROM spots GROUP BY ALL)
    USING (zip_code_prefix)"""

FREIGHT_BY_DISTANCE = f"""{_LOCATION_CTES},
trips AS (
    SELECT freight_value, late_flag, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2 AS h
    FROM order_items JOIN customer_orders USING (order_id) JOIN sellers USING (seller_id)
    LEFT JOIN locations AS a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN locations AS b ON b.zip_code_prefix = customer_zip_code_prefix)
SELECT (floor(2 * 6371 * asin(sqrt(if(h > 1, 1, h))) / 250) * 250)::INT AS band_km,
    count(*) AS lines, {mean("freight_value", 2)} AS avg_freight, {rate("late_flag")} AS late_rate
FROM trips GROUP BY band_km"""


def _nearest_hub_sql(hubs_cte: str) -> str:
    return f"""(FROM demand, {hubs_cte} QUALIFY row_number() OVER (PARTITION BY zip_code_prefix
        ORDER BY (lat - hub_lat) * (lat - hub_lat) + (lng - hub_lng) * (lng - hub_lng), hub) = 1)"""


_HUB_ITERATIONS = ", ".join(
    f"""hubs_{step + 1} AS MATERIALIZED (
        SELECT hub, ifnull(new_lat, hub_lat) AS hub_lat, ifnull(new_lng, hub_lng) AS hub_lng
        FROM hubs_{step} LEFT JOIN (
            SELECT hub, sum(orders * lat) / sum(orders) AS new_lat,
                sum(orders * lng) / sum(orders) AS new_lng
            FROM {_nearest_hub_sql(f"hubs_{step}")} GROUP BY hub) USING (hub))"""
    for step in range(10)
)

DELIVERY_HUB_CLUSTERS = f"""{_LOCATION_CTES},
demand AS MATERIALIZED (
    SELECT zip_code_prefix, lat, lng, count(*) AS orders
    FROM customer_orders JOIN locations ON zip_code_prefix = customer_zip_code_prefix GROUP BY ALL),
hubs_0 AS (
    SELECT row_number() OVER (ORDER BY orders DESC, zip_code_prefix)::INT AS hub,
        lat AS hub_lat, lng AS hub_lng
    FROM demand QUALIFY hub <= 8),
{_HUB_ITERATIONS}
SELECT zip_code_prefix, orders, hub, hub_lat, hub_lng FROM {_nearest_hub_sql("hubs_10")}"""

REVIEW_TERMS = rf"""{VIEWS}
SELECT term, count(*) AS reviews, {count_where("review_score <= 2")} AS bad_reviews,
    {mean("review_score", 4)} AS avg_review_score
FROM (
    SELECT DISTINCT review_id, review_score,
        unnest(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL+')) AS term
    FROM latest_reviews WHERE review_score BETWEEN 1 AND 5)
WHERE length(term) >= 3 GROUP BY term HAVING count(*) >= 5"""

PAYMENT_ALLOCATION = """
WITH weighed AS (
    SELECT *, (abs(payment_value)::DECIMAL(20, 2) * 100)::HUGEINT AS cents,
        (greatest(ifnull(price, 0) + ifnull(freight_value, 0), 0) * 100)::HUGEINT AS raw,
        if(max(raw) OVER (PARTITION BY order_id) = 0, 1, raw) AS weight
    FROM order_payments LEFT JOIN order_items USING (order_id) WHERE payment_value IS NOT NULL),
shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id, payment_sequential) AS total,
        cents * weight // total AS part, cents * weight % total AS remainder
    FROM weighed)
SELECT order_id, payment_sequential, order_item_id, payment_type, seller_id, product_id,
    ((sign(payment_value) * (part + (row_number() OVER (payment ORDER BY remainder DESC,
        order_item_id) <= cents - sum(part) OVER payment)::INT))::BIGINT * 0.01)::DECIMAL(10, 2)
        AS allocated_value
FROM shares WINDOW payment AS (PARTITION BY order_id, payment_sequential)"""

CITY_NAME_STANDARDIZATION = r"""
WITH mentions AS (
    SELECT customer_state AS state, customer_city AS city FROM customers
    UNION ALL SELECT seller_state, seller_city FROM sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation),
spellings AS (
    SELECT state, city, count(*) AS source_rows,
        nullif(trim(regexp_replace(lower(strip_accents(split_part(city, ',', 1))),
            '[^\p{L}\p{Nd}]+', ' ', 'g')), '') AS city_key,
        sum(count(*)) OVER (PARTITION BY upper(state), city) AS uses
    FROM mentions WHERE city IS NOT NULL GROUP BY state, city)
SELECT * EXCLUDE (uses), if(city_key IS NULL, NULL, first_value(city)
    OVER (PARTITION BY upper(state), city_key ORDER BY uses DESC, city)) AS standard_city
FROM spellings"""
