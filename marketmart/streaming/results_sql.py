"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from marketmart.incremental.queries_sql import CURRENT_VIEWS
from marketmart.views_sql import VIEWS, count_where, money

LIVE_MONTHLY_GMV = f"""{VIEWS}
SELECT purchase_month, sum(lines)::BIGINT AS lines, count(*) AS orders,
    {money("sum(gmv)")} AS gmv_items
FROM line_sums JOIN dated_orders USING (order_id) GROUP BY purchase_month"""

STATUS_BOARD = f"""{CURRENT_VIEWS}
SELECT customer_state AS customer_uf, order_status, count(*) AS orders,
    {count_where("late_flag")} AS late_orders
FROM dated_orders LEFT JOIN customers USING (customer_id) GROUP BY ALL"""

PURCHASE_WINDOWS = f"""{VIEWS}
SELECT purchase_day + to_hours(6 * (hour(order_purchase_timestamp) // 6 - back)) AS window_start,
    window_start + INTERVAL 24 HOURS AS window_end, customer_uf, count(*) AS orders,
    {count_where("is_canceled")} AS canceled_orders
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM kept_orders WHERE customer_uf IS NOT NULL)
GROUP BY ALL"""

REVIEW_ALERTS = f"""{VIEWS}
SELECT DISTINCT order_id, review_id, review_answer_timestamp, review_score,
    (epoch_us(review_answer_timestamp) - epoch_us(order_delivered_customer_date)) // 1000000
        AS seconds_after_delivery,
    late_flag
FROM order_reviews JOIN dated_orders USING (order_id)
WHERE review_score IN (1, 2) AND review_answer_timestamp
    BETWEEN order_delivered_customer_date AND order_delivered_customer_date + INTERVAL 168 HOURS"""
