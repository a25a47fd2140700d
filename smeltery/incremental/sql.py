"""Full-rebuild DuckDB SQL equivalents of the incremental queries, used as reference implementations in tests."""

from smeltery.plans.sql import (
    CLEANING_CTES,
    ORDER_COLUMNS,
    ORDER_RECENCY,
    activity_status_sql,
    customer_segment_sql,
)

LATEST_ACCEPTED_ORDERS = f"""{CLEANING_CTES}
SELECT {ORDER_COLUMNS} FROM valid_orders SEMI JOIN valid_customers USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_RECENCY}) = 1"""

ORDERS_AFTER_WITHDRAWAL = f"""{CLEANING_CTES},
remaining AS (
    FROM valid_orders WHERE dt <> DATE '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_RECENCY}) = 1)
SELECT c.order_id,
       CASE WHEN c.dt <> DATE '2024-12-01' THEN 'kept' WHEN r.dt IS NULL THEN 'removed' ELSE 'restored' END AS action,
       r.customer_id, r.sold_on AS order_date_only, r.amount, r.status, r.updated_at, r.dt
FROM current_orders c LEFT JOIN remaining r ON r.order_id = c.order_id"""

DRIFTED_ORDERS = f"""{CLEANING_CTES},
seen AS (
    FROM valid_orders WHERE dt = created_at::DATE
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_RECENCY}) = 1)
SELECT c.order_id, if(s.order_id IS NULL, 'missing', 'stale') AS drift, s.status AS stored_status,
       c.status AS current_status, s.amount AS stored_amount, c.amount AS current_amount, c.dt AS current_dt
FROM current_orders c LEFT JOIN seen s ON s.order_id = c.order_id
WHERE s.order_id IS NULL OR s.customer_id <> c.customer_id OR s.sold_on <> c.sold_on OR s.amount <> c.amount
   OR s.status <> c.status"""

REVENUE_BY_LOAD = f"""{CLEANING_CTES},
states AS (
    SELECT order_id, loaded_on, {{day: sold_on, amount: amount}} AS sale
    FROM (SELECT DISTINCT order_id, dt AS loaded_on FROM valid_orders) JOIN valid_orders USING (order_id)
    WHERE dt <= loaded_on
    QUALIFY row_number() OVER (PARTITION BY order_id, loaded_on ORDER BY {ORDER_RECENCY}) = 1),
moves AS (
    SELECT *, lag(sale) OVER (PARTITION BY order_id ORDER BY loaded_on) AS was FROM states
    QUALIFY sale IS DISTINCT FROM was),
entries AS (
    SELECT sale.day, loaded_on, sale.amount FROM moves
    UNION ALL SELECT was.day, loaded_on, -was.amount FROM moves WHERE was IS NOT NULL)
SELECT day AS sales_date, loaded_on AS dt, count(*) FILTER (amount > 0) AS orders_booked,
       count(*) FILTER (amount < 0) AS orders_withdrawn, sum(amount) AS revenue_change,
       sum(sum(amount)) OVER (PARTITION BY day ORDER BY loaded_on) AS revenue_after
FROM entries GROUP BY day, loaded_on"""

HELD_ORDERS = f"""{CLEANING_CTES},
known AS (SELECT customer_id, min(dt) AS known_on FROM valid_customers GROUP BY ALL),
landed AS (SELECT order_id, customer_id, min(dt) AS landed_on FROM valid_orders GROUP BY ALL)
SELECT order_id, customer_id, landed_on, if(known_on IS NULL, 'held', 'released') AS outcome, known_on AS released_on,
       (known_on - landed_on)::INT AS days_held
FROM landed LEFT JOIN known USING (customer_id) WHERE known_on IS NULL OR known_on > landed_on"""

DAILY_TOTALS = f"""{CLEANING_CTES}
SELECT sold_on AS sales_date, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(amount) AS total_revenue, sum(if(status = 'CANCELLED', amount, 0)) AS cancelled_revenue,
       avg(sum(amount)) OVER (ORDER BY sold_on ROWS 6 PRECEDING) AS revenue_7day_ma
FROM current_orders GROUP BY sold_on"""

CUSTOMER_TOTALS = f"""{CLEANING_CTES}
SELECT customer_id, count(*) AS total_orders, sum(amount) AS lifetime_value, max(sold_on) AS last_order_date_only,
       {customer_segment_sql("count(*)")} AS customer_segment, {activity_status_sql("max(sold_on)")} AS customer_status
FROM current_orders GROUP BY customer_id"""
