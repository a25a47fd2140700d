"""DuckDB reference queries that the tests use to verify the exact (non-approximate) reports."""

from smeltery.plans.sql import CLEANING_CTES, activity_status_sql, customer_segment_sql

_ORDERS_CTE = f"""{CLEANING_CTES},
sold AS (SELECT *, (amount::VARCHAR::DECIMAL(21, 2) * 100)::BIGINT AS cents FROM current_orders),
dates AS (SELECT d::DATE AS d FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))"""

_STATUS_LOG_CTE = """
WITH entries AS (
    SELECT order_id, updated_at, max(upper(trim(status, ' '))) AS status
    FROM raw_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND raw_orders.status IS NOT NULL
    GROUP BY ALL)"""

SEGMENT_STATUS_MATRIX = f"""{_ORDERS_CTE},
labelled AS (
    SELECT count(order_id) AS n, sum(amount) AS spent, {customer_segment_sql("n")} AS customer_segment,
           {activity_status_sql("max(sold_on)")} AS customer_status
    FROM (SELECT DISTINCT customer_id FROM valid_customers) LEFT JOIN sold USING (customer_id) GROUP BY customer_id)
SELECT customer_segment, customer_status, count(n) AS customers, coalesce(sum(n), 0)::BIGINT AS total_orders,
       coalesce(sum(spent), 0) AS lifetime_value
FROM unnest(['Never Ordered', 'One-Time Customer', 'Repeat Customer', 'VIP Customer']) s(customer_segment)
CROSS JOIN unnest(['Active', 'At Risk', 'Churned', 'Never Ordered']) a(customer_status)
LEFT JOIN labelled USING (customer_segment, customer_status) GROUP BY ALL"""

STATUS_MIGRATION = f"""{_ORDERS_CTE},
seen AS (
    SELECT d AS month_end, d - day(d)::INT AS month_before, max(sold_on) AS last_day,
           max(sold_on) FILTER (sold_on <= d - day(d)::INT) AS last_day_before
    FROM dates JOIN sold ON sold_on <= d WHERE year(d) = 2024 AND d = last_day(d) GROUP BY d, customer_id)
SELECT month_end, {activity_status_sql("last_day_before", "month_before")} AS from_status,
       {activity_status_sql("last_day", "month_end")} AS to_status, count(*) AS customers
FROM seen GROUP BY ALL"""

DAILY_STATUS_COUNTS = f"""{_ORDERS_CTE},
idle AS (SELECT d, d - max(sold_on) AS days FROM dates LEFT JOIN sold ON sold_on <= d WHERE year(d) = 2024
    GROUP BY d, customer_id)
SELECT d AS as_of_date, count(*) FILTER (days <= 30) AS active_customers,
       count(*) FILTER (days BETWEEN 31 AND 90) AS at_risk_customers, count(*) FILTER (days > 90) AS churned_customers
FROM idle GROUP BY d"""

COHORT_RETENTION = f"""{_ORDERS_CTE},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(sold_on))::DATE AS cohort_month FROM sold GROUP BY ALL))
SELECT cohort_month, date_diff('month', cohort_month, sold_on)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(amount) AS revenue
FROM sold JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""

RFM_SCORES = f"""{_ORDERS_CTE},
buyers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(sold_on))::INT AS recency_days, count(*) AS frequency,
           sum(cents)::BIGINT AS monetary_cents
    FROM sold WHERE sold_on < DATE '2025-01-01' GROUP BY ALL)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers"""

VALUE_DECILES = f"""{_ORDERS_CTE},
placed AS (
    SELECT sum(cents)::BIGINT AS spent,
           (1 + 10 * (row_number() OVER (ORDER BY sum(cents) DESC, customer_id) - 1) // count(*) OVER ())::INT AS decile
    FROM sold GROUP BY customer_id)
SELECT decile, count(*) AS customers, min(spent) AS min_cents, max(spent) AS max_cents,
       sum(spent)::BIGINT AS total_cents,
       sum(spent) / nullif(sum(sum(spent)) OVER (), 0) AS revenue_share,
       sum(sum(spent)) OVER (ORDER BY decile) / nullif(sum(sum(spent)) OVER (), 0) AS cumulative_share
FROM placed GROUP BY decile"""

TOP_CUSTOMERS_BY_MONTH = f"""{_ORDERS_CTE},
spend AS (
    SELECT date_trunc('month', sold_on)::DATE AS sales_month, customer_id, count(*) AS total_orders,
           sum(cents)::BIGINT AS revenue_cents
    FROM sold SEMI JOIN valid_customers USING (customer_id) GROUP BY ALL)
SELECT sales_month,
       (row_number() OVER (PARTITION BY sales_month ORDER BY revenue_cents DESC, customer_id))::INT AS place,
       customer_id, total_orders, revenue_cents,
       revenue_cents / nullif(sum(revenue_cents) OVER (PARTITION BY sales_month), 0) AS revenue_share
FROM spend QUALIFY place <= 10"""

ORDER_SEQUENCE = f"""{_ORDERS_CTE}
SELECT order_id, customer_id, sold_on AS order_date_only, row_number() OVER in_time AS order_no,
       (sold_on - lag(sold_on) OVER in_time)::INT AS days_since_previous, sum(amount) OVER in_time AS running_value,
       {customer_segment_sql("order_no")} AS segment_reached
FROM sold WINDOW in_time AS (PARTITION BY customer_id ORDER BY sold_on, order_id)"""

SALES_CALENDAR = f"""{_ORDERS_CTE},
daily AS (SELECT sold_on, count(*) AS n, sum(amount) AS revenue FROM sold GROUP BY ALL)
SELECT d AS sales_date, sum(if(sold_on = d, n, 0))::BIGINT AS total_orders,
       sum(if(sold_on = d, revenue, 0)) AS total_revenue,
       sum(if(d - sold_on < 7, revenue, 0)) / 7 AS revenue_7day_ma,
       sum(if(d - sold_on < 30, revenue, 0)) / 30 AS revenue_30day_ma,
       sum(if(d - sold_on = 364, revenue, 0)) AS revenue_364_days_before
FROM dates LEFT JOIN daily ON sold_on BETWEEN d - 364 AND d WHERE year(d) >= 2023 GROUP BY d"""

PERIOD_ROLLUP = f"""{_ORDERS_CTE},
periods AS (
    SELECT grain, date_trunc(grain, sold_on)::DATE AS period_start, count(*) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers, sum(amount) AS total_revenue,
           avg(amount) AS avg_order_value,
           count(*) FILTER (status = 'CANCELLED') AS cancelled_orders
    FROM sold, unnest(['week', 'month', 'quarter', 'year']) g(grain) GROUP BY ALL)
SELECT p.*, earlier.total_revenue AS previous_revenue
FROM periods p
LEFT JOIN periods earlier ON earlier.grain = p.grain
    AND earlier.period_start + ('1 ' || earlier.grain)::INTERVAL = p.period_start"""

NEW_VS_RETURNING = f"""{_ORDERS_CTE},
visits AS (
    SELECT sold_on, sum(amount) AS revenue,
           sold_on - lag(sold_on) OVER (PARTITION BY customer_id ORDER BY sold_on) AS gap
    FROM sold GROUP BY customer_id, sold_on)
SELECT sold_on AS sales_date, count(*) - count(gap) AS new_customers,
       count(*) FILTER (gap <= 90) AS returning_customers,
       count(*) FILTER (gap > 90) AS reactivated_customers, sum(if(gap IS NULL, revenue, 0)) AS new_revenue,
       sum(if(gap <= 90, revenue, 0)) AS returning_revenue, sum(if(gap > 90, revenue, 0)) AS reactivated_revenue
FROM visits GROUP BY sold_on"""

REVENUE_ANOMALIES = f"""{_ORDERS_CTE},
daily AS (SELECT d, coalesce(sum(cents), 0)::BIGINT AS cents FROM dates LEFT JOIN sold ON sold_on = d GROUP BY d)
SELECT today.d AS sales_date, today.cents AS revenue_cents, median(past.cents)::BIGINT AS baseline_cents,
       mad(past.cents)::BIGINT AS spread_cents,
       CASE WHEN abs(revenue_cents - baseline_cents) <= 6 * spread_cents THEN 'normal'
            WHEN revenue_cents > baseline_cents THEN 'high' ELSE 'low' END AS verdict
FROM daily today JOIN daily past ON today.d - past.d IN (7, 14, 21, 28, 35, 42, 49)
WHERE year(today.d) = 2024 GROUP BY 1, 2"""

STATUS_TRANSITIONS = f"""{_STATUS_LOG_CTE},
stays AS (FROM entries QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at)),
moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER in_time AS to_status,
           (lead(epoch_us(updated_at)) OVER in_time - epoch_us(updated_at)) / 3600e6 AS duration
    FROM stays WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS distinct_orders,
       avg(duration) AS mean_hours, median(duration) AS median_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL"""

OPEN_BACKLOG = f"""{_STATUS_LOG_CTE},
states AS (
    SELECT status, updated_at::DATE AS since,
           lead(updated_at::DATE, 1, DATE 'infinity') OVER (PARTITION BY order_id ORDER BY updated_at) AS ended
    FROM entries),
grid AS (
    SELECT d::DATE AS as_of_date, unnest(['PENDING', 'PROCESSING', 'SHIPPED']) AS status
    FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))
SELECT as_of_date, grid.status, count(since) AS open_orders, count(*) FILTER (as_of_date - since > 7) AS stalled_orders
FROM grid LEFT JOIN states ON states.status = grid.status AND since <= as_of_date AND as_of_date < ended GROUP BY ALL"""

DOUBLE_SUBMISSIONS = f"""{_ORDERS_CTE}
SELECT order_id, lag(order_id) OVER in_time AS previous_order_id, customer_id, amount,
       (epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_time) / 1e6 AS gap_seconds
FROM sold WHERE created_at IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id, amount ORDER BY created_at, order_id) QUALIFY gap_seconds <= 600"""

PRODUCT_MONTHLY_SALES = """
SELECT *, (rank() OVER (PARTITION BY sales_month ORDER BY revenue DESC))::INT AS revenue_rank
FROM (
    SELECT date_trunc('month', o.created_at)::DATE AS sales_month, lower(trim(product_name, ' ')) AS product,
           count(*) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT user_id) AS buyers,
           sum(amount)::DECIMAL(22, 2) AS revenue,
           sum(if(lower(trim(u.status, ' ')) = 'active', amount, 0))::DECIMAL(22, 2) AS active_user_revenue
    FROM db_orders o LEFT JOIN db_users u ON u.id = o.user_id
    WHERE o.created_at IS NOT NULL AND product_name IS NOT NULL AND amount > 0 GROUP BY ALL)"""

BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS buyers, count(DISTINCT user_id) OVER () AS users
    FROM (SELECT DISTINCT user_id, lower(trim(product_name, ' ')) AS product FROM db_orders)
    WHERE user_id IS NOT NULL AND product IS NOT NULL)
SELECT a.product AS product_a, b.product AS product_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS buyers_both,
       count(*) * any_value(a.users) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product < b.product
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""
