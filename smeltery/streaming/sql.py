"""DuckDB reference queries that define the batch results the streaming jobs must match in tests."""

from smeltery.history.sql import CUSTOMER_VERSIONS
from smeltery.ingest.sql import build_parsed_export_sql
from smeltery.plans.sql import CLEANING_CTES, GOLD_DAILY_SALES, customer_segment_sql

LANDED_ORDER_LINES = (
    f"FROM {build_parsed_export_sql('order_csv_lines')} WHERE dt IS NOT NULL"
)

DISTINCT_ORDER_RECORDS = "SELECT DISTINCT * EXCLUDE (dt) FROM raw_orders"

CUSTOMER_HISTORY = (
    f"SELECT * EXCLUDE (version_no, is_current) FROM ({CUSTOMER_VERSIONS})"
)

CUSTOMER_TOTALS = f"""{CLEANING_CTES}
SELECT customer_id, count(*) AS total_orders, count(*) FILTER (status = 'DELIVERED') AS delivered_orders,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_orders, sum(amount) AS lifetime_value,
       max(sold_on) AS last_order_date_only, {customer_segment_sql("count(*)")} AS customer_segment
FROM current_orders GROUP BY customer_id"""

DAILY_METRICS = f"""
SELECT sales_date, total_orders, unique_customers, total_revenue, min_order_value, max_order_value, delivered_revenue,
       cancelled_revenue
FROM ({GOLD_DAILY_SALES})"""

_EARLIEST_FIRST = ", ".join(
    f"{column} NULLS FIRST"
    for column in "dt customer_id order_date quantity raw_amount raw_status created_at updated_at".split()
)

CLOSED_DAYS = f"""{CLEANING_CTES},
booked AS (
    SELECT *, dt - sold_on > 3 AS late FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_EARLIEST_FIRST}) = 1)
SELECT sold_on AS sales_date, count(*) FILTER (NOT late) AS on_time_orders, sum(if(late, 0, amount)) AS on_time_revenue,
       count(*) FILTER (late) AS late_orders, sum(if(late, amount, 0)) AS late_revenue,
       (SELECT max(dt) FROM raw_orders) - sold_on > 3 AS closed
FROM booked GROUP BY sold_on"""

FAULT_COUNTS = f"""{CLEANING_CTES},
faults AS (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start,
           order_id IS NULL OR customer_id IS NULL AS no_key, coalesce(amount, 0) <= 0 AS bad_amount,
           coalesce(status, '') NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED') AS bad_status
    FROM typed_orders WHERE created_at IS NOT NULL)
SELECT period_start, count(*) AS records, count(*) FILTER (no_key) AS null_keys,
       count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (bad_status) AS bad_statuses,
       count(*) FILTER (no_key OR bad_amount OR bad_status) AS bad_records,
       bad_records * 10 > records AS alert
FROM faults GROUP BY period_start"""

SIGNUP_ORDERS = f"""{CLEANING_CTES}
SELECT c.customer_id, c.created_at AS signed_up_at, count(DISTINCT order_id) AS orders_24h,
       min(o.created_at) AS first_order_at
FROM valid_customers c
LEFT JOIN valid_orders o
    ON o.customer_id = c.customer_id AND o.created_at BETWEEN c.created_at AND c.created_at + INTERVAL 24 HOUR
WHERE c.created_at IS NOT NULL GROUP BY ALL"""
