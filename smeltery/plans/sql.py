"""DuckDB SQL reference implementations of the models over the input tables, used for comparison in tests.

`CLEANING_CTES` opens a WITH clause that defines the cleaning rules and the models. SQL in other packages extends it.
"""

from smeltery import schemas


def parse_amount_sql(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
        f" AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"
    )


def parse_date_sql(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d')"
        f" AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"
    )


def parse_timestamp_sql(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')"
        f" AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END"
    )


def first_token_date_sql(expr: str) -> str:
    return parse_date_sql(rf"regexp_extract({expr}, '[^\s\p{{Z}}]+')")


def order_desc_sql(*columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def customer_segment_sql(order_count: str) -> str:
    return f"""CASE WHEN {order_count} >= 6 THEN 'VIP Customer' WHEN {order_count} >= 2 THEN 'Repeat Customer'
        WHEN {order_count} >= 1 THEN 'One-Time Customer' ELSE 'Never Ordered' END"""


def activity_status_sql(last_order_date: str, as_of: str = "DATE '2025-01-01'") -> str:
    return f"""CASE WHEN {last_order_date} IS NULL THEN 'Never Ordered' WHEN {as_of} - {last_order_date} > 90 THEN 'Churned'
        WHEN {as_of} - {last_order_date} > 30 THEN 'At Risk' ELSE 'Active' END"""


CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def csv_records_sql(table: str, columns: tuple[str, ...]) -> str:
    """Build a subquery that selects line_id and the given string columns from an export table's well-formed lines."""
    select_list = ", ".join(
        f"fields[list_position(names, '{column}')] AS {column}" for column in columns
    )
    return f"""(
        SELECT line_id, {select_list}
        FROM (
            SELECT line_id, string_split(csv_header, ',') AS names,
                   [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                    FOR f IN regexp_extract_all(',' || csv_line, ',{CSV_FIELD}', 1)] AS fields
            FROM {table}
            WHERE csv_line <> '' AND regexp_full_match(',' || csv_line, '(,{CSV_FIELD})+'))
        WHERE len(fields) = len(names))"""


ORDER_RECENCY = order_desc_sql(
    "updated_at",
    "customer_id",
    "order_date",
    "quantity",
    "raw_amount",
    "raw_status",
    "created_at",
    "dt",
)
CUSTOMER_RECENCY = order_desc_sql(
    "updated_at", "email", "first_name", "last_name", "created_at"
)
ORDER_COLUMNS = "order_id, customer_id, order_date, sold_on AS order_date_only, amount, status, created_at, updated_at"


def build_cleaning_ctes(
    customers: str = "raw_customers", orders: str = "raw_orders"
) -> str:
    return rf"""
WITH valid_customers AS (
    FROM {customers}
    WHERE customer_id || first_name || last_name IS NOT NULL AND regexp_matches(email, '(?s)@.*\.')),
clean_customers AS (
    SELECT c.* REPLACE (lower(trim(c.email, ' ')) AS email, trim(c.first_name, ' ') AS first_name,
                        trim(c.last_name, ' ') AS last_name),
           concat_ws(' ', c.first_name, c.last_name) AS full_name
    FROM valid_customers c),
typed_orders AS (
    SELECT o.* REPLACE ({parse_amount_sql("o.amount")} AS amount, upper(trim(o.status, ' ')) AS status),
           o.amount AS raw_amount, o.status AS raw_status, {parse_date_sql("left(o.order_date, 10)")} AS sold_on
    FROM {orders} o),
judged_orders AS (
    SELECT *, order_id || customer_id || status || sold_on IS NOT NULL AND coalesce(amount, 0) > 0 AS is_valid
    FROM typed_orders),
valid_orders AS (FROM judged_orders WHERE is_valid),
clean_orders AS (SELECT o.* FROM valid_orders o JOIN valid_customers USING (customer_id)),
current_orders AS (FROM valid_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_RECENCY}) = 1)
"""


CLEANING_CTES = build_cleaning_ctes()

BRONZE_CUSTOMERS = "SELECT * EXCLUDE (dt) FROM raw_customers"

BRONZE_ORDERS = "SELECT * EXCLUDE (quantity, dt) FROM raw_orders"

SILVER_CUSTOMERS = f"""{CLEANING_CTES}
SELECT customer_id, email, first_name, last_name, full_name, created_at, updated_at FROM clean_customers"""

SILVER_ORDERS = f"{CLEANING_CTES} SELECT {ORDER_COLUMNS} FROM clean_orders"

SILVER_ORDERS_INCREMENTAL = f"""{CLEANING_CTES},
runs AS (
    SELECT 0 AS run, * FROM clean_orders WHERE dt <= DATE '2024-12-01'
    UNION ALL SELECT 1, * FROM clean_orders WHERE created_at::DATE = DATE '2024-12-01'
    UNION ALL SELECT 2, * FROM clean_orders WHERE created_at::DATE = DATE '2024-12-02')
SELECT {ORDER_COLUMNS} FROM runs QUALIFY run = max(run) OVER (PARTITION BY order_id)"""

GOLD_CUSTOMER_METRICS = f"""{CLEANING_CTES},
per_id AS (
    SELECT customer_id, count(order_id) AS total_orders,
           count(*) FILTER (status = 'DELIVERED') AS delivered_orders,
           count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
           sum(ifnull(amount, 0)) AS lifetime_value, lifetime_value / count(*) AS avg_order_value,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           max(sold_on) AS last_order_date_only,
           {customer_segment_sql("total_orders")} AS customer_segment, {activity_status_sql("max(sold_on)")} AS customer_status
    FROM (SELECT DISTINCT customer_id FROM valid_customers) LEFT JOIN clean_orders USING (customer_id)
    GROUP BY customer_id)
SELECT customer_id, email, full_name, created_at AS customer_since, per_id.* EXCLUDE (customer_id)
FROM clean_customers JOIN per_id USING (customer_id)"""

_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (status = '{status.upper()}') AS {status}_orders"
    for status in ("pending", "processing", "shipped", "delivered", "cancelled")
)

GOLD_DAILY_SALES = f"""{CLEANING_CTES},
days AS (
    SELECT row_number() OVER (ORDER BY sold_on) AS n, sold_on AS sales_date, count(*) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers, sum(amount) AS total_revenue,
           total_revenue / total_orders AS avg_order_value, min(amount) AS min_order_value,
           max(amount) AS max_order_value, {_STATUS_COUNTS},
           sum(amount * (status = 'DELIVERED')::INT) AS delivered_revenue,
           sum(amount * (status = 'CANCELLED')::INT) AS cancelled_revenue
    FROM clean_orders GROUP BY sold_on)
SELECT * EXCLUDE (n),
       (SELECT avg(total_revenue) FROM days earlier WHERE days.n - earlier.n BETWEEN 0 AND 6) AS revenue_7day_ma,
       (SELECT avg(total_revenue) FROM days earlier WHERE days.n - earlier.n BETWEEN 0 AND 29) AS revenue_30day_ma,
       strftime(sales_date, '%A') AS day_of_week, isodow(sales_date) % 7 AS day_of_week_num
FROM days ORDER BY n DESC"""


def _layer_summary_sql(customers: str, orders: str) -> str:
    return f"""{build_cleaning_ctes(customers, orders)}
SELECT 'customers' AS model, 'bronze' AS layer, count(*) AS row_count, NULL::DOUBLE AS total_amount FROM {customers}
UNION ALL SELECT 'orders', 'bronze', count(*), NULL FROM {orders}
UNION ALL SELECT 'silver_customers', 'silver', count(*), NULL FROM valid_customers
UNION ALL SELECT 'silver_orders', 'silver', count(*), coalesce(sum(amount), 0) FROM clean_orders
UNION ALL SELECT 'gold_customer_metrics', 'gold', (SELECT count(*) FROM valid_customers), coalesce(sum(amount), 0)
          FROM clean_orders JOIN valid_customers USING (customer_id)
UNION ALL SELECT 'gold_daily_sales', 'gold', count(DISTINCT sold_on), coalesce(sum(amount), 0) FROM clean_orders"""


LAYER_SUMMARY = _layer_summary_sql("raw_customers", "raw_orders")


def _published_relations_sql(build_no: int, partition_filter: str) -> str:
    customers, orders = (
        f"(FROM {table} WHERE {partition_filter})"
        for table in ("raw_customers", "raw_orders")
    )
    return f"""SELECT {build_no} AS build_no, layer || '.' || model AS relation_name, row_count, total_amount
        FROM ({_layer_summary_sql(customers, orders)})"""


PUBLISHED_RELATIONS = " UNION ALL ".join(
    [
        _published_relations_sql(1, "dt <= DATE '2024-12-01'"),
        _published_relations_sql(2, "true"),
    ]
)


def _landed_records_sql(table: str, columns: tuple[str, ...]) -> str:
    return f"(SELECT *, {first_token_date_sql('created_at')} AS dt FROM {csv_records_sql(table, columns)} WHERE dt IS NOT NULL)"


DAILY_SALES_FROM_EXPORTS = f"""
{build_cleaning_ctes(_landed_records_sql("customer_csv_lines", schemas.CUSTOMER_COLUMNS), _landed_records_sql("order_csv_lines", schemas.ORDER_COLUMNS))}
SELECT sold_on AS sales_date, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(amount) AS total_revenue, sum(amount * (status = 'DELIVERED')::INT) AS delivered_revenue
FROM clean_orders GROUP BY sold_on"""
