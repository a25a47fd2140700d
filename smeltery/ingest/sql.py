"""DuckDB reference SQL that the tests use to verify the results of the ingestion queries."""

from smeltery import schemas
from smeltery.plans.sql import (
    CSV_FIELD,
    CUSTOMER_RECENCY,
    parse_amount_sql,
    csv_records_sql,
    first_token_date_sql,
    parse_timestamp_sql,
)

_EXPORTS = {
    "order_csv_lines": schemas.ORDER_COLUMNS,
    "customer_csv_lines": schemas.CUSTOMER_COLUMNS,
}
_CONTROL_TOTALS = """count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
    sum(amount)::DECIMAL(22, 2) AS total_amount"""


def build_parsed_export_sql(table: str) -> str:
    """Build a subquery that returns an export's records with parsed timestamps and their execution date as dt."""
    return f"""(
        SELECT r.* REPLACE ({parse_timestamp_sql("r.created_at")} AS created_at, {parse_timestamp_sql("r.updated_at")} AS updated_at),
               {first_token_date_sql("r.created_at")} AS dt
        FROM {csv_records_sql(table, _EXPORTS[table])} r)"""


CHANGED_USERS = """
SELECT *, coalesce(created_at, updated_at)::DATE AS dt FROM db_users WHERE updated_at::DATE = DATE '2024-12-01'"""

RERUN_TOTALS = f"""
SELECT disposition, dt, {_CONTROL_TOTALS}
FROM (VALUES ('append', DATE '2024-12-01'), ('append', DATE '2024-12-02'), ('append', DATE '2024-12-01'),
             ('replace', DATE '2024-12-01'), ('replace', DATE '2024-12-02')) surviving_runs(disposition, dt)
JOIN db_orders ON created_at::DATE = dt
GROUP BY ALL"""

BACKFILL_TOTALS = f"SELECT created_at::DATE AS dt, {_CONTROL_TOTALS} FROM db_orders WHERE dt IS NOT NULL GROUP BY ALL"

_LATEST_CUSTOMER = f"""
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_RECENCY}) = 1"""

MERGED_CUSTOMERS = f"""
WITH kept AS (SELECT * EXCLUDE (dt) FROM raw_customers {_LATEST_CUSTOMER}),
batch AS (SELECT * EXCLUDE (line_id, dt) FROM {build_parsed_export_sql("customer_csv_lines")} {_LATEST_CUSTOMER}),
winners AS (
    SELECT batch.*, CASE WHEN kept.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM batch LEFT JOIN kept ON batch.customer_id = kept.customer_id
    WHERE kept.customer_id IS NULL OR batch.updated_at > coalesce(kept.updated_at, TIMESTAMP '-infinity'))
FROM winners UNION ALL SELECT *, 'kept' FROM kept ANTI JOIN winners USING (customer_id)"""

PARTITION_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, dt, count(*) AS row_count, count(*) - count({key}) AS null_keys,
               min(created_at) AS min_created_at, max(updated_at) AS max_updated_at
        FROM raw_{name} GROUP BY dt"""
    for name, key in (("customers", "customer_id"), ("orders", "order_id"))
)

TIMESTAMP_LOSSES = f"""
SELECT coalesce(created_at, updated_at)::DATE AS dt, count(*) AS records, records - count(created_at) AS bad_created_at,
       records - count(updated_at) AS bad_updated_at, records - count(parsed.dt) AS never_sliced
FROM {build_parsed_export_sql("order_csv_lines")} parsed GROUP BY 1"""

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {list(declared)} AS declared, * FROM {table}"
    for table, declared in _EXPORTS.items()
)

BAD_LINES = f"""
WITH counted AS (
    SELECT *, len(string_split(csv_header, ',')) AS expected,
           CASE WHEN csv_line <> '' AND regexp_full_match(',' || csv_line, '(,{CSV_FIELD})+')
                THEN len(string_split(regexp_replace(csv_line, '"[^"]*"', '', 'g'), ','))::INT END AS field_count
    FROM ({_ALL_LINES}))
SELECT table_name, line_id, file_name,
       CASE WHEN field_count < expected THEN 'too_few_fields' WHEN field_count > expected THEN 'too_many_fields'
            WHEN csv_line = '' THEN 'empty' ELSE 'bad_quoting' END AS reason,
       field_count, csv_line
FROM counted WHERE field_count IS DISTINCT FROM expected"""

HEADER_DRIFT = f"""
WITH headers AS (
    SELECT table_name, csv_header, declared, string_split(csv_header, ',') AS names,
           count(DISTINCT file_name) AS n_files, count(*) AS n_lines
    FROM ({_ALL_LINES}) GROUP BY ALL),
placed AS (SELECT *, [list_position(names, d) FOR d IN declared IF list_contains(names, d)] AS places FROM headers)
SELECT table_name, csv_header, n_files, n_lines,
       coalesce(array_to_string([d FOR d IN declared IF NOT list_contains(names, d)], ','), '') AS missing_columns,
       coalesce(array_to_string(
           [n FOR n, i IN names IF NOT list_contains(declared, n) AND list_position(names, n) = i], ','),
           '') AS extra_columns,
       places <> list_sort(places) AS reordered, list_contains(names, 'created_at') AS sliceable
FROM placed"""

PARTITION_WITH_BUYERS = """
SELECT order_id, product_name, amount, name AS customer_name, email
FROM db_users, (FROM db_orders WHERE created_at::DATE = DATE '2024-12-01') WHERE id = user_id"""

PARTITION_REVENUE = f"""
SELECT dt, count(*) AS order_count, sum(parsed) AS total_revenue, count(*) - count(parsed) AS unusable_amounts
FROM (SELECT dt, {parse_amount_sql("amount")} AS parsed FROM raw_orders) GROUP BY ALL ORDER BY ALL"""

PARTITION_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, d::DATE AS dt, count(r.dt) AS row_count, row_count = 0 AS missing,
               row_count - count(DISTINCT r) FILTER (r.dt IS NOT NULL) AS repeated_rows,
               count(*) FILTER (r.dt > created_at::DATE) AS late_rows, max(r.dt - created_at::DATE)::INT AS max_lag_days
        FROM (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS d FROM {table})
        LEFT JOIN {table} r ON r.dt = d::DATE GROUP BY d"""
    for table in ("raw_orders", "raw_customers")
)

LAG_DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT DISTINCT '{table}' AS table_name, lag_days, count(*) OVER (PARTITION BY lag_days) AS records,
               cume_dist() OVER (ORDER BY lag_days) AS share_landed
        FROM (SELECT (dt - created_at::DATE)::INT AS lag_days FROM {table}) WHERE lag_days IS NOT NULL"""
    for table in ("raw_orders", "raw_customers")
)

ORDERS_OF_BOTH_SHOPS = f"""
SELECT 'raw_orders' AS origin, order_id, customer_id, NULL::VARCHAR AS product_name, {parse_amount_sql("o.amount")} AS amount,
       upper(trim(o.status, ' ')) AS status, created_at
FROM raw_orders o
UNION ALL
SELECT 'db_orders', order_id::VARCHAR, user_id::VARCHAR, product_name, amount::DOUBLE, upper(trim(status, ' ')),
       created_at
FROM db_orders"""

ERASED_CUSTOMERS = r"""
WITH active AS (
    SELECT customer_id FROM raw_customers WHERE dt >= DATE '2024-01-01'
    UNION SELECT customer_id FROM raw_orders WHERE dt >= DATE '2024-01-01'),
judged AS (
    SELECT c.*, dt < DATE '2024-01-01' AND a.customer_id IS NULL AS dormant
    FROM raw_customers c LEFT JOIN active a ON a.customer_id = c.customer_id)
SELECT * EXCLUDE (dormant) REPLACE (
    CASE WHEN NOT dormant OR email IS NULL THEN email
         WHEN regexp_matches(email, '(?s)@.*\.') THEN 'erased@erased.invalid' ELSE 'erased' END AS email,
    if(dormant AND first_name IS NOT NULL, 'erased', first_name) AS first_name,
    if(dormant AND last_name IS NOT NULL, 'erased', last_name) AS last_name)
FROM judged"""
