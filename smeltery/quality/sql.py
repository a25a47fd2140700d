"""DuckDB reference SQL that produces the expected results of the data quality queries."""

from smeltery import schemas
from smeltery.incremental.sql import LATEST_ACCEPTED_ORDERS
from smeltery.plans.sql import (
    CLEANING_CTES,
    GOLD_CUSTOMER_METRICS,
    GOLD_DAILY_SALES,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
)

_STATUSES = "('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')"
_SEGMENTS = "('Never Ordered', 'One-Time Customer', 'Repeat Customer', 'VIP Customer')"
_ACTIVITY_STATUSES = "('Active', 'At Risk', 'Churned', 'Never Ordered')"


def _build_tests_sql(
    table: str,
    *,
    not_null: str,
    unique: str,
    accepted: dict[str, str] | None = None,
    parent: str = "",
) -> str:
    checks = [
        (column, "not_null", f"SELECT count(*) - count({column}) FROM {table}")
        for column in not_null.split()
    ]
    for column in unique.split():
        duplicates_sql = (
            f"SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1"
        )
        checks.append((column, "unique", f"SELECT count(*) FROM ({duplicates_sql})"))
    for column, values in (accepted or {}).items():
        invalid_count_sql = f"SELECT count(DISTINCT {column}) FROM {table} WHERE {column} NOT IN {values}"
        checks.append((column, "accepted_values", invalid_count_sql))
    if parent:
        orphan_count_sql = f"SELECT count(customer_id) FROM {table} ANTI JOIN {parent} USING (customer_id)"
        checks.append(("customer_id", "relationships", orphan_count_sql))
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test_name,
                   (SELECT count(*) FROM {table}) AS rows_checked, ({failure_count_sql}) AS failures"""
        for column, test, failure_count_sql in checks
    )


_RAW_CUSTOMER_TESTS = _build_tests_sql(
    "raw_customers", not_null="customer_id email", unique="customer_id"
)
_RAW_ORDER_TESTS = _build_tests_sql(
    "raw_orders",
    not_null="order_id customer_id order_date amount status",
    unique="order_id",
    accepted={"status": _STATUSES},
)
SOURCE_TEST_RESULTS = f"""
SELECT * EXCLUDE (rows_checked), failures = 0 AS passed FROM ({_RAW_CUSTOMER_TESTS} UNION ALL {_RAW_ORDER_TESTS})"""

_SILVER_CUSTOMER_TESTS = _build_tests_sql(
    "silver_customers",
    not_null="customer_id email first_name last_name full_name",
    unique="customer_id email",
)
_SILVER_ORDER_TESTS = _build_tests_sql(
    "silver_orders",
    not_null="order_id customer_id order_date order_date_only amount status",
    unique="order_id",
    accepted={"status": _STATUSES},
    parent="silver_customers",
)
SILVER_TEST_RESULTS = f"""
WITH silver_customers AS ({SILVER_CUSTOMERS}), silver_orders AS ({SILVER_ORDERS})
SELECT * EXCLUDE (rows_checked), failures = 0 AS passed
FROM ({_SILVER_CUSTOMER_TESTS} UNION ALL {_SILVER_ORDER_TESTS})"""

_CUSTOMER_MART_TESTS = _build_tests_sql(
    "gold_customer_metrics",
    not_null="""customer_id email full_name total_orders delivered_orders cancelled_orders lifetime_value
        avg_order_value customer_segment customer_status""",
    unique="customer_id",
    accepted={"customer_segment": _SEGMENTS, "customer_status": _ACTIVITY_STATUSES},
)
_DAILY_MART_TESTS = _build_tests_sql(
    "gold_daily_sales",
    not_null="""sales_date total_orders unique_customers total_revenue avg_order_value pending_orders processing_orders
        shipped_orders delivered_orders cancelled_orders delivered_revenue cancelled_revenue""",
    unique="sales_date",
)
GOLD_TEST_RESULTS = f"""
WITH gold_customer_metrics AS MATERIALIZED ({GOLD_CUSTOMER_METRICS}),
gold_daily_sales AS MATERIALIZED ({GOLD_DAILY_SALES})
SELECT *, failures = 0 AS passed FROM ({_CUSTOMER_MART_TESTS} UNION ALL {_DAILY_MART_TESTS})"""

_TESTABLE_COLUMNS = [
    (table, column)
    for table in ("raw_customers", "raw_orders", "db_users", "db_orders")
    for column in schemas.TABLES[table].names
]
_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS t, '{column}' AS c, {column}::VARCHAR AS v, count(*) AS n FROM {table} GROUP BY {column}"
    for table, column in _TESTABLE_COLUMNS
)
_RULE_FAILURE_CTES = """
runnable AS (
    FROM rules SEMI JOIN known ON t = table_name AND c = column_name
    WHERE test_name IN ('not_null', 'unique') OR test_name = 'accepted_values' AND accepted_values IS NOT NULL
       OR test_name = 'relationships' AND EXISTS (FROM known WHERE t = parent.table_name AND c = parent.column_name)),
counted AS (
    SELECT rule_id, coalesce(sum(CASE
               WHEN own.v IS NULL THEN own.n * (test_name = 'not_null')::INT
               WHEN test_name = 'unique' THEN (own.n > 1)::INT
               WHEN test_name = 'accepted_values' THEN (NOT list_contains(accepted_values, own.v))::INT
               WHEN test_name = 'relationships' AND above.v IS NULL THEN own.n END), 0)::BIGINT AS failures
    FROM runnable r
    LEFT JOIN cells own ON own.t = r.table_name AND own.c = r.column_name
    LEFT JOIN cells above ON above.t = r.parent.table_name AND above.c = r.parent.column_name AND above.v = own.v
    GROUP BY rule_id)"""
_OUTCOME = (
    "CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END"
)
RULE_OUTCOMES = f"""
WITH cells AS MATERIALIZED ({_VALUE_COUNTS}),
known(t, c) AS (VALUES {", ".join(map(str, _TESTABLE_COLUMNS))}),
rules AS (FROM test_rules), {_RULE_FAILURE_CTES}
SELECT rule_id, {_OUTCOME} AS outcome, failures FROM rules LEFT JOIN counted USING (rule_id)"""

_MODELS = {
    "silver_customers": ("raw_customers", SILVER_CUSTOMERS),
    "gold_customer_metrics": ("raw_customers", GOLD_CUSTOMER_METRICS),
    "silver_orders": ("raw_orders", SILVER_ORDERS),
    "gold_daily_sales": ("raw_orders", GOLD_DAILY_SALES),
}
# The zero-weight row ensures every column appears in the value counts, even when the model is empty.
_MODEL_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS t, c, v, sum(weight) AS n
        FROM (SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM ({model_sql}) UNION ALL BY NAME SELECT 0 AS weight)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (weight)))) GROUP BY c, v"""
    for model, (_, model_sql) in _MODELS.items()
)
_RULE_TARGETS = [
    (name, model)
    for model, (raw_table, _) in _MODELS.items()
    for name in (model, raw_table)
]
MODEL_RULE_OUTCOMES = f"""
WITH cells AS MATERIALIZED ({_MODEL_VALUE_COUNTS}),
known AS (SELECT DISTINCT t, c FROM cells),
aims(named, model) AS (VALUES {", ".join(map(str, _RULE_TARGETS))}),
rules AS (
    SELECT r.rule_id AS declared_id, r.rule_id || model AS rule_id, model AS table_name, column_name, test_name,
           accepted_values,
           {{table_name: regexp_replace(r.parent.table_name, '^raw_', 'silver_'), column_name: r.parent.column_name}}
               AS parent
    FROM test_rules r JOIN aims ON named = r.table_name), {_RULE_FAILURE_CTES}
SELECT declared_id AS rule_id, table_name AS model, if(c IS NULL, 'absent', {_OUTCOME}) AS outcome, failures
FROM rules LEFT JOIN counted USING (rule_id) LEFT JOIN known ON t = table_name AND c = column_name"""

ROWS_WITH_NULLS = " UNION ALL ".join(
    f"SELECT '{column}' AS failed_column, * FROM raw_orders WHERE {column} IS NULL"
    for column in ("order_id", "customer_id", "order_date", "amount", "status")
)

DUPLICATE_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {value_expr} AS tested_value, count(*) AS n_records,
               count(DISTINCT row({", ".join(record_columns)})) AS n_versions, min(dt) AS first_dt, max(dt) AS last_dt
        FROM {table} WHERE {column} IS NOT NULL GROUP BY 3 HAVING count(*) > 1"""
    for table, record_columns, column, value_expr in (
        ("raw_customers", schemas.CUSTOMER_COLUMNS, "customer_id", "customer_id"),
        ("raw_customers", schemas.CUSTOMER_COLUMNS, "email", "lower(trim(email, ' '))"),
        ("raw_orders", schemas.ORDER_COLUMNS, "order_id", "order_id"),
    )
)

UNACCEPTED_STATUSES = f"""
SELECT status, count(*) AS n_records, upper(trim(status, ' ')) AS cleaned_status,
       cleaned_status IN {_STATUSES} AS fixed_by_cleaning, min(dt) AS first_dt, max(dt) AS last_dt
FROM raw_orders WHERE status NOT IN {_STATUSES} GROUP BY status"""

MISSING_CUSTOMERS = f"""{CLEANING_CTES}
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'rejected' ELSE 'unknown' END AS reason,
       count(*) AS n_records, count(DISTINCT order_id) AS n_orders, min(dt) AS first_dt, max(dt) AS last_dt
FROM raw_orders ANTI JOIN valid_customers USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY customer_id"""

REJECTED_CUSTOMERS = r"""
SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer_id' WHEN email IS NULL THEN 'null_email'
               WHEN NOT regexp_matches(email, '(?s)@.*\.') THEN 'invalid_email'
               WHEN first_name IS NULL THEN 'null_first_name' WHEN last_name IS NULL THEN 'null_last_name'
          END AS reject_reason
FROM raw_customers WHERE reject_reason IS NOT NULL"""

REJECTED_ORDERS = f"""{CLEANING_CTES}
FROM (
    SELECT order_id, customer_id, order_date, quantity, raw_amount AS amount, raw_status AS status, created_at,
           updated_at, dt,
           CASE WHEN order_id IS NULL THEN 'null_order_id' WHEN customer_id IS NULL THEN 'null_customer_id'
                WHEN order_date IS NULL THEN 'null_order_date' WHEN sold_on IS NULL THEN 'bad_order_date'
                WHEN raw_amount IS NULL THEN 'null_amount' WHEN o.amount IS NULL THEN 'bad_amount'
                WHEN o.amount <= 0 THEN 'non_positive_amount' WHEN raw_status IS NULL THEN 'null_status'
                WHEN customer_id NOT IN (SELECT customer_id FROM valid_customers) THEN 'unknown_customer'
           END AS reject_reason
    FROM typed_orders o)
WHERE reject_reason IS NOT NULL"""

RECONCILIATION = f"""{CLEANING_CTES},
weighted AS (
    SELECT dt, is_valid, if(is_valid, amount, 0) AS amount,
           (SELECT count(*) FROM valid_customers c WHERE c.customer_id = o.customer_id) * is_valid::INT AS copies
    FROM judged_orders o)
SELECT dt, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND copies = 0) AS orphan_rows, count(*) FILTER (copies > 0) AS accepted_rows,
       sum(copies)::BIGINT AS silver_rows, sum(if(copies = 0, amount, 0)) AS orphan_amount,
       sum(if(copies > 0, amount, 0)) AS accepted_amount, sum(copies * amount) AS silver_amount
FROM weighted GROUP BY dt"""

SALES_INFLATION = f"""{CLEANING_CTES},
mart AS (SELECT sold_on, count(*) AS orders, sum(amount) AS revenue FROM clean_orders GROUP BY ALL),
accepted AS (
    SELECT sold_on, sum(amount) AS revenue FROM valid_orders SEMI JOIN valid_customers USING (customer_id)
    GROUP BY ALL),
actual AS (
    SELECT order_date_only AS sold_on, count(*) AS orders, sum(amount) AS revenue FROM ({LATEST_ACCEPTED_ORDERS})
    GROUP BY ALL)
SELECT sold_on AS sales_date, mart.orders AS mart_orders, mart.revenue AS mart_revenue,
       ifnull(actual.orders, 0) AS actual_orders, ifnull(actual.revenue, 0) AS actual_revenue,
       accepted.revenue - actual_revenue AS repeated_order_revenue,
       mart.revenue - accepted.revenue AS repeated_customer_revenue
FROM mart JOIN accepted USING (sold_on) LEFT JOIN actual USING (sold_on)"""

QUALITY_GATE_RESULTS = f"""{CLEANING_CTES}
SELECT dt, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       invalid_rows * 10 <= raw_rows AS published,
       if(published, raw_rows - invalid_rows, 0) AS published_rows,
       if(published, sum(amount) FILTER (is_valid), 0) AS published_amount
FROM judged_orders GROUP BY dt"""

TEXT_PROFILE = " UNION ALL ".join(
    f"""(WITH cells AS (SELECT {column} AS v FROM {table}),
         commonest AS (SELECT v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1)
         SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                count(*) - count(v) AS null_count, count(*) FILTER (regexp_full_match(v, ' *')) AS blank_count,
                count(*) FILTER (NOT regexp_full_match(v, ' *') AND (v LIKE ' %' OR v LIKE '% ')) AS padded_count,
                count(DISTINCT v) AS distinct_count, min(length(v))::INT AS min_length,
                max(length(v))::INT AS max_length,
                (SELECT v FROM commonest) AS top_value, (SELECT n FROM commonest) AS top_count
         FROM cells)"""
    for table, columns in (
        ("raw_orders", "order_id customer_id order_date quantity amount status"),
        ("raw_customers", "customer_id email first_name last_name"),
    )
    for column in columns.split()
)
