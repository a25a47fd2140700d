"""DuckDB reference SQL for the history queries, used by the tests to compute expected results."""

from smeltery.plans.sql import CLEANING_CTES, CUSTOMER_RECENCY

CUSTOMER_SNAPSHOT = f"""{CLEANING_CTES},
offers AS (
    FROM valid_customers WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, created_at::DATE ORDER BY {CUSTOMER_RECENCY}) = 1)
SELECT customer_id, lower(trim(o.email, ' ')) AS email, trim(o.first_name, ' ') AS first_name,
       trim(o.last_name, ' ') AS last_name, concat_ws(' ', o.first_name, o.last_name) AS full_name,
       created_at, updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM offers o
WHERE NOT EXISTS (
    FROM offers e WHERE e.customer_id = o.customer_id AND e.created_at < o.created_at
        AND e.updated_at >= o.updated_at)"""

_OBSERVED_CTE = f"""{CLEANING_CTES},
observed AS (
    SELECT customer_id, updated_at, max({{email: email, first_name: first_name, last_name: last_name}}) AS tracked
    FROM clean_customers WHERE updated_at IS NOT NULL GROUP BY ALL)"""

CUSTOMER_VERSIONS = f"""{_OBSERVED_CTE},
changes AS (
    FROM observed QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY updated_at))
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, tracked.email, tracked.first_name,
       tracked.last_name,
       updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY updated_at)"""

_COLUMN_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT customer_id, later.valid_from AS changed_at, '{name}' AS column_name, earlier.{name} AS old_value,
               later.{name} AS new_value
        FROM versions earlier JOIN versions later USING (customer_id)
        WHERE later.version_no = earlier.version_no + 1 AND earlier.{name} <> later.{name}"""
    for name in ("email", "first_name", "last_name")
)

CUSTOMER_CHANGES = f"WITH versions AS ({CUSTOMER_VERSIONS}) {_COLUMN_CHANGES_SQL}"

ORDER_VERSIONS = f"""{CLEANING_CTES},
observed AS (
    SELECT order_id, updated_at, max(struct_pack(status, customer_id, order_date_only := sold_on, amount)) AS tracked
    FROM valid_orders WHERE updated_at IS NOT NULL GROUP BY ALL),
changes AS (
    FROM observed QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY order_id ORDER BY updated_at))
SELECT order_id, (row_number() OVER in_time)::INT AS version_no, tracked.*, updated_at AS valid_from,
       lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at)"""

CUSTOMERS_AS_OF = f"""
SELECT as_of, versions.* EXCLUDE (version_no, is_current)
FROM (VALUES (TIMESTAMP '2024-01-01'), (TIMESTAMP '2024-07-01'), (TIMESTAMP '2024-12-01')) moments(as_of)
JOIN ({CUSTOMER_VERSIONS}) versions ON valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)"""

ORDERS_WITH_CUSTOMER_VERSION = f"""{_OBSERVED_CTE}
SELECT order_id, o.customer_id, created_at, tracked.email, tracked.first_name, tracked.last_name,
       c.updated_at AS customer_updated_at
FROM current_orders o LEFT JOIN observed c ON c.customer_id = o.customer_id AND c.updated_at <= o.created_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY c.updated_at DESC) = 1"""
