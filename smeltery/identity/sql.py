"""Brute-force DuckDB SQL versions of the exact identity queries, used as reference implementations in tests."""

from smeltery.plans.sql import CLEANING_CTES, CUSTOMER_RECENCY

# DuckDB's levenshtein counts bytes, so check edit distance 1 by comparing the prefix and suffix around each position.
MISTYPED_REGISTRATIONS = f"""{CLEANING_CTES},
latest AS (FROM valid_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_RECENCY}) = 1),
people AS (
    SELECT customer_id, lower(trim(email, ' ')) AS address,
           [lower(trim(first_name, ' ')), lower(trim(last_name, ' '))] AS name
    FROM latest)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.address AS email_a, b.address AS email_b
FROM people a JOIN people b ON a.name = b.name AND a.customer_id < b.customer_id AND a.address <> b.address
WHERE list_bool_or([
    left(a.address, i) = left(b.address, i) AND (
        substr(a.address, i + 2) IN (substr(b.address, i + 2), substr(b.address, i + 1))
        OR substr(a.address, i + 1) = substr(b.address, i + 2))
    FOR i IN range(length(a.address) + 1)])"""

EMAIL_CLUSTERS = f"""
WITH RECURSIVE held AS ({CLEANING_CTES} SELECT DISTINCT customer_id, email FROM clean_customers),
telling AS (FROM held QUALIFY count(*) OVER (PARTITION BY email) <= 50),
links AS (SELECT a.customer_id AS near, b.customer_id AS far FROM telling a JOIN telling b USING (email)),
reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM held UNION SELECT customer_id, far FROM reach JOIN links ON near = member)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customer_id"""
