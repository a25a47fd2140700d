"""Data quality test suites for each layer of the warehouse."""

from smeltery.functions.labels import ACTIVITY_STATUSES, ORDER_STATUSES, SEGMENTS
from smeltery.quality.checks import (
    AcceptedValues,
    DataTest,
    NotNull,
    Relationships,
    Unique,
)


def not_null_tests(table: str, *columns: str) -> list[DataTest]:
    return [NotNull(table, column) for column in columns]


def primary_key_tests(table: str, column: str) -> list[DataTest]:
    return [Unique(table, column), NotNull(table, column)]


SOURCE_TESTS = (
    *primary_key_tests("raw_customers", "customer_id"),
    *not_null_tests("raw_customers", "email"),
    *primary_key_tests("raw_orders", "order_id"),
    *not_null_tests("raw_orders", "customer_id", "order_date", "amount", "status"),
    AcceptedValues("raw_orders", "status", ORDER_STATUSES),
)

SILVER_TESTS = (
    *primary_key_tests("silver_customers", "customer_id"),
    *primary_key_tests("silver_customers", "email"),
    *not_null_tests("silver_customers", "first_name", "last_name", "full_name"),
    *primary_key_tests("silver_orders", "order_id"),
    *not_null_tests(
        "silver_orders",
        "customer_id",
        "order_date",
        "order_date_only",
        "amount",
        "status",
    ),
    Relationships("silver_orders", "customer_id", "silver_customers", "customer_id"),
    AcceptedValues("silver_orders", "status", ORDER_STATUSES),
)

GOLD_TESTS = (
    *primary_key_tests("gold_customer_metrics", "customer_id"),
    *not_null_tests(
        "gold_customer_metrics",
        "email",
        "full_name",
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
    ),
    *not_null_tests(
        "gold_customer_metrics",
        "lifetime_value",
        "avg_order_value",
        "customer_segment",
        "customer_status",
    ),
    AcceptedValues("gold_customer_metrics", "customer_segment", SEGMENTS),
    AcceptedValues("gold_customer_metrics", "customer_status", ACTIVITY_STATUSES),
    *primary_key_tests("gold_daily_sales", "sales_date"),
    *not_null_tests(
        "gold_daily_sales",
        "total_orders",
        "unique_customers",
        "total_revenue",
        "avg_order_value",
    ),
    *not_null_tests(
        "gold_daily_sales", *(f"{status.lower()}_orders" for status in ORDER_STATUSES)
    ),
    *not_null_tests("gold_daily_sales", "delivered_revenue", "cancelled_revenue"),
)

KEY_TESTS = (
    *primary_key_tests("silver_customers", "customer_id"),
    *primary_key_tests("silver_orders", "order_id"),
    *primary_key_tests("gold_customer_metrics", "customer_id"),
    *primary_key_tests("gold_daily_sales", "sales_date"),
)

SUITES = {"source": SOURCE_TESTS, "silver": SILVER_TESTS, "gold": GOLD_TESTS}
TESTED_TABLES = sorted({test.table for suite in SUITES.values() for test in suite})
