"""Predefined queries for identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.identity import duplicates, golden
from smeltery.ingest.job import with_timestamps
from smeltery.plans.current import read_current_orders
from smeltery.sources.csv_exports import read_records
from smeltery.sources.tables import raw_customers, read_table


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: customers with the same name and emails at edit distance 1."""
    return duplicates.find_mistyped_registrations(raw_customers(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked, directly or transitively, by current or past emails."""
    return duplicates.cluster_by_shared_email(raw_customers(spark, data_dir))


def customer_golden_records(
    spark: SparkSession,
    data_dir: str,
    *,
    placeholders: tuple[str, ...] = golden.PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Return one golden record per person by fuzzy matching names and emails across both shops and the exports."""
    return golden.build_golden_records(
        _load_resolved_records(spark, data_dir, placeholders)
    )


def customer_account_links(
    spark: SparkSession,
    data_dir: str,
    *,
    placeholders: tuple[str, ...] = golden.PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Map every account in either shop to its person_id, for joining orders to golden records."""
    return (
        _load_resolved_records(spark, data_dir, placeholders)
        .select("account", "person_id")
        .distinct()
    )


def person_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    *,
    placeholders: tuple[str, ...] = golden.PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Return each person's order counts and lifetime value across all their accounts in both shops."""
    order_dfs = read_current_orders(spark, data_dir), read_table(
        spark, data_dir, "db_orders"
    )
    return golden.compute_person_lifetime_value(
        customer_account_links(spark, data_dir, placeholders=placeholders), *order_dfs
    )


def _load_resolved_records(
    spark: SparkSession, data_dir: str, placeholders: tuple[str, ...]
) -> DataFrame:
    csv_lines = read_table(spark, data_dir, "customer_csv_lines")
    exported_customers = with_timestamps(
        read_records(csv_lines, schemas.CUSTOMER_COLUMNS)
    )
    users = read_table(spark, data_dir, "db_users")
    return golden.with_person_id(
        golden.build_person_records(
            raw_customers(spark, data_dir), exported_customers, users, placeholders
        )
    )
