"""Predefined data quality queries.

The test suites store their results and return them even when tests fail; failures are signalled with a
`DataTestsFailed` warning, which `warnings.simplefilter("error", DataTestsFailed)` turns into an exception.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.dates import AS_OF_DATE
from smeltery.functions.text import trimmed_lower
from smeltery.operators.joins import union_with_labels
from smeltery.plans.warehouse import LAYERS, RunConfig, Warehouse
from smeltery.quality import failures, rejects
from smeltery.quality.checks import DataTest, NotNull
from smeltery.quality.inflation import sales_inflation
from smeltery.quality.profile import profile_text_columns
from smeltery.quality.runner import run_layer_rules, run_rules, run_warehouse_tests
from smeltery.quality.suites import GOLD_TESTS, SILVER_TESTS, SOURCE_TESTS
from smeltery.sources.tables import raw_customers, raw_orders, read_table
from smeltery.storage.table import create_scratch_table

TESTABLE_TABLES = ("raw_customers", "raw_orders", "db_users", "db_orders")


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten tests declared on the raw customers and orders and return the results."""
    return _build_and_test(spark, data_dir, [], SOURCE_TESTS).drop("rows_checked")


def silver_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen tests declared on the cleaned customers and orders and return the results."""
    return _build_and_test(spark, data_dir, ["bronze", "silver"], SILVER_TESTS).drop(
        "rows_checked"
    )


def gold_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twenty-six tests declared on the two marts and return the results."""
    return _build_and_test(spark, data_dir, LAYERS, GOLD_TESTS)


def configured_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every rule in the test_rules table, which lets users add tests without code changes."""
    tables = {name: read_table(spark, data_dir, name) for name in TESTABLE_TABLES}
    return run_rules(
        read_table(spark, data_dir, "test_rules"),
        tables,
        create_scratch_table(spark, "rule_results"),
    )


def layer_rule_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run test_rules on the silver and gold models to show which source failures remain after cleaning."""
    warehouse = Warehouse.over(spark, data_dir)
    warehouse.build(run=RunConfig(as_of=AS_OF_DATE)).raise_for_failures()
    report = run_layer_rules(warehouse, read_table(spark, data_dir, "test_rules"))
    report.warn_of_failures()
    return report.results


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order rows that fail each not-null test."""
    columns = [
        test.column
        for test in SOURCE_TESTS
        if isinstance(test, NotNull) and test.table == "raw_orders"
    ]
    return failures.find_rows_with_nulls(raw_orders(spark, data_dir), columns)


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs and emails in the raw data, distinguishing reloaded records from differing ones."""
    keys = {
        "raw_customers": {
            "customer_id": F.col("customer_id"),
            "email": trimmed_lower("email"),
        },
        "raw_orders": {"order_id": F.col("order_id")},
    }
    duplicates = {
        name: failures.find_duplicate_values(
            read_table(spark, data_dir, name), keys[name]
        )
        for name in keys
    }
    return union_with_labels("table_name", duplicates)


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order statuses outside the accepted set, flagging those that cleaning fixes."""
    return failures.find_unaccepted_statuses(raw_orders(spark, data_dir))


def relationship_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs referenced by raw orders but missing from the cleaned customers, with the reason."""
    return failures.find_missing_customers(
        raw_orders(spark, data_dir), raw_customers(spark, data_dir)
    )


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the customer records that cleaning discards, each with its reason."""
    return _quarantine(rejects.rejected_customers(raw_customers(spark, data_dir)))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the order records that cleaning discards, each with its reason."""
    return _quarantine(
        rejects.rejected_orders(
            raw_orders(spark, data_dir), raw_customers(spark, data_dir)
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order rows against silver for each load."""
    return rejects.reconcile(
        raw_orders(spark, data_dir), raw_customers(spark, data_dir)
    )


def daily_sales_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the sales mart's daily revenue comes from duplicate orders and duplicate customers."""
    return sales_inflation(raw_orders(spark, data_dir), raw_customers(spark, data_dir))


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's cleaned orders unless more than 10% of that day's load is invalid."""
    published_table, quarantine_table = (
        create_scratch_table(spark, name, cluster_by="dt")
        for name in ("published", "quarantine")
    )
    return rejects.publish_passing_loads(
        raw_orders(spark, data_dir), published_table, quarantine_table
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the two raw tables."""
    profiles = {
        name: profile_text_columns(read_table(spark, data_dir, name))
        for name in ("raw_orders", "raw_customers")
    }
    return union_with_labels("table_name", profiles)


def _build_and_test(
    spark: SparkSession, data_dir: str, layers: Sequence[str], tests: Sequence[DataTest]
) -> DataFrame:
    warehouse = Warehouse.over(spark, data_dir)
    warehouse.build(layers, RunConfig(as_of=AS_OF_DATE)).raise_for_failures()
    report = run_warehouse_tests(warehouse, tests)
    report.warn_of_failures()
    return report.results


def _quarantine(rejected_df: DataFrame) -> DataFrame:
    table = create_scratch_table(rejected_df.sparkSession, "quarantine")
    table.replace(rejected_df)
    return table.read()
