"""Predefined ingestion queries. Each writes its input to scratch storage and returns the data read back."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import schemas
from smeltery.dates import EXECUTION_DATE, ONE_DAY
from smeltery.ingest import audit, landing
from smeltery.ingest.accounting import ReconciledLanding
from smeltery.ingest.backfill import backfill
from smeltery.ingest.erasure import erase_dormant_customers
from smeltery.ingest.job import read_landed, run_ingestion, with_timestamps
from smeltery.operators.joins import union_with_labels
from smeltery.session import run_concurrently
from smeltery.sources import external
from smeltery.sources.csv_exports import read_records
from smeltery.sources.tables import read_table, table_path
from smeltery.storage import files
from smeltery.storage.scratch import scratch_dir
from smeltery.storage.table import create_scratch_table

EXPORT_COLUMNS = {
    "order_csv_lines": schemas.ORDER_COLUMNS,
    "customer_csv_lines": schemas.CUSTOMER_COLUMNS,
}
LANDED_TABLES = ("raw_orders", "raw_customers")


def ingest_csv_accounting(
    spark: SparkSession, data_dir: str, *, zoned_timestamps: bool = True
) -> DataFrame:
    """Ingest the user exports for all dates and list every record as landed or as quarantined with a reason."""
    users = ReconciledLanding(
        spark,
        scratch_dir(spark, "users"),
        schemas.USER_COLUMNS,
        "created_at",
        zoned_timestamps,
    )
    users.take_archive(read_table(spark, data_dir, "user_csv_files"))
    return users.account().drop("status")


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition inventory of external tables registered before their latest partition was written."""
    tables = external.landing_tables(scratch_dir(spark, "landing"))
    database = external.create_scratch_database(spark)
    raw_dfs = {
        table.name: read_table(spark, data_dir, f"raw_{table.name}") for table in tables
    }

    def write_partitions(table: external.TableDeclaration, latest: bool) -> None:
        df = raw_dfs[table.name]
        is_latest = F.col("dt") == df.select(F.max("dt")).scalar()
        files.partitioned(df.where(is_latest if latest else ~is_latest), "dt").mode(
            "append"
        ).parquet(table.location)

    run_concurrently(
        spark, *(partial(write_partitions, table, latest=False) for table in tables)
    )
    external.require_declared(external.declare_tables(spark, database, tables))
    run_concurrently(
        spark, *(partial(write_partitions, table, latest=True) for table in tables)
    )
    inventories = {
        name: landing.build_partition_inventory(
            external.read_declared(spark, database, name), key
        )
        for name, key in (("customers", "customer_id"), ("orders", "order_id"))
    }
    return union_with_labels("table_name", inventories)


def ingest_timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported orders per date that would be lost to timestamp parsing or the daily date filter."""
    return audit.count_timestamp_losses(read_table(spark, data_dir, "order_csv_lines"))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed export lines with their rejection reasons."""
    malformed = {
        name: audit.find_malformed_lines(read_table(spark, data_dir, name))
        for name in EXPORT_COLUMNS
    }
    quarantine = create_scratch_table(spark, "quarantine")
    quarantine.replace(union_with_labels("table_name", malformed))
    return quarantine.read()


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns for every header in the exports."""
    drift = {
        name: audit.detect_header_drift(read_table(spark, data_dir, name), expected)
        for name, expected in EXPORT_COLUMNS.items()
    }
    return union_with_labels("table_name", drift)


def partition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue per partition date, directly from the raw table."""
    return landing.compute_partition_revenue(read_table(spark, data_dir, "raw_orders"))


def partition_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing loads, duplicate loads and late-arriving records per day for both landed tables."""
    reports = {
        name: landing.check_partition_completeness(read_table(spark, data_dir, name))
        for name in LANDED_TABLES
    }
    return union_with_labels("table_name", reports)


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of ingestion lag in days, which shows how long a date's metrics keep changing."""
    reports = {
        name: landing.compute_lag_distribution(read_table(spark, data_dir, name))
        for name in LANDED_TABLES
    }
    return union_with_labels("table_name", reports)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed orders, dropping duplicates left by reruns, and report the rows removed per partition."""
    folder = scratch_dir(spark, "orders")
    files.partitioned(read_table(spark, data_dir, "raw_orders"), "dt").mode(
        "append"
    ).parquet(folder)
    return landing.compact(spark, folder, schema=schemas.RAW_ORDERS)


def orders_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both shops' orders into one schema, tagging each row with its origin."""
    return landing.union_shop_orders(
        *(read_table(spark, data_dir, name) for name in ("raw_orders", "db_orders"))
    )
