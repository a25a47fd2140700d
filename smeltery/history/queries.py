"""Built-in queries for customer and order history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.dates import EXECUTION_DATE, ONE_DAY
from smeltery.history.snapshot import METADATA_COLUMNS, snapshot_customers
from smeltery.history.versions import (
    CUSTOMER_HISTORY,
    ORDER_HISTORY,
    get_versions_as_of,
)
from smeltery.operators.as_of import as_of_join
from smeltery.plans import bronze
from smeltery.plans.current import read_current_orders
from smeltery.plans.silver import clean_customers, valid_orders
from smeltery.sources.tables import raw_customers, raw_orders, split_at
from smeltery.storage.table import create_scratch_table

AS_OF_DATES = (date(2024, 1, 1), date(2024, 7, 1), date(2024, 12, 1))


def customers_snapshot(
    spark: SparkSession, data_dir: str, *, execution_date: date = EXECUTION_DATE
) -> DataFrame:
    """Build the customer snapshot with one run per creation date: those before `execution_date`, then the rest."""
    customers = bronze.project("customers", raw_customers(spark, data_dir))
    history = create_scratch_table(spark, "customers_snapshot")
    snapshot_customers(customers, history, date.min, execution_date - ONE_DAY)
    snapshot_customers(customers, history, execution_date, date.max)
    return history.read().drop(*METADATA_COLUMNS)


def customer_history_by_update(
    spark: SparkSession, data_dir: str, *, execution_date: date = EXECUTION_DATE
) -> DataFrame:
    """Return each customer's versions in update order, merging the loads in two batches split at `execution_date`."""
    table = create_scratch_table(spark, "customer_history")
    for batch in split_at(raw_customers(spark, data_dir), "dt", [execution_date]):
        CUSTOMER_HISTORY.merge(table, clean_customers(batch))
    return CUSTOMER_HISTORY.versions(table.read())


def customers_as_of(
    spark: SparkSession, data_dir: str, *, moments: Sequence[date] = AS_OF_DATES
) -> DataFrame:
    """Return every customer's email and name as of each date in `moments`."""
    timeline = CUSTOMER_HISTORY.timeline(
        clean_customers(raw_customers(spark, data_dir))
    )
    return get_versions_as_of(
        CUSTOMER_HISTORY.versions(timeline).drop("version_no", "is_current"), moments
    )


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of customer email and name changes, with timestamps and old and new values."""
    return CUSTOMER_HISTORY.changes(clean_customers(raw_customers(spark, data_dir)))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each order's status, customer, date and amount, which upserts overwrite."""
    return ORDER_HISTORY.versions(
        ORDER_HISTORY.timeline(valid_orders(raw_orders(spark, data_dir)))
    )


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's email and name as of the order's creation time."""
    orders = read_current_orders(spark, data_dir).select(
        "order_id", "customer_id", "created_at"
    )
    customer_updates = CUSTOMER_HISTORY.observations(
        clean_customers(raw_customers(spark, data_dir))
    )
    return as_of_join(
        orders,
        customer_updates.withColumnRenamed("updated_at", "customer_updated_at"),
        ["customer_id"],
        event_id="order_id",
        event_time="created_at",
        version_time="customer_updated_at",
    )
