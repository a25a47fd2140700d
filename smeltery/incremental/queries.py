"""Predefined queries for incremental maintenance.

Queries with an `execution_date` build their tables in scratch space from earlier loads, then apply the remaining ones.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.dates import AS_OF_DATE, EXECUTION_DATE, ONE_DAY
from smeltery.incremental.drift import find_drifted_orders
from smeltery.incremental.marts import CustomerTotals, DailyTotals, Mart
from smeltery.incremental.orders import CurrentOrders
from smeltery.incremental.restatements import compute_revenue_by_load
from smeltery.incremental.retry import OrderRetryQueue
from smeltery.incremental.rollback import ReversibleOrders
from smeltery.plans.gold import with_customer_labels
from smeltery.plans.silver import count_customer_records, filter_by_accepted_customers
from smeltery.sources.tables import raw_customers, raw_orders, split_at
from smeltery.storage.scratch import materialize, scratch_dir


def orders_upsert_latest(
    spark: SparkSession, data_dir: str, *, execution_date: date = EXECUTION_DATE
) -> DataFrame:
    """Return one cleaned row per order of an accepted customer, after upserting two daily loads and then the rest."""
    accepted_customers = materialize(
        count_customer_records(raw_customers(spark, data_dir))
    )
    orders = CurrentOrders(spark, scratch_dir(spark, "orders"))
    for load in split_at(
        raw_orders(spark, data_dir),
        "dt",
        [execution_date + timedelta(days) for days in range(3)],
    ):
        orders.upsert(filter_by_accepted_customers(load, accepted_customers))
    return orders.read()


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    withdrawn_dates: tuple[date, ...] = (EXECUTION_DATE,),
) -> DataFrame:
    """Apply all loads, roll back those for `withdrawn_dates`, and label each order as kept, restored or removed."""
    landed_orders = raw_orders(spark, data_dir)
    orders = ReversibleOrders(spark, scratch_dir(spark, "orders"))
    orders.upsert(landed_orders)
    pre_rollback_version = orders.table.version
    orders.withdraw(withdrawn_dates, landed_orders)
    return orders.effects_since(pre_rollback_version)


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders left missing or stale by daily loads that filter by creation date."""
    return find_drifted_orders(raw_orders(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's change to each day's revenue, to explain differences from previously reported figures."""
    return compute_revenue_by_load(raw_orders(spark, data_dir))


def late_customer_retry(
    spark: SparkSession, data_dir: str, *, execution_date: date = EXECUTION_DATE
) -> DataFrame:
    """Return orders that landed before their customer, and how long each was held."""
    retry_queue = OrderRetryQueue(spark, scratch_dir(spark, "order_hold"))
    loads = (
        split_at(read(spark, data_dir), "dt", [execution_date])
        for read in (raw_customers, raw_orders)
    )
    for customers, orders in zip(*loads):
        retry_queue.run(customers, orders)
    return retry_queue.report()


def daily_sales_incremental_refresh(
    spark: SparkSession, data_dir: str, *, execution_date: date = EXECUTION_DATE
) -> DataFrame:
    """Return daily sales, refreshing only the dates affected by late-arriving or corrected orders."""
    return _refresh_and_read_mart(spark, data_dir, DailyTotals, execution_date)


def customer_metrics_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    execution_date: date = EXECUTION_DATE,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Return customer metrics, refreshing only the customers whose orders changed."""
    totals = _refresh_and_read_mart(spark, data_dir, CustomerTotals, execution_date)
    return with_customer_labels(
        totals.drop("delivered_orders", "cancelled_orders"), as_of
    )


def _refresh_and_read_mart(
    spark: SparkSession, data_dir: str, mart_cls: type[Mart], execution_date: date
) -> DataFrame:
    orders = CurrentOrders(spark, scratch_dir(spark, "orders"))
    mart = mart_cls(orders, scratch_dir(spark, "mart"))
    loads = split_at(
        raw_orders(spark, data_dir), "dt", [execution_date, execution_date + ONE_DAY]
    )
    for period, load in zip(("before", "on", "after"), loads):
        orders.apply_load(f"{period} {execution_date}", load)
        mart.refresh()
    return mart.read()
