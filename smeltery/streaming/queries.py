"""Query entry points for the streaming jobs.

Each replays entire input tables through its job in several batches, restarting the job between batches, and
returns the job's output from scratch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.tables import raw_customers, raw_orders, read_table
from smeltery.storage.scratch import scratch_dir
from smeltery.streaming.landing import DeduplicateOrders, LandOrderLines
from smeltery.streaming.monitor import MonitorOrderQuality
from smeltery.streaming.replay import replay
from smeltery.streaming.sales import CloseSalesDays, TrackDailySales
from smeltery.streaming.signups import MatchSignups
from smeltery.streaming.tables import (
    TrackCustomerHistory,
    CustomerTotalsProcessor,
    UpsertOrders,
)


def stream_ingest_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order export line exactly once, partitioned by creation date."""
    job = LandOrderLines(spark, scratch_dir(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "order_csv_lines"), clock="line_id")


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order records, dropping redelivered duplicates."""
    return replay(
        DeduplicateOrders(spark, scratch_dir(spark, "stream")),
        raw_orders(spark, data_dir),
    )


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned row for each order with a valid customer."""
    job = UpsertOrders(
        spark, scratch_dir(spark, "stream"), raw_customers(spark, data_dir)
    )
    return replay(job, raw_orders(spark, data_dir))


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from customer records that may arrive out of order."""
    job = TrackCustomerHistory(spark, scratch_dir(spark, "stream"))
    return replay(job, raw_customers(spark, data_dir)).drop("version_no", "is_current")


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts, lifetime value and segment per customer, using the latest version of each order."""
    return replay(
        CustomerTotalsProcessor(spark, scratch_dir(spark, "stream")),
        raw_orders(spark, data_dir),
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales metrics, attributing each record to its event date no matter how late it arrives."""
    job = TrackDailySales(
        spark, scratch_dir(spark, "stream"), raw_customers(spark, data_dir)
    )
    return replay(job, raw_orders(spark, data_dir))


def stream_daily_close(
    spark: SparkSession, data_dir: str, *, allowance_days: int = 3
) -> DataFrame:
    """Compute each day's on-time totals, finalized at the daily close, and report orders that arrived after it."""
    job = CloseSalesDays(
        spark, scratch_dir(spark, "stream"), allowance_days=allowance_days
    )
    return replay(job, raw_orders(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid order records per 24-hour sliding window, with an alert when they exceed 10%."""
    return replay(
        MonitorOrderQuality(spark, scratch_dir(spark, "stream")),
        raw_orders(spark, data_dir),
    )


def stream_signup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sign-up with the orders placed in its first 24 hours."""
    job = MatchSignups(spark, scratch_dir(spark, "stream"))
    return replay(job, raw_customers(spark, data_dir), raw_orders(spark, data_dir))
