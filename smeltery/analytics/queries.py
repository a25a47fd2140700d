"""Query entry points for the reports. Unless noted otherwise, queries use only the latest version of each order."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.analytics import customers, estimates, order_flow, products, sales
from smeltery.dates import AS_OF_DATE, REPORT_YEAR, year_range
from smeltery.plans.current import read_current_orders
from smeltery.plans.silver import valid_customer_ids, valid_orders
from smeltery.session import run_concurrently
from smeltery.sources.tables import raw_customers, raw_orders, read_table, table_path
from smeltery.storage.scratch import scratch_dir
from smeltery.storage.table import create_scratch_table


def segment_status_matrix(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return customer counts and lifetime value for every combination of segment and activity status."""
    customer_ids = valid_customer_ids(raw_customers(spark, data_dir))
    return customers.segment_status_matrix(
        read_current_orders(spark, data_dir), customer_ids, as_of
    )


def customer_status_migration(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count customer transitions among Active, At Risk and Churned between consecutive month ends."""
    return customers.count_status_migrations(read_current_orders(spark, data_dir), year)


def rolling_active_customers(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return exact daily counts of Active, At Risk and Churned customers for a year."""
    return customers.count_daily_statuses(
        read_current_orders(spark, data_dir), *year_range(year)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by month of first order."""
    return customers.cohort_retention(read_current_orders(spark, data_dir))


def rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_current_orders(spark, data_dir), as_of)


def lifetime_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into lifetime value deciles and compute each decile's revenue share."""
    return customers.compute_value_deciles(read_current_orders(spark, data_dir))


def top_customers_by_month(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each month's top customers by revenue, with their share of monthly revenue."""
    customer_ids = valid_customer_ids(raw_customers(spark, data_dir))
    return customers.top_customers_by_month(
        read_current_orders(spark, data_dir), customer_ids, places
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders by date, adding days since the previous order and running lifetime value."""
    return customers.build_order_sequence(read_current_orders(spark, data_dir))


def daily_sales_calendar(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return daily sales for a year and the prior year, with moving averages and revenue from 52 weeks earlier."""
    return sales.build_sales_calendar(
        read_current_orders(spark, data_dir), date(year - 1, 1, 1), date(year, 12, 31)
    )


def sales_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by week, month, quarter and year, with exact distinct customers and prior-period revenue."""
    return sales.aggregate_sales_by_period(read_current_orders(spark, data_dir))


def new_vs_returning_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily customer counts and revenue by new, returning and reactivated buyers."""
    return sales.aggregate_new_vs_returning(read_current_orders(spark, data_dir))


def revenue_anomaly_days(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Classify each day's revenue in a year as high, low or normal against the baseline for that weekday."""
    return sales.detect_revenue_anomalies(
        read_current_orders(spark, data_dir), *year_range(year)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of order status transitions, using all raw order versions."""
    return order_flow.compute_status_transitions(raw_orders(spark, data_dir))


def order_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probabilities of eventual delivery and cancellation per status, using all raw order versions."""
    return order_flow.compute_outcome_probabilities(raw_orders(spark, data_dir))


def open_order_backlog(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count daily pending, processing and shipped orders and how many are stalled, using all raw order versions."""
    return order_flow.compute_open_backlog(
        raw_orders(spark, data_dir), *year_range(year)
    )


def double_submitted_orders(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 600
) -> DataFrame:
    """Find likely duplicate orders submitted under different ids, which inflate revenue."""
    return order_flow.find_duplicate_submissions(
        read_current_orders(spark, data_dir), within_seconds
    )


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the second shop's monthly sales per product, including revenue from currently active users."""
    return products.aggregate_monthly_sales(
        read_table(spark, data_dir, "db_orders"),
        read_table(spark, data_dir, "db_users"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same users of the second shop, with each pair's lift."""
    return products.find_co_purchased_products(read_table(spark, data_dir, "db_orders"))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, month and year from stored daily sketches of all valid order records."""
    sketch_table = create_scratch_table(spark, "customer_sketches")
    sketch_table.replace(
        estimates.build_daily_customer_sketches(
            valid_orders(raw_orders(spark, data_dir))
        )
    )
    return estimates.unique_customers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's median, 90th and 99th percentile order value."""
    return estimates.estimate_order_value_quantiles(
        read_current_orders(spark, data_dir)
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer ids in the raw orders without computing a count for every id."""
    return estimates.find_heavy_hitter_customers(raw_orders(spark, data_dir))


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown customer ids in the raw orders with a Bloom filter, as a cheap early referential integrity check."""
    return estimates.find_orphan_customer_ids(
        raw_orders(spark, data_dir), valid_customer_ids(raw_customers(spark, data_dir))
    )


def dev_customer_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = 1,
    sample_dir: str = "",
) -> DataFrame:
    """Write a deterministic sample of customers, with all their records and orders, as a small data folder."""
    sample_dir = sample_dir or scratch_dir(spark, "sample")
    is_sampled = estimates.in_sample(F.col("customer_id"), fraction, seed)

    def write_sample(table_name: str) -> None:
        read_table(spark, data_dir, table_name).where(is_sampled).write.parquet(
            table_path(sample_dir, table_name)
        )

    run_concurrently(
        spark,
        partial(write_sample, "raw_customers"),
        partial(write_sample, "raw_orders"),
    )
    return estimates.count_rows_per_customer(
        raw_customers(spark, sample_dir), raw_orders(spark, sample_dir)
    )
