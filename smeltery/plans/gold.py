"""Gold layer: the customer mart and the daily sales mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.labels import (
    CANCELLED,
    DELIVERED,
    ORDER_STATUSES,
    activity_status,
    segment,
)
from smeltery.functions.measures import orders_in, revenue_in, moving_avg_revenue
from smeltery.operators.joins import lookup
from smeltery.operators.latest import sorted_aggregate


def with_customer_labels(totals: DataFrame, as_of: date) -> DataFrame:
    """Add customer_segment from total_orders, and customer_status from last_order_date_only."""
    return totals.withColumns(
        {
            "customer_segment": segment(F.col("total_orders")),
            "customer_status": activity_status(F.col("last_order_date_only"), as_of),
        }
    )


def customer_metrics(customers: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Compute order counts, value, first and last order, segment and activity status per silver customer row.

    Counts and values are 0 for customers without orders. The first and last order_date use string comparison.
    """
    totals = sorted_aggregate(
        orders,
        ["customer_id"],
        F.count("*").alias("total_orders"),
        *map(orders_in, (DELIVERED, CANCELLED)),
        F.sum("amount").alias("lifetime_value"),
        F.avg("amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("order_date_only").alias("last_order_date_only"),
    )
    profiles = customers.select(
        "customer_id", "email", "full_name", F.col("created_at").alias("customer_since")
    )
    return with_customer_labels(
        lookup(profiles, totals, ["customer_id"]).fillna(0), as_of
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders by day, newest first, with totals, status breakdown, moving averages and weekday.

    The moving averages cover the last 7 and 30 days that had sales. day_of_week_num is 0 for Sunday.
    """
    # Count distinct customers separately, or every other metric would be shuffled per customer and day, not per day.
    customer_counts = orders.groupBy(F.col("order_date_only").alias("day")).agg(
        F.count_distinct("customer_id").alias("unique_customers")
    )
    totals = orders.groupBy(F.col("order_date_only").alias("sales_date")).agg(
        F.count("*").alias("total_orders"),
        F.sum("amount").alias("total_revenue"),
        F.avg("amount").alias("avg_order_value"),
        F.min("amount").alias("min_order_value"),
        F.max("amount").alias("max_order_value"),
        *map(orders_in, ORDER_STATUSES),
        *map(revenue_in, (DELIVERED, CANCELLED)),
    )
    daily_metrics = totals.join(
        customer_counts, F.col("sales_date").eqNullSafe(F.col("day"))
    ).select(*totals.columns[:2], "unique_customers", *totals.columns[2:])
    return daily_metrics.withColumns(
        {
            **{
                f"revenue_{window_size}day_ma": moving_avg_revenue(window_size)
                for window_size in (7, 30)
            },
            "day_of_week": F.date_format("sales_date", "EEEE"),
            "day_of_week_num": (F.dayofweek("sales_date") - 1).cast("bigint"),
        }
    ).orderBy(F.desc("sales_date"))
