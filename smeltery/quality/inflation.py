"""Measure how much duplicate records in silver inflate the daily sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.plans.current import get_latest_versions, valid_order_versions
from smeltery.plans.silver import count_customer_records

_EXCESS_REVENUE_COLUMNS = ("repeated_order_revenue", "repeated_customer_revenue")


def sales_inflation(raw_orders_df: DataFrame, raw_customers_df: DataFrame) -> DataFrame:
    """Compare the mart's orders and revenue with deduplicated totals per sales_date, splitting the excess by cause.

    mart_revenue is the sum of actual_revenue, repeated_order_revenue (superseded versions and duplicate orders) and
    repeated_customer_revenue (join fan-out from customers with multiple silver rows).
    """
    accepted_df = lookup(
        valid_order_versions(raw_orders_df),
        count_customer_records(raw_customers_df),
        ["customer_id"],
        "inner",
    )
    sales_date = F.col("order_date_only").alias("sales_date")
    amount = F.col("parsed_amount")
    copies = F.col("copies")
    mart_df = accepted_df.groupBy(sales_date).agg(
        F.sum(copies).alias("mart_orders"),
        F.sum(amount * copies).alias("mart_revenue"),
        F.sum(amount).alias("accepted_revenue"),
        F.sum(amount * (copies - 1)).alias("repeated_customer_revenue"),
    )
    actual_aggs = F.count("*").alias("actual_orders"), F.sum(amount).alias(
        "actual_revenue"
    )
    actual_df = get_latest_versions(accepted_df).groupBy(sales_date).agg(*actual_aggs)
    superseded_revenue = F.greatest(
        F.col("accepted_revenue") - F.col("actual_revenue"), F.lit(0.0)
    )
    return (
        mart_df.join(actual_df, "sales_date", "left")
        .fillna(0)
        .withColumn("repeated_order_revenue", superseded_revenue)
        .select(
            "sales_date",
            "mart_orders",
            "mart_revenue",
            *actual_df.columns[1:],
            *_EXCESS_REVENUE_COLUMNS,
        )
    )
