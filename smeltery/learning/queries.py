"""Predefined queries for the ML models. Each model is trained only on orders dated before its cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.dates import AS_OF_DATE
from smeltery.functions.times import instant
from smeltery.learning import customers
from smeltery.learning.cancellation import cancellation_risk
from smeltery.learning.forecast import revenue_forecast
from smeltery.learning.recommendations import NUM_TASTE_CLUSTERS, recommend_products
from smeltery.plans.current import read_current_orders
from smeltery.sources.tables import read_table

CUTOFF = date(2024, 10, 1)


def churn_prediction(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's probability of not ordering in the 90 days from the cutoff, and the actual outcome."""
    return customers.churn_risk(read_current_orders(spark, data_dir), cutoff)


def customer_value_prediction(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 8, 1)
) -> DataFrame:
    """Return each customer's predicted and actual revenue in the 90 days from the cutoff."""
    return customers.future_value(read_current_orders(spark, data_dir), cutoff)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return a four-week daily revenue forecast with the actual revenue and the 30-day moving average."""
    return revenue_forecast(read_current_orders(spark, data_dir), cutoff)


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the cancellation probability and actual outcome of each finished order dated on or after the cutoff."""
    return cancellation_risk(read_current_orders(spark, data_dir), cutoff)


def customer_clusters(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Cluster customers into five groups by recency, order count and lifetime value, instead of fixed segments."""
    return customers.cluster_by_behaviour(read_current_orders(spark, data_dir), as_of)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    tastes: int = NUM_TASTE_CLUSTERS,
) -> DataFrame:
    """Recommend ten products to each user of the second shop, excluding those they bought before the cutoff."""
    train_orders = read_table(spark, data_dir, "db_orders").where(
        F.col("created_at") < instant(cutoff)
    )
    return recommend_products(train_orders, tastes=tastes)
