"""Current orders: deduplicated to the latest valid version, so reports count each order once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import schemas
from smeltery.operators.latest import latest_per_key
from smeltery.plans.rules import valid_order_records
from smeltery.plans.silver import normalize_orders
from smeltery.sources.tables import raw_orders

# The latest version has the greatest updated_at. The other columns' raw values break ties deterministically.
ORDER_RECENCY = (
    "updated_at",
    "customer_id",
    "order_date",
    "quantity",
    "amount",
    "status",
    "created_at",
)
CUSTOMER_RECENCY = ("updated_at", "email", "first_name", "last_name", "created_at")


def valid_order_versions(landed_orders: DataFrame) -> DataFrame:
    """Return valid records without dt. Filtering before deduplication stops invalid versions replacing valid ones."""
    return valid_order_records(landed_orders.select(*schemas.ORDER_COLUMNS))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest record per order_id from the output of `valid_order_versions`."""
    return latest_per_key(versions, ["order_id"], ORDER_RECENCY)


def current_orders(landed_orders: DataFrame) -> DataFrame:
    """Return one typed row per order_id, including orders with no matching customer."""
    return normalize_orders(get_latest_versions(valid_order_versions(landed_orders)))


def read_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_orders(raw_orders(spark, data_dir))


def aggregate_customer_days(orders: DataFrame) -> DataFrame:
    """Compute the order count (`orders`) and `revenue` per customer_id and `day`.

    Even the largest account has at most one row per day, so windows partitioned by customer are safe on the result.
    """
    by_day = orders.groupBy("customer_id", F.col("order_date_only").alias("day"))
    return by_day.agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
