"""Revenue restatements: how each load changed a day's revenue after it was first reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.latest import hash_prefixed_key, latest_per_key
from smeltery.plans.current import ORDER_RECENCY
from smeltery.plans.rules import valid_order_records


def compute_revenue_by_load(landed_orders: DataFrame) -> DataFrame:
    """Return orders booked, orders withdrawn and revenue for each sales_date and each load (dt) that affected it.

    Each order counts once, using its latest version as of that load. A version with a different date or amount
    reverses the previous one. The last revenue_after for a sales_date is its current revenue.
    """
    latest_per_load = latest_per_key(
        valid_order_records(landed_orders), ["order_id", "dt"], ORDER_RECENCY
    )
    # Both windows (by order here, by sales_date below) have one row per load, so the date range bounds partition size.
    prior_loads_window = (
        Window.partitionBy(*hash_prefixed_key(["order_id"]))
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sale = F.struct(
        F.col("order_date_only").alias("sales_date"),
        F.col("parsed_amount").alias("amount"),
    )
    version = F.struct(*ORDER_RECENCY, sale.alias("sale"))
    new = F.col("new")
    old = F.col("old")
    sign = F.col("sign")

    def build_signed_entry(order_version: Column, direction: int) -> Column:
        return order_version["sale"].withField("sign", F.lit(direction))

    changes = (
        latest_per_load.withColumn("new", version)
        .withColumn("old", F.max(new).over(prior_loads_window))
        .where(old.isNull() | ((new > old) & (new["sale"] != old["sale"])))
        .select(
            "dt",
            F.inline(F.array(build_signed_entry(new, 1), build_signed_entry(old, -1))),
        )
        .where(sign.isNotNull())
        .groupBy("sales_date", "dt")
        .agg(
            F.count_if(sign > 0).alias("orders_booked"),
            F.count_if(sign < 0).alias("orders_withdrawn"),
            F.sum(sign * F.col("amount")).alias("revenue_change"),
        )
    )
    cumulative_window = Window.partitionBy("sales_date").orderBy("dt")
    return changes.withColumn(
        "revenue_after", F.sum("revenue_change").over(cumulative_window)
    )
