"""Drift detection for daily runs that filter by creation date and so miss records that land on a later day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import trimmed_upper
from smeltery.operators.joins import having_key
from smeltery.operators.latest import sorted_aggregate
from smeltery.plans.current import ORDER_RECENCY
from smeltery.plans.rules import valid_order_records


def find_drifted_orders(landed_orders: DataFrame) -> DataFrame:
    """Return orders that daily runs leave 'missing' or 'stale' versus a full refresh, with both sets of values."""
    seen_by_daily_run = F.col("dt").eqNullSafe(F.col("created_at").cast("date"))
    # Only orders with a missed record can drift, so filter first to avoid parsing and sorting most orders.
    candidates = having_key(
        landed_orders, landed_orders.where(~seen_by_daily_run).select("order_id")
    )
    version = F.struct(*ORDER_RECENCY, "dt", "order_date_only", "parsed_amount")
    versions = sorted_aggregate(
        valid_order_records(candidates),
        ["order_id"],
        F.max(version).alias("current"),
        F.max(F.when(seen_by_daily_run, version)).alias("stored"),
    )
    stored = _clean_order_struct(F.col("stored"))
    current = _clean_order_struct(F.col("current"))
    return versions.select(
        "order_id",
        F.when(F.col("stored").isNull(), "missing")
        .when(stored != current, "stale")
        .alias("drift"),
        stored["status"].alias("stored_status"),
        current["status"].alias("current_status"),
        stored["amount"].alias("stored_amount"),
        current["amount"].alias("current_amount"),
        F.col("current.dt").alias("current_dt"),
    ).where(F.col("drift").isNotNull())


def _clean_order_struct(record: Column) -> Column:
    return F.struct(
        record["customer_id"].alias("customer_id"),
        record["order_date_only"].alias("day"),
        record["parsed_amount"].alias("amount"),
        trimmed_upper(record["status"]).alias("status"),
    )
