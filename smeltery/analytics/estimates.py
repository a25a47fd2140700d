"""Approximate metrics from sketches and samples, for when an exact per-key aggregation is not worth the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.times import explode_periods
from smeltery.operators.bloom import BloomFilter
from smeltery.operators.joins import union_by_name

# 2**14 registers: at most 16 KB per day, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 256


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate typed orders by `day` into a `records` count and a HyperLogLog `sketch` of customer ids."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION)
    by_day = orders.groupBy(F.col("order_date_only").alias("day"))
    return by_day.agg(F.count("*").alias("records"), sketch.alias("sketch"))


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month and year by merging the daily sketches."""
    return (
        sketches.select(
            explode_periods(F.col("day"), ("day", "month", "year")), "records", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_customers"),
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return each month's order count and approximate median, 90th and 99th percentile amounts."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "amount", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy(F.trunc("order_date_only", "month").alias("sales_month")).agg(
        F.count("*").alias("total_orders"),
        *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
    )


def find_heavy_hitter_customers(
    raw_orders: DataFrame, min_share: float = 0.004, max_error: float = 0.0005
) -> DataFrame:
    """Find customer ids estimated to account for more than `min_share` of the rows, using a frequent-items sketch.

    Estimates are within `max_error` times the row count, regardless of row order. Memory depends only on `max_error`.
    """
    max_items_tracked = math.ceil(4 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    sketches = (
        raw_orders.where(F.col("customer_id").isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(customer_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
        F.sum("records").alias("total_records"),
    )
    exploded = merged.select(F.inline("top"), "total_records")
    estimates = exploded.toDF("customer_id", "estimated_records", "total_records")
    return estimates.where(
        F.col("estimated_records") > F.col("total_records") * min_share
    )


def find_orphan_customer_ids(
    raw_orders: DataFrame, customer_ids: DataFrame
) -> DataFrame:
    """Find orphan customer ids with a Bloom filter. It never reports a known id, but misses about 1 in 600 orphans."""
    customer_refs = raw_orders.select("customer_id", "dt").where(
        F.col("customer_id").isNotNull()
    )
    bloom_filter = BloomFilter.of(customer_ids, "customer_id")
    agg_exprs = F.count("*").alias("n_records"), F.min("dt").alias("first_dt")
    if bloom_filter.fits_in_memory:
        return (
            bloom_filter.surely_absent(customer_refs, "customer_id")
            .groupBy("customer_id")
            .agg(*agg_exprs)
        )
    return bloom_filter.surely_absent(
        customer_refs.groupBy("customer_id").agg(*agg_exprs), "customer_id"
    )


def in_sample(key: Column, fraction: float, seed: int) -> Column:
    """Return a sampling predicate that depends only on the key and seed, so related tables are sampled consistently."""
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11)
    return key.isNotNull() & (key_hash < int(fraction * 2**53))


def count_rows_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count `customer_rows` and `order_rows` for each `customer_id` in either table."""
    tables = {"customer_rows": customers, "order_rows": orders}
    tagged = union_by_name(
        df.select("customer_id", F.lit(1).alias(name)) for name, df in tables.items()
    )
    return tagged.groupBy("customer_id").agg(
        *(F.count(name).alias(name) for name in tables)
    )
