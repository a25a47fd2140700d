"""Rejected row handling: quarantine with reject reasons, reconciliation, and a per-load quality gate."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.measures import sum_if
from smeltery.functions.times import is_in_dates
from smeltery.operators.calendar import collect_distinct_dates
from smeltery.operators.joins import lookup
from smeltery.plans import silver
from smeltery.plans.rules import (
    customer_reject_reason,
    order_reject_reason,
    order_is_valid,
    parse_orders,
)
from smeltery.session import run_concurrently
from smeltery.storage.scratch import materialize
from smeltery.storage.table import StoredTable


def rejected_customers(raw_customers_df: DataFrame) -> DataFrame:
    """Return the raw records that `silver.clean_customers` drops, each with its `reject_reason`."""
    return raw_customers_df.withColumn("reject_reason", customer_reject_reason()).where(
        F.col("reject_reason").isNotNull()
    )


def rejected_orders(raw_orders_df: DataFrame, raw_customers_df: DataFrame) -> DataFrame:
    """Return the raw records that `silver.clean_orders` drops, each with its `reject_reason`."""
    joined_df = lookup(
        parse_orders(raw_orders_df),
        silver.count_customer_records(raw_customers_df),
        ["customer_id"],
    )
    reason = F.coalesce(
        order_reject_reason(), F.when(F.col("copies").isNull(), "unknown_customer")
    )
    return joined_df.select(
        *raw_orders_df.columns, reason.alias("reject_reason")
    ).dropna(subset="reject_reason")


def reconcile(raw_orders_df: DataFrame, raw_customers_df: DataFrame) -> DataFrame:
    """Reconcile each load from bronze to silver, counting invalid, orphan, accepted and resulting silver rows.

    silver_rows exceeds accepted_rows when a customer has multiple silver rows, because the join fans out its orders.
    """
    valid_amount = F.when(order_is_valid(), F.col("parsed_amount"))
    validated_df = parse_orders(raw_orders_df).select(
        "dt", "customer_id", valid_amount.alias("amount")
    )
    amount, copies = F.col("amount"), F.col("copies")
    is_orphan = amount.isNotNull() & copies.isNull()
    is_accepted = amount.isNotNull() & copies.isNotNull()
    return (
        lookup(
            validated_df,
            silver.count_customer_records(raw_customers_df),
            ["customer_id"],
        )
        .groupBy("dt")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(amount.isNull()).alias("invalid_rows"),
            F.count_if(is_orphan).alias("orphan_rows"),
            F.count_if(is_accepted).alias("accepted_rows"),
            sum_if(is_accepted, copies).alias("silver_rows"),
            sum_if(is_orphan, amount).alias("orphan_amount"),
            sum_if(is_accepted, amount).alias("accepted_amount"),
            sum_if(is_accepted, amount * copies).alias("silver_amount"),
        )
    )


def publish_passing_loads(
    raw_orders_df: DataFrame,
    published_table: StoredTable,
    quarantine_table: StoredTable,
    max_invalid_ratio: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Publish the valid rows of each load (one dt) within `max_invalid_ratio`; quarantine other loads in full.

    Both tables are overwritten per load, so reruns are idempotent and a corrected load is removed from quarantine.
    Returns each load's quality gate result with its row count and total amount in the published table.
    """
    total_count = F.count("*")
    invalid_count = F.count("*") - F.count_if(order_is_valid())
    within_threshold = (
        invalid_count * max_invalid_ratio.denominator
        <= total_count * max_invalid_ratio.numerator
    )
    gate_results_df = materialize(
        parse_orders(raw_orders_df)
        .groupBy("dt")
        .agg(
            total_count.alias("raw_rows"),
            invalid_count.alias("invalid_rows"),
            within_threshold.alias("published"),
        )
    )
    load_dates_df = gate_results_df.select("dt")
    is_quarantined = is_in_dates(
        "dt", collect_distinct_dates(gate_results_df.where(~F.col("published")), "dt")
    )
    passed_df = raw_orders_df.where(~is_quarantined)
    failed_df = raw_orders_df.where(is_quarantined)
    run_concurrently(
        published_table.spark,
        lambda: quarantine_table.overwrite_keys(load_dates_df, failed_df),
        lambda: published_table.overwrite_keys(
            load_dates_df,
            silver.valid_orders(passed_df).select(*silver.ORDER_COLUMNS, "dt"),
        ),
    )
    by_load = published_table.read().groupBy("dt")
    published_totals_df = by_load.agg(
        F.count("*").alias("published_rows"), F.sum("amount").alias("published_amount")
    )
    return gate_results_df.join(published_totals_df, "dt", "left").fillna(0)
