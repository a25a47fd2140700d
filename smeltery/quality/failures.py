"""Reports on records that fail source tests, with enough detail to fix them in the source system."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.labels import ORDER_STATUSES
from smeltery.functions.text import trimmed_upper
from smeltery.operators.joins import lacking_key
from smeltery.plans.rules import customer_reject_reason
from smeltery.plans.silver import valid_customer_ids


def _landing_date_range(
    start_column: str = "dt", end_column: str = "dt"
) -> list[Column]:
    return [F.min(start_column).alias("first_dt"), F.max(end_column).alias("last_dt")]


def find_rows_with_nulls(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the column's name in `failed_column`."""
    null_columns = F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    failing_df = raw_df.where(
        F.greatest(F.lit(False), *(F.col(name).isNull() for name in columns))
    )
    return failing_df.select(F.explode(null_columns).alias("failed_column"), "*").where(
        F.col("failed_column").isNotNull()
    )


def find_duplicate_values(raw_df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return each duplicated `tested_value` of the named string expressions in `keys`.

    n_versions counts the distinct records that share the value: 1 means the same record was simply reloaded.
    """
    record_columns = [name for name in raw_df.columns if name != "dt"]
    versions_df = raw_df.groupBy(*record_columns).agg(
        F.count("*").alias("copies"), *_landing_date_range()
    )
    key_map = F.create_map(
        *(expr for name, value in keys.items() for expr in (F.lit(name), value))
    )
    return (
        versions_df.select(
            F.explode(key_map).alias("column_name", "tested_value"),
            "copies",
            "first_dt",
            "last_dt",
        )
        .where(F.col("tested_value").isNotNull())
        .groupBy("column_name", "tested_value")
        .agg(
            F.sum("copies").alias("n_records"),
            F.count("*").alias("n_versions"),
            *_landing_date_range("first_dt", "last_dt"),
        )
        .where(F.col("n_records") > 1)
    )


def find_unaccepted_statuses(raw_orders_df: DataFrame) -> DataFrame:
    """Return each raw status outside the accepted set, and whether cleaning normalizes it to an accepted one."""
    cleaned_status = trimmed_upper("status")
    return (
        raw_orders_df.where(~F.col("status").isin(*ORDER_STATUSES))
        .groupBy("status")
        .agg(
            F.count("*").alias("n_records"),
            cleaned_status.alias("cleaned_status"),
            cleaned_status.isin(*ORDER_STATUSES).alias("fixed_by_cleaning"),
            *_landing_date_range(),
        )
    )


def find_missing_customers(
    raw_orders_df: DataFrame, raw_customers_df: DataFrame
) -> DataFrame:
    """Return each customer_id in orders with no valid customer: 'rejected' if a raw record exists, else 'unknown'."""
    missing_df = (
        raw_orders_df.where(F.col("customer_id").isNotNull())
        .transform(lacking_key, valid_customer_ids(raw_customers_df))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("order_id").alias("n_orders"),
            *_landing_date_range(),
        )
    )
    rejected_df = raw_customers_df.where(customer_reject_reason().isNotNull())
    reasons_df = (
        rejected_df.select("customer_id")
        .distinct()
        .withColumn("reason", F.lit("rejected"))
    )
    joined_df = missing_df.join(reasons_df, "customer_id", "left").fillna(
        {"reason": "unknown"}
    )
    return joined_df.select("customer_id", "reason", *missing_df.columns[1:])
