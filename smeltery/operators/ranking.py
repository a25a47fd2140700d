"""Exact ranks and medians that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sequences import build_sequences, sum_after, sum_before


def compute_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows `below`, `tied` with and `above` each distinct non-null value of `value_col` per group."""
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("tied"))
    )
    tied = F.col("tied")
    return (
        build_sequences(value_counts, group_cols, [value_col])
        .measure(below=sum_before(tied), above=sum_after(tied))
        .rows
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the `median` of `value_col` per group, averaging the two middle values for an even row count."""
    is_middle_value = F.abs(F.col("below") - F.col("above")) <= F.col("tied")
    return (
        compute_rank_counts(df, group_cols, value_col)
        .where(is_middle_value)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
