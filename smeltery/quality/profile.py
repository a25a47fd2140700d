"""Exact profiling of string columns, used to choose cleaning rules and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.measures import sum_if
from smeltery.functions.text import quoted_name
from smeltery.session import create_local_dataframe


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column: null, blank, padded and distinct counts, lengths and most frequent value.

    The table is scanned once and reduced to value counts before anything else is computed.
    """
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    counts_df = (
        df.unpivot([], [quoted_name(name) for name in columns], "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    zero_counts = [(name, None, 0) for name in columns]
    zero_counts_df = create_local_dataframe(
        df.sparkSession, zero_counts, "column_name string, value string, n long"
    )
    value, trimmed = F.col("value"), F.trim("value")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("n")).alias("rarity"), value))
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("row_count"),
            sum_if(value.isNull(), "n").alias("null_count"),
            sum_if(trimmed == "", "n").alias("blank_count"),
            sum_if((trimmed != "") & (trimmed != value), "n").alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
