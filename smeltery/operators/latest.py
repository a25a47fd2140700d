"""Deduplication to one row per key, selected by a sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.session import is_small


def hash_prefixed_key(key: Sequence[str]) -> list[Column]:
    """Prefix the `key` columns with their hash, which yields the same groups but sorts much faster.

    Spark sorts on the first eight bytes of the first column and compares whole rows on ties. Ids with a common
    prefix nearly always tie there; their hashes almost never do.
    """
    return [F.xxhash64(*key), *map(F.col, key)]


def sorted_aggregate(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(key).agg(...)`, optimized for the sort-based aggregation Spark uses for strings and structs."""
    grouped = df.groupBy(*hash_prefixed_key(key)).agg(*aggregates)
    return grouped.select(grouped.columns[1:])


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each `key`, ranked by the `order_by` columns descending with nulls last.

    Spark applies the rank limit before and after the shuffle, so a hot key shuffles one row per input partition. This
    requires sorting each entire input partition, and a split of compressed files can hold gigabytes of rows. Large
    inputs are therefore first rebalanced to the advisory partition size, which also splits hot keys.
    """
    if not is_small(df):
        # Rebalancing on the key itself would let the window skip the second shuffle, so hot keys would not be split.
        df = df.withColumn("_lot", F.hash(*key)).hint("rebalance", "_lot").drop("_lot")
    window = Window.partitionBy(*hash_prefixed_key(key)).orderBy(
        *(F.desc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
