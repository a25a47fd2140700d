"""Lookup joins structured so that adaptive query execution (AQE) can split skewed partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.session import estimated_bytes, is_small

# AQE sizes tasks by their input, so the fan-out per row within a task must not greatly exceed this.
MAX_FAN_OUT = 32

# Hash tables cannot spill, so the build side per task is capped at Spark's default broadcast threshold.
MAX_HASHED_BYTES = 10 * 1024**2

_KEY_HASH = "_key_hash"


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `table` on `key`, preserving the column order of `rows`.

    Spark broadcasts `table` if it is small, and otherwise splits skewed partitions. Splitting requires both sides to
    come directly from a shuffle, which a table just grouped by `key` does not. Adding the key's hash to the join key
    forces that shuffle, and lets the sort compare numbers instead of strings.
    """
    if any(rows.schema[name].dataType != table.schema[name].dataType for name in key):
        raise ValueError(
            f"the key columns {list(key)} must have the same types on both sides"
        )
    key_hash = F.xxhash64(*key)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        table.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *key], how
    )
    left_columns = rows.columns
    return joined.select(
        *left_columns,
        *(name for name in joined.columns if name not in (_KEY_HASH, *left_columns)),
    )


def hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a `table` of unique keys too large to broadcast but small enough to hash per task.

    The other side of the `lookup` is then streamed instead of sorted, which would be expensive for a hot key.
    """
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if is_small(table) or estimated_bytes(table) > MAX_HASHED_BYTES * n_partitions:
        return table
    return table.hint("shuffle_hash")


def spread_join(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a salted inner `lookup` for keys that may be skewed on both sides. Rows of `table` must be distinct.

    Each key's rows in `table` are hashed into blocks of about MAX_FAN_OUT, and `rows` is replicated to every block.
    """
    hot_keys = (
        table.groupBy(*key)
        .agg(F.ceil(F.count("*") / MAX_FAN_OUT).alias("_blocks"))
        .where(F.col("_blocks") > 1)
    )
    n_blocks = F.coalesce("_blocks", F.lit(1))
    replicated = lookup(rows, hot_keys, key).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
    )
    salted = lookup(table, hot_keys, key).withColumn(
        "_block", F.pmod(F.xxhash64(*table.columns), n_blocks)
    )
    return lookup(
        replicated.drop("_blocks"), salted.drop("_blocks"), [*key, "_block"], "inner"
    ).drop("_block")


def replicate_by_key_count(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Emit each row once per matching row of `keys`, joining on all columns of `keys`. Handles skew on both sides.

    Keys are counted first, and rows with hot keys are repartitioned across all tasks before being replicated.
    """
    copies, chunk_size = F.col("_copies"), 10_000
    counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("_copies"))
    is_cold = copies <= MAX_FAN_OUT
    cold_rows, hot_rows = (
        lookup(rows, counts.where(cond), keys.columns, "inner")
        for cond in (is_cold, ~is_cold)
    )
    chunks = hot_rows.withColumn(
        "_copies", F.explode(F.sequence(copies, F.lit(1), F.lit(-chunk_size)))
    )
    repartitioned = chunks.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    repeats = F.explode(
        F.array_repeat(F.lit(True), F.least(copies, F.lit(chunk_size)).cast("int"))
    )
    return cold_rows.union(repartitioned).withColumn("_copies", repeats).drop("_copies")


def having_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `rows` to `keys` on all columns of `keys`. Duplicate keys do not duplicate rows."""
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")


def lacking_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join `rows` to `keys`, returning the rows that `having_key` excludes, including those with a null key."""
    return lookup(rows, keys.distinct(), keys.columns, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each one's name in a leading column named by `label`."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )
