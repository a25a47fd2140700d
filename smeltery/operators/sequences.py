"""Skew-resistant window calculations over groups of any size.

A Spark window processes each group in one task, which fails on skewed keys such as a reseller with a third of all
orders. This module splits large groups into blocks of consecutive rows. Windows run per block; each block is also
aggregated to one summary row, and a second window over the summaries computes the carry-over. Results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.operators.columns import with_columns_evaluated_once
from smeltery.session import default_parallelism, is_small, rows_per_task
from smeltery.storage.scratch import materialize

# Bounds both broadcasts below: at most this many split points, and at most twice as many block summaries.
MAX_SPLIT_POINTS = 65_535
# Target several blocks per core, down to a minimum block size at which task time is negligible.
BLOCKS_PER_CORE = 8
MIN_BLOCK_ROWS = 1000

_GROUP = "_group"
_BLOCK = "_block"
_HASH = "_block_hash"


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate over the preceding or following rows in a group: their sum or nearest non-null value."""

    value: Column
    additive: bool
    looks_back: bool

    def over(
        self, value: Column, window: WindowSpec, order_cols: Sequence[str]
    ) -> Column:
        direction = F.asc if self.looks_back else F.desc
        frame = window.orderBy(*map(direction, order_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        if self.additive:
            return F.coalesce(F.sum(value).over(frame), F.lit(0))
        return F.last(value, ignorenulls=True).over(frame)

    def of_block(self, order_cols: Sequence[str]) -> Column:
        if self.additive:
            return F.sum(self.value)
        agg_func = F.max_by if self.looks_back else F.min_by
        return agg_func(
            self.value, F.when(self.value.isNotNull(), F.struct(*order_cols))
        )

    def with_carry(self, within_block: Column, carry: Column) -> Column:
        return (
            within_block + F.coalesce(carry, F.lit(0))
            if self.additive
            else F.coalesce(within_block, carry)
        )


def sum_before(value: Column) -> WindowMeasure:
    """Sum `value` over the preceding rows in the group, or 0 if there are none."""
    return WindowMeasure(value, additive=True, looks_back=True)


def sum_after(value: Column) -> WindowMeasure:
    """Sum `value` over the following rows in the group, or 0 if there are none."""
    return WindowMeasure(value, additive=True, looks_back=False)


def last_before(value: Column) -> WindowMeasure:
    """Take the last non-null `value` from the preceding rows in the group."""
    return WindowMeasure(value, additive=False, looks_back=True)


def first_after(value: Column) -> WindowMeasure:
    """Take the first non-null `value` from the following rows in the group."""
    return WindowMeasure(value, additive=False, looks_back=False)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned into ordered groups. Created by `build_sequences`."""

    _rows: DataFrame
    _group: tuple[str, ...]
    _order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_GROUP, _BLOCK, _HASH)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Filter rows or add columns between calls to `measure`, preserving block assignments."""
        return replace(self, _rows=func(self._rows))

    def where(self, condition: Column) -> Sequences:
        return self.transform(lambda df: df.where(condition))

    def measure(self, **measures: WindowMeasure) -> Sequences:
        """Add one column for each named measure."""
        block_window = Window.partitionBy(_HASH, *_block_key(self._rows, self._group))
        df = self._rows.withColumns(
            {
                name: m.over(m.value, block_window, self._order)
                for name, m in measures.items()
            }
        )
        if _BLOCK in self._rows.columns:
            df = _left_join_bounded(df, self._carries(measures), [*self._group, _BLOCK])
            totals = {
                name: m.with_carry(F.col(name), F.col("_carry")[name])
                for name, m in measures.items()
            }
            df = df.withColumns(totals).drop("_carry")
        return replace(self, _rows=df)

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        summaries = (
            self._rows.where(F.col(_BLOCK).isNotNull())
            .groupBy(*self._group, _BLOCK)
            .agg(*(m.of_block(self._order).alias(name) for name, m in measures.items()))
        )
        group_window = Window.partitionBy(*self._group)
        carry_cols = (
            m.over(F.col(name), group_window, [_BLOCK]).alias(name)
            for name, m in measures.items()
        )
        return summaries.select(
            *self._group, _BLOCK, F.struct(*carry_cols).alias("_carry")
        )


def build_sequences(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Sequences:
    """Partition `df` by `group_cols` (a single group if empty), ordered by `order_cols` ascending with nulls first.

    `order_cols` must be unique within each group: aggregate ties first, or append an id as a tiebreaker.
    """
    if not group_cols:
        # Always 0, but not a literal, which Spark would constant-fold, leaving the joins below without a join key.
        df = df.withColumn(_GROUP, F.hash(*order_cols).bitwiseAND(0))
        group_cols = [_GROUP]
    if not is_small(df):
        df = _split_large_groups(materialize(df), group_cols, order_cols)
    # The hash speeds up sorting. Storing it as a column also lets all later windows share one shuffle.
    return Sequences(
        df.withColumn(_HASH, F.xxhash64(*_block_key(df, group_cols))),
        tuple(group_cols),
        tuple(order_cols),
    )


def _block_key(df: DataFrame, group_cols: Sequence[str]) -> list[str]:
    return [*group_cols, _BLOCK] if _BLOCK in df.columns else list(group_cols)


def _split_large_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Assign block numbers in groups with multiple split points. Rows in other groups get a null block.

    About one row per block is sampled as a split point by hash, so a retried task produces the same blocks.
    The choice of split points affects only load balancing.
    """
    spark, row_count = df.sparkSession, df.count()
    block_size = min(
        rows_per_task(spark),
        max(
            row_count // (BLOCKS_PER_CORE * default_parallelism(spark)), MIN_BLOCK_ROWS
        ),
    )
    if row_count <= block_size:
        return df
    block_size = max(block_size, 2 * row_count // MAX_SPLIT_POINTS)
    max_splits = min(MAX_SPLIT_POINTS, 2 * row_count // block_size + 16)
    sample_hash = F.xxhash64(*group_cols, *order_cols)
    split_points = materialize(
        df.select(*group_cols, *order_cols)
        .where(F.pmod(sample_hash, F.lit(block_size)) == 0)
        .distinct()
        .orderBy(sample_hash, *group_cols, *order_cols)
        .limit(max_splits)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("_cuts"))
        .where(F.size("_cuts") > 1)
    )
    return (
        df
        if split_points.isEmpty()
        else _assign_blocks(
            _left_join_bounded(df, split_points, group_cols), order_cols, max_splits
        )
    )


def _assign_blocks(
    df: DataFrame, order_cols: Sequence[str], max_splits: int
) -> DataFrame:
    """Set each row's block to the number of split points (`_cuts`) at or before it, using bitwise binary search."""
    df = df.withColumns(
        {
            "_passed": F.when(F.col("_cuts").isNotNull(), 0),
            "_position": F.struct(*order_cols),
        }
    )
    for bit in reversed(range(max_splits.bit_length())):
        candidate_block = F.col("_passed") + (1 << bit)
        at_or_after_split = F.get("_cuts", candidate_block - 1) <= F.col("_position")
        df = df.withColumn(
            "_passed",
            F.when(at_or_after_split, candidate_block).otherwise(F.col("_passed")),
        )
    # Each step references the previous one three times, so a pushed-down predicate would triple in size per step.
    return with_columns_evaluated_once(
        df.drop("_cuts", "_position"), **{_BLOCK: F.col("_passed")}
    ).drop("_passed")


def _left_join_bounded(
    df: DataFrame, small_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Broadcast left join a table bounded by MAX_SPLIT_POINTS. Null-safe, since null keys also form a group."""
    key_aliases = {name: f"_other_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)), conditions, "left"
    ).drop(*key_aliases.values())
