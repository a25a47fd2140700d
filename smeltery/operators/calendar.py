"""Date spines and daily counts of active date intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.times import day_literal


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[date]:
    """Collect a column's distinct dates in ascending order. The result is bounded by the date range, not row count."""
    is_valid = F.col(date_column).between(day_literal(date.min), day_literal(date.max))
    return sorted(
        row[0] for row in df.select(date_column).where(is_valid).distinct().collect()
    )


def fill_missing_dates(
    daily: DataFrame, date_column: str, first: date, last: date
) -> DataFrame:
    """Join one row per date onto a date spine from `first` to `last` inclusive, filling numeric nulls with 0."""
    offsets = daily.sparkSession.range((last - first).days + 1, numPartitions=1)
    date_spine = offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(date_column)
    )
    return date_spine.join(
        daily.where(F.col(date_column).between(first, last)), date_column, "left"
    ).fillna(0)


def date_interval(label: Column | str, start: Column, end: Column) -> Column:
    """Build a labelled date interval from `start` (inclusive) to `end` (exclusive). A null end means open-ended."""
    return F.struct(F.lit(label).alias("label"), start.alias("start"), end.alias("end"))


def count_active_intervals(
    df: DataFrame,
    intervals: Sequence[Column],
    labels: Sequence[str],
    first: date,
    last: date,
) -> DataFrame:
    """Count the intervals active on each `as_of_date` from `first` to `last`, with one column per label.

    Each interval becomes a +1 delta at its start and a -1 at its end, so the cost doesn't depend on its length.
    """
    start, end = F.col("start"), F.col("end")
    boundaries = F.array(
        F.struct(start.alias("day"), F.lit(1).alias("step")),
        F.struct(end.alias("day"), F.lit(-1).alias("step")),
    )
    deltas = (
        df.select(F.inline(F.array(*intervals)))
        .where(end.isNull() | (start < end))
        .select("label", F.inline(boundaries))
        .where(F.col("day") <= last)
        .groupBy(F.greatest("day", F.lit(first)).alias("as_of_date"))
        .agg(
            *(
                F.sum(F.when(F.col("label") == label, F.col("step"))).alias(label)
                for label in labels
            )
        )
    )
    cumulative_window = Window.orderBy("as_of_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    daily = fill_missing_dates(deltas, "as_of_date", first, last)
    return daily.select(
        "as_of_date",
        *(F.sum(label).over(cumulative_window).alias(label) for label in labels),
    )
