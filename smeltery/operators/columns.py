"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns` so that each is evaluated once per row, however often it is referenced downstream.

    With `withColumns`, predicate pushdown inlines the expression into every pushed filter. Spark cannot inline the
    output of a generator, while filters on all other columns are still pushed down to the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
