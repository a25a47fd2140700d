"""The four data test types. Each defines a query for its failing rows and passes when that query is empty."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import quoted_name
from smeltery.operators.joins import lookup

TableLoader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class DataTest:
    """Base class for single-column tests. `load_table` loads a table by name."""

    table: str
    column: str
    kind: ClassVar[str]

    @property
    def value(self) -> Column:
        return F.col(quoted_name(self.column))

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class ValueTest(DataTest):
    """A test that needs only value counts, so all such tests on a column can share one aggregation."""

    def failures_among(
        self, counts_df: DataFrame, load_table: TableLoader
    ) -> tuple[DataFrame, Column]:
        """Return the given `value_counts` with any helper columns added, and an aggregate that counts failures."""
        raise NotImplementedError

    def value_counts(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self.value.isNotNull())
            .groupBy(self.value)
            .agg(F.count("*").alias("n_records"))
        )


@dataclass(frozen=True)
class NotNull(DataTest):
    """Reports one failure per row with a null value. Blank strings pass."""

    kind = "not_null"

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        return load_table(self.table).where(self.value.isNull())


@dataclass(frozen=True)
class Unique(ValueTest):
    """Reports one failure per duplicated non-null value."""

    kind = "unique"

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        return self.value_counts(load_table(self.table)).where(F.col("n_records") > 1)

    def failures_among(
        self, counts_df: DataFrame, load_table: TableLoader
    ) -> tuple[DataFrame, Column]:
        return counts_df, F.count_if(F.col("n_records") > 1)


@dataclass(frozen=True)
class AcceptedValues(ValueTest):
    """Reports one failure per distinct non-null value that, cast to string, is not in `accepted`."""

    accepted: tuple[str, ...]
    kind = "accepted_values"

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        return self.value_counts(load_table(self.table).where(self._is_unaccepted()))

    def failures_among(
        self, counts_df: DataFrame, load_table: TableLoader
    ) -> tuple[DataFrame, Column]:
        return counts_df, F.count_if(self._is_unaccepted())

    def _is_unaccepted(self) -> Column:
        return ~self.value.cast("string").isin(list(self.accepted))


@dataclass(frozen=True)
class Relationships(ValueTest):
    """Reports one failure per row whose non-null foreign key has no parent. Mismatched types compare as strings."""

    parent_table: str
    parent_column: str
    kind = "relationships"

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        joined_df, is_orphan = self._with_parents(
            load_table(self.table).where(self.value.isNotNull()), load_table
        )
        return joined_df.where(is_orphan).drop(joined_df.columns[-1])

    def failures_among(
        self, counts_df: DataFrame, load_table: TableLoader
    ) -> tuple[DataFrame, Column]:
        counts_df, is_orphan = self._with_parents(counts_df, load_table)
        return counts_df, F.coalesce(
            F.sum(F.when(is_orphan, F.col("n_records"))), F.lit(0)
        )

    def _with_parents(
        self, df: DataFrame, load_table: TableLoader
    ) -> tuple[DataFrame, Column]:
        """Return `df` with a parent match flag as its last column, and a predicate that selects orphan rows."""
        parent_df = load_table(self.parent_table)
        match_column = f"_known_{len(df.columns)}"
        child_type = df.schema[self.column].dataType
        key_type = (
            child_type
            if child_type == parent_df.schema[self.parent_column].dataType
            else "string"
        )
        keys_df = parent_df.select(
            F.col(quoted_name(self.parent_column)).cast(key_type).alias("_value")
        ).distinct()
        child_df = df.withColumn("_value", self.value.cast(key_type))
        return lookup(
            child_df, keys_df.withColumn(match_column, F.lit(True)), ["_value"]
        ).drop("_value"), F.isnull(match_column)
