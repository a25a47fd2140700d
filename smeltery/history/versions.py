"""SCD Type 2 history ordered by update time. Creates versions only when values change and handles late data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.times import instant
from smeltery.operators.latest import latest_per_key
from smeltery.operators.sequences import (
    first_after,
    last_before,
    build_sequences,
    sum_before,
)
from smeltery.storage.table import CommitMetadata, StoredTable


@dataclass(frozen=True)
class HistorySpec:
    """SCD Type 2 specification for the `tracked` columns of each `key`, ordered by the timestamp column `time`."""

    key: str
    tracked: tuple[str, ...]
    time: str = "updated_at"

    def observations(self, records: DataFrame) -> DataFrame:
        """Deduplicate by key and time, keeping the greatest tracked values. Drop records with a null key or time."""
        valid_records = records.select(self.key, *self.tracked, self.time).dropna(
            subset=[self.key, self.time]
        )
        return latest_per_key(valid_records, [self.key, self.time], self.tracked)

    def timeline(self, records: DataFrame) -> DataFrame:
        """Return all observations, setting version_no and valid_to on those that differ from the previous one.

        Unchanged rows are retained because a late-arriving record can precede one and turn it into a change.
        """
        values = F.struct(*self.tracked)
        is_change = F.col("_opens")
        sequences = (
            build_sequences(self.observations(records), [self.key], [self.time])
            .measure(_before=last_before(values))
            .transform(
                lambda df: df.withColumn("_opens", ~values.eqNullSafe(F.col("_before")))
            )
            .measure(
                _earlier=sum_before(is_change.cast("int")),
                _next=first_after(F.when(is_change, F.col(self.time))),
            )
        )
        return sequences.rows.select(
            self.key,
            *self.tracked,
            self.time,
            F.when(is_change, F.col("_earlier") + 1).cast("int").alias("version_no"),
            F.when(is_change, F.col("_next")).alias("valid_to"),
        )

    def versions(self, timeline: DataFrame) -> DataFrame:
        """Return a timeline's versions, each effective from valid_from (inclusive) to valid_to (exclusive)."""
        return timeline.where(F.col("version_no").isNotNull()).select(
            self.key,
            "version_no",
            *self.tracked,
            F.col(self.time).alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )

    def changes(self, records: DataFrame) -> DataFrame:
        """Return one row per changed tracked column in each version, with the old and new values as strings."""
        sequences = build_sequences(self.observations(records), [self.key], [self.time])
        column_diffs = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("_before")[name].cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
            )
            for name in self.tracked
        )
        return (
            sequences.measure(_before=last_before(F.struct(*self.tracked)))
            .rows.where(F.col("_before").isNotNull())
            .select(
                self.key,
                F.col(self.time).alias("changed_at"),
                F.inline(F.array(*column_diffs)),
            )
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        )

    def merge(
        self,
        table: StoredTable,
        records: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Merge records into a stored timeline, rewriting only the affected keys. Idempotent and order-independent."""
        table.fold(
            records.select(self.key, *self.tracked, self.time),
            [self.key],
            self.timeline,
            metadata,
        )


CUSTOMER_HISTORY = HistorySpec("customer_id", ("email", "first_name", "last_name"))
ORDER_HISTORY = HistorySpec(
    "order_id", ("status", "customer_id", "order_date_only", "amount")
)


def get_versions_as_of(
    versions: DataFrame, timestamps: Sequence[date | datetime]
) -> DataFrame:
    """Return the versions in effect at each timestamp, with that timestamp in an `as_of` column.

    Works on any DataFrame with valid_from and valid_to columns.
    """
    as_of = F.col("as_of")
    is_effective = (F.col("valid_from") <= as_of) & F.coalesce(
        as_of < F.col("valid_to"), F.lit(True)
    )
    return versions.select(
        F.explode(F.array(*map(instant, timestamps))).alias("as_of"), "*"
    ).where(is_effective)
