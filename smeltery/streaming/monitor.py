"""Data quality monitoring for the order stream over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.functions.labels import ORDER_STATUSES
from smeltery.functions.parsing import parse_amount
from smeltery.functions.text import trimmed_upper
from smeltery.streaming.job import StreamJob, foreach_batch_writer


def count_quality_failures(
    raw_orders_df: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count records and failures of each quality check per sliding window of `created_at`.

    Sets `alert` when more than 10% of records fail any check. Accepts streaming and batch DataFrames.
    """
    failure_conditions = {
        "null_keys": F.col("order_id").isNull() | F.col("customer_id").isNull(),
        "bad_amounts": ~(parse_amount(F.col("amount")) > 0).eqNullSafe(True),
        "bad_statuses": ~trimmed_upper("status").isin(*ORDER_STATUSES).eqNullSafe(True),
    }
    flagged_df = raw_orders_df.select(
        "created_at",
        *(condition.alias(name) for name, condition in failure_conditions.items()),
    )
    counts_df = flagged_df.groupBy(
        F.window("created_at", window_duration, slide_duration)
    ).agg(
        F.count("*").alias("records"),
        *(F.count_if(name).alias(name) for name in failure_conditions),
        F.count_if(F.greatest(*failure_conditions)).alias("bad_records"),
    )
    alert = F.col("bad_records") * 10 > F.col("records")
    return counts_df.select(
        F.col("window.start").alias("period_start"),
        *counts_df.columns[1:],
        alert.alias("alert"),
    )


class MonitorOrderQuality(StreamJob):
    """Maintains `count_quality_failures` incrementally. State is one row per window, so no watermark is needed."""

    state_partitions = 4

    def writers(self, raw_orders_df: DataFrame) -> dict[str, DataStreamWriter]:
        periods_table = self.table("periods")

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            periods_table.upsert(batch_df, ["period_start"])

        return {
            "periods": foreach_batch_writer(
                count_quality_failures(raw_orders_df), upsert_batch
            )
        }

    def read(self) -> DataFrame:
        return self.table("periods").read()
