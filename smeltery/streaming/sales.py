"""Streaming daily sales aggregations: running totals, and totals that are finalized once a day closes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery import schemas
from smeltery.dates import as_date
from smeltery.functions.labels import CANCELLED, DELIVERED
from smeltery.functions.measures import revenue_in, sum_if
from smeltery.functions.times import is_in_dates, day_literal
from smeltery.operators.calendar import collect_distinct_dates
from smeltery.operators.joins import lacking_key, lookup, union_by_name
from smeltery.plans import silver
from smeltery.plans.rules import order_is_valid, parse_orders
from smeltery.session import run_concurrently
from smeltery.storage.scratch import materialize
from smeltery.storage.table import CommitMetadata
from smeltery.streaming.job import (
    StreamJob,
    foreach_batch_writer,
    write_batch_once,
    track_keys,
)

# Aggregate function used to merge each daily metric across customers and micro-batches.
_DAILY_AGGREGATES = {
    "total_orders": F.sum,
    "unique_customers": F.sum,
    "total_revenue": F.sum,
    "min_order_value": F.min,
    "max_order_value": F.max,
    "delivered_revenue": F.sum,
    "cancelled_revenue": F.sum,
}
_BOOKING_COLUMNS = ("on_time_orders", "on_time_revenue", "late_orders", "late_revenue")


class TrackDailySales(StreamJob):
    """Maintains daily metrics that match a silver batch build over all orders so far and the static `customers` table.

    Each micro-batch merges its aggregates into the stored totals. Distinct customer counts stay exact because a
    table of (sales_date, customer_id) pairs identifies the customers not yet counted for a given day.
    """

    fixed = ("raw_customers",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customers: DataFrame,
        *,
        interval: str | None = None,
    ):
        super().__init__(spark, path, interval=interval)
        self.copies = materialize(silver.count_customer_records(customers))
        self.figures = self.table("figures")
        self.buyers = self.table("buyers", cluster_by="sales_date")

    def writers(self, landed_orders: DataFrame) -> dict[str, DataStreamWriter]:
        sales_date = F.col("order_date_only").alias("sales_date")
        orders = silver.valid_orders(landed_orders).select(
            sales_date, "customer_id", "amount", "status"
        )
        return {"figures": foreach_batch_writer(orders, self._add)}

    def read(self) -> DataFrame:
        return self.figures.read()

    def _add(self, orders: DataFrame, batch_id: int) -> None:
        customer_metrics = materialize(self._visits(orders), self.spark)
        new_buyers = customer_metrics.select("sales_date", "customer_id")
        if self.buyers.exists():
            existing_buyers = self.buyers.read().where(
                is_in_dates(
                    "sales_date", collect_distinct_dates(customer_metrics, "sales_date")
                )
            )
            new_buyers = lacking_key(new_buyers, existing_buyers)

        def aggregate_by_date(df: DataFrame) -> DataFrame:
            return df.groupBy("sales_date").agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in _DAILY_AGGREGATES.items()
                )
            )

        # Write buyers last, so a batch replayed after a failure between the two writes still treats them as new.
        increments = union_by_name(
            [customer_metrics, new_buyers.withColumn("unique_customers", F.lit(1))]
        ).drop("customer_id")
        write_batch_once(
            self.figures,
            batch_id,
            lambda metadata: self.figures.fold(
                increments, ["sales_date"], aggregate_by_date, metadata
            ),
        )
        write_batch_once(
            self.buyers,
            batch_id,
            lambda metadata: self.buyers.append(new_buyers, metadata),
        )

    def _visits(self, orders: DataFrame) -> DataFrame:
        """Aggregate orders by day and accepted customer.

        The silver join duplicates an order for each matching customer record, so additive metrics are scaled to match.
        """
        group_keys = ["sales_date", "customer_id"]
        totals = orders.groupBy(*group_keys).agg(
            F.count("*").alias("total_orders"),
            F.sum("amount").alias("total_revenue"),
            F.min("amount").alias("min_order_value"),
            F.max("amount").alias("max_order_value"),
            *map(revenue_in, (DELIVERED, CANCELLED)),
        )
        additive_columns = (
            "total_orders",
            "total_revenue",
            "delivered_revenue",
            "cancelled_revenue",
        )
        customer_metrics = lookup(
            totals, self.copies, ["customer_id"], "inner"
        ).withColumns(
            {name: F.col(name) * F.col("copies") for name in additive_columns}
        )
        return customer_metrics.withColumn("unique_customers", F.lit(0)).select(
            *group_keys, *_DAILY_AGGREGATES
        )


class CloseSalesDays(StreamJob):
    """Counts each order once, using its first valid record, and closes each sales day after `allowance_days`.

    The stream must arrive in dt order, since dt drives the watermark. A day's on-time totals are appended to
    closed_days once, when it closes. Late-arriving orders go to late_orders and never change those totals.
    """

    state_grows_with_rows = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        allowance_days: int = 3,
        interval: str | None = None,
    ):
        super().__init__(spark, path, interval=interval)
        self.allowance_days = allowance_days
        self.ledger = self.table("ledger")
        self.closed_days = self.table("closed_days")
        self.late_orders = self.table("late_orders")

    def writers(self, landed_orders: DataFrame) -> dict[str, DataStreamWriter]:
        # Group invalid records under a null order_id: they are never counted, but still advance the watermark.
        keyed_orders = parse_orders(landed_orders).withColumn(
            "order_id", F.when(order_is_valid(), F.col("order_id"))
        )
        first_record = F.min(
            F.struct(
                "dt", *schemas.ORDER_COLUMNS[1:], "order_date_only", "parsed_amount"
            )
        ).alias("first")
        orders = track_keys(
            keyed_orders, ["order_id"], first_record, F.max("dt").alias("last_dt")
        )
        return {"ledger": foreach_batch_writer(orders, self._book)}

    def read(self) -> DataFrame:
        return self.ledger.read().withColumn(
            "closed", self._is_over(day_literal(self._clock()))
        )

    def _clock(self) -> date:
        return as_date(self.ledger.notes.get("clock", date.min))

    def _is_over(self, as_of_date: Column) -> Column:
        return F.datediff(as_of_date, "sales_date") > self.allowance_days

    def _book(self, updates: DataFrame, batch_id: int) -> None:
        normalized_df = silver.normalize_orders(
            updates.select("order_id", "first.*", "is_new", "last_dt")
        )
        batch_df = materialize(
            normalized_df.withColumnRenamed("order_date_only", "sales_date"), self.spark
        )
        watermark = max(
            self._clock(), batch_df.agg(F.max("last_dt")).first()[0] or date.min
        )
        new_orders = batch_df.where(
            F.col("is_new") & F.col("order_id").isNotNull()
        ).drop("is_new", "last_dt")
        is_late = self._is_over(F.col("dt"))
        daily_totals = (
            new_orders.groupBy("sales_date")
            .agg(
                F.count_if(~is_late),
                sum_if(~is_late, "amount"),
                F.count_if(is_late),
                sum_if(is_late, "amount"),
            )
            .toDF("sales_date", *_BOOKING_COLUMNS)
        )

        def sum_by_date(df: DataFrame) -> DataFrame:
            return df.groupBy("sales_date").agg(
                *(F.sum(name).alias(name) for name in _BOOKING_COLUMNS)
            )

        def update_ledger(metadata: CommitMetadata) -> None:
            self.ledger.fold(
                daily_totals,
                ["sales_date"],
                sum_by_date,
                {**metadata, "clock": watermark.isoformat()},
            )

        run_concurrently(
            self.spark,
            lambda: write_batch_once(
                self.late_orders,
                batch_id,
                lambda metadata: self.late_orders.append(
                    new_orders.where(is_late), metadata
                ),
            ),
            lambda: write_batch_once(self.ledger, batch_id, update_ledger),
        )
        write_batch_once(self.closed_days, batch_id, self._close)

    def _close(self, metadata: CommitMetadata) -> None:
        days_to_close = (
            self.read()
            .where("closed")
            .select("sales_date", "on_time_orders", "on_time_revenue")
        )
        if self.closed_days.exists():
            days_to_close = lacking_key(
                days_to_close, self.closed_days.read().select("sales_date")
            )
        self.closed_days.append(days_to_close, metadata)
