"""Incremental marts over the current orders table that recompute only the rows affected by its changes.

Each mart checkpoints the orders version it last processed. A refresh applies the changes between that version and
the current one, so it recovers from an interrupted run and is a no-op when there is nothing new.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.labels import CANCELLED, DELIVERED, segment
from smeltery.functions.measures import (
    orders_in,
    revenue_in,
    sum_if,
    moving_avg_revenue,
)
from smeltery.functions.times import is_in_dates
from smeltery.incremental.orders import CurrentOrders
from smeltery.operators.bloom import split_by_bloom_filter
from smeltery.operators.calendar import collect_distinct_dates
from smeltery.operators.joins import having_key, union_by_name
from smeltery.session import create_local_dataframe
from smeltery.storage.scratch import materialize
from smeltery.storage.table import CommitMetadata, StoredTable

_MOVING_AVG_DAYS = 7
# Floating-point cancellation: subtracting an amount this many times the remaining total loses too much precision.
_CANCELLATION_LIMIT = 10_000


class Mart(ABC):
    """An aggregate table stored under `path`, with one row per value of the order column `grain`."""

    grain: str

    def __init__(self, orders: CurrentOrders, path: str):
        self.orders = orders
        self.table = StoredTable(orders.table.spark, path)

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self) -> None:
        self.orders.table.settle()
        current_version = self.orders.table.version
        processed_version = self.table.notes.get("orders_version")
        if current_version == processed_version:
            return
        orders = self.orders.read(current_version)
        metadata = {"orders_version": current_version}
        if processed_version is None:
            self.table.replace(self._build(orders), metadata)
        else:
            self._update(orders, self.orders.changes_since(processed_version), metadata)

    @abstractmethod
    def _build(self, orders: DataFrame) -> DataFrame:
        """Compute the full mart from `orders`."""

    @abstractmethod
    def _update(
        self, orders: DataFrame, changes: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Upsert rows for the grain values in `changes`, and delete those with no remaining orders."""


class CustomerTotals(Mart):
    """Order counts, lifetime value, last order date and segment for each customer with orders.

    Activity status changes with the date even for customers with no new data, so it is added at read time.
    """

    grain = "customer_id"

    def _build(self, orders: DataFrame) -> DataFrame:
        return orders.groupBy("customer_id").agg(
            F.count("*").alias("total_orders"),
            *map(orders_in, (DELIVERED, CANCELLED)),
            F.sum("amount").alias("lifetime_value"),
            F.max("order_date_only").alias("last_order_date_only"),
            segment(F.count("*")).alias("customer_segment"),
        )

    def _update(
        self, orders: DataFrame, changes: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Apply signed deltas to the stored totals, recomputing from `orders` only where that could be inaccurate."""
        count_delta = F.col("copies")
        order_date = F.col("order_date_only")
        last_order_date = F.col("last_order_date_only")
        sum_aggs = {
            "total_orders": F.sum(count_delta),
            "delivered_orders": sum_if(F.col("status") == DELIVERED, "copies"),
            "cancelled_orders": sum_if(F.col("status") == CANCELLED, "copies"),
            "lifetime_value": F.sum(count_delta * F.col("amount")),
        }
        max_aggs = {
            "last_order_date_only": F.max(F.when(count_delta > 0, order_date)),
            "lost_day": F.nullif(
                F.max(F.when(count_delta < 0, order_date)),
                F.max(F.when(count_delta > 0, order_date)),
            ),
            "lost_amount": F.max(F.when(count_delta < 0, F.col("amount"))),
        }
        agg_exprs = (expr.alias(name) for name, expr in (sum_aggs | max_aggs).items())
        deltas = materialize(changes.groupBy(self.grain).agg(*agg_exprs))
        totals = materialize(
            union_by_name([having_key(self.read(), deltas.select(self.grain)), deltas])
            .groupBy(self.grain)
            .agg(
                *(F.sum(name).alias(name) for name in sum_aggs),
                *(F.max(name).alias(name) for name in max_aggs),
            )
            .where(F.col("total_orders") > 0)
            .withColumn("customer_segment", segment(F.col("total_orders")))
        )
        has_precision_loss = F.col("lost_amount") > _CANCELLATION_LIMIT * F.col(
            "lifetime_value"
        )
        needs_recompute = F.coalesce(
            (F.col("lost_day") == last_order_date) | has_precision_loss, F.lit(False)
        )
        updates = totals.where(~needs_recompute).drop("lost_day", "lost_amount")
        to_recompute = totals.where(needs_recompute)
        if not to_recompute.isEmpty():
            candidates, _ = split_by_bloom_filter(
                orders, to_recompute.select(self.grain)
            )
            updates = updates.unionByName(
                self._build(having_key(candidates, to_recompute.select(self.grain)))
            )
        self.table.overwrite_keys(deltas.select(self.grain), updates, metadata)


class DailyTotals(Mart):
    """Daily order counts, customer counts and revenue, with average revenue over the last seven days with orders."""

    grain = "order_date_only"

    def _build(self, orders: DataFrame) -> DataFrame:
        return self._totals(orders).withColumn(
            "revenue_7day_ma", moving_avg_revenue(_MOVING_AVG_DAYS)
        )

    def _update(
        self, orders: DataFrame, changes: DataFrame, metadata: CommitMetadata
    ) -> None:
        changed_dates = collect_distinct_dates(changes, self.grain)
        changed_dates_df = create_local_dataframe(
            orders.sparkSession,
            [(day, day) for day in changed_dates],
            "sales_date date, changed_on date",
        )
        updates = changed_dates_df.join(
            self._totals(orders.where(is_in_dates(self.grain, changed_dates))),
            "sales_date",
            "left",
        )
        merged = union_by_name(
            [self.read().where(~is_in_dates("sales_date", changed_dates)), updates]
        )

        # Recompute a moving average if its window spans a changed date, even one that no longer has orders.
        date_window = Window.orderBy("sales_date")
        totals = merged.withColumn(
            "changed_on", F.max("changed_on").over(date_window)
        ).dropna(subset="total_orders")
        window_start = F.coalesce(
            F.lag("sales_date", _MOVING_AVG_DAYS - 1).over(date_window), "changed_on"
        )
        recomputed_avg = F.when(
            F.col("changed_on") >= window_start, moving_avg_revenue(_MOVING_AVG_DAYS)
        )
        refreshed = totals.withColumn(
            "revenue_7day_ma", F.coalesce(recomputed_avg, "revenue_7day_ma")
        )
        self.table.replace(refreshed.drop("changed_on"), metadata)

    @staticmethod
    def _totals(orders: DataFrame) -> DataFrame:
        return orders.groupBy(F.col("order_date_only").alias("sales_date")).agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("amount").alias("total_revenue"),
            revenue_in(CANCELLED),
        )
