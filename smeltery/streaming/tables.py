"""Streaming jobs that upsert into keyed tables. The merges are idempotent, so replaying a batch has no effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from smeltery.history.versions import CUSTOMER_HISTORY
from smeltery.incremental.marts import CustomerTotals
from smeltery.incremental.orders import CurrentOrders
from smeltery.plans import silver
from smeltery.storage.scratch import materialize
from smeltery.streaming.job import StreamJob, foreach_batch_writer


class UpsertOrders(StreamJob):
    """Maintains one cleaned row per order whose customer is accepted in the static `customers` table."""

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
        self.accepted = materialize(silver.count_customer_records(customers))
        self.orders = CurrentOrders(spark, self.folder("orders"))

    def writers(self, landed_orders: DataFrame) -> dict[str, DataStreamWriter]:
        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            self.orders.upsert(
                silver.filter_by_accepted_customers(batch_df, self.accepted)
            )

        return {"orders": foreach_batch_writer(landed_orders, upsert_batch)}

    def read(self) -> DataFrame:
        return self.orders.read()


class TrackCustomerHistory(StreamJob):
    """Maintains an SCD Type 2 customer history, inserting late-arriving records in updated_at order."""

    streamed = ("raw_customers",)

    def writers(self, landed_customers: DataFrame) -> dict[str, DataStreamWriter]:
        history_table = self.table("timeline")

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            CUSTOMER_HISTORY.merge(history_table, batch_df)

        return {
            "timeline": foreach_batch_writer(
                silver.clean_customers(landed_customers), merge_batch
            )
        }

    def read(self) -> DataFrame:
        return CUSTOMER_HISTORY.versions(self.table("timeline").read())


class CustomerTotalsProcessor(StreamJob):
    """Maintains each customer's totals and segment. An order update retracts the previous version's contribution."""

    def __init__(self, spark: SparkSession, path: str, *, interval: str | None = None):
        super().__init__(spark, path, interval=interval)
        self.orders = CurrentOrders(spark, self.folder("orders"))
        self.totals = CustomerTotals(self.orders, self.folder("totals"))

    def writers(self, landed_orders: DataFrame) -> dict[str, DataStreamWriter]:
        def refresh_totals(batch_df: DataFrame, _: int) -> None:
            self.orders.upsert(batch_df)
            self.totals.refresh()

        return {"totals": foreach_batch_writer(landed_orders, refresh_totals)}

    def read(self) -> DataFrame:
        return self.totals.read()
