"""Daily job that updates all incremental tables using only the new loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.history.versions import CUSTOMER_HISTORY
from smeltery.incremental.marts import CustomerTotals, DailyTotals
from smeltery.incremental.retry import OrderRetryQueue
from smeltery.plans.silver import clean_customers
from smeltery.session import run_concurrently
from smeltery.storage import files
from smeltery.storage.scratch import short_lived_scratch
from smeltery.storage.table import StoredTable


class IncrementalTables:
    """Tables stored under `path`: accepted and held orders, daily and customer totals, and the customer timeline.

    Unlike the silver and gold models, these deduplicate orders and handle late-arriving updates and customers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.hold = OrderRetryQueue(spark, path)
        self.daily_totals = DailyTotals(
            self.hold.accepted, files.join(path, "daily_totals")
        )
        self.customer_totals = CustomerTotals(
            self.hold.accepted, files.join(path, "customer_totals")
        )
        self.timeline = StoredTable(spark, files.join(path, "customer_timeline"))

    def take_in(self, landed_customers: DataFrame, landed_orders: DataFrame) -> None:
        """Apply the loads for the next dates. Idempotent, so an interrupted or duplicate run is safe to repeat."""
        with short_lived_scratch():
            self.hold.run(landed_customers, landed_orders)
            # Call settle() up front: each mart would otherwise do it concurrently, and tables are single-writer.
            self.hold.accepted.table.settle()
            run_concurrently(
                self.spark,
                self.daily_totals.refresh,
                self.customer_totals.refresh,
                lambda: CUSTOMER_HISTORY.merge(
                    self.timeline, clean_customers(landed_customers)
                ),
            )
