"""Retry queue that holds orders for late-arriving customers instead of dropping them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.incremental.orders import CurrentOrders
from smeltery.operators.joins import having_key, lookup
from smeltery.plans.rules import customer_is_valid, valid_order_records
from smeltery.storage import files
from smeltery.storage.scratch import materialize
from smeltery.storage.table import StoredTable


class OrderRetryQueue:
    """A retry queue backed by three tables under `path`: known customers, held order records and accepted orders."""

    def __init__(self, spark: SparkSession, path: str):
        self.known = StoredTable(spark, files.join(path, "known_customers"))
        self.held = StoredTable(spark, files.join(path, "held_orders"))
        self.accepted = CurrentOrders(spark, files.join(path, "accepted_orders"))

    def run(self, landed_customers: DataFrame, landed_orders: DataFrame) -> None:
        """Apply the loads for the next dates: accept new or held orders whose customer is known, and hold the rest.

        Every step is idempotent, and a held record is marked as released only after it has been accepted, so an
        interrupted run is safe to retry.
        """
        incoming_customers = landed_customers.where(customer_is_valid()).select(
            "customer_id", F.col("dt").alias("known_on")
        )
        self._learn(incoming_customers)

        candidates = valid_order_records(landed_orders).select(*landed_orders.columns)
        if self.held.exists():
            pending_orders = (
                self.held.read()
                .where(F.col("released_on").isNull())
                .drop("released_on")
            )
            candidates = candidates.unionByName(
                having_key(pending_orders, incoming_customers.select("customer_id"))
            )
        candidates = materialize(lookup(candidates, self.known.read(), ["customer_id"]))

        known_on = F.col("known_on")
        self.accepted.upsert(candidates.where(known_on.isNotNull()))
        early_orders = candidates.where(known_on.isNull() | (known_on > F.col("dt")))
        self._hold(early_orders.withColumnRenamed("known_on", "released_on"))

    def report(self) -> DataFrame:
        """Return the landing date, outcome, release date and days held for orders that landed before their customer."""
        released_on = F.max("released_on")
        return (
            self.held.read()
            .groupBy("order_id", "customer_id")
            .agg(
                F.min("dt").alias("landed_on"),
                F.when(released_on.isNull(), "held")
                .otherwise("released")
                .alias("outcome"),
                released_on.alias("released_on"),
                F.datediff(released_on, F.min("dt")).alias("days_held"),
            )
        )

    def _learn(self, incoming_customers: DataFrame) -> None:
        def get_first_seen_dates(df: DataFrame) -> DataFrame:
            return df.groupBy("customer_id").agg(F.min("known_on").alias("known_on"))

        self.known.fold(incoming_customers, ["customer_id"], get_first_seen_dates)

    def _hold(self, early_orders: DataFrame) -> None:
        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy(*df.drop("released_on").columns).agg(
                F.max("released_on").alias("released_on")
            )

        self.held.fold(early_orders, ["order_id"], deduplicate)
