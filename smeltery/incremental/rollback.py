"""A current orders table that supports rolling back a bad load without a full refresh."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery import schemas
from smeltery.dates import as_date
from smeltery.functions.times import is_in_dates
from smeltery.incremental.orders import CurrentOrders
from smeltery.operators.joins import having_key, lookup
from smeltery.operators.latest import latest_per_key
from smeltery.plans.current import ORDER_RECENCY
from smeltery.plans.rules import valid_order_records
from smeltery.plans.silver import normalize_orders
from smeltery.storage.scratch import materialize, short_lived_scratch
from smeltery.storage.table import CommitMetadata

_RECENCY_COLUMNS = (*ORDER_RECENCY, "dt")
_REPORT_COLUMNS = (
    "customer_id",
    "order_date_only",
    "amount",
    "status",
    "updated_at",
    "dt",
)


class ReversibleOrders(CurrentOrders):
    """`CurrentOrders` that also stores each row's load date (dt), keeping the latest if a record is in several loads."""

    @property
    def withdrawn(self) -> set[date]:
        """The execution dates of rolled-back loads, which stay excluded even if they are upserted again."""
        return set(map(as_date, self.table.notes.get("withdrawn", [])))

    def upsert(
        self, landed_orders: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        self.table.upsert(
            _versions(landed_orders, self.withdrawn),
            ["order_id"],
            metadata,
            recency=_RECENCY_COLUMNS,
        )

    def withdraw(
        self, execution_dates: Iterable[date | str], landed_orders: DataFrame
    ) -> None:
        """Roll back the loads for `execution_dates`. `landed_orders` must contain all loads applied so far.

        Only orders whose stored row came from one of these loads are recomputed, and only their files are rewritten.
        The rows and withdrawn dates are committed atomically, and the operation is idempotent.
        """
        rollback_dates = set(map(as_date, execution_dates)) - self.withdrawn
        if not rollback_dates:
            return
        excluded_dates = self.withdrawn | rollback_dates
        with short_lived_scratch():
            affected_ids = materialize(
                self.table.read()
                .where(is_in_dates("dt", rollback_dates))
                .select("order_id")
            )
            remaining_versions = having_key(
                _versions(landed_orders, excluded_dates), affected_ids
            )
            self.table.overwrite_keys(
                affected_ids,
                latest_per_key(remaining_versions, ["order_id"], _RECENCY_COLUMNS),
                _build_withdrawal_notes(excluded_dates),
            )

    def reinstate(
        self, execution_dates: Iterable[date | str], landed_orders: DataFrame
    ) -> None:
        """Reapply the rolled-back loads for `execution_dates`, for example after they have been re-ingested."""
        reinstated_dates = set(map(as_date, execution_dates))
        versions = _versions(
            landed_orders.where(is_in_dates("dt", reinstated_dates)), ()
        )
        self.table.upsert(
            versions,
            ["order_id"],
            _build_withdrawal_notes(self.withdrawn - reinstated_dates),
            recency=_RECENCY_COLUMNS,
        )

    def effects_since(self, version: int) -> DataFrame:
        """Return the post-rollback state of each order in `version`, with its `action`: kept, restored or removed."""
        previous = self.table.read(version).select(
            "order_id", F.col("dt").alias("former_dt")
        )
        joined = lookup(
            previous,
            normalize_orders(self.table.read()).select("order_id", *_REPORT_COLUMNS),
            ["order_id"],
        )
        action = (
            F.when(F.isnull("dt"), "removed")
            .when(F.col("dt") == F.col("former_dt"), "kept")
            .otherwise("restored")
        )
        return joined.select("order_id", action.alias("action"), *_REPORT_COLUMNS)


def _versions(landed_orders: DataFrame, excluded_dates: Iterable[date]) -> DataFrame:
    return valid_order_records(
        landed_orders.where(~is_in_dates("dt", excluded_dates)).select(
            *schemas.RAW_ORDERS.names
        )
    )


def _build_withdrawal_notes(withdrawn_dates: Iterable[date]) -> CommitMetadata:
    return {"withdrawn": sorted(day.isoformat() for day in withdrawn_dates)}
