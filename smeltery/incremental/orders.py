"""A stored table of current orders that supports idempotent, out-of-order loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans import silver
from smeltery.plans.current import ORDER_RECENCY, valid_order_versions
from smeltery.storage.table import CommitMetadata, StoredTable

# Order columns the marts depend on. A new version that changes none of these affects no mart.
_FACT_COLUMNS = ("customer_id", "order_date_only", "parsed_amount", "status")
# Loads are idempotent, so their IDs are tracked only to skip redundant work.
MAX_TRACKED_LOADS = 1000


class CurrentOrders:
    """The latest valid version of each order_id, stored under `path`. Stale and invalid rows are ignored.

    Ties between versions are broken on the raw strings, so the table stores them alongside the parsed values.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, cluster_by="order_date_only")

    def read(self, version: int | None = None) -> DataFrame:
        return silver.normalize_orders(self.table.read(version)).select(
            *silver.ORDER_COLUMNS
        )

    def upsert(
        self, landed_orders: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Upsert landed order records. Readers see the changes atomically."""
        self.table.upsert(
            valid_order_versions(landed_orders),
            ["order_id"],
            metadata,
            recency=ORDER_RECENCY,
        )

    def apply_load(self, load_id: str, landed_orders: DataFrame) -> None:
        """Upsert a load and record its ID, unless it is among the most recently applied loads."""
        applied_load_ids = self.table.notes.get("loads", [])
        if load_id not in applied_load_ids:
            self.upsert(
                landed_orders,
                {"loads": [*applied_load_ids, load_id][-MAX_TRACKED_LOADS:]},
            )

    def changes_since(self, version: int) -> DataFrame:
        """Return row count deltas (`copies`) since `version` by customer_id, order_date_only, amount and status."""
        return silver.normalize_orders(self.table.changes_since(version, _FACT_COLUMNS))
