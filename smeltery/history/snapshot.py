"""Daily SCD Type 2 customer snapshot. Each run compares the records created on its date with the current versions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery import dates
from smeltery.functions.times import instant, is_in_date_range
from smeltery.operators.joins import union_by_name
from smeltery.operators.latest import latest_per_key
from smeltery.plans import silver
from smeltery.plans.current import CUSTOMER_RECENCY
from smeltery.plans.rules import customer_is_valid
from smeltery.storage.table import StoredTable

METADATA_COLUMNS = ("version_id", "loaded_at")


def snapshot_customers(
    customers: DataFrame,
    history: StoredTable,
    first: date | str | None = None,
    last: date | str | None = None,
    *,
    loaded_at: datetime | None = None,
) -> None:
    """Update the snapshot for the execution dates `first` (default: yesterday) to `last` in a single pass.

    Each run selects every customer's latest valid record created that day. If it was updated after the current
    version, it opens a new version and closes that one, so reruns are idempotent. Customers missing from the input
    keep their current version.
    """
    first, last = dates.date_range(first or dates.yesterday(), last)
    records = customers.where(
        is_in_date_range(F.col("created_at"), first, last)
        & F.col("updated_at").isNotNull()
        & customer_is_valid()
    )
    run_date = F.col("created_at").cast("date")
    latest_records = latest_per_key(
        records.withColumn("_run", run_date), ["customer_id", "_run"], CUSTOMER_RECENCY
    )
    updates = silver.clean_customers(latest_records).withColumns(
        {
            "valid_from": F.col("updated_at"),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "version_id": F.sha2(
                F.concat_ws("|", "customer_id", F.col("updated_at").cast("string")), 256
            ),
            "loaded_at": instant(loaded_at or dates.now()),
            "_run": run_date,
        }
    )
    if history.exists():
        history.merge(
            records.select("customer_id"),
            lambda existing: _build_version_chain(union_by_name([existing, updates])),
        )
    else:
        history.replace(_build_version_chain(updates))


def _build_version_chain(versions: DataFrame) -> DataFrame:
    """Keep the versions newer than all preceding ones and set each valid_to to the next version's valid_from.

    Existing versions have a null _run, so they sort before incoming updates. A customer has at most one update per
    date, so the number of dates bounds the window size.
    """
    window = Window.partitionBy("_hash", "customer_id").orderBy("_run", "valid_from")
    max_prior_valid_from = F.max("valid_from").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.withColumn("_hash", F.xxhash64("customer_id"))
        .withColumn(
            "_opens",
            F.coalesce(F.col("valid_from") > max_prior_valid_from, F.lit(True)),
        )
        .where("_opens")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .drop("_hash", "_run", "_opens")
    )
