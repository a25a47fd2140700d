"""Order flow reports: status transitions, backlog and outcomes from raw order versions, plus duplicate submissions.

Reused or empty ids can have any number of versions, so all lag/lead logic uses `build_sequences` to handle the skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.labels import CANCELLED, DELIVERED, OPEN_STATUSES
from smeltery.functions.text import trimmed_upper
from smeltery.functions.times import seconds_between
from smeltery.operators.calendar import count_active_intervals, date_interval
from smeltery.operators.joins import lookup
from smeltery.operators.latest import latest_per_key
from smeltery.operators.markov import absorption_probabilities
from smeltery.operators.ranking import exact_median
from smeltery.operators.sequences import (
    Sequences,
    first_after,
    last_before,
    build_sequences,
)
from smeltery.storage.scratch import materialize


def build_status_log(raw_orders: DataFrame) -> Sequences:
    """Build each order's standardized status history, sorted by update time. Ties keep the greatest status."""
    updates = raw_orders.select(
        "order_id", "updated_at", trimmed_upper("status").alias("status")
    ).dropna()
    return build_sequences(
        latest_per_key(updates, ["order_id", "updated_at"], ["status"]),
        ["order_id"],
        ["updated_at"],
    )


def _filter_multi_status_orders(raw_orders: DataFrame) -> DataFrame:
    """Keep orders with multiple status records. Most have only one, so they have no transitions and need no sort."""
    status_counts = raw_orders.groupBy("order_id").agg(
        F.count("status").alias("statuses")
    )
    multi_status_ids = materialize(
        status_counts.where(F.col("statuses") > 1).select("order_id")
    )
    return lookup(raw_orders, multi_status_ids, ["order_id"], "left_semi")


def compute_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Return each status transition's count, distinct orders, and mean and median hours in the previous status."""
    status = F.col("status")
    updated_at = F.col("updated_at")
    status_periods = (
        build_status_log(_filter_multi_status_orders(raw_orders))
        .measure(from_status=last_before(status))
        .where(~status.eqNullSafe(F.col("from_status")))
        .measure(since=last_before(updated_at))
    )
    hours = seconds_between(F.col("since"), updated_at) / 3600
    changes = status_periods.rows.where(F.col("from_status").isNotNull())
    transitions = materialize(
        changes.select(
            "order_id", "from_status", status.alias("to_status"), hours.alias("hours")
        )
    )
    group_cols = ["from_status", "to_status"]
    totals = transitions.groupBy(*group_cols).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.avg("hours").alias("mean_hours"),
    )
    return totals.join(
        exact_median(transitions, group_cols, "hours").withColumnRenamed(
            "median", "median_hours"
        ),
        group_cols,
    )


def compute_outcome_probabilities(raw_orders: DataFrame) -> DataFrame:
    """Compute delivery and cancellation probabilities per status from a Markov chain of observed transitions."""
    status = F.col("status")
    next_status = F.col("following")
    is_transition = (next_status != status) & ~status.isin(DELIVERED, CANCELLED)
    status_pairs = (
        build_status_log(raw_orders).measure(following=first_after(status)).rows
    )
    transition_counts = materialize(
        status_pairs.groupBy(
            status.alias("state"),
            F.when(is_transition, next_status).alias("next_state"),
        ).agg(F.count_if(is_transition).alias("moves"))
    )
    absorbing_states = {"p_delivered": DELIVERED, "p_cancelled": CANCELLED}
    probabilities = absorption_probabilities(
        transition_counts.where(F.col("moves") > 0), absorbing_states
    )
    status_totals = transition_counts.groupBy("state").agg(
        F.sum("moves").alias("transitions")
    )
    return (
        status_totals.join(probabilities, "state", "left")
        .fillna(0)
        .withColumnRenamed("state", "status")
    )


def compute_open_backlog(
    raw_orders: DataFrame, start_date: date, end_date: date, stalled_after_days: int = 7
) -> DataFrame:
    """Count end-of-day orders in each open status, and those not updated for more than `stalled_after_days`."""
    valid_from = F.col("updated_at").cast("date")
    valid_to = F.col("until")
    status_log = build_status_log(raw_orders).measure(until=first_after(valid_from))
    open_periods = status_log.rows.where(F.col("status").isin(*OPEN_STATUSES))
    interval_starts = {
        "open_orders": valid_from,
        "stalled_orders": F.date_add(valid_from, stalled_after_days + 1),
    }
    intervals = [
        date_interval(F.concat("status", F.lit(f"_{metric}")), start, valid_to)
        for metric, start in interval_starts.items()
    ]
    labels = [
        f"{status}_{metric}" for status in OPEN_STATUSES for metric in interval_starts
    ]
    status_structs = (
        F.struct(
            F.lit(status).alias("status"),
            *(F.col(f"{status}_{metric}").alias(metric) for metric in interval_starts),
        )
        for status in OPEN_STATUSES
    )
    return count_active_intervals(
        open_periods, intervals, labels, start_date, end_date
    ).select("as_of_date", F.inline(F.array(*status_structs)))


def find_duplicate_submissions(
    orders: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find current orders created at most `within_seconds` after another with the same customer and amount."""
    timestamped_orders = orders.select(
        "order_id", "customer_id", "amount", "created_at"
    ).where(F.col("created_at").isNotNull())
    with_previous = build_sequences(
        timestamped_orders, ["customer_id", "amount"], ["created_at", "order_id"]
    ).measure(
        previous_order_id=last_before(F.col("order_id")),
        previous_at=last_before(F.col("created_at")),
    )
    gap_seconds = seconds_between(F.col("previous_at"), F.col("created_at"))
    return with_previous.rows.where(gap_seconds <= within_seconds).select(
        "order_id",
        "previous_order_id",
        "customer_id",
        "amount",
        gap_seconds.alias("gap_seconds"),
    )
