"""Match sign-ups to orders placed in their first 24 hours, regardless of arrival order or lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.functions.times import is_in_dates
from smeltery.operators.calendar import collect_distinct_dates
from smeltery.operators.joins import having_key, union_by_name
from smeltery.operators.sequences import (
    first_after,
    last_before,
    build_sequences,
    sum_before,
)
from smeltery.plans.rules import customer_is_valid, valid_order_records
from smeltery.storage.scratch import materialize
from smeltery.streaming.job import StreamJob, foreach_batch_writer, write_batch_once

# Tie-break order for events with the same timestamp. It makes both bounds of the 24-hour window inclusive.
_COMES_IN_REACH, _SIGN_UP, _ORDER = range(3)


def match_orders_to_signups(signups: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the distinct orders (customer_id, at, order_id) in the 24 hours after each sign-up (customer_id, at).

    An order matches sign-ups in the preceding 24 hours, so it emits +1 at the start of that window and -1 at the end.
    A running sum over each customer's events then gives the count for every sign-up without a range join. If an
    order has several creation times, their windows are trimmed so they don't overlap and it is counted only once.
    """
    event_time = F.col("at")
    order_times = build_sequences(
        orders.distinct(), ["customer_id", "order_id"], ["at"]
    ).measure(previous=last_before(event_time))
    window_start = F.greatest(
        event_time - F.expr("INTERVAL 24 HOURS"),
        F.col("previous") + F.expr("INTERVAL 1 MICROSECOND"),
    )

    def build_event(timestamp: Column, kind: int, delta: int) -> Column:
        return F.struct(
            timestamp.alias("at"),
            F.lit(kind).alias("kind"),
            F.lit(delta).alias("change"),
        )

    order_events = F.array(
        build_event(window_start, _COMES_IN_REACH, 1),
        build_event(event_time, _ORDER, -1),
    )
    events = (
        order_times.rows.select("customer_id", F.inline(order_events))
        .union(
            signups.select(
                "customer_id", F.inline(F.array(build_event(event_time, _SIGN_UP, 0)))
            )
        )
        .groupBy("customer_id", "at", "kind")
        .agg(F.sum("change").alias("change"))
    )
    timeline = build_sequences(events, ["customer_id"], ["at", "kind"]).measure(
        orders_24h=sum_before(F.col("change")),
        next_order_at=first_after(F.when(F.col("kind") == _ORDER, event_time)),
    )
    first_order_at = F.when(F.col("orders_24h") > 0, F.col("next_order_at")).alias(
        "first_order_at"
    )
    signup_events = timeline.rows.where(F.col("kind") == _SIGN_UP)
    return signup_events.select(
        "customer_id", event_time.alias("signed_up_at"), "orders_24h", first_order_at
    )


class MatchSignups(StreamJob):
    """Maintains one row per sign-up summarizing the orders placed in its first 24 hours.

    A stream-stream join without a watermark would hold all of a customer's orders in one task's state. Instead, both
    streams are appended to one event log, and each micro-batch recomputes only the sign-ups within a day of its events.
    """

    streamed = ("raw_customers", "raw_orders")

    def writers(
        self, landed_customers: DataFrame, landed_orders: DataFrame
    ) -> dict[str, DataStreamWriter]:
        event_time = F.col("created_at").alias("at")
        signups = landed_customers.where(customer_is_valid()).select(
            "customer_id", event_time
        )
        orders = valid_order_records(landed_orders).select(
            "customer_id", event_time, "order_id"
        )
        events = (
            union_by_name([signups, orders])
            .dropna(subset="at")
            .withColumn("day", F.col("at").cast("date"))
        )
        return {"matches": foreach_batch_writer(events, self._match)}

    def read(self) -> DataFrame:
        return self.table("matches").read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        event_log = self.table("events", cluster_by="day")
        matches = self.table("matches")
        write_batch_once(
            event_log, batch_id, lambda metadata: event_log.append(batch_df, metadata)
        )
        new_events = event_log.last_appended()
        days_to_scan = new_events.select(
            F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias(
                "day"
            )
        )
        candidate_events = event_log.read().where(
            is_in_dates("day", collect_distinct_dates(days_to_scan, "day"))
        )

        def build_join_keys(events: DataFrame, offset_days: int) -> DataFrame:
            return events.select(
                "customer_id",
                F.explode(F.array("day", F.date_add("day", offset_days))).alias("day"),
            )

        is_signup = F.col("order_id").isNull()
        signups = materialize(
            having_key(
                candidate_events.where(is_signup), build_join_keys(new_events, -1)
            )
        )
        orders = having_key(
            candidate_events.where(~is_signup), build_join_keys(signups, 1)
        )
        matches.upsert(
            match_orders_to_signups(signups, orders), ["customer_id", "signed_up_at"]
        )
