"""Customer reports. `orders` always means current orders: one typed row per order, of any status."""

from __future__ import annotations

from datetime import date
from itertools import pairwise, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.dates import ONE_DAY
from smeltery.functions.labels import (
    ACTIVE_DAYS,
    ACTIVITY_STATUSES,
    AT_RISK_DAYS,
    NEVER_ORDERED,
    SEGMENTS,
    activity_status,
    segment,
)
from smeltery.functions.parsing import cents
from smeltery.operators.calendar import count_active_intervals, date_interval
from smeltery.operators.joins import having_key, lookup
from smeltery.operators.latest import hash_prefixed_key
from smeltery.operators.ranking import compute_rank_counts
from smeltery.operators.sequences import (
    last_before,
    build_sequences,
    sum_after,
    sum_before,
)
from smeltery.plans.current import aggregate_customer_days
from smeltery.plans.gold import with_customer_labels
from smeltery.session import create_local_dataframe
from smeltery.storage.scratch import materialize


def segment_status_matrix(
    orders: DataFrame, customer_ids: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate customers, orders and lifetime value for all 16 combinations of segment and activity status."""
    customer_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("amount").alias("lifetime_value"),
        F.max("order_date_only").alias("last_order_date_only"),
    )
    group_cols = ["customer_segment", "customer_status"]
    group_totals = (
        with_customer_labels(
            customer_ids.distinct().join(customer_totals, "customer_id", "left"), as_of
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("customers"),
            *(F.sum(name).alias(name) for name in ("total_orders", "lifetime_value")),
        )
    )
    combinations = list(product(SEGMENTS, ACTIVITY_STATUSES))
    all_groups = create_local_dataframe(
        orders.sparkSession,
        combinations,
        "customer_segment string, customer_status string",
    )
    return all_groups.join(group_totals, group_cols, "left").fillna(0)


def count_status_migrations(orders: DataFrame, year: int) -> DataFrame:
    """Count customers by activity status transition between consecutive month ends in `year`."""
    month_ends = [
        date(year + month // 12, month % 12 + 1, 1) - ONE_DAY for month in range(13)
    ]
    order_date = F.col("order_date_only")
    statuses = orders.groupBy("customer_id").agg(
        *(
            activity_status(F.max(F.when(order_date <= end, order_date)), end).alias(
                str(end)
            )
            for end in month_ends
        )
    )
    stack_args = [
        arg
        for start, end in pairwise(month_ends)
        for arg in (F.lit(end), str(start), str(end))
    ]
    return (
        statuses.select(
            F.stack(F.lit(12), *stack_args).alias(
                "month_end", "from_status", "to_status"
            )
        )
        .where(F.col("to_status") != NEVER_ORDERED)
        .groupBy("month_end", "from_status", "to_status")
        .agg(F.count("*").alias("customers"))
    )


def count_daily_statuses(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return exact daily counts of active, at-risk and churned customers from `start_date` through `end_date`."""
    customer_window = Window.partitionBy(*hash_prefixed_key(["customer_id"])).orderBy(
        "day"
    )
    customer_days = aggregate_customer_days(orders).withColumn(
        "next_day", F.lead("day").over(customer_window)
    )
    at_risk_from = F.date_add("day", ACTIVE_DAYS + 1)
    churned_from = F.date_add("day", AT_RISK_DAYS + 1)
    status_bounds = {
        "active_customers": (F.col("day"), F.least(at_risk_from, "next_day")),
        "at_risk_customers": (at_risk_from, F.least(churned_from, "next_day")),
        "churned_customers": (churned_from, F.col("next_day")),
    }
    return count_active_intervals(
        customer_days,
        [date_interval(label, *bounds) for label, bounds in status_bounds.items()],
        list(status_bounds),
        start_date,
        end_date,
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by month of first order."""
    by_customer_month = orders.groupBy(
        "customer_id", F.trunc("order_date_only", "month").alias("month")
    )
    # Window partitions stay small: one row per month for each customer here, and for each cohort below.
    cohort_month = F.min("month").over(
        Window.partitionBy(*hash_prefixed_key(["customer_id"]))
    )
    cohort_activity = (
        by_customer_month.agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return cohort_activity.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value before `as_of` from 1 to 5 (best) by percentile rank."""
    buyers = materialize(
        orders.where(F.col("order_date_only") < as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date_only")).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.sum(cents(F.col("amount"))).alias("monetary_cents"),
        )
    )
    scored = buyers
    for score_col, metric_col, worse_count_col in (
        ("r_score", "recency_days", "above"),
        ("f_score", "frequency", "below"),
        ("m_score", "monetary_cents", "below"),
    ):
        score = F.expr(f"1 + 5 * {worse_count_col} div (below + tied + above)").cast(
            "int"
        )
        scored = lookup(
            scored,
            compute_rank_counts(buyers, [], metric_col).select(
                metric_col, score.alias(score_col)
            ),
            [metric_col],
        )
    return scored


def compute_value_deciles(orders: DataFrame) -> DataFrame:
    """Group buyers into lifetime value deciles, highest first, and compute each decile's revenue share."""
    lifetime_values = orders.groupBy("customer_id").agg(
        F.sum(cents(F.col("amount"))).alias("cents")
    )
    ranked = build_sequences(
        lifetime_values.withColumn("descending", -F.col("cents")),
        [],
        ["descending", "customer_id"],
    )
    deciles = (
        ranked.measure(ahead=sum_before(F.lit(1)), behind=sum_after(F.lit(1)))
        .rows.groupBy(
            F.expr("1 + 10 * ahead div (ahead + 1 + behind)")
            .cast("int")
            .alias("decile")
        )
        .agg(
            F.count("*").alias("customers"),
            F.min("cents").alias("min_cents"),
            F.max("cents").alias("max_cents"),
            F.sum("cents").alias("total_cents"),
        )
    )
    cumulative_window = Window.orderBy("decile")
    grand_total = F.sum("total_cents").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return deciles.withColumns(
        {
            "revenue_share": F.try_divide("total_cents", grand_total),
            "cumulative_share": F.try_divide(
                F.sum("total_cents").over(cumulative_window), grand_total
            ),
        }
    )


def top_customers_by_month(
    orders: DataFrame, customer_ids: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` known customers by revenue, with their share of all known customers' revenue."""
    monthly_spend = materialize(
        orders.groupBy(
            F.trunc("order_date_only", "month").alias("sales_month"), "customer_id"
        )
        .agg(
            F.count("*").alias("total_orders"),
            F.sum(cents(F.col("amount"))).alias("revenue_cents"),
        )
        .transform(having_key, customer_ids)
    )
    # Spark also applies the rank limit before the shuffle, so no task sorts a whole month.
    rank = F.row_number().over(
        Window.partitionBy("sales_month").orderBy(
            F.desc("revenue_cents"), "customer_id"
        )
    )
    top_customers = monthly_spend.withColumn("place", rank).where(
        F.col("place") <= top_n
    )
    monthly_totals = monthly_spend.groupBy("sales_month").agg(
        F.sum("revenue_cents").alias("month_cents")
    )
    revenue_share = F.try_divide("revenue_cents", "month_cents").alias("revenue_share")
    return top_customers.join(monthly_totals, "sales_month").select(
        "sales_month", "place", *monthly_spend.columns[1:], revenue_share
    )


def build_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders by date, adding days since the previous order and running lifetime value."""
    order_date = F.col("order_date_only")
    amount = F.col("amount")
    customer_orders = orders.select("order_id", "customer_id", order_date, amount)
    sequenced = build_sequences(
        customer_orders, ["customer_id"], ["order_date_only", "order_id"]
    ).measure(
        earlier=sum_before(F.lit(1)),
        spent=sum_before(amount),
        previous_day=last_before(order_date),
    )
    order_no = F.col("earlier") + 1
    return sequenced.rows.select(
        "order_id",
        "customer_id",
        order_date,
        order_no.alias("order_no"),
        F.datediff(order_date, "previous_day").alias("days_since_previous"),
        (F.col("spent") + amount).alias("running_value"),
        segment(order_no).alias("segment_reached"),
    )
