"""Sales time series from current orders. Window partitions are bounded by the number of calendar days or periods."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.labels import AT_RISK_DAYS, CANCELLED
from smeltery.functions.measures import orders_in, sum_if, moving_avg_revenue
from smeltery.functions.parsing import cents
from smeltery.functions.times import explode_periods
from smeltery.operators.calendar import fill_missing_dates
from smeltery.operators.latest import hash_prefixed_key
from smeltery.plans.current import aggregate_customer_days

GRAINS = ("week", "month", "quarter", "year")
YOY_LAG_DAYS = 364


def compute_dense_daily_totals(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return daily order counts and revenue from `start_date` through `end_date`, filling missing dates with 0."""
    daily_totals = orders.groupBy(F.col("order_date_only").alias("sales_date")).agg(
        F.count("*").alias("total_orders"), F.sum("amount").alias("total_revenue")
    )
    return fill_missing_dates(daily_totals, "sales_date", start_date, end_date)


def build_sales_calendar(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return gap-filled daily sales with 7- and 30-calendar-day moving averages and revenue from 52 weeks earlier."""
    prior_year_revenue = F.lag("total_revenue", YOY_LAG_DAYS).over(
        Window.orderBy("sales_date")
    )
    return (
        compute_dense_daily_totals(
            orders, start_date - timedelta(YOY_LAG_DAYS), end_date
        )
        .withColumns(
            {f"revenue_{days}day_ma": moving_avg_revenue(days) for days in (7, 30)}
        )
        .withColumn("revenue_364_days_before", prior_year_revenue)
        .where(F.col("sales_date") >= start_date)
    )


def aggregate_sales_by_period(orders: DataFrame) -> DataFrame:
    """Aggregate sales by week, month, quarter and year, with exact distinct customers and prior-period revenue."""
    period_totals = (
        orders.select(
            explode_periods(F.col("order_date_only"), GRAINS),
            "customer_id",
            "amount",
            "status",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("amount").alias("total_revenue"),
            F.avg("amount").alias("avg_order_value"),
            orders_in(CANCELLED),
        )
    )
    grain_window = Window.partitionBy("grain").orderBy("period_start")
    previous_period_start = F.expr("trunc(date_sub(period_start, 1), grain)")
    is_consecutive = F.lag("period_start").over(grain_window) == previous_period_start
    return period_totals.withColumn(
        "previous_revenue",
        F.when(is_consecutive, F.lag("total_revenue").over(grain_window)),
    )


def aggregate_new_vs_returning(orders: DataFrame) -> DataFrame:
    """Break down daily customer counts and revenue by new, returning and reactivated (previously churned) buyers."""
    customer_window = Window.partitionBy(*hash_prefixed_key(["customer_id"])).orderBy(
        "day"
    )
    customer_days = aggregate_customer_days(orders).withColumn(
        "gap", F.datediff("day", F.lag("day").over(customer_window))
    )
    gap_days = F.col("gap")
    buyer_types = {
        "new": gap_days.isNull(),
        "returning": gap_days <= AT_RISK_DAYS,
        "reactivated": gap_days > AT_RISK_DAYS,
    }
    return customer_days.groupBy(F.col("day").alias("sales_date")).agg(
        *(
            F.count_if(condition).alias(f"{name}_customers")
            for name, condition in buyer_types.items()
        ),
        *(
            sum_if(condition, "revenue").alias(f"{name}_revenue")
            for name, condition in buyer_types.items()
        ),
    )


def detect_revenue_anomalies(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    weeks: int = 7,
    tolerance: int = 6,
) -> DataFrame:
    """Classify daily revenue as 'high', 'low' or 'normal' against the same weekday in the prior `weeks` (must be odd).

    The baseline is the median and the spread is the median absolute deviation (MAD), so both are robust to a single
    spike or outage. A date is flagged when its revenue is more than `tolerance` MADs from the baseline.
    """
    if weeks < 1 or weeks % 2 == 0:
        raise ValueError("weeks must be a positive odd number")
    orders_in_cents = orders.withColumn("amount", cents(F.col("amount")))
    lagged_revenues = (
        F.lag("total_revenue", 7 * week).over(Window.orderBy("sales_date"))
        for week in range(1, weeks + 1)
    )

    def median(values: Column) -> Column:
        return F.sort_array(values)[weeks // 2]

    revenue = F.col("total_revenue")
    baseline = F.col("baseline_cents")
    spread = F.col("spread_cents")
    threshold = tolerance * spread.cast("decimal(20,0)")
    anomaly_label = (
        F.when(revenue - baseline > threshold, "high")
        .when(baseline - revenue > threshold, "low")
        .otherwise("normal")
    )
    return (
        compute_dense_daily_totals(
            orders_in_cents, start_date - timedelta(weeks=weeks), end_date
        )
        .withColumn("history", F.array(*lagged_revenues))
        .where(F.col("sales_date") >= start_date)
        .withColumn("baseline_cents", median(F.col("history")))
        .withColumn(
            "spread_cents",
            median(F.transform("history", lambda value: F.abs(value - baseline))),
        )
        .select(
            "sales_date",
            revenue.alias("revenue_cents"),
            baseline,
            spread,
            anomaly_label.alias("verdict"),
        )
    )
