"""Daily revenue forecasting with a linear trend and day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.analytics.sales import compute_dense_daily_totals

BASELINE_DAYS = 30
# Days beyond this factor above or below their week's median level are spikes or outages, excluded from the trend fit.
OUTLIER_FACTOR = 2


def revenue_forecast(
    orders: DataFrame, cutoff: date, days: int = 28, history_weeks: int = 26
) -> DataFrame:
    """Return actual, baseline (30-day pre-cutoff mean) and forecast revenue for `days` dates starting at `cutoff`.

    A weekday's seasonal factor is the median ratio of its revenue to the weekly mean. The trend is a linear fit to
    the deseasonalized revenue of recent weeks. All windows run over one row per history or forecast date.
    """
    daily_totals = compute_dense_daily_totals(
        orders, cutoff - timedelta(weeks=history_weeks), cutoff + timedelta(days - 1)
    )
    offset = F.datediff("sales_date", F.lit(cutoff))
    week_window = Window.partitionBy(F.floor(offset / 7))
    weekday_window = Window.partitionBy(F.pmod(offset, F.lit(7)))
    global_window = Window.partitionBy()

    past_revenue = F.when(offset < 0, F.col("total_revenue"))
    seasonal_factor = F.col("factor")
    level = F.col("level")
    is_inlier = F.try_divide(level, F.median(level).over(week_window)).between(
        1 / OUTLIER_FACTOR, OUTLIER_FACTOR
    )
    trend = (
        F.regr_intercept(level, offset).over(global_window)
        + F.regr_slope(level, offset).over(global_window) * offset
    )
    forecast = F.coalesce(trend * seasonal_factor, "baseline_revenue")
    return (
        daily_totals.coalesce(1)
        .withColumn(
            "share", F.try_divide(past_revenue, F.avg(past_revenue).over(week_window))
        )
        .withColumn("factor", F.median("share").over(weekday_window))
        .withColumn("level", F.try_divide(past_revenue, seasonal_factor))
        .withColumn("level", F.when(is_inlier, level))
        .withColumn(
            "baseline_revenue",
            F.avg(F.when(offset >= -BASELINE_DAYS, past_revenue)).over(global_window),
        )
        .withColumn("forecast_revenue", F.greatest(forecast, F.lit(0.0)))
        .where(offset >= 0)
        .select(
            "sales_date",
            F.col("total_revenue").alias("actual_revenue"),
            "baseline_revenue",
            "forecast_revenue",
        )
    )
