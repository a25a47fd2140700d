"""Aggregate expressions over cleaned orders, with column names shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, or return 0 if none match."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )


def orders_in(status: str) -> Column:
    """Count the orders with the given status, aliased as `<status>_orders`."""
    return F.count_if(F.col("status") == status).alias(f"{status.lower()}_orders")


def revenue_in(status: str) -> Column:
    """Sum the order amounts for the given status, aliased as `<status>_revenue`."""
    return sum_if(F.col("status") == status, "amount").alias(
        f"{status.lower()}_revenue"
    )


def moving_avg_revenue(window_size: int) -> Column:
    """Return the trailing average of total_revenue over up to `window_size` rows, ordered by sales_date.

    The window is unpartitioned. Use it only with one row per date, so that the date range bounds the row count.
    """
    return F.avg("total_revenue").over(
        Window.orderBy("sales_date").rowsBetween(1 - window_size, 0)
    )
