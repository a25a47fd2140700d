"""Business labels: order statuses, customer segments and activity statuses."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid order statuses, in lifecycle order.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")
PENDING, PROCESSING, SHIPPED, DELIVERED, CANCELLED = ORDER_STATUSES
OPEN_STATUSES = (PENDING, PROCESSING, SHIPPED)

# Customer segments by order count, and the maximum order count for a repeat customer.
SEGMENTS = ("Never Ordered", "One-Time Customer", "Repeat Customer", "VIP Customer")
NEVER_ORDERED, ONE_TIME, REPEAT, VIP = SEGMENTS
REPEAT_MAX_ORDERS = 5

# Activity statuses, and the maximum days since the last order for Active and At Risk.
ACTIVITY_STATUSES = ("Active", "At Risk", "Churned", "Never Ordered")
ACTIVE, AT_RISK, CHURNED = ACTIVITY_STATUSES[:3]
ACTIVE_DAYS, AT_RISK_DAYS = 30, 90


def segment(orders: Column) -> Column:
    """Return the customer segment for an order count, treating null as zero."""
    return (
        F.when(orders > REPEAT_MAX_ORDERS, VIP)
        .when(orders > 1, REPEAT)
        .when(orders > 0, ONE_TIME)
        .otherwise(NEVER_ORDERED)
    )


def activity_status(last_order_date: Column, as_of: date) -> Column:
    """Return the activity status on `as_of`. Both thresholds are inclusive; future-dated orders count as recent."""
    days_since_last_order = F.datediff(F.lit(as_of), last_order_date)
    return (
        F.when(days_since_last_order.isNull(), NEVER_ORDERED)
        .when(days_since_last_order > AT_RISK_DAYS, CHURNED)
        .when(days_since_last_order > ACTIVE_DAYS, AT_RISK)
        .otherwise(ACTIVE)
    )
