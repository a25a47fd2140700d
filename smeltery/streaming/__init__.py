"""Structured Streaming jobs for the warehouse. All resume from checkpoints, and none drops late-arriving records."""

from smeltery.streaming.landing import DeduplicateOrders, LandOrderLines
from smeltery.streaming.monitor import MonitorOrderQuality
from smeltery.streaming.sales import CloseSalesDays, TrackDailySales
from smeltery.streaming.signups import MatchSignups
from smeltery.streaming.tables import (
    TrackCustomerHistory,
    CustomerTotalsProcessor,
    UpsertOrders,
)

JOBS = {
    "land-order-lines": LandOrderLines,
    "dedupe-orders": DeduplicateOrders,
    "silver-orders": UpsertOrders,
    "customer-history": TrackCustomerHistory,
    "customer-totals": CustomerTotalsProcessor,
    "daily-sales": TrackDailySales,
    "daily-close": CloseSalesDays,
    "quality-monitor": MonitorOrderQuality,
    "signup-orders": MatchSignups,
}
