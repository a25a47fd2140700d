"""Tests for rolling back loads from the upserted orders table."""

from __future__ import annotations

from datetime import date

import pytest

from smeltery.incremental.marts import DailyTotals
from smeltery.incremental.rollback import ReversibleOrders
from tests.compare import collect_sorted_rows
from tests.faults import stops_before_publishing
from tests.rows import december, order, orders

EARLIER, WRONG, LATER = (date(2024, 12, day) for day in (1, 2, 3))
RAW_ORDERS = [
    order("displaced", amount="1", dt=EARLIER),
    *[order("displaced", amount="900", updated_at=december(2), dt=WRONG)] * 2,
    order("redelivered", amount="2", dt=EARLIER),
    order("redelivered", amount="2", dt=WRONG),
    order("invented", amount="900", dt=WRONG),
    order("invented", amount="N/A", dt=LATER),
    order("corrected", amount="900", dt=WRONG),
    order("corrected", amount="4", updated_at=december(3), dt=LATER),
    order("overtaken", amount="900", updated_at=december(2), dt=WRONG),
    order("overtaken", amount="8", dt=LATER),
]


def create_populated_store(spark, base_dir) -> ReversibleOrders:
    store = ReversibleOrders(spark, str(base_dir / "orders"))
    for load_date in (EARLIER, WRONG, LATER):
        store.upsert(
            orders(spark, *(row for row in RAW_ORDERS if row["dt"] == load_date))
        )
    return store


def test_rollback_restores_superseded_versions_and_propagates_to_marts(
    any_spark, tmp_path
):
    store = create_populated_store(any_spark, tmp_path)
    mart = DailyTotals(store, str(tmp_path / "daily"))
    mart.refresh()
    initial_version = store.table.version
    store.withdraw([WRONG], orders(any_spark, *RAW_ORDERS))
    assert collect_sorted_rows(
        store.effects_since(initial_version), "order_id", "action", "amount", "dt"
    ) == [
        ("corrected", "kept", 4.0, LATER),
        ("displaced", "restored", 1.0, EARLIER),
        ("invented", "removed", None, None),
        ("overtaken", "restored", 8.0, LATER),
        ("redelivered", "restored", 2.0, EARLIER),
    ]
    mart.refresh()
    assert collect_sorted_rows(mart.read(), "total_orders", "total_revenue") == [
        (4, 15.0)
    ]


def test_rolled_back_load_is_excluded_until_reinstated(spark, tmp_path):
    store = create_populated_store(spark, tmp_path)
    raw_orders_df = orders(spark, *RAW_ORDERS)
    initial_rows = collect_sorted_rows(store.read())
    store.withdraw([WRONG], raw_orders_df)
    store.upsert(raw_orders_df)
    store.withdraw([WRONG, LATER], raw_orders_df)
    assert collect_sorted_rows(store.read(), "order_id", "amount") == [
        ("displaced", 1.0),
        ("redelivered", 2.0),
    ]
    store.reinstate([WRONG, LATER], raw_orders_df)
    assert collect_sorted_rows(store.read()) == initial_rows and not store.withdrawn


def test_rollback_is_atomic_and_idempotent(spark, tmp_path):
    store = create_populated_store(spark, tmp_path)
    raw_orders_df = orders(spark, *RAW_ORDERS)
    store.table.settle()
    initial_rows = collect_sorted_rows(store.read())
    with stops_before_publishing("orders"):
        store.withdraw([WRONG], raw_orders_df)
    reopened_store = ReversibleOrders(spark, store.table.path)
    assert collect_sorted_rows(reopened_store.read()) == initial_rows
    reopened_store.withdraw([WRONG], raw_orders_df)
    version = reopened_store.table.version
    reopened_store.withdraw([WRONG], raw_orders_df)
    assert (
        reopened_store.table.version == version and reopened_store.read().count() == 4
    )
