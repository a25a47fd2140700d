"""Tests for incremental tables, including out-of-order loads and recovery from interrupted runs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from smeltery.incremental.marts import CustomerTotals, DailyTotals
from smeltery.incremental.orders import CurrentOrders
from smeltery.incremental.retry import OrderRetryQueue
from smeltery.storage.scratch import scratch_dir
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import stops_before_publishing
from tests.rows import DAY, customer, customers, december, order, orders


@pytest.fixture
def current(spark, tmp_path) -> CurrentOrders:
    return CurrentOrders(spark, str(tmp_path / "orders"))


@pytest.mark.parametrize("sequence", [(0, 1, 2), (2, 1, 0, 1)])
def test_upsert_is_idempotent_and_independent_of_load_order(spark, current, sequence):
    loads = [
        [
            order("updated"),
            order("tied", amount="9"),
            order("undated", amount="99", updated_at=None),
        ],
        [
            order("updated", amount="20", updated_at=december(2)),
            order("tied", amount="10"),
            order("undated"),
        ],
        [order("updated", amount="N/A", updated_at=december(3))],
    ]
    for load_index in sequence:
        current.upsert(orders(spark, *loads[load_index]))
    assert collect_sorted_rows(current.read(), "order_id", "amount") == [
        ("tied", 9),
        ("undated", 10),
        ("updated", 20),
    ]


def test_named_load_is_applied_exactly_once(spark, current):
    with stops_before_publishing("orders"):
        current.apply_load("first", orders(spark, order()))
    for _ in range(2):
        current.apply_load("first", orders(spark, order()))
    assert (
        current.table.version,
        current.table.notes["loads"],
        current.read().count(),
    ) == (1, ["first"], 1)


def test_change_feed_includes_only_changes_that_affect_marts(spark, current):
    current.upsert(
        orders(
            spark,
            order("moved", "from"),
            order("touched", "same"),
            order("quiet", "other"),
        )
    )
    update = {"updated_at": december(2)}
    current.upsert(
        orders(
            spark,
            order("moved", "to", **update),
            order("touched", "same", quantity="2", **update),
        )
    )
    assert collect_sorted_rows(current.changes_since(1), "customer_id", "copies") == [
        ("from", -1),
        ("to", 1),
    ]


@pytest.mark.parametrize("kind", [CustomerTotals, DailyTotals])
def test_mart_matches_full_rebuild_after_key_changes_and_interrupted_refresh(
    spark, current, tmp_path, kind
):
    def make_order(order_number: int, day: int, version: int) -> dict:
        fields = {
            "order_date": f"2024-11-{day:02}",
            "amount": str(day * day),
            "updated_at": december(version),
        }
        return order(f"R{order_number}", f"C{day}", **fields)

    mart = kind(current, str(tmp_path / "totals"))
    current.upsert(orders(spark, *(make_order(day, day, 1) for day in range(1, 29))))
    mart.refresh()
    current.upsert(orders(spark, make_order(1, 28, 2), make_order(12, 30, 2)))
    with stops_before_publishing("totals/"):
        mart.refresh()
    current.upsert(orders(spark, make_order(27, 26, 3)))
    for _ in range(2):
        mart.refresh()

    rebuilt_mart = kind(current, scratch_dir(spark, "rebuilt"))
    rebuilt_mart.refresh()
    assert_same_rows(
        collect_sorted_rows(mart.read()), collect_sorted_rows(rebuilt_mart.read())
    )
    assert (mart.table.version, mart.read().count()) == (2, 26)


def test_customer_totals_apply_deltas_and_handle_retracted_last_date_or_large_amount(
    spark, current, tmp_path
):
    mart = CustomerTotals(current, str(tmp_path / "totals"))
    update = {"updated_at": december(2)}
    first_orders = (
        order(
            f"first of {customer_id}",
            customer_id,
            order_date="2024-11-05",
            amount="0.1",
        )
        for customer_id in "abc"
    )
    current.upsert(
        orders(
            spark,
            *first_orders,
            order("a", "a"),
            order("b", "b"),
            order("c", "c", amount="2e16"),
        )
    )
    mart.refresh()
    corrections = [{"status": "delivered"}, {"order_date": "2024-11-01"}, {}]
    current.upsert(
        orders(
            spark,
            *(
                order(key, key, **fields, **update)
                for key, fields in zip("abc", corrections)
            ),
        )
    )
    mart.refresh()
    assert collect_sorted_rows(
        mart.read(),
        "customer_id",
        "delivered_orders",
        "lifetime_value",
        "last_order_date_only",
    ) == [
        ("a", 1, 10.1, DAY),
        ("b", 0, 10.1, date(2024, 11, 5)),
        ("c", 0, 10.1, DAY),
    ]


def test_retry_queue_accepts_order_exactly_once_after_interrupted_release(
    spark, tmp_path
):
    retry_queue = OrderRetryQueue(spark, str(tmp_path))
    arrival_date = date(2024, 12, 4)
    retry_queue.run(
        customers(spark, customer()),
        orders(spark, order(), order("R2", "late"), order("R3", "never")),
    )
    assert collect_sorted_rows(retry_queue.accepted.read(), "order_id") == [("R1",)]

    late_customers_df = customers(
        spark,
        customer("late", dt=arrival_date),
        customer("never", email=None, dt=arrival_date),
    )
    with stops_before_publishing("held_orders"):
        retry_queue.run(late_customers_df, orders(spark))
    retry_queue.run(late_customers_df, orders(spark))
    assert collect_sorted_rows(retry_queue.accepted.read(), "order_id") == [
        ("R1",),
        ("R2",),
    ]
    expected = [
        ("R2", "late", DAY, "released", arrival_date, 3),
        ("R3", "never", DAY, "held", None, None),
    ]
    assert collect_sorted_rows(retry_queue.report()) == expected


def test_daily_refresh_rewrites_orders_with_zstd_compression(spark, current, tmp_path):
    mart = DailyTotals(current, str(tmp_path / "totals"))
    for amount in ("1", "2"):
        current.upsert(orders(spark, order(amount=amount)))
        mart.refresh()
        footers = map(pq.read_metadata, current.table.read().inputFiles())
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
    assert collect_sorted_rows(mart.read(), "total_orders", "total_revenue") == [(1, 2)]


def test_customer_refresh_on_large_table_does_not_rewrite_unchanged_orders(
    spark_at_scale, tmp_path
):
    current = CurrentOrders(spark_at_scale, str(tmp_path / "orders"))
    mart = CustomerTotals(current, str(tmp_path / "totals"))
    current.upsert(orders(spark_at_scale, order("stays", "a"), order("moves", "b")))
    mart.refresh()
    current.upsert(orders(spark_at_scale, order("moves", "a", updated_at=december(2))))
    mart.refresh()
    ids_by_file = (
        pq.read_table(path)["order_id"].to_pylist()
        for path in current.table.read().inputFiles()
    )
    assert sorted(filter(None, ids_by_file)) == [["moves"], ["stays"]]
    assert collect_sorted_rows(mart.read(), "customer_id", "total_orders") == [("a", 2)]
