"""Tests for daily snapshots and SCD Type 2 history ordered by update time."""

from datetime import date

from smeltery.history.snapshot import snapshot_customers
from smeltery.history.versions import HistorySpec, get_versions_as_of
from smeltery.storage.table import create_scratch_table
from tests.compare import collect_sorted_rows
from tests.rows import DAY, NOON, customer, customers, december

NAME_HISTORY = HistorySpec("customer_id", ("first_name",))


def create_name_updates(spark, *names_by_day: tuple[str | None, int]):
    return customers(
        spark,
        *(
            customer(first_name=name, updated_at=december(day))
            for name, day in names_by_day
        )
    )


def test_daily_snapshots_match_backfill_and_are_idempotent(spark):
    days = [(1, 1), (1, 2), (2, 9), (3, 5), (4, 10)]
    versions = [
        customer(created_at=december(created), updated_at=december(updated))
        for created, updated in days
    ]
    raw_df = customers(
        spark, *versions, customer("absent"), customer("undated", updated_at=None)
    )
    daily_table = create_scratch_table(spark, "daily")
    backfill_table = create_scratch_table(spark, "at_once")
    for day in (1, 2, 2, 3, 4, 1):
        snapshot_customers(raw_df, daily_table, date(2024, 12, day), loaded_at=NOON)
    snapshot_customers(raw_df, backfill_table, DAY, "2024-12-04", loaded_at=NOON)
    snapshot_customers(raw_df, backfill_table, DAY, "2024-12-04")

    assert collect_sorted_rows(daily_table.read()) == collect_sorted_rows(
        backfill_table.read()
    )
    assert collect_sorted_rows(
        daily_table.read(), "customer_id", "valid_from", "valid_to"
    ) == [
        ("C1", december(2), december(9)),
        ("C1", december(9), december(10)),
        ("C1", december(10), None),
        ("absent", NOON, None),
    ]
    assert len(set(collect_sorted_rows(daily_table.read(), "version_id"))) == 4


def test_late_arriving_records_split_and_merge_existing_versions(any_spark):
    table = create_scratch_table(any_spark, "history")

    def apply_updates(*updates) -> list[tuple]:
        NAME_HISTORY.merge(table, create_name_updates(any_spark, *updates))
        versions = collect_sorted_rows(
            NAME_HISTORY.versions(table.read()),
            "version_no",
            "first_name",
            "valid_from",
            "valid_to",
        )
        return [
            (name, valid_from.day, valid_to and valid_to.day)
            for _, name, valid_from, valid_to in versions
        ]

    assert apply_updates(("Bo", 1), ("Bo", 5)) == [("Bo", 1, None)]
    assert (
        apply_updates(("Al", 3))
        == apply_updates(("Al", 3))
        == [("Bo", 1, 3), ("Al", 3, 5), ("Bo", 5, None)]
    )
    assert apply_updates(("Bo", 3)) == [("Bo", 1, None)]


def test_change_detection_is_null_safe(spark):
    changes_df = NAME_HISTORY.changes(
        create_name_updates(spark, (None, 1), (None, 2), ("Bo", 3), (None, 4))
    )
    expected = [(december(3), None, "Bo"), (december(4), "Bo", None)]
    assert (
        collect_sorted_rows(changes_df, "changed_at", "old_value", "new_value")
        == expected
    )


def test_as_of_lookup_uses_half_open_validity_intervals(spark):
    versions_df = NAME_HISTORY.versions(
        NAME_HISTORY.timeline(create_name_updates(spark, ("Al", 2), ("Bo", 3)))
    )
    as_of_df = get_versions_as_of(versions_df, [december(day) for day in (1, 2, 3, 31)])
    assert collect_sorted_rows(as_of_df, "as_of", "first_name") == [
        (december(2), "Al"),
        (december(3), "Bo"),
        (december(31), "Bo"),
    ]
