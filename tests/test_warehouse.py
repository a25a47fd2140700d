"""Tests for the warehouse models and their build job, using small synthetic datasets."""

from datetime import date, timedelta

import pytest

from smeltery import dates
from smeltery.plans import gold, silver
from smeltery.plans.warehouse import MODELS, RunConfig, Warehouse
from smeltery.sources.external import create_scratch_database
from tests.compare import collect_sorted_rows
from tests.faults import failing_when_read
from tests.rows import DAY, NOON, customer, customers, december, order, orders


@pytest.fixture
def warehouse(spark, tmp_path):
    def create_warehouse(*rows: dict, inject_fault=lambda df: df) -> Warehouse:
        raw_tables = {
            "customers": customers(spark, customer()),
            "orders": inject_fault(orders(spark, *rows)),
        }
        return Warehouse(spark, str(tmp_path), raw_tables.get)

    return create_warehouse


def test_clean_customers_trims_names_but_concatenates_raw_values(spark):
    valid_row = customer("C1", " ÉVA@Shop.Example ", first_name=" Éva ", last_name="\t")
    invalid_rows = [
        customer(None),
        customer(email=None),
        customer(email="a.b@c"),
        customer(last_name=None),
    ]
    cleaned_df = silver.clean_customers(
        customers(spark, valid_row, valid_row, *invalid_rows)
    )
    assert (
        collect_sorted_rows(cleaned_df)
        == [("C1", "éva@shop.example", "Éva", "\t", " Éva  \t", NOON, NOON)] * 2
    )


def test_clean_orders_returns_one_row_per_matching_customer_row(spark):
    customers_df = customers(spark, customer("C1"), customer("C1"), customer("C2"))
    rows = [
        order("R1"),
        order("R2", "C2", amount=" 1e2 ", status=" lost "),
        order("R3", "c1"),
        order("R4", amount="0"),
    ]
    cleaned_df = silver.clean_orders(orders(spark, *rows), customers_df)
    assert collect_sorted_rows(cleaned_df, "order_id", "amount", "status") == [
        ("R1", 10, "PENDING")
    ] * 2 + [("R2", 100, "LOST")]


@pytest.mark.parametrize(
    "fault", [{"amount": "N/A"}, {"amount": "NaN"}, {"order_date": "2024-02-30"}]
)
def test_unparsable_value_raises_only_in_strict_mode(spark, fault):
    customers_df = customers(spark, customer())
    raw_orders_df = orders(spark, order(), order("R2", **fault))
    assert silver.clean_orders(raw_orders_df, customers_df).count() == 1
    with pytest.raises(silver.UnparsableOrder, match="R2"):
        silver.clean_orders(raw_orders_df, customers_df, strict=True)
    assert silver.clean_orders(
        orders(spark, order(amount=None), order(amount="-1")), customers_df, strict=True
    ).isEmpty()


def test_customer_without_orders_has_zero_metrics_and_null_dates(spark):
    customers_df = silver.clean_customers(customers(spark, customer()))
    (row,) = collect_sorted_rows(
        gold.customer_metrics(customers_df, silver.valid_orders(orders(spark)), DAY)
    )
    assert row[4:] == (
        0,
        0,
        0,
        0.0,
        0.0,
        None,
        None,
        None,
        "Never Ordered",
        "Never Ordered",
    )


def test_daily_sales_computes_moving_averages_over_sales_days_and_sorts_newest_first(
    spark,
):
    sunday_orders = [
        order(order_date=str(DAY + timedelta(weeks=week)), amount=str(week))
        for week in range(1, 10)
    ]
    daily_rows = gold.daily_sales(
        silver.valid_orders(orders(spark, *sunday_orders))
    ).collect()
    assert [row.revenue_7day_ma for row in daily_rows] == [
        6,
        5,
        4,
        3.5,
        3,
        2.5,
        2,
        1.5,
        1,
    ]
    assert (
        daily_rows[0].revenue_30day_ma,
        daily_rows[0].day_of_week,
        daily_rows[0].day_of_week_num,
    ) == (5, "Sunday", 0)


def test_bronze_models_are_views_and_other_layers_are_tables_with_load_timestamps(
    spark, warehouse, tmp_path
):
    built_warehouse = warehouse(order())
    assert built_warehouse.build(
        run=RunConfig(loaded_at=NOON)
    ).statuses == dict.fromkeys(MODELS, "built")
    table_names = {path.name for path in tmp_path.iterdir()}
    assert table_names == {
        name for name, model in MODELS.items() if model.layer != "bronze"
    }
    built_warehouse.register_views()
    assert all(
        collect_sorted_rows(spark.table(name), "loaded_at") == [(NOON,)]
        for name in table_names
    )
    assert "quantity" not in spark.table("bronze_orders").columns


def test_failed_model_preserves_its_table_and_restart_resumes_from_failure(warehouse):
    warehouse(order()).build(["bronze", "silver"])
    run_config = RunConfig(full_refresh=True)
    failing_warehouse = warehouse(order("R2"), inject_fault=failing_when_read)
    report = failing_warehouse.build(run=run_config)
    assert list(report.statuses.values())[2:] == [
        "built",
        "failed",
        "skipped",
        "skipped",
    ]
    assert collect_sorted_rows(failing_warehouse.read("silver_orders"), "order_id") == [
        ("R1",)
    ]
    with pytest.raises(ExceptionGroup, match="silver_orders"):
        report.raise_for_failures()

    restarted_warehouse = warehouse(order("R2"))
    assert list(restarted_warehouse.build(run=run_config).statuses.values())[2:] == [
        "already built",
        "built",
        "built",
        "built",
    ]
    assert collect_sorted_rows(
        restarted_warehouse.read("silver_orders"), "order_id"
    ) == [("R2",)]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, {"old": 10, "again": 20, "new": 20, "late": 20}),
        ({"change_column": "updated_at"}, {"old": 20, "again": 10}),
        ({"full_refresh": True}, {"old": 20, "again": 20, "new": 20, "late": 20}),
    ],
)
def test_incremental_run_loads_only_orders_for_execution_date(
    warehouse, settings, expected
):
    warehouse(order("old"), order("again")).build(["silver"])
    second_day_fields = {
        "amount": "20",
        "created_at": december(2),
        "dt": date(2024, 12, 2),
    }
    second_day_warehouse = warehouse(
        order("old", amount="20", updated_at=december(2)),
        order("again", **second_day_fields),
        order("new", **second_day_fields),
        order("late", **{**second_day_fields, "dt": date(2024, 12, 2) + timedelta(60)}),
    )
    for _ in range(2):
        second_day_warehouse.build(
            ["silver_orders"], RunConfig(execution_date=date(2024, 12, 2), **settings)
        ).raise_for_failures()
        assert collect_sorted_rows(
            second_day_warehouse.read("silver_orders"), "order_id", "amount"
        ) == sorted(expected.items())


def test_run_config_defaults_execution_date_to_yesterday_and_as_of_to_today(
    monkeypatch,
):
    monkeypatch.setattr(dates, "now", lambda: december(2))
    assert (RunConfig().execution_date, RunConfig().as_of) == (DAY, date(2024, 12, 2))


def test_build_rejects_unknown_selection(warehouse):
    with pytest.raises(ValueError, match="platinum"):
        warehouse().build(["platinum"])
