"""Tests for data quality checks, quarantine tables and the pre-publish quality gate."""

from datetime import date

import pytest

from smeltery.plans import silver
from smeltery.quality import queries, rejects, runner
from smeltery.quality.checks import AcceptedValues, NotNull, Relationships, Unique
from smeltery.quality.runner import DataTestsFailed, run_tests
from smeltery.quality.suites import SUITES
from smeltery.session import create_local_dataframe
from smeltery.sources.tables import raw_customers, raw_orders
from smeltery.storage.table import create_scratch_table
from tests.compare import collect_sorted_rows
from tests.rows import DAY, order, orders
from tests.test_scale import get_query_plan


@pytest.fixture
def tables(spark):
    return {
        "child": create_local_dataframe(
            spark, [(1,), (1,), (2,), (3,), (3,), (None,), (None,)], "id int"
        ),
        "parent": create_local_dataframe(
            spark, [("1",), ("1",), ("02",), (None,)], "code string"
        ),
    }.get


FAILING_ROWS = {
    NotNull("child", "id"): [(None,), (None,)],
    Unique("child", "id"): [(1, 2), (3, 2)],
    AcceptedValues("child", "id", ("1", "2")): [(3, 2)],
    AcceptedValues("parent", "code", ("1", "02")): [],
    Relationships("child", "id", "parent", "code"): [(2,), (3,), (3,)],
}


@pytest.mark.parametrize("test", FAILING_ROWS, ids=repr)
def test_data_test_returns_failing_rows(tables, test):
    assert collect_sorted_rows(test.failing_rows(tables)) == FAILING_ROWS[test]


def test_runner_stores_all_results_before_raising(spark, tables):
    results_table = create_scratch_table(spark, "results")
    report = run_tests(list(FAILING_ROWS), tables, results_table)
    assert report.failed == {
        test: len(rows) for test, rows in FAILING_ROWS.items() if rows
    }
    assert collect_sorted_rows(results_table.read(), "passed", "rows_checked") == [
        (False, 7)
    ] * 4 + [(True, 4)]
    with pytest.raises(DataTestsFailed, match="not_null on child.id: 2"):
        report.raise_for_failures()


def test_data_tests_on_same_column_share_aggregation_and_can_run_in_batches(
    spark, monkeypatch
):
    get_table = {"numbers": spark.range(200)}.get
    tests = [
        AcceptedValues("numbers", "id", tuple(map(str, range(i % 5))) + (f"-{i}",))
        for i in range(160)
    ]
    plan = get_query_plan(
        runner.count_failures({test: str(i) for i, test in enumerate(tests)}, get_table)
    )
    assert plan.count(") Range") == 2
    monkeypatch.setattr(runner, "TESTS_PER_QUERY", 100)
    failure_counts = run_tests(
        tests, get_table, create_scratch_table(spark, "results")
    ).failed
    assert list(failure_counts.values()) == [200 - i % 5 for i in range(160)]


def test_not_null_passes_after_equality_filter_removes_nulls(spark):
    union_df = create_local_dataframe(spark, [(1,)], "id int").union(
        create_local_dataframe(spark, [(None,)], "id int")
    )
    tables = {"both": union_df, "filtered": union_df.where("id = 1")}
    tests = [test_cls(name, "id") for name in tables for test_cls in (Unique, NotNull)]
    assert run_tests(
        tests, tables.get, create_scratch_table(spark, "results")
    ).failed == {NotNull("both", "id"): 1}


def test_failing_suite_warns_and_returns_results(spark, sample_data):
    with pytest.warns(DataTestsFailed):
        assert queries.source_tests(spark, sample_data).count() == 10


def test_suites_have_expected_distinct_test_counts():
    assert {name: len(set(tests)) for name, tests in SUITES.items()} == {
        "source": 10,
        "silver": 16,
        "gold": 26,
    }


def test_accepted_and_rejected_records_reconcile_with_input(spark, awkward_data):
    raw_customers_df = raw_customers(spark, awkward_data)
    raw_orders_df = raw_orders(spark, awkward_data)
    clean_customers_df = silver.clean_customers(raw_customers_df)
    assert (
        clean_customers_df.count()
        + rejects.rejected_customers(raw_customers_df).count()
        == raw_customers_df.count()
    )
    clean_orders_df = silver.clean_orders(
        raw_orders_df, clean_customers_df.dropDuplicates(["customer_id"])
    )
    passthrough_cols = [
        "order_id",
        "customer_id",
        "order_date",
        "created_at",
        "updated_at",
    ]
    union_df = clean_orders_df.select(passthrough_cols).union(
        rejects.rejected_orders(raw_orders_df, raw_customers_df).select(
            passthrough_cols
        )
    )
    assert collect_sorted_rows(union_df) == collect_sorted_rows(
        raw_orders_df, *passthrough_cols
    )


def test_quality_gate_quarantines_entire_failing_load_until_fixed(spark):
    published_table = create_scratch_table(spark, "published")
    quarantine_table = create_scratch_table(spark, "quarantine")
    next_day = date(2024, 12, 2)
    passing_load = [order()] * 9 + [order(amount=None)]
    failing_load = [order(dt=next_day)] * 8 + [order(amount="N/A", dt=next_day)]
    for _ in range(2):
        results_df = rejects.publish_passing_loads(
            orders(spark, *passing_load, *failing_load),
            published_table,
            quarantine_table,
        )
        assert collect_sorted_rows(results_df) == [
            (DAY, 10, 1, True, 9, 90.0),
            (next_day, 9, 1, False, 0, 0.0),
        ]
        assert collect_sorted_rows(quarantine_table.read()) == collect_sorted_rows(
            orders(spark, *failing_load)
        )
    rejects.publish_passing_loads(
        orders(spark, *failing_load[:-1]), published_table, quarantine_table
    )
    assert (published_table.read().count(), quarantine_table.read().count()) == (17, 0)
