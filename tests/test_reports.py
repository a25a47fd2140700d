"""Tests for reports, using small synthetic datasets with hand-calculated results."""

from datetime import date, timedelta

from smeltery.analytics import customers as reports
from smeltery.analytics import queries
from smeltery.analytics.sales import detect_revenue_anomalies
from smeltery.incremental.restatements import compute_revenue_by_load
from smeltery.ingest.landing import compute_lag_distribution
from smeltery.plans.current import current_orders
from smeltery.quality.inflation import sales_inflation
from tests.compare import collect_sorted_rows
from tests.rows import DAY, customer, customers, december, order, orders, write_tables


def create_current_orders(spark, *sales: tuple):
    """Create a DataFrame of current orders from (customer_id, order_date, amount) tuples."""
    rows = (
        order(f"R{i}", customer_id, order_date=str(day), amount=str(amount))
        for i, (customer_id, day, amount) in enumerate(sales)
    )
    return current_orders(orders(spark, *rows))


def test_cohort_retention_counts_distinct_customers_per_month(spark):
    january_cohort_sales = [
        ("a", "2024-01-31", 1),
        ("b", "2024-01-01", 2),
        ("a", "2024-03-01", 4),
        ("a", "2024-03-31", 8),
    ]
    assert collect_sorted_rows(
        reports.cohort_retention(
            create_current_orders(spark, *january_cohort_sales, ("c", "2024-02-01", 16))
        )
    ) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0, 3.0),
        (date(2024, 1, 1), 2, 2, 1, 0.5, 12.0),
        (date(2024, 2, 1), 0, 1, 1, 1.0, 16.0),
    ]


def test_status_thresholds_of_30_and_90_days_are_inclusive(spark):
    migrations_df = reports.count_status_migrations(
        create_current_orders(spark, ("a", "2024-01-01", 1), ("b", "2023-12-31", 1)),
        2024,
    )
    assert [
        (month_end.month, *migration)
        for month_end, *migration in collect_sorted_rows(migrations_df)
        if month_end.month <= 4
    ] == [
        (1, "Active", "At Risk", 1),
        (1, "Never Ordered", "Active", 1),
        (2, "Active", "At Risk", 1),
        (2, "At Risk", "At Risk", 1),
        (3, "At Risk", "At Risk", 1),
        (3, "At Risk", "Churned", 1),
        (4, "At Risk", "Churned", 1),
        (4, "Churned", "Churned", 1),
    ]


def test_revenue_is_anomalous_only_beyond_six_mads_from_weekday_median(spark):
    days = [DAY + timedelta(offset) for offset in range(3)]
    baseline_sales = [
        ("a", day - timedelta(weeks=weeks_ago), 96 + weeks_ago)
        for day in days
        for weeks_ago in range(1, 8)
    ]
    latest_sales = [
        ("a", day, amount) for day, amount in zip(days, (112, 112.01, 87.99))
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            detect_revenue_anomalies(
                create_current_orders(spark, *baseline_sales, *latest_sales),
                days[0],
                days[-1],
            )
        )
    ] == [
        (11200, 10000, 200, "normal"),
        (11201, 10000, 200, "high"),
        (8799, 10000, 200, "low"),
    ]


def test_restatement_reverses_corrected_revenue_and_ignores_stale_versions(spark):
    second_day = date(2024, 12, 2)
    third_day = date(2024, 12, 3)
    corrected_order = order(
        order_date=str(second_day), amount="25", updated_at=december(2), dt=second_day
    )
    raw_orders_df = orders(
        spark,
        order(),
        order("R2", amount="7"),
        corrected_order,
        order(amount="99", dt=third_day),
    )
    assert collect_sorted_rows(compute_revenue_by_load(raw_orders_df)) == [
        (DAY, DAY, 2, 0, 17.0, 17.0),
        (DAY, second_day, 0, 1, -10.0, 7.0),
        (second_day, second_day, 1, 0, 25.0, 25.0),
    ]


def test_lag_counts_calendar_days_and_excludes_null_timestamps(spark):
    late_order = order(created_at=december(1, 23, 59), dt=date(2024, 12, 2))
    raw_orders_df = orders(
        spark,
        order(),
        order(),
        late_order,
        order(created_at=december(3)),
        order(created_at=None),
    )
    assert collect_sorted_rows(compute_lag_distribution(raw_orders_df)) == [
        (-2, 1, 0.25),
        (0, 2, 0.75),
        (1, 1, 1.0),
    ]


def test_sales_inflation_is_attributed_to_superseded_versions_and_join_fanout(spark):
    raw_orders_df = orders(
        spark,
        order(),
        order(amount="30", updated_at=december(2)),
        order("R2", "unknown"),
    )
    assert collect_sorted_rows(
        sales_inflation(raw_orders_df, customers(spark, *[customer()] * 3))
    ) == [(DAY, 6, 120, 1, 30, 10, 80)]


def test_reports_do_not_overflow_when_cents_fit_in_bigint(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_orders=[order(amount="2e16")], raw_customers=[customer()]
    )
    for query, column in (
        (queries.rfm_scores, "monetary_cents"),
        (queries.lifetime_value_deciles, "total_cents"),
        (queries.top_customers_by_month, "revenue_cents"),
        (queries.revenue_anomaly_days, "revenue_cents"),
    ):
        assert collect_sorted_rows(query(spark, data_dir), column)[-1] == (2 * 10**18,)
