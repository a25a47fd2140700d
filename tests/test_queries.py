"""Check built-in queries against reference SQL on sample, edge-case (with large-table settings) and empty data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from smeltery.analytics import sql as analytics_sql
from smeltery.catalog import discover_queries, get_query_parameters
from smeltery.history import sql as history_sql
from smeltery.identity import sql as identity_sql
from smeltery.incremental import sql as incremental_sql
from smeltery.ingest import sql as ingest_sql
from smeltery.plans import sql as plans_sql
from smeltery.quality import sql as quality_sql
from smeltery.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql

pytestmark = pytest.mark.filterwarnings(
    "ignore::smeltery.quality.runner.DataTestsFailed"
)

QUERIES = discover_queries()
SPARK_FIXTURE_BY_DATASET = {
    "sample_data": "spark",
    "awkward_data": "spark_at_scale",
    "empty_data": "spark",
}
REFERENCE_SQL = {
    "register_external_tables": ingest_sql.PARTITION_INVENTORY,
    "ingest_timestamp_audit": ingest_sql.TIMESTAMP_LOSSES,
    "csv_line_quarantine": ingest_sql.BAD_LINES,
    "csv_schema_drift": ingest_sql.HEADER_DRIFT,
    "partition_rollup": ingest_sql.PARTITION_REVENUE,
    "partition_completeness": ingest_sql.PARTITION_COMPLETENESS,
    "landing_lag": ingest_sql.LAG_DISTRIBUTION,
    "orders_union_sources": ingest_sql.ORDERS_OF_BOTH_SHOPS,
    "bronze_customers": plans_sql.BRONZE_CUSTOMERS,
    "bronze_orders": plans_sql.BRONZE_ORDERS,
    "silver_customers": plans_sql.SILVER_CUSTOMERS,
    "silver_orders": plans_sql.SILVER_ORDERS,
    "silver_orders_incremental": plans_sql.SILVER_ORDERS_INCREMENTAL,
    "gold_customer_metrics": plans_sql.GOLD_CUSTOMER_METRICS,
    "gold_daily_sales": plans_sql.GOLD_DAILY_SALES,
    "build_all_layers": plans_sql.LAYER_SUMMARY,
    "publish_catalog_layers": plans_sql.PUBLISHED_RELATIONS,
    "source_tests": quality_sql.SOURCE_TEST_RESULTS,
    "silver_tests": quality_sql.SILVER_TEST_RESULTS,
    "gold_tests": quality_sql.GOLD_TEST_RESULTS,
    "configured_tests": quality_sql.RULE_OUTCOMES,
    "layer_rule_tests": quality_sql.MODEL_RULE_OUTCOMES,
    "not_null_failures": quality_sql.ROWS_WITH_NULLS,
    "unique_failures": quality_sql.DUPLICATE_VALUES,
    "accepted_values_failures": quality_sql.UNACCEPTED_STATUSES,
    "relationship_failures": quality_sql.MISSING_CUSTOMERS,
    "customer_rejects": quality_sql.REJECTED_CUSTOMERS,
    "order_rejects": quality_sql.REJECTED_ORDERS,
    "layer_reconciliation": quality_sql.RECONCILIATION,
    "daily_sales_inflation": quality_sql.SALES_INFLATION,
    "quality_gated_publish": quality_sql.QUALITY_GATE_RESULTS,
    "column_profile": quality_sql.TEXT_PROFILE,
    "orders_upsert_latest": incremental_sql.LATEST_ACCEPTED_ORDERS,
    "load_rollback": incremental_sql.ORDERS_AFTER_WITHDRAWAL,
    "incremental_drift_audit": incremental_sql.DRIFTED_ORDERS,
    "revenue_restatements": incremental_sql.REVENUE_BY_LOAD,
    "late_customer_retry": incremental_sql.HELD_ORDERS,
    "daily_sales_incremental_refresh": incremental_sql.DAILY_TOTALS,
    "customer_metrics_incremental_refresh": incremental_sql.CUSTOMER_TOTALS,
    "customers_snapshot": history_sql.CUSTOMER_SNAPSHOT,
    "customer_history_by_update": history_sql.CUSTOMER_VERSIONS,
    "customers_as_of": history_sql.CUSTOMERS_AS_OF,
    "customer_changes": history_sql.CUSTOMER_CHANGES,
    "order_history": history_sql.ORDER_VERSIONS,
    "orders_with_customer_version": history_sql.ORDERS_WITH_CUSTOMER_VERSION,
    "segment_status_matrix": analytics_sql.SEGMENT_STATUS_MATRIX,
    "customer_status_migration": analytics_sql.STATUS_MIGRATION,
    "rolling_active_customers": analytics_sql.DAILY_STATUS_COUNTS,
    "cohort_retention": analytics_sql.COHORT_RETENTION,
    "rfm_scores": analytics_sql.RFM_SCORES,
    "lifetime_value_deciles": analytics_sql.VALUE_DECILES,
    "top_customers_by_month": analytics_sql.TOP_CUSTOMERS_BY_MONTH,
    "customer_order_sequence": analytics_sql.ORDER_SEQUENCE,
    "daily_sales_calendar": analytics_sql.SALES_CALENDAR,
    "sales_period_rollup": analytics_sql.PERIOD_ROLLUP,
    "new_vs_returning_sales": analytics_sql.NEW_VS_RETURNING,
    "revenue_anomaly_days": analytics_sql.REVENUE_ANOMALIES,
    "order_status_transitions": analytics_sql.STATUS_TRANSITIONS,
    "open_order_backlog": analytics_sql.OPEN_BACKLOG,
    "double_submitted_orders": analytics_sql.DOUBLE_SUBMISSIONS,
    "product_monthly_sales": analytics_sql.PRODUCT_MONTHLY_SALES,
    "products_bought_together": analytics_sql.BOUGHT_TOGETHER,
    "customer_near_duplicates": identity_sql.MISTYPED_REGISTRATIONS,
    "customer_identity_clusters": identity_sql.EMAIL_CLUSTERS,
    "stream_ingest_orders_csv": streaming_sql.LANDED_ORDER_LINES,
    "stream_dedupe_orders": streaming_sql.DISTINCT_ORDER_RECORDS,
    "stream_silver_orders": incremental_sql.LATEST_ACCEPTED_ORDERS,
    "stream_customer_history": streaming_sql.CUSTOMER_HISTORY,
    "stream_customer_metrics": streaming_sql.CUSTOMER_TOTALS,
    "stream_daily_sales": streaming_sql.DAILY_METRICS,
    "stream_daily_close": streaming_sql.CLOSED_DAYS,
    "stream_quality_monitor": streaming_sql.FAULT_COUNTS,
    "stream_signup_orders": streaming_sql.SIGNUP_ORDERS,
}


def check(spark: SparkSession, name: str, data_dir: str) -> None:
    # Test cases run concurrently in a shared catalog, so each one that publishes gets a unique schema prefix.
    query_kwargs = (
        {"prefix": f"case_{uuid.uuid4().hex}_"}
        if "prefix" in get_query_parameters(QUERIES[name])
        else {}
    )
    result_df = QUERIES[name](spark, data_dir, **query_kwargs)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def checks(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dataset): pool.submit(
            check,
            get_fixture(SPARK_FIXTURE_BY_DATASET[dataset]),
            name,
            get_fixture(dataset),
        )
        for name, dataset in ((case["name"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("data", SPARK_FIXTURE_BY_DATASET)
def test_query_matches_reference_sql(checks, name, data):
    checks[name, data].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_query_without_reference_sql_runs_successfully(checks, name, data):
    """Smoke test only; each query's output is verified by its own package's tests."""
    checks[name, data].result()
