"""Tests for publishing layers under stable catalog names and running configured test rules on them."""

from __future__ import annotations

import uuid
from datetime import date

import pytest

from smeltery.plans.publishing import CatalogPublisher
from smeltery.plans.warehouse import RunConfig
from smeltery.quality.queries import layer_rule_tests
from smeltery.quality.runner import DataTestsFailed
from smeltery.sources.external import read_declared
from tests.compare import collect_sorted_rows
from tests.rows import DAY, customer, customers, order, orders, write_tables


def published(spark, base_dir, **publisher_options) -> CatalogPublisher:
    customers(spark, customer()).write.parquet(
        str(base_dir / "customers"), partitionBy="dt"
    )
    orders(spark, order()).write.parquet(str(base_dir / "orders"), partitionBy="dt")
    publisher = CatalogPublisher(
        str(base_dir),
        str(base_dir / "warehouse"),
        f"shop_{uuid.uuid4().hex}_",
        **publisher_options,
    )
    publisher.publish(spark)
    return publisher


def test_failed_build_preserves_published_tables(spark, tmp_path):
    publisher = published(spark, tmp_path)
    next_day = date(2024, 12, 2)

    def collect_table_metrics() -> list[tuple]:
        return collect_sorted_rows(
            publisher.measure(spark).where("relation_name NOT LIKE 'bronze%'")
        )

    initial_metrics = collect_table_metrics()
    customers(spark, customer("C2", dt=next_day)).write.parquet(
        str(tmp_path / "customers"), "append", "dt"
    )
    new_orders_df = orders(
        spark, order("R2", "C2", dt=next_day), order("R3", amount="N/A", dt=next_day)
    )
    new_orders_df.write.parquet(str(tmp_path / "orders"), "append", "dt")
    with pytest.raises(ExceptionGroup):
        publisher.publish(spark, RunConfig(full_refresh=True, strict=True))
    assert collect_table_metrics() == initial_metrics

    publisher.publish(spark)
    assert collect_table_metrics() == [
        ("gold.gold_customer_metrics", 2, 20.0),
        ("gold.gold_daily_sales", 1, 20.0),
        ("silver.silver_customers", 2, None),
        ("silver.silver_orders", 2, 20.0),
    ]
    reader_session = spark.newSession()
    assert (
        reader_session.sql(f"SHOW PARTITIONS {publisher.prefix}landing.orders").count()
        == 2
    )
    assert (
        reader_session.catalog.getTable(f"{publisher.prefix}bronze.orders").tableType
        == "VIEW"
    )


def test_landing_tables_can_require_partition_filter(spark, tmp_path):
    database = (
        published(spark, tmp_path, require_partition_filter=True).prefix + "landing"
    )
    with pytest.raises(ValueError, match="range of dates"):
        read_declared(spark, database, "orders")
    assert read_declared(spark, database, "orders", (DAY, DAY)).count() == 1


def test_rules_on_raw_tables_apply_to_downstream_models(spark, tmp_path):
    parent = {"table_name": "raw_customers", "column_name": "customer_id"}
    rule_specs = [
        ("raw_customers", "first_name", "unique", {}),
        ("raw_orders", "customer_id", "relationships", {"parent": parent}),
        (
            "gold_daily_sales",
            "total_orders",
            "accepted_values",
            {"accepted_values": ["2", None]},
        ),
        ("silver_orders", "status", "accepted_values", {}),
        ("silver_orders", "Status", "no_such_test", {}),
        ("db_users", "id", "unique", {}),
    ]
    rules = [
        {
            "rule_id": rule_id,
            "table_name": table,
            "column_name": column,
            "test_name": test,
            **options,
        }
        for rule_id, (table, column, test, options) in enumerate(rule_specs)
    ]
    raw_tables = {
        "raw_customers": [customer()] * 2,
        "raw_orders": [order(), order("R2", "unknown")],
    }
    with pytest.warns(DataTestsFailed, match="unique on silver_customers.first_name"):
        results_df = layer_rule_tests(
            spark, write_tables(tmp_path, test_rules=rules, **raw_tables)
        )
    assert collect_sorted_rows(results_df) == [
        (0, "gold_customer_metrics", "absent", None),
        (0, "silver_customers", "fail", 1),
        (1, "gold_daily_sales", "absent", None),
        (1, "silver_orders", "pass", 0),
        (2, "gold_daily_sales", "pass", 0),
        (3, "silver_orders", "error", None),
        (4, "silver_orders", "absent", None),
    ]
