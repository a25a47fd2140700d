"""Tests for declaring external tables over the landing directories."""

import uuid
from dataclasses import replace
from datetime import date

import pytest

from smeltery.sources import external
from smeltery.sources.external import (
    declare_tables,
    landing_tables,
    read_declared,
    require_declared,
)
from tests.compare import collect_sorted_rows
from tests.rows import DAY, customer, customers, order, orders


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def tables(spark, tmp_path):
    table_specs = landing_tables(str(tmp_path))
    for df, table in zip(
        (customers(spark, customer()), orders(spark, order())), table_specs
    ):
        df.write.partitionBy("dt").parquet(table.location)
    return table_specs


def statuses(results) -> list[str]:
    return [result.status for result in results]


def test_table_discovers_new_partitions_and_redeclaration_is_idempotent(
    spark, database, tables
):
    next_day = date(2024, 12, 2)
    assert statuses(declare_tables(spark, database, tables)) == ["declared", "declared"]
    assert read_declared(spark, database, "orders").count() == 1
    orders(spark, order("R2", dt=next_day)).write.mode("append").partitionBy(
        "dt"
    ).parquet(tables[1].location)
    for _ in range(2):
        assert collect_sorted_rows(
            read_declared(spark, database, "orders"), "order_id", "dt"
        ) == [("R1", DAY), ("R2", next_day)]
        require_declared(declare_tables(spark, database, tables))


def test_dt_filter_prunes_partitions(spark, database, tables, tmp_path):
    declare_tables(spark, database, tables)
    (tmp_path / "orders" / "dt=2024-12-02").mkdir()
    # This invalid Parquet file would fail the query if its partition were scanned.
    (tmp_path / "orders" / "dt=2024-12-02" / "part.parquet").write_text("not Parquet")
    assert collect_sorted_rows(
        read_declared(spark, database, "orders").where("dt = '2024-12-01'"), "order_id"
    ) == [("R1",)]


def test_registers_partitions_and_enforces_required_partition_filter(
    spark, database, tables
):
    require_declared(
        declare_tables(
            spark, database, [replace(tables[1], require_partition_filter=True)]
        )
    )
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {database}.orders")) == [
        ("dt=2024-12-01",)
    ]
    assert read_declared(spark, database, "orders", (DAY, DAY)).count() == 1
    with pytest.raises(ValueError, match="range of dates"):
        read_declared(spark, database, "orders")


def test_failed_declaration_preserves_existing_table(
    spark, database, tables, monkeypatch
):
    declare_tables(spark, database, tables)
    monkeypatch.setattr(
        external, "_refresh", lambda *_: spark.sql("SELECT no_such_column")
    )
    assert statuses(declare_tables(spark, database, tables)) == ["failed", "skipped"]
    assert spark.sql(f"SHOW TABLES IN {database}").where("NOT isTemporary").count() == 2
    assert spark.table(f"{database}.customers").count() == 1


def test_dry_run_creates_nothing(spark, database, tables):
    assert statuses(
        declare_tables(spark, database, tables, dry_run=True, patterns=["ord*"])
    ) == ["valid"]
    assert not spark.catalog.databaseExists(database)


@pytest.mark.parametrize(
    "fault", [{"location": "/no/such/folder"}, {"schema": "id strung"}, {"name": "a;b"}]
)
def test_failure_skips_remaining_tables_unless_continue_on_error(
    spark, database, tables, fault
):
    table_specs = [replace(tables[0], **fault), tables[1]]
    assert statuses(declare_tables(spark, database, table_specs)) == [
        "failed",
        "skipped",
    ]
    results = declare_tables(spark, database, table_specs, continue_on_error=True)
    assert statuses(results) == ["failed", "declared"]
    with pytest.raises(RuntimeError, match="could not be declared"):
        require_declared(results)


def test_managed_table_is_not_replaced(spark, database, tables):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.customers")
    assert statuses(declare_tables(spark, database, tables)) == ["failed", "skipped"]
    assert spark.table(f"{database}.customers").count() == 3
