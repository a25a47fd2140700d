"""End-to-end CLI tests, from ingesting synthetic CSV exports to running reports."""

import json
import re
import shlex
from datetime import date
from pathlib import Path

import pytest

from smeltery import catalog
from smeltery.cli import main
from smeltery.schemas import LANDED_CSV_USERS
from smeltery.sources.tables import raw_orders
from smeltery.storage.table import StoredTable
from tests.compare import collect_sorted_rows
from tests.rows import DAY, customer, order, write_tables

PROJECT_ROOT = Path(__file__).parent.parent
EXPORTS = {
    "customers": """customer_id,email,first_name,last_name,created_at,updated_at
C1,ada@shop.example,Ada,Quill,2024-12-01 09:00:00,2024-12-01 09:00:00
C2,bo@shop.example,Bo,Reed,2024-12-02 09:00:00,2024-12-02 09:00:00
""",
    "orders": """order_id,customer_id,order_date,quantity,amount,status,created_at,updated_at
R1,C1,2024-12-01,1,10.50,DELIVERED,2024-12-01 10:00:00,2024-12-01 10:00:00
R2,C2,2024-12-02,1,20,shipped,2024-12-02 10:00:00,2024-12-02 10:00:00
""",
}


@pytest.fixture
def run(spark, tmp_path):
    for name, text in EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
        source = {"type": "csv", "path": f"{tmp_path}/{name}.csv"}
        target = {"path": f"{tmp_path}/landing/{name}"}
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"source": source, "target": target})
        )

    def run_command(command: str) -> int:
        path_args = f"--landing {tmp_path}/landing --warehouse {tmp_path}/warehouse"
        return main(shlex.split(command.format(here=tmp_path, places=path_args)))

    return run_command


def test_daily_pipeline_runs_end_to_end_over_two_days(spark, run, tmp_path):
    for day, expected_exit_code in (("2024-12-01", 0), ("2024-12-02", 1)):
        assert (
            run(f"ingest --config {{here}}/customers.json --execution-date {day}") == 0
        )
        assert (
            run(
                f"backfill --config {{here}}/orders.json --first 2024-12-01 --last {day}"
            )
            == 0
        )
        assert run(f"build {{places}} --execution-date {day} --as-of 2025-01-01") == 0
        assert run(f"snapshot {{places}} --execution-date {day}") == 0
        assert run("test {places}") == expected_exit_code
    assert run("test {places} --tables silver_orders") == 0

    columns = "customer_id, lifetime_value, customer_status"
    statement = f"SELECT {columns} FROM gold_customer_metrics JOIN silver_customers_snapshot USING (customer_id)"
    assert run(f"sql {{places}} '{statement}' --output {{here}}/answer") == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("C1", 10.5, "At Risk"),
        ("C2", 20.0, "Active"),
    ]


def test_queries_and_streams_read_data_landed_by_full_pipeline(
    spark, run, tmp_path, capsys
):
    assert (
        run(
            "run {places} --customers {here}/customers.json --orders {here}/orders.json --database chained"
        )
        == 0
    )
    capsys.readouterr()
    assert run("query top_customers_by_month --data {here}/landing --set places=1") == 0
    output = capsys.readouterr().out
    assert "C2" in output and "C1" not in output
    assert (
        run("stream silver-orders --landing {here}/landing --path {here}/stream") == 0
    )
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/stream/orders").read(), "order_id"
    ) == [("R1",), ("R2",)]


def test_new_and_late_arriving_data_is_cataloged_once_and_passes_quality_rules(
    spark, run, tmp_path
):
    pytest.importorskip("yaml")
    config_path = tmp_path / "orders.json"
    config_path.write_text(config_path.read_text().replace("orders.csv", "orders*.csv"))
    pipeline_command = "run {places} --customers {here}/customers.json --orders {here}/orders.json --database late --catalog shop_"
    assert run(pipeline_command) == 0
    late_rows = [
        f"R{day}0,C1,2024-12-0{day},1,5,PENDING,2024-12-0{day} 11:00:00,"
        for day in (1, 3)
    ]
    (tmp_path / "orders late.csv").write_text(
        "\n".join([EXPORTS["orders"].splitlines()[0], *late_rows])
    )
    assert run(pipeline_command) == 0

    new_session = spark.newSession()
    sales_df = new_session.sql(
        "SELECT day(sales_date) AS day, total_orders, total_revenue FROM shop_gold.gold_daily_sales"
    )
    assert collect_sorted_rows(sales_df) == [(1, 2, 15.5), (2, 1, 20.0), (3, 1, 5.0)]
    assert new_session.table("shop_bronze.bronze_orders").count() == 4
    assert run(f"test {{places}} --rules {PROJECT_ROOT}/examples/rules.yaml") == 0
    failing_rule = {
        "table_name": "silver_orders",
        "column_name": "customer_id",
        "test_name": "unique",
    }
    (tmp_path / "rules.json").write_text(json.dumps({"rules": [failing_rule]}))
    assert run("test {places} --rules {here}/rules.json") == 1


def test_refresh_resolves_late_arriving_customer_and_publish_blocks_invalid_load(
    spark, run, tmp_path
):
    next_day = date(2024, 12, 2)
    order_rows = [
        order("R1", "late"),
        order("R1", "late"),
        order("R2", "late", amount="N/A", dt=next_day),
    ]
    write_tables(
        tmp_path / "landing",
        raw_customers=[customer("late", dt=next_day)],
        raw_orders=order_rows,
    )
    for day, expected_exit_code, expected_totals in (
        (DAY, 0, []),
        (next_day, 1, [(1,)]),
    ):
        assert run(f"refresh {{places}} --execution-date {day}") == 0
        assert run(f"publish {{places}} --execution-date {day}") == expected_exit_code
        for name in ("daily_totals", "customer_totals"):
            assert (
                collect_sorted_rows(
                    StoredTable(spark, f"{tmp_path}/warehouse/{name}").read(),
                    "total_orders",
                )
                == expected_totals
            )


def test_declare_registers_additional_tables_from_schema_file(spark, run, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "landing" / "users").mkdir(parents=True)
    schemas_path = PROJECT_ROOT / "examples" / "further_tables.yaml"
    command = f"declare --landing {{here}}/landing --database further --schemas {schemas_path} --tables users"
    assert run(f"{command} --dry-run") == 0 and not spark.catalog.tableExists(
        "further.users"
    )
    assert run(command) == 0 and spark.table("further.users").schema == LANDED_CSV_USERS


def test_compact_deduplicates_partition_ingested_twice(spark, run, tmp_path):
    for name in ("customers", "orders", "orders"):
        run(f"ingest --config {{here}}/{name}.json --execution-date 2024-12-01")
    assert raw_orders(spark, f"{tmp_path}/landing").count() == 2
    assert run("compact --landing {here}/landing") == 0
    assert raw_orders(spark, f"{tmp_path}/landing").count() == 1


@pytest.mark.parametrize(
    ("command", "exit_code"),
    [
        ("build {places}", 1),
        ("declare --landing {here}/landing", 1),
        ("ingest --config {here}/absent.json --execution-date 2024-12-01", 2),
        ("compact --landing {here}/landing", 2),
        ("query no_such_query --data {here}", 2),
        ("query rfm_scores --data {here} --set colour=red", 2),
    ],
)
def test_failed_commands_return_expected_exit_code(run, command, exit_code):
    assert run(command) == exit_code


def test_rejects_malformed_execution_date(run):
    with pytest.raises(SystemExit, match="2"):
        run("ingest --config {here}/orders.json --execution-date 12/01/2024")


def test_every_query_is_listed_and_has_docstring(run, capsys):
    assert run("queries") == 0
    output = capsys.readouterr().out
    assert all(
        f"{name}(" in output and query.__doc__
        for name, query in catalog.discover_queries().items()
    )


def test_query_parameters_are_cast_to_types_of_their_defaults():
    queries = catalog.discover_queries()
    assert catalog.parse_parameters(queries["silver_orders"], {"strict": "False"}) == {
        "strict": False
    }
    parsed_params = catalog.parse_parameters(
        queries["customers_as_of"], {"moments": "2024-01-01,2024-02-01"}
    )
    assert parsed_params == {"moments": (date(2024, 1, 1), date(2024, 2, 1))}


def test_land_files_upsert_withdraw_and_erase_end_to_end(spark, run, tmp_path):
    for name, text in EXPORTS.items():
        path_args = f"--source {{here}}/{name}.csv --target {{here}}/landing/{name}"
        columns = text.split()[0].split(",")
        assert run(f"land-files {path_args} --columns {' '.join(columns)}") == 0
    assert run("upsert {places} --execution-date 2024-12-01 --last 2024-12-02") == 0
    assert run("withdraw {places} 2024-12-02") == 0
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/warehouse/latest_orders").read(), "order_id"
    ) == [("R1",)]
    assert run("erase --landing {here}/landing --cutoff 2024-12-02") == 0
    customers_df = spark.read.parquet(f"{tmp_path}/landing/customers")
    assert collect_sorted_rows(customers_df, "customer_id", "first_name") == [
        ("C1", "erased"),
        ("C2", "Bo"),
    ]
