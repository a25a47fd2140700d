"""Ingest a shop's exports, build and test its warehouse, and run reports and streaming jobs.

The exit code is 0 on success, 1 if a model, table declaration, data test or load failed, and 2 for invalid arguments.
"""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery import catalog, schemas
from smeltery.dates import as_date, date_range, yesterday
from smeltery.functions.times import day_literal
from smeltery.incremental.daily import IncrementalTables
from smeltery.incremental.rollback import ReversibleOrders
from smeltery.ingest.accounting import ReconciledLanding
from smeltery.ingest.backfill import backfill
from smeltery.ingest.config import IngestConfig
from smeltery.ingest.erasure import erase_dormant_customers
from smeltery.ingest.job import run_ingestion
from smeltery.ingest.landing import compact
from smeltery.plans.end_to_end import run_pipeline
from smeltery.plans.warehouse import LAYERS, MODELS, RunConfig, Warehouse
from smeltery.quality.rejects import publish_passing_loads
from smeltery.quality.runner import (
    QualityReport,
    run_warehouse_rules,
    run_warehouse_tests,
)
from smeltery.quality.suites import SUITES, TESTED_TABLES
from smeltery.session import build_session, create_local_dataframe
from smeltery.settings import read_settings
from smeltery.sources.external import declare_tables, landing_tables
from smeltery.sources.tables import find_table, read_table
from smeltery.storage import files
from smeltery.storage.table import StoredTable
from smeltery.streaming import JOBS
from smeltery.streaming.job import read_file_stream

SUCCEEDED, FAILED, UNUSABLE = range(3)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    try:
        return args.handle(args)
    except (ValueError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return UNUSABLE


def _cmd_ingest(args: Namespace) -> int:
    """Ingest one execution date from a configured source."""
    config = IngestConfig.from_file(args.config)
    run_ingestion(_get_or_create_session(args), config, args.execution_date)
    return SUCCEEDED


def _cmd_backfill(args: Namespace) -> int:
    """Backfill a range of execution dates, skipping those already complete."""
    config = IngestConfig.from_file(args.config)
    backfill(
        _get_or_create_session(args),
        config,
        args.first,
        args.last,
        dates_per_step=args.dates_per_step,
    )
    return SUCCEEDED


def _cmd_land_files(args: Namespace) -> int:
    """Ingest all dates from whole CSV files, reconciling every record as landed or quarantined."""
    landing = ReconciledLanding(
        _get_or_create_session(args),
        args.target,
        args.columns,
        args.date_column,
        args.zoned_timestamps,
    )
    counts = landing.take_folder(args.source, args.encoding)
    print(
        f"{counts.landed} records landed, {counts.quarantined} records or files quarantined"
    )
    return SUCCEEDED


def _cmd_declare(args: Namespace) -> int:
    """Register the landing directories as external tables in the session catalog."""
    options = {
        "patterns": args.tables,
        "dry_run": args.dry_run,
        "continue_on_error": args.continue_on_error,
    }
    extra_schemas = read_settings(args.schemas) if args.schemas else None
    tables = landing_tables(
        args.landing,
        extra_schemas,
        require_partition_filter=args.require_partition_filter,
    )
    results = declare_tables(
        _get_or_create_session(args), args.database, tables, **options
    )
    for result in results:
        print(": ".join(filter(None, (result.name, result.status, result.error))))
    return FAILED if any(result.status == "failed" for result in results) else SUCCEEDED


def _cmd_compact(args: Namespace) -> int:
    """Compact landing table partitions that contain duplicate rows or many small files."""
    spark = _get_or_create_session(args)
    for name in ("customers", "orders"):
        report = compact(
            spark,
            find_table(spark, args.landing, name),
            *date_range(args.first, args.last),
        )
        print(
            f"{name}: {report.groupBy().sum('rows_removed').first()[0] or 0} repeated rows left out"
        )
    return SUCCEEDED


def _cmd_erase(args: Namespace) -> int:
    """Permanently erase the landed names and emails of customers with no record ingested since a cutoff date."""
    spark = _get_or_create_session(args)
    customers_dir = find_table(spark, args.landing, "customers")
    orders = read_table(spark, args.landing, "raw_orders")
    print(
        f"{erase_dormant_customers(customers_dir, orders, args.cutoff)} customer rows erased"
    )
    return SUCCEEDED


def _build(args: Namespace) -> int:
    """Build all models, or the selected layers and models."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(RunConfig)
    }
    run_config = RunConfig(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    warehouse = _open_warehouse(args)
    report = warehouse.build(args.select, run_config)
    _register_in_catalog(warehouse, args)
    if report.errors:
        print(
            f"to resume, repeat the command with --run-id {run_config.run_id}",
            file=sys.stderr,
        )
    return FAILED if report.errors else SUCCEEDED


def _cmd_snapshot(args: Namespace) -> int:
    """Update the customer snapshot for an execution date or date range."""
    _open_warehouse(args).snapshot(args.execution_date, args.last)
    return SUCCEEDED


def _refresh(args: Namespace) -> int:
    """Merge the loads for an execution date or date range into the deduplicated order tables and their aggregates."""
    IncrementalTables(_get_or_create_session(args), args.warehouse).take_in(
        _read_loads(args, "raw_customers"), _read_loads(args, "raw_orders")
    )
    return SUCCEEDED


def _cmd_upsert(args: Namespace) -> int:
    """Upsert the order loads for an execution date or date range into latest_orders, with rollback support."""
    _open_latest_orders(args).upsert(_read_loads(args, "raw_orders"))
    return SUCCEEDED


def _cmd_withdraw(args: Namespace) -> int:
    """Roll back bad loads from latest_orders, restoring the versions they overwrote."""
    orders = _open_latest_orders(args)
    operation = orders.reinstate if args.undo else orders.withdraw
    operation(
        args.dates, read_table(_get_or_create_session(args), args.landing, "raw_orders")
    )
    return SUCCEEDED


def _publish(args: Namespace) -> int:
    """Publish the order loads for an execution date or date range that pass quality checks; quarantine the rest."""
    paths = (
        files.join(args.warehouse, name)
        for name in ("published_orders", "quarantined_loads")
    )
    tables = (
        StoredTable(_get_or_create_session(args), path, cluster_by="dt")
        for path in paths
    )
    quarantined_loads = publish_passing_loads(
        _read_loads(args, "raw_orders"), *tables
    ).where("NOT published")
    if quarantined_loads.isEmpty():
        return SUCCEEDED
    quarantined_loads.orderBy("dt").show(quarantined_loads.count())
    return FAILED


def _cmd_test(args: Namespace) -> int:
    """Run the declared data tests, or the rules from a file, and store the results."""
    if args.rules:
        warehouse = _open_warehouse(args)
        rule_configs = read_settings(args.rules).get("rules")
        if not rule_configs:
            raise ValueError(f"{args.rules} must list its rules under 'rules'")
        rule_rows = [
            {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rule_configs, 1)
        ]
        schema = schemas.TABLES["test_rules"]
        rules = create_local_dataframe(
            warehouse.spark,
            [tuple(map(rule.get, schema.names)) for rule in rule_rows],
            schema.toDDL(),
        )
        results = run_warehouse_rules(warehouse, rules)
        results.join(rules, "rule_id").orderBy("rule_id").show(
            len(rule_configs), truncate=False
        )
        return SUCCEEDED if results.where("outcome <> 'pass'").isEmpty() else FAILED
    tests = [
        test
        for suite in args.suites
        for test in SUITES[suite]
        if test.table in args.tables
    ]
    if not tests:
        raise ValueError("these suites declare no test on these tables")
    return _get_exit_code(run_warehouse_tests(_open_warehouse(args), tests))


def _run(args: Namespace) -> int:
    """Ingest two configured sources, register their landing tables, build every layer and test the key constraints."""
    sources = [
        IngestConfig.from_file(path).source for path in (args.customers, args.orders)
    ]
    locations = {
        "landing_dir": args.landing,
        "warehouse_dir": args.warehouse,
        "database": args.database,
    }
    result = run_pipeline(
        _get_or_create_session(args),
        *sources,
        **locations,
        first=args.first,
        last=args.last,
    )
    _register_in_catalog(result.warehouse, args)
    return _get_exit_code(result.tests)


def _cmd_sql(args: Namespace) -> int:
    """Run a SQL query over the warehouse's models."""
    warehouse = _open_warehouse(args)
    warehouse.register_views()
    return _output_result(warehouse.spark.sql(args.statement), args)


def _cmd_stream(args: Namespace) -> int:
    """Run a streaming job on new files in a landing directory, resuming from its checkpoint."""
    spark = _get_or_create_session(args)
    job_cls = JOBS[args.job]
    static_tables = [read_table(spark, args.landing, name) for name in job_cls.fixed]
    job = job_cls(spark, args.path, *static_tables, interval=args.interval)
    paths = {name: find_table(spark, args.landing, name) for name in job_cls.streamed}
    job.run(
        *(
            read_file_stream(spark, path, schemas.TABLES[name], args.batch_bytes)
            for name, path in paths.items()
        )
    )
    return SUCCEEDED


def _cmd_query(args: Namespace) -> int:
    """Run a built-in query on a data or landing directory."""
    query = catalog.discover_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"there is no query {args.name!r}; the command 'queries' lists them"
        )
    parameters = catalog.parse_parameters(query, dict(args.set))
    return _output_result(
        query(_get_or_create_session(args), args.data, **parameters), args
    )


def _queries(args: Namespace) -> int:
    """List the built-in queries and their parameters."""
    for name, query in catalog.discover_queries().items():
        print(
            f"{name}({', '.join(catalog.get_query_parameters(query))})\n    {inspect.getdoc(query)}"
        )
    return SUCCEEDED


def _get_or_create_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse.over(_get_or_create_session(args), args.landing, args.warehouse)


def _open_latest_orders(args: Namespace) -> ReversibleOrders:
    return ReversibleOrders(
        _get_or_create_session(args), files.join(args.warehouse, "latest_orders")
    )


def _register_in_catalog(warehouse: Warehouse, args: Namespace) -> None:
    if args.catalog is not None:
        warehouse.enter_in_catalog(args.database, args.catalog)


def _read_loads(args: Namespace, table: str) -> DataFrame:
    df = read_table(_get_or_create_session(args), args.landing, table)
    return df.where(
        df.dt.between(*map(day_literal, date_range(args.execution_date, args.last)))
    )


def _get_exit_code(report: QualityReport) -> int:
    report.results.orderBy("passed", "table_name", "column_name").show(
        sum(map(len, SUITES.values())), truncate=False
    )
    return FAILED if report.failed else SUCCEEDED


def _output_result(result: DataFrame, args: Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)
    return SUCCEEDED


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    key_value_opts = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    date_opts = {"type": as_date, "metavar": "YYYY-MM-DD"}

    parser = ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument("--conf", **key_value_opts, help="a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int], *parents: ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handle=handler)
        return subparser.add_argument

    config, landing, warehouse, database, views, dates, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    config.add_argument(
        "--config",
        required=True,
        help="a YAML, TOML or JSON file with a source and a target",
    )
    landing.add_argument(
        "--landing", required=True, help="the folder that holds customers/ and orders/"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the silver and gold tables"
    )
    database.add_argument(
        "--database",
        default="bronze",
        help="the catalog database of the external tables",
    )
    catalog_help = "enter the models in the catalog, in databases named after their layers and this prefix"
    views.add_argument(
        "--catalog", nargs="?", const="", metavar="PREFIX", help=catalog_help
    )
    dates.add_argument(
        "--execution-date",
        **date_opts,
        default=yesterday(),
        help="by default yesterday",
    )
    dates.add_argument(
        "--last", **date_opts, help="also take the following dates up to this one"
    )
    output.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    output.add_argument("--show", type=int, default=20, metavar="ROWS")

    add_arg = add_command("ingest", _cmd_ingest, config)
    add_arg("--execution-date", **date_opts, required=True)

    add_arg = add_command("backfill", _cmd_backfill, config)
    add_arg("--first", **date_opts, required=True)
    add_arg("--last", **date_opts, required=True)
    add_arg("--dates-per-step", type=int, help="record progress after this many dates")

    add_arg = add_command("land-files", _cmd_land_files)
    add_arg("--source", required=True, help="a CSV file, or a folder of them")
    add_arg("--target", required=True, help="the landing folder of their table")
    add_arg("--columns", nargs="+", required=True, metavar="NAME")
    add_arg("--date-column", default="created_at")
    add_arg("--encoding", default="utf-8")
    add_arg(
        "--zoned-timestamps",
        action="store_true",
        help="also read times without seconds, with Z or with an offset",
    )

    add_arg = add_command("declare", _cmd_declare, landing, database)
    add_arg(
        "--schemas",
        metavar="FILE",
        help="the columns of further landed tables, by table name",
    )
    add_arg("--tables", nargs="+", default=["*"], metavar="PATTERN")
    add_arg(
        "--dry-run",
        action="store_true",
        help="check the declarations and create nothing",
    )
    add_arg("--continue-on-error", action="store_true")
    add_arg(
        "--require-partition-filter",
        action="store_true",
        help="let the library read the tables only by dates",
    )

    add_arg = add_command("compact", _cmd_compact, landing)
    add_arg("--first", **date_opts, default=date.min, help="by default the earliest")
    add_arg("--last", **date_opts, default=date.max, help="by default the latest")

    add_arg = add_command("erase", _cmd_erase, landing)
    add_arg(
        "--cutoff",
        **date_opts,
        required=True,
        help="a record landed on or after this date keeps its customer's data",
    )

    add_arg = add_command("build", _build, landing, warehouse, database, views)
    add_arg(
        "--select",
        nargs="+",
        default=LAYERS,
        choices=[*LAYERS, *MODELS],
        metavar="LAYER_OR_MODEL",
    )
    add_arg(
        "--execution-date",
        **date_opts,
        help="the orders of this date are upserted; by default yesterday",
    )
    add_arg(
        "--as-of",
        **date_opts,
        help="the date of the activity statuses; by default today",
    )
    add_arg(
        "--full-refresh",
        action="store_true",
        help="rebuild silver_orders from all dates",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="fail on an unreadable amount or order date",
    )
    add_arg(
        "--change-column",
        choices=("created_at", "updated_at"),
        help="what ties an order to an execution date",
    )
    add_arg("--run-id", help="resume the run of this name")

    add_command("snapshot", _cmd_snapshot, landing, warehouse, dates)
    add_command("refresh", _refresh, landing, warehouse, dates)
    add_command("publish", _publish, landing, warehouse, dates)
    add_command("upsert", _cmd_upsert, landing, warehouse, dates)

    add_arg = add_command("withdraw", _cmd_withdraw, landing, warehouse)
    add_arg("dates", **date_opts, nargs="+", help="the execution dates of the loads")
    add_arg("--undo", action="store_true", help="take these loads in again")

    add_arg = add_command("test", _cmd_test, landing, warehouse)
    add_arg("--suites", nargs="+", default=list(SUITES), choices=SUITES)
    add_arg(
        "--tables",
        nargs="+",
        default=TESTED_TABLES,
        choices=TESTED_TABLES,
        metavar="TABLE",
    )
    add_arg(
        "--rules",
        metavar="FILE",
        help="run these rules instead; they may name landed, silver and gold tables",
    )

    add_arg = add_command("run", _run, landing, warehouse, database, views)
    add_arg("--customers", required=True, metavar="CONFIG")
    add_arg("--orders", required=True, metavar="CONFIG")
    add_arg("--first", **date_opts, default=date.min, help="by default the earliest")
    add_arg("--last", **date_opts, default=yesterday(), help="by default yesterday")

    add_arg = add_command("sql", _cmd_sql, landing, warehouse, output)
    add_arg("statement")

    add_arg = add_command("stream", _cmd_stream, landing)
    add_arg("job", choices=JOBS)
    add_arg("--path", required=True, help="the folder of the job's tables and progress")
    add_arg(
        "--interval",
        help="such as '1 minute'; without it the job handles what has arrived and ends",
    )
    add_arg(
        "--batch-bytes", type=int, help="about how many bytes of files make one batch"
    )

    add_arg = add_command("query", _cmd_query, output)
    add_arg("name")
    add_arg("--data", required=True, help="the folder of the input tables")
    add_arg("--set", **key_value_opts, help="a parameter of the query")

    add_command("queries", _queries)
    return parser
