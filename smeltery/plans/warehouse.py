"""Warehouse definition and build job: six models derived from two raw tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import dates
from smeltery.functions.text import quoted_name
from smeltery.functions.times import instant, is_in_date_range
from smeltery.history.snapshot import snapshot_customers
from smeltery.operators.joins import union_by_name
from smeltery.plans import bronze, gold, silver
from smeltery.session import run_concurrently
from smeltery.sources.external import qualified_name
from smeltery.sources.tables import read_table
from smeltery.storage import files
from smeltery.storage.scratch import scratch_dir
from smeltery.storage.table import StoredTable

log = logging.getLogger(__name__)

LOADED_AT = "loaded_at"
SNAPSHOT = "silver_customers_snapshot"
TEST_RESULTS = "test_results"


@dataclass(frozen=True)
class Model:
    """A bronze view or a stored table, with its upstream models and its monetary amount column."""

    name: str
    layer: str
    reads: tuple[str, ...] = ()
    amount: str | None = None
    cluster_by: str | None = None


# Listed in build order. Models within a stage are independent, so they are built concurrently.
STAGES = (
    (Model("customers", "bronze"), Model("orders", "bronze")),
    (Model("silver_customers", "silver", ("customers",)),),
    (
        Model(
            "silver_orders",
            "silver",
            ("orders", "silver_customers"),
            "amount",
            cluster_by="order_date_only",
        ),
    ),
    (
        Model(
            "gold_customer_metrics",
            "gold",
            ("silver_customers", "silver_orders"),
            "lifetime_value",
        ),
        Model("gold_daily_sales", "gold", ("silver_orders",), "total_revenue"),
    ),
)
MODELS = {model.name: model for stage in STAGES for model in stage}
LAYERS = ("bronze", "silver", "gold")


def with_inputs(model: str) -> list[str]:
    """Return a model and all its upstream dependencies, as a selection for `Warehouse.build`."""
    return sorted({model}.union(*map(with_inputs, MODELS[model].reads)))


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a single build.

    Unless `full_refresh` is set, an existing silver_orders table is loaded incrementally with the orders whose
    `change_column` falls on `execution_date`. Every partition is scanned to pick up late-arriving records; Parquet
    statistics let the scan skip row groups with no matches.

    Activity statuses are computed as of `as_of`. `strict` fails on an unparseable amount or date. Rerunning with the
    same `run_id` resumes the build, skipping the tables that run has already completed.
    """

    execution_date: date = field(default_factory=dates.yesterday)
    as_of: date = field(default_factory=dates.today)
    full_refresh: bool = False
    strict: bool = False
    change_column: str = "created_at"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    loaded_at: datetime = field(default_factory=dates.now)

    def batch_of(self, raw_df: DataFrame) -> DataFrame:
        """Filter raw records to this run's incremental batch."""
        batch_date = dates.as_date(self.execution_date)
        return raw_df.where(
            is_in_date_range(F.col(self.change_column), batch_date, batch_date)
        )


@dataclass
class BuildReport:
    """What became of each chosen model: 'built', 'already built', 'failed', or 'skipped' because an input failed."""

    statuses: dict[str, str] = field(default_factory=dict)
    errors: dict[str, Exception] = field(default_factory=dict)

    def raise_for_failures(self) -> None:
        if self.errors:
            raise ExceptionGroup(
                f"these models failed: {', '.join(self.errors)}",
                list(self.errors.values()),
            )


class Warehouse:
    """Bronze views over two raw tables, plus silver and gold tables stored under `path`.

    `load_raw_table` loads the raw 'customers' or 'orders' table. It is called lazily, at most once per table.
    """

    def __init__(
        self, spark: SparkSession, path: str, load_raw_table: Callable[[str], DataFrame]
    ):
        self.spark = spark
        self.path = path
        self.landed = cache(load_raw_table)
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, path: str | None = None
    ) -> Warehouse:
        """Create a warehouse over a data or landing directory, stored at `path` (default: a scratch directory)."""
        path = path or scratch_dir(spark, "warehouse")
        return cls(spark, path, lambda name: read_table(spark, data_dir, f"raw_{name}"))

    def table(self, name: str) -> StoredTable:
        """Return the stored table called `name`, which may be a model or any other warehouse table."""
        cluster_by = MODELS[name].cluster_by if name in MODELS else None
        return self._tables.setdefault(
            name, StoredTable(self.spark, files.join(self.path, name), cluster_by)
        )

    def read(self, name: str) -> DataFrame:
        """Read a model's current rows, without the load timestamp column."""
        if name in bronze.COLUMNS:
            return bronze.project(name, self.landed(name))
        return self.table(name).read().drop(LOADED_AT)

    def build(
        self, select: Sequence[str] = LAYERS, run: RunConfig | None = None
    ) -> BuildReport:
        """Build the selected layers and models in dependency order.

        A failed model keeps its previous table and its dependents are skipped; unrelated models are still built.
        """
        unknown = set(select) - {*LAYERS, *MODELS}
        if unknown:
            raise ValueError(f"no such layer or model: {sorted(unknown)}")
        run, report = run or RunConfig(), BuildReport()
        for stage in STAGES:
            selected = [
                model
                for model in stage
                if model.name in select or model.layer in select
            ]
            statuses = run_concurrently(
                self.spark,
                *(partial(self._attempt, model, run, report) for model in selected),
            )
            for model, status in zip(selected, statuses):
                report.statuses[model.name] = status
                log.info("%s: %s", model.name, status)
        return report

    def snapshot(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> None:
        """Update the customer snapshot for execution dates from `start_date` (default: yesterday) to `end_date`."""
        snapshot_customers(
            self.read("customers"), self.table(SNAPSHOT), start_date, end_date
        )

    def register_views(self) -> None:
        """Register each stored table as a temp view under its own name, and bronze models as `bronze_<name>`."""
        self.build(["bronze"]).raise_for_failures()
        for name in files.list_names(self.spark, self.path):
            if name.isidentifier() and self.table(name).exists():
                self.table(name).read().createOrReplaceTempView(name)

    def enter_in_catalog(self, raw_database: str = "bronze", prefix: str = "") -> None:
        """Keep a lasting view of each built model's current version, such as `gold.gold_daily_sales`, for any SQL tool.

        Each layer is a database, whose name follows `prefix`. The bronze views read the external tables of
        `landed_database`, if these are declared. They are called `bronze.bronze_orders` and, unless the external table
        itself has that name, `bronze.orders`. Call this after every build.
        """
        views = {}
        for model in MODELS.values():
            database = prefix + model.layer
            raw_table = qualified_name(raw_database, model.name)
            if model.layer == "bronze" and self.spark.catalog.tableExists(raw_table):
                query = (
                    f"SELECT {', '.join(bronze.COLUMNS[model.name])} FROM {raw_table}"
                )
                views[database, f"bronze_{model.name}"] = query
                if database.lower() != raw_database.lower():
                    views[database, model.name] = query
            elif model.layer != "bronze" and self.table(model.name).exists():
                views[database, model.name] = self.table(model.name).as_sql()
        for (database, name), query in views.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name(database)}")
            # Avoid CREATE OR REPLACE: it drops the view first, so a concurrent reader could find it missing.
            view = qualified_name(database, name)
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
            self.spark.sql(f"ALTER VIEW {view} AS {query}")

    def summary(self) -> DataFrame:
        """Return one row per model with its layer, row count and, if it has an amount column, total amount."""
        return union_by_name(
            self.read(model.name).agg(
                F.lit(model.name).alias("model"),
                F.lit(model.layer).alias("layer"),
                F.count("*").alias("row_count"),
                *(
                    [F.coalesce(F.sum(model.amount), F.lit(0.0)).alias("total_amount")]
                    if model.amount
                    else []
                ),
            )
            for model in MODELS.values()
        )

    def _attempt(self, model: Model, run: RunConfig, report: BuildReport) -> str:
        if any(
            report.statuses.get(name) in ("failed", "skipped") for name in model.reads
        ):
            return "skipped"
        try:
            if model.layer == "bronze":
                self.read(model.name).createOrReplaceTempView(f"bronze_{model.name}")
            elif self.table(model.name).notes.get("run_id") == run.run_id:
                return "already built"
            else:
                self._store(model.name, run)
        except Exception as error:
            log.error("%s failed: %s", model.name, error)
            report.errors[model.name] = error
            return "failed"
        return "built"

    def _store(self, name: str, run: RunConfig) -> None:
        table = self.table(name)
        metadata = {"run_id": run.run_id}
        incremental = (
            name == "silver_orders" and table.exists() and not run.full_refresh
        )
        df = self._compute(name, run, incremental).withColumn(
            LOADED_AT, instant(run.loaded_at)
        )
        if incremental:
            table.upsert(df, ["order_id"], metadata)
        else:
            table.replace(df, metadata)

    def _compute(self, name: str, run: RunConfig, incremental: bool) -> DataFrame:
        inputs = [self.read(source) for source in MODELS[name].reads]
        match name:
            case "silver_customers":
                return silver.clean_customers(*inputs)
            case "silver_orders":
                orders_df, customers_df = inputs
                if incremental:
                    orders_df = bronze.project(
                        "orders", run.batch_of(self.landed("orders"))
                    )
                return silver.clean_orders(orders_df, customers_df, strict=run.strict)
            case "gold_customer_metrics":
                return gold.customer_metrics(*inputs, dates.as_date(run.as_of))
            case "gold_daily_sales":
                return gold.daily_sales(*inputs)
        raise KeyError(name)
