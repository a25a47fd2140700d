"""Standalone queries for the warehouse models. Each builds what it needs in scratch storage and reads the result."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import schemas
from smeltery.dates import AS_OF_DATE, EXECUTION_DATE, ONE_DAY
from smeltery.operators.joins import union_by_name
from smeltery.plans.end_to_end import run_pipeline
from smeltery.plans.publishing import CatalogPublisher
from smeltery.plans.warehouse import RunConfig, Warehouse, with_inputs
from smeltery.session import run_concurrently
from smeltery.sources.external import create_scratch_database
from smeltery.sources.tables import read_table, split_at, table_path
from smeltery.storage import files
from smeltery.storage.scratch import materialize, scratch_dir


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer records, published as the view `bronze_customers`."""
    return _build(spark, data_dir, "customers")


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order records, published as the view `bronze_orders`."""
    return _build(spark, data_dir, "orders")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned customer table, dropping invalid records and standardizing emails and names."""
    return _build(spark, data_dir, "silver_customers")


def silver_orders(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Build the cleaned order table in full: typed, validated and filtered to valid customers."""
    return _build(spark, data_dir, "silver_orders", RunConfig(strict=strict))


def silver_orders_incremental(
    spark: SparkSession, data_dir: str, *, execution_date: date = EXECUTION_DATE
) -> DataFrame:
    """Return cleaned orders after an initial load on `execution_date` and daily upserts for that day and the next."""
    customers = read_table(spark, data_dir, "raw_customers")
    orders = read_table(spark, data_dir, "raw_orders")
    path = scratch_dir(spark, "warehouse")
    initial_warehouse = Warehouse(
        spark,
        path,
        {
            "customers": customers,
            "orders": orders.where(F.col("dt") <= execution_date),
        }.get,
    )
    initial_warehouse.build(["bronze", "silver"]).raise_for_failures()
    warehouse = Warehouse.over(spark, data_dir, path)
    for day in (execution_date, execution_date + ONE_DAY):
        warehouse.build(
            ["orders", "silver_orders"], RunConfig(execution_date=day)
        ).raise_for_failures()
    return warehouse.read("silver_orders")


def gold_customer_metrics(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build the customer mart: order counts, lifetime value, segment and activity status per cleaned customer."""
    return _build(spark, data_dir, "gold_customer_metrics", RunConfig(as_of=as_of))


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales mart, newest day first: totals, status breakdown, moving averages and weekday."""
    return _build(spark, data_dir, "gold_daily_sales").orderBy(F.desc("sales_date"))


def build_all_layers(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build all six models in dependency order and return the row count and total amount of each."""
    warehouse = Warehouse.over(spark, data_dir)
    warehouse.build(run=RunConfig(as_of=as_of)).raise_for_failures()
    return warehouse.summary()


def publish_catalog_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    execution_date: date = EXECUTION_DATE,
    prefix: str = "",
) -> DataFrame:
    """Publish the layers with data up to `execution_date`, then with all data, and summarize each build via SQL.

    This replaces the relations in the landing, bronze, silver and gold schemas. Use `prefix` to isolate a test run.
    """
    publisher = CatalogPublisher(
        scratch_dir(spark, "landing"), scratch_dir(spark, "warehouse"), prefix
    )

    def ingest_batch(name: str, build_no: int) -> None:
        batches = split_at(
            read_table(spark, data_dir, f"raw_{name}"), "dt", [execution_date + ONE_DAY]
        )
        table_dir = files.join(publisher.landing_dir, name)
        files.partitioned(batches[build_no - 1], "dt").parquet(
            table_dir, "append", compression=files.COMPACT_CODEC
        )

    def run_build(build_no: int) -> DataFrame:
        run_concurrently(
            spark,
            *(
                partial(ingest_batch, name, build_no)
                for name in ("customers", "orders")
            ),
        )
        publisher.publish(spark, RunConfig(as_of=AS_OF_DATE, full_refresh=True))
        return materialize(publisher.measure(spark), spark).select(
            F.lit(build_no).alias("build_no"), "*"
        )

    return union_by_name(map(run_build, (1, 2)))


def _build(
    spark: SparkSession, data_dir: str, model: str, run_config: RunConfig | None = None
) -> DataFrame:
    warehouse = Warehouse.over(spark, data_dir)
    warehouse.build(with_inputs(model), run_config).raise_for_failures()
    return warehouse.read(model)
