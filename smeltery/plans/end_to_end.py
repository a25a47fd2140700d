"""End-to-end pipeline: ingest the exports, register the tables, build the layers and test key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from smeltery.ingest.backfill import backfill
from smeltery.ingest.config import IngestConfig, Source, Target
from smeltery.plans.warehouse import LAYERS, TEST_RESULTS, RunConfig, Warehouse
from smeltery.quality.runner import QualityReport, run_tests
from smeltery.quality.suites import KEY_TESTS
from smeltery.session import run_concurrently
from smeltery.sources.external import (
    declare_tables,
    landing_tables,
    read_declared,
    require_declared,
)


@dataclass(frozen=True)
class PipelineResult:
    warehouse: Warehouse
    tests: QualityReport


def run_pipeline(
    spark: SparkSession,
    customers: Source,
    orders: Source,
    *,
    landing_dir: str,
    warehouse_dir: str,
    database: str,
    first: date = date.min,
    last: date = date.max,
    select: Sequence[str] = LAYERS,
    run: RunConfig | None = None,
) -> PipelineResult:
    """Ingest both sources for execution dates `first` to `last` (all by default) and build the selected models.

    Each run ingests the dates that are new or have new records, without duplicating any. A late-arriving customer can
    make orders from any earlier date valid, so silver_orders is fully refreshed unless `run` specifies otherwise.
    """
    tables = landing_tables(landing_dir)
    configs = (
        IngestConfig(source, Target(table.location))
        for source, table in zip((customers, orders), tables)
    )
    run_concurrently(
        spark, *(partial(backfill, spark, config, first, last) for config in configs)
    )
    require_declared(declare_tables(spark, database, tables))
    warehouse = Warehouse(spark, warehouse_dir, partial(read_declared, spark, database))
    build_result = warehouse.build(select, run or RunConfig(full_refresh=True))
    build_result.raise_for_failures()
    tests = [test for test in KEY_TESTS if test.table in build_result.statuses]
    return PipelineResult(
        warehouse, run_tests(tests, warehouse.read, warehouse.table(TEST_RESULTS))
    )
