"""Publish the layers under stable catalog names so BI tools and other jobs can query them with SQL."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.warehouse import MODELS, RunConfig, Warehouse
from smeltery.session import default_parallelism
from smeltery.sources.external import (
    declare_tables,
    landing_tables,
    qualified_name,
    require_declared,
)
from smeltery.storage import files


@dataclass(frozen=True)
class CatalogPublisher:
    """Publishes landing and warehouse data as the landing, bronze, silver and gold schemas, prefixed with `prefix`.

    With `require_partition_filter`, `read_declared` rejects reads of a landing table that have no date range.
    """

    landing_dir: str
    warehouse_dir: str
    prefix: str = ""
    require_partition_filter: bool = False

    def publish(self, spark: SparkSession, run_config: RunConfig | None = None) -> None:
        """Register the landing tables, build every model, and only then point the six views at the new build.

        Each silver or gold view references the files of a single build, so it never mixes builds and still reads the
        last successful one after a failure. Bronze views expose the partitions registered in the landing tables.
        """
        database = f"{self.prefix}landing"
        tables = landing_tables(
            self.landing_dir, require_partition_filter=self.require_partition_filter
        )
        require_declared(declare_tables(spark, database, tables))
        warehouse = Warehouse(
            spark, self.warehouse_dir, partial(_read_full_table, spark, database)
        )
        warehouse.build(
            run=run_config or RunConfig(full_refresh=True)
        ).raise_for_failures()
        warehouse.enter_in_catalog(database, self.prefix)

    def measure(self, spark: SparkSession) -> DataFrame:
        """Return the row count and total amount of each published relation, queried by name from a new session."""
        queries = (
            f"SELECT '{model.layer}.{model.name}' AS relation_name, count(*) AS row_count, "
            f"double({f'coalesce(sum({model.amount}), 0)' if model.amount else 'NULL'}) AS total_amount "
            f"FROM {qualified_name(self.prefix + model.layer, model.name)}"
            for model in MODELS.values()
        )
        new_session = spark.newSession()
        new_session.conf.set(files.LISTING_TASKS, default_parallelism(spark))
        return new_session.sql(" UNION ALL ".join(queries))


def _read_full_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a newly registered table, listing its files eagerly to avoid one listing task per partition at scan time."""
    with files.batched_listing(spark):
        table = spark.table(qualified_name(database, name))
        table.inputFiles()
    return table
