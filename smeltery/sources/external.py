"""Register landing directories as external tables in the catalog, without moving their data."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from fnmatch import fnmatchcase

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.functions.text import quoted_name
from smeltery.functions.times import day_literal
from smeltery.session import scoped_settings
from smeltery.storage import files
from smeltery.storage.scratch import scratch_dir

log = logging.getLogger(__name__)

_FILTER_REQUIRED = "smeltery.requirePartitionFilter"


@dataclass(frozen=True)
class TableDeclaration:
    """An external Parquet table definition. If present, dt is the partition column, with values taken from the path.

    If `require_partition_filter` is set, `read_declared` raises unless it is given a date range.
    """

    name: str
    location: str
    schema: StructType | str
    require_partition_filter: bool = False


@dataclass(frozen=True)
class DeclarationResult:
    """The result of declaring a table: 'declared', 'valid' (dry run), 'failed', or 'skipped' (after a failure)."""

    name: str
    status: str
    error: str | None = None


def landing_tables(
    landing_dir: str,
    extra_schemas: Mapping[str, str] | None = None,
    *,
    require_partition_filter: bool = False,
) -> list[TableDeclaration]:
    """Build declarations for customers, orders and `extra_schemas` (name to DDL), each at `landing_dir/<name>`."""
    table_schemas = {
        "customers": schemas.RAW_CUSTOMERS,
        "orders": schemas.RAW_ORDERS,
        **(extra_schemas or {}),
    }
    return [
        TableDeclaration(
            name, files.join(landing_dir, name), schema, require_partition_filter
        )
        for name, schema in table_schemas.items()
    ]


def declare_tables(
    spark: SparkSession,
    database: str,
    declarations: Sequence[TableDeclaration],
    *,
    patterns: Sequence[str] = ("*",),
    dry_run: bool = False,
    continue_on_error: bool = False,
) -> list[DeclarationResult]:
    """Create or replace the tables whose names match a glob pattern, and return a result for each.

    Data files are never modified. A dry run performs the same validation but creates nothing. After the first failure,
    the remaining tables are skipped unless `continue_on_error` is set.
    """
    selected = [
        table
        for table in declarations
        if any(fnmatchcase(table.name, pattern) for pattern in patterns)
    ]
    if not selected:
        raise ValueError(f"no declared table matches {list(patterns)}")
    results: list[DeclarationResult] = []
    for table in selected:
        if not continue_on_error and any(
            result.status == "failed" for result in results
        ):
            results.append(DeclarationResult(table.name, "skipped"))
            continue
        try:
            schema = _validate_schema(spark, database, table)
            if not dry_run:
                _create(spark, database, table, schema)
            results.append(
                DeclarationResult(table.name, "valid" if dry_run else "declared")
            )
        except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
            results.append(DeclarationResult(table.name, "failed", str(error)))
        log.info("%s", results[-1])
    return results


def require_declared(results: Sequence[DeclarationResult]) -> None:
    """Raise if any declaration failed."""
    errors = [
        f"{result.name}: {result.error}"
        for result in results
        if result.status == "failed"
    ]
    if errors:
        raise RuntimeError("tables could not be declared: " + "; ".join(errors))


def read_declared(
    spark: SparkSession,
    database: str,
    name: str,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Register new partitions and read a declared table, optionally filtered to the inclusive `dates` range.

    Filtering on dt prunes partitions, so only files in the matching partitions are listed and read.
    """
    qualified = qualified_name(database, name)
    if (
        not dates
        and dict(spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()).get(
            _FILTER_REQUIRED
        )
        == "True"
    ):
        raise ValueError(f"{qualified} may only be read for a range of dates")
    _refresh(spark, qualified)
    return spark.table(qualified).where(
        F.col("dt").between(*map(day_literal, dates)) if dates else F.lit(True)
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in scratch space, so a trial run cannot overwrite existing tables."""
    database = f"landing_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{location}}",
        location=scratch_dir(spark, "database"),
    )
    return database


def qualified_name(database: str, name: str) -> str:
    return f"{quoted_name(database)}.{quoted_name(name)}"


def _validate_schema(
    spark: SparkSession, database: str, table: TableDeclaration
) -> StructType:
    for name in (database, table.name):
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(
                f"{name!r} is not a valid name: use letters, digits and underscores"
            )
    schema = (
        StructType.fromDDL(table.schema)
        if isinstance(table.schema, str)
        else table.schema
    )
    if not isinstance(schema, StructType) or not 0 < len(schema) == len(
        {name.lower() for name in schema.names}
    ):
        raise ValueError("the schema must list one or more columns, each once")
    if not files.exists(spark, table.location):
        raise FileNotFoundError(f"{table.location} does not exist")
    qualified = qualified_name(database, table.name)
    if (
        spark.catalog.tableExists(qualified)
        and spark.catalog.getTable(qualified).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{qualified} is not an external table, and replacing it could delete its data"
        )
    return schema


def _create(
    spark: SparkSession, database: str, table: TableDeclaration, schema: StructType
) -> None:
    """Create the table under a staging name, then rename it, so a failed creation leaves the existing table intact."""
    qualified, staging_table = (
        qualified_name(database, name)
        for name in (table.name, f"draft_{uuid.uuid4().hex}")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name(database)}")
    partitioning = "PARTITIONED BY (dt)" if "dt" in schema.names else ""
    properties = (
        f"TBLPROPERTIES ('{_FILTER_REQUIRED}' = '{table.require_partition_filter}')"
    )
    statement = f"CREATE TABLE {staging_table} ({schema.toDDL()}) USING parquet {partitioning} {properties} LOCATION {{folder}}"
    spark.sql(statement, folder=files.qualify_path(spark, table.location))
    try:
        _refresh(spark, staging_table)
    except Exception:
        spark.sql(f"DROP TABLE {staging_table}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {qualified}")


def _refresh(spark: SparkSession, qualified: str) -> None:
    """Register new partitions (listing directories but not their files) and invalidate the cached file listing."""
    if any(
        row.col_name == "# Partition Information"
        for row in spark.sql(f"DESCRIBE {qualified}").collect()
    ):
        with scoped_settings(spark, {"spark.sql.hive.gatherFastStats": False}):
            spark.catalog.recoverPartitions(qualified)
    else:
        spark.catalog.refreshTable(qualified)
