"""SparkSession creation and configuration helpers."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = "spark.smeltery.rowsPerTask"
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports only average block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Loads and micro-batches run the same stages repeatedly; these three settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("smeltery").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Keep the block short: it holds a lock so that one thread cannot save and later restore another's temporary value.
    """
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that an operator assigns to a single task."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def is_small(rows: DataFrame) -> bool:
    """Return whether `rows` fits the broadcast threshold, in which case splitting the work is not worth the overhead.

    Does not trigger a Spark job. Returns False if the size is unknown or automatic broadcast joins are disabled.
    """
    number, unit = re.match(
        r"\s*(-?\d+)\s*([kmgtp]?)", rows.sparkSession.conf.get(BROADCAST_LIMIT).lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    return estimated_bytes(rows) <= threshold_bytes


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` (total file size for a stored table) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it has a known size and needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all to finish, and return their results in input order."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
