"""The ingestion job: extract one execution date from a source, parse its timestamps and write it to the target."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.dates import as_date
from smeltery.functions.parsing import parse_timestamp, parse_zoned_timestamp
from smeltery.ingest.config import (
    NO_DATE_COLUMN,
    OTHER_DATE,
    REFUSAL,
    IngestConfig,
    Target,
)
from smeltery.ingest.merge import merge_newer
from smeltery.session import run_concurrently
from smeltery.storage import files
from smeltery.storage.table import StoredTable

log = logging.getLogger(__name__)

TIMESTAMP_COLUMNS = ("created_at", "updated_at")
# Readers of a landing folder skip names that start with '_'.
QUARANTINE_DIR = "_quarantine"

Digests = dict[date, tuple[int, int]]

_SPARK_FORMATS = {"parquet": "parquet", "jsonl": "json"}
_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "jsonl": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


class IngestionCounts(NamedTuple):
    """A run's record counts by outcome. `other_dates` is zero for sources that filter by date themselves."""

    landed: int
    quarantined: int
    other_dates: int


class ExtractionResult(NamedTuple):
    """The `records` to write, counts by outcome (`tally`), and record count and checksum per partition (`digests`).

    Calling `quarantine` writes rejected lines and their reasons to the target, unless an earlier run wrote the same set.
    """

    records: DataFrame
    tally: IngestionCounts
    digests: Digests
    quarantine: Callable[[], None]


def run_ingestion(
    spark: SparkSession, config: IngestConfig, execution_date: date | str
) -> IngestionCounts:
    """Ingest one execution date and quarantine rejected lines. Nothing is landed for a date with no records."""
    day = as_date(execution_date)
    with extraction(spark, config, day, day) as (records, counts, _, quarantine):
        write_tasks = [partial(land, records, config.target)] if counts.landed else []
        run_concurrently(spark, quarantine, *write_tasks)
    log.info("%s in %s: %s", day, config.target.path, counts)
    return counts


@contextmanager
def extraction(
    spark: SparkSession, config: IngestConfig, first: date, last: date
) -> Iterator[ExtractionResult]:
    """Read the source once for the dates `first` to `last` and cache it for the duration of the `with` block."""
    rows = extract(spark, config, first, last).persist()
    reason = F.col(f"{REFUSAL}.reason")
    target = config.target
    try:
        day = (
            F.col(target.partition_column)
            if target.partition_column in rows.columns
            else F.lit(None)
        )
        aggs = F.count("*").alias("size"), F.sum(
            F.xxhash64("*").cast("decimal(20,0)")
        ).alias("checksum")
        groups = rows.groupBy(reason, day.alias("day")).agg(*aggs).collect()
        if {group.reason for group in groups} == {NO_DATE_COLUMN}:
            raise ValueError(
                f"the source has no date column {config.source.date_column!r}"
            )
        valid, other_dates = (
            [group for group in groups if group.reason == code]
            for code in (None, OTHER_DATE)
        )
        rejected = [group for group in groups if group.reason not in (None, OTHER_DATE)]
        folder = files.join(
            target.path,
            QUARANTINE_DIR,
            f"{int(sum(group.checksum for group in rejected)) % 2**64:016x}",
        )

        def quarantine() -> None:
            if rejected and not files.exists(spark, files.join(folder, "_SUCCESS")):
                rows.where(reason != OTHER_DATE).select(f"{REFUSAL}.*").write.mode(
                    "append"
                ).parquet(folder)

        counts = IngestionCounts(
            *(
                sum(group.size for group in subset)
                for subset in (valid, rejected, other_dates)
            )
        )
        digests = {group.day: (group.size, int(group.checksum)) for group in valid}
        yield ExtractionResult(
            rows.where(F.isnull(REFUSAL)).drop(REFUSAL), counts, digests, quarantine
        )
    finally:
        rows.unpersist()


def extract(
    spark: SparkSession, config: IngestConfig, first: date, last: date
) -> DataFrame:
    """Return all rows the source scans for the dates `first` to `last`, with the columns the target requires."""
    source, target = config.source, config.target
    records = source.examine(spark, first, last)
    if target.keep_timestamp_text:
        records = records.withColumns(
            {
                f"{name}_raw": F.col(name)
                for name in _get_string_timestamp_columns(records)
            }
        )
    is_merge = target.write_disposition == "merge"
    if target.partition_column and not is_merge:
        records = records.withColumn(
            target.partition_column, source.execution_date(records)
        )
    records = with_timestamps(
        records, parse_zoned_timestamp if target.zoned_timestamps else parse_timestamp
    )
    return (
        records
        if target.partition_column or is_merge
        else records.withColumn("dt", record_date(records))
    )


def with_timestamps(
    records: DataFrame, parse: Callable[[Column], Column] = parse_timestamp
) -> DataFrame:
    """Parse created_at and updated_at as timestamps if they are strings. Unparseable values become null."""
    return records.withColumns(
        {name: parse(F.col(name)) for name in _get_string_timestamp_columns(records)}
    )


def _get_string_timestamp_columns(records: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in records.dtypes
        if name in TIMESTAMP_COLUMNS and dtype == "string"
    ]


def record_date(records: DataFrame) -> Column:
    """Return each record's created_at date, falling back to its updated_at date."""
    date_cols = (
        F.col(name).cast("date")
        for name in TIMESTAMP_COLUMNS
        if name in records.columns
    )
    return F.coalesce(*date_cols, F.lit(None).cast("date"))


def land(rows: DataFrame, target: Target) -> None:
    """Write extracted rows to the target using its write disposition."""
    spark = rows.sparkSession
    if target.write_disposition == "merge":
        merge_newer(StoredTable(spark, target.path), rows, target.merge_key)
        return
    writer = (
        files.partitioned(rows, target.partition_column)
        if target.partition_column
        else rows.write
    )
    writer = writer.format(_SPARK_FORMATS[target.file_format]).options(
        **_FORMAT_OPTIONS[target.file_format]
    )
    if target.write_disposition == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            target.path
        )
    else:
        writer.mode("append").save(target.path)


def read_landed(spark: SparkSession, target: Target, schema: StructType) -> DataFrame:
    """Read the whole target with the given schema. Return an empty DataFrame if nothing has landed."""
    if not files.exists(spark, target.path):
        return spark.read.schema(schema).parquet()
    if target.write_disposition == "merge":
        return StoredTable(spark, target.path).read().to(schema)
    reader = spark.read.schema(schema).options(
        **_FORMAT_OPTIONS[target.file_format], mode="FAILFAST"
    )
    with files.batched_listing(spark):
        return reader.format(_SPARK_FORMATS[target.file_format]).load(target.path)
