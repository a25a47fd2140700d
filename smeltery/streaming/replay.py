"""Replay ingested tables through a streaming job, for example to backfill a new job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.session import run_concurrently, is_small
from smeltery.sources.tables import split_at
from smeltery.storage import files
from smeltery.storage.scratch import scratch_dir, create_scratch_folder
from smeltery.streaming.job import StreamJob, read_file_stream

SMALL_STATE_PARTITIONS = 4


def replay(
    job: StreamJob, *tables: DataFrame, clock: str = "dt", deliveries: int = 3
) -> DataFrame:
    """Replay all rows of `tables` through `job`, ordered by the `clock` column, and return the job's output.

    The input is split on `clock` values into `deliveries` batches of roughly equal size. The job stops after each
    batch and restarts from its checkpoint for the next.
    """
    spark = job.spark
    if job.state_grows_with_rows and all(map(is_small, tables)):
        job.state_partitions = SMALL_STATE_PARTITIONS
    input_dirs = [scratch_dir(spark, "inbox") for _ in tables]
    streams = [
        read_file_stream(spark, files.join(input_dir, "*"), table.schema)
        for input_dir, table in zip(input_dirs, tables)
    ]
    boundaries = _quantile_boundaries(tables[0], clock, deliveries)
    for batch_folders in zip(
        *run_concurrently(
            spark,
            *(partial(_stage_batches, table, clock, boundaries) for table in tables),
        )
    ):
        for folder, input_dir in zip(batch_folders, input_dirs):
            folder.move_into(input_dir)
        job.run(*streams)
    return job.read()


def _stage_batches(
    table: DataFrame, clock: str, cuts: list
) -> list[files.TemporaryFolder]:
    spark = table.sparkSession
    batches = split_at(table, clock, cuts)
    batch_folders = [create_scratch_folder(spark, "delivery") for _ in batches]
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, folder.path, "append")
            for df, folder in zip(batches, batch_folders)
        ),
    )
    return batch_folders


def _quantile_boundaries(table: DataFrame, clock: str, num_batches: int) -> list:
    if num_batches < 2:
        return []
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return sorted(
        set(table.agg(F.percentile_approx(clock, quantiles, 100)).first()[0] or [])
    )
