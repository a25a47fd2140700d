"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smeltery.storage.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_folders")


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty shared folder, deleted when the application or an enclosing `short_lived_scratch` exits."""
    folder = TemporaryFolder(spark, shared_folder(spark), label)
    _scoped_folders.get([]).append(folder)
    return folder


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a folder with `create_scratch_folder` and return its path."""
    return create_scratch_folder(spark, label).path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, so long-running jobs don't fill the disk."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write `df` to shared storage and read it back, using the `spark` session if given.

    The result survives executor loss, has no lineage, and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    return _write_and_read(df, spark, scratch_dir(spark, "rows"), codec)


class IterationMaterializer:
    """Materializes each iteration of a loop and deletes the previous result, which can then no longer be read."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, create_scratch_folder(
            df.sparkSession, "state"
        )
        materialized_df = _write_and_read(df, df.sparkSession, self._latest.path)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _write_and_read(
    df: DataFrame, spark: SparkSession, folder: str, codec: str | None = None
) -> DataFrame:
    df.write.mode("append").parquet(folder, compression=codec)
    return spark.read.schema(df.schema).parquet(folder)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return spark.sparkContext.getCheckpointDir()
