"""File system utilities built on the session's Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from smeltery.session import default_parallelism, is_small, scoped_settings

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Codec for long-lived files, which are rewritten whenever a table is rebuilt or its pending upserts are merged.
COMPACT_CODEC = "zstd"

join = posixpath.join


@cache
def _path_class(jvm):
    """Return Hadoop's Path class. Cached because a lookup by name takes several slow JVM calls."""
    return jvm.org.apache.hadoop.fs.Path


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists or, for a glob pattern, has any matches."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's direct children by name, skipping hidden (in-progress) files. Return [] if it is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise FileExistsError if the path already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    _, temp_path = _resolve_filesystem(
        spark, join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, names: Iterable[str], folder: str, into: str) -> None:
    """Move the named files or folders from `folder` to `into`, creating it if needed. Each move is atomic."""
    (fs, destination), path_class = _resolve_filesystem(spark, into), _path_class(
        spark._jvm
    )
    fs.mkdirs(destination)
    for name in names:
        if not fs.rename(path_class(join(folder, name)), path_class(join(into, name))):
            raise OSError(f"cannot move {name} from {folder} into {into}")


def update(spark: SparkSession, path: str, draft: str) -> None:
    """Replace the file at `path` with the file at `draft`. Atomic on HDFS and local file systems."""
    (fs, destination), (_, source) = _resolve_filesystem(
        spark, path
    ), _resolve_filesystem(spark, draft)
    if fs.getUri().getScheme() == "file":
        _replace_local_file(
            *(
                Path(fs.makeQualified(p).toUri().getPath())
                for p in (destination, source)
            )
        )
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, destination, options
    )


def _replace_local_file(path: Path, draft: Path) -> None:
    """Replace a local file atomically. Hadoop would briefly leave it missing or with a stale checksum file."""
    crc_path, new_crc_path = (
        file.with_name(f".{file.name}.crc") for file in (path, draft)
    )
    # A file is readable without its checksum file, so keep that under a temporary name until the two match again.
    temp_crc_path = crc_path.with_suffix(".waiting")
    if crc_path.exists():
        crc_path.rename(temp_crc_path)
    draft.replace(path)
    if new_crc_path.exists():
        new_crc_path.replace(temp_crc_path).rename(crc_path)


class ManagedFolder:
    """A newly created, uniquely named folder. The library only ever deletes folders it created this way."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._system, self._location = _resolve_filesystem(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A new folder that Hadoop deletes when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._system.deleteOnExit(self._location)

    def move_into(self, parent: str) -> None:
        """Atomically move the folder and its contents into `parent`."""
        move(self._spark, [self.name], posixpath.dirname(self.path), parent)
        self._system.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._location)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits parallel file listing to one task per core instead of one per folder."""
    return scoped_settings(spark, {LISTING_TASKS: default_parallelism(spark)})


def partitioned(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer partitioned by `column`. Small partitions get one file; very large ones are split across tasks.

    File creation dominates the write time for small inputs, so these are repartitioned across all cores.
    """
    df = (
        rows.repartition(default_parallelism(rows.sparkSession), column)
        if is_small(rows)
        else rows.hint("rebalance", column)
    )
    return df.write.partitionBy(column)
