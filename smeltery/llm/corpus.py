"""Corpus table readers and DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.session import default_parallelism, estimated_bytes, scoped_settings
from smeltery.sources.tables import table_path
from smeltery.storage.scratch import materialize

MAX_BROADCAST_IDS = 1_000_000
# The operators are CPU-intensive, so each megabyte on disk justifies its own task.
_BYTES_PER_TASK = 1 << 20

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it across cores if it is too small for Spark to split its files."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    num_tasks = estimated_bytes(docs) // _BYTES_PER_TASK
    return (
        docs.repartition(min(num_tasks, default_parallelism(spark)))
        if 1 < num_tasks < 4 * default_parallelism(spark)
        else docs
    )


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `doc_id` and the named column, aliased as `label`, from the `labels` table."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", F.col(name).alias("label")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct so they pass through an operator without name collisions."""
    return F.struct("*").alias("row")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Uses CRC-32 so other tools can reproduce the split."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled documents by ID hash and return their distinct `text` and `label` pairs.

    `labels_df` has `doc_id` and `label`. Labels other than 0 and 1, conflicting labels and empty texts are excluded.
    """
    docs = select_id_and_text(docs)
    sampled_labels = (
        labels_df.where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.where(F.col("text") != "")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a corpus-sized DataFrame with zstd compression and shuffle file cleanup to save disk space."""
    with scoped_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `doc_id`, broadcasting small ID sets to avoid shuffling the documents."""
    ids = stored(ids.select("doc_id").distinct())
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        docs.doc_id == ids.doc_id,
        how,
    )
