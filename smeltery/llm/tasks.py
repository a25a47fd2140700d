"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm import arrays
from smeltery.storage import files
from smeltery.storage.scratch import shared_folder

SLICE_BYTES = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | Sequence]

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, whether or not it is installed there."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(files.__file__).parents[1]
    archive = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = files.TemporaryFolder(spark, shared_folder(spark), "library")
        path = files.qualify_path(spark, files.join(folder.path, f"{folder.name}.zip"))
        files.write_bytes_atomically(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    output_fields: str,
    input_cols: Sequence[str | Column] = ("text",),
    keep: Sequence[str | Column] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to `input_cols` and return each row's `keep` columns plus the computed `output_fields` (DDL).

    `func` receives Arrow arrays holding about `slice_bytes` of text in total, or more if a single text is larger.
    """
    input_df = df.select(*keep, *input_cols)
    schema = StructType(
        [*input_df.schema[: len(keep)], *StructType.fromDDL(output_fields)]
    )
    num_keep_cols = len(keep)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield [
                *batch.columns[:num_keep_cols],
                *func(*batch.columns[num_keep_cols:]),
            ]

    return map_batches(
        input_df.toDF(*(f"column{i}" for i in range(len(input_df.columns)))),
        process_batches,
        schema,
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about `target_bytes` of text each."""
    for batch in batches:
        texts = (
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        )
        sizes = sum(
            (pc.binary_length(text).fill_null(0).to_numpy() for text in texts),
            np.ones(len(batch), np.int64),
        )
        for start, end in arrays.split_ranges_by_size(sizes, target_bytes):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain lists of columns."""
    build_table = _make_table_builder(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from build_table(columns).to_batches()
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to batches of complete groups sorted by the numeric `key`, avoiding one call per group.

    If the result depends on row order within a group, `order` must make it deterministic so task retries are safe.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            last_group_start = int(arrays.run_offsets(batch[key].to_numpy())[-2])
            if last_group_start:
                yield from func(
                    pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield from func(pa.Table.from_batches(buffered))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order), process_groups, schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. Group sizes must be bounded."""
    build_table = _make_table_builder(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(lambda group: build_table(func(group)), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by `key` and apply `func` for each key in `left_df`. Group sizes must be bounded on both sides."""
    build_table = _make_table_builder(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: build_table(func(left, right) if len(left) else ()), schema
    )


def _make_table_builder(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.Table]:
    ship_library(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_table(columns: Columns) -> pa.Table:
        return (
            pa.Table.from_arrays(list(columns), schema=arrow_schema)
            if len(columns)
            else arrow_schema.empty_table()
        )

    return build_table


def partition_by_hash_range(
    hashes: np.ndarray, num_ranges: int, *values: np.ndarray
) -> Columns:
    """Partition sorted unsigned `hashes` into `num_ranges` equal-width ranges, returning one row per non-empty range.

    The columns are the range ID, the list of its hashes, and the corresponding list from each array in `values`.
    Shuffling these lists is much cheaper than shuffling one row per hash.
    """
    range_ids = ((hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int32)
    offsets = arrays.run_offsets(range_ids)
    return [
        range_ids[offsets[:-1]],
        *(
            arrays.to_lists(column, offsets)
            for column in (hashes.view(np.int64), *values)
        ),
    ]
