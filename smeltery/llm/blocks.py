"""Hash counting over a corpus stored as blocks of documents, with one multi-megabyte row per block.

Counts are pre-aggregated within each block and shuffled as one list per hash range partition. This avoids skew: a hash
is sent to its partition only once per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.corpus import stored
from smeltery.llm.tasks import (
    Columns,
    partition_by_hash_range,
    map_cogroups,
    map_batches,
    map_groups,
)
from smeltery.session import default_parallelism, scoped_settings

PARTITIONS_PER_TASK = 2

# Parquet writes 100 rows before checking their size, and Spark reads up to 4,096 rows of a row group at once.
_BLOCK_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": "false",
}
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def materialize_blocks(df: DataFrame) -> DataFrame:
    """Add a `block` ID to each row and materialize, so later steps see stable IDs and read one block at a time."""
    with scoped_settings(df.sparkSession, _BLOCK_PARQUET_OPTIONS):
        return stored(df.withColumn("block", F.monotonically_increasing_id()))


def build_hash_lists(
    blocks: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_partitions: int,
) -> DataFrame:
    """Return the distinct `hashes`, in ascending order, and their `counts` for each `block` and `partition`."""

    def count_block_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                hashes = np.sort(hash_fn(batch.slice(row_idx, 1)))
                run_offsets = arrays.run_offsets(hashes)
                columns = partition_by_hash_range(
                    hashes[run_offsets[:-1]],
                    num_partitions,
                    np.diff(run_offsets).astype(np.int32),
                )
                yield *columns, np.full(len(columns[0]), block_id)

    return map_batches(
        blocks,
        count_block_hashes,
        "partition int, hashes array<long>, counts array<int>, block long",
    )


def lookup_hash_counts(
    lists: DataFrame, reference_lists: DataFrame, num_partitions: int, min_count: int
) -> DataFrame:
    """Return the total `counts` in `reference_lists` of the hashes in each row of `lists`, or 0 if below `min_count`.

    Both inputs are outputs of `build_hash_lists`.
    """

    def sum_counts(group: pa.Table) -> Columns:
        (hashes, _), (counts, _) = arrays.from_lists(
            group["hashes"]
        ), arrays.from_lists(group["counts"])
        order = np.argsort(hashes)
        run_starts = np.flatnonzero(arrays.is_run_start(hashes[order]))
        totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
        return (
            group["partition"][:1],
            [hashes[order[run_starts[totals >= min_count]]]],
            [totals[totals >= min_count]],
        )

    lists, reference_lists = (
        _repartition_by_key(df, "partition", num_partitions)
        for df in (lists, reference_lists)
    )
    count_table = map_groups(
        reference_lists,
        "partition",
        sum_counts,
        "partition int, hashes array<long>, counts array<long>",
    )
    schema = "block long, partition int, counts array<long>"
    with scoped_settings(lists.sparkSession, _SMALL_BATCH_CONF):
        return stored(
            map_cogroups(
                lists,
                _repartition_by_key(count_table, "partition", num_partitions),
                "partition",
                _lookup_partition_counts,
                schema,
            )
        )


def map_blocks_with_counts(
    blocks: DataFrame,
    counts: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block and its rows from `lookup_hash_counts`.

    When ordered by ascending partition, the counts align with the block's sorted distinct hashes.
    """
    return map_cogroups(
        _repartition_by_key(blocks, "block", num_partitions),
        _repartition_by_key(counts, "block", num_partitions),
        "block",
        func,
        schema,
    )


def _repartition_by_key(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition by `key`, scaling tasks with corpus size. Spark would use compressed size, which is tiny for counts."""
    return df.repartition(
        max(
            num_partitions // PARTITIONS_PER_TASK,
            min(num_partitions, default_parallelism(df.sparkSession)),
        ),
        key,
    )


def _lookup_partition_counts(lists: pa.Table, table: pa.Table) -> Columns:
    """Left join one partition to its counts, preserving hash order so the hashes need not be shuffled again."""
    hashes, offsets = arrays.from_lists(lists["hashes"])
    indices = arrays.lookup_indices(arrays.from_lists(table["hashes"])[0], hashes)
    counts = np.append(arrays.from_lists(table["counts"])[0], 0)[indices]
    return lists["block"], lists["partition"], arrays.to_lists(counts, offsets)
