"""Exact substring deduplication across documents, using run-length indexes over shards of the corpus.

A single task cannot index the whole corpus, so Spark first co-locates text that could match:

1. Each sliding window has an anchor (minimizer): the minimum hash of its substrings of half the window length.
   Identical windows have the same anchor, and adjacent windows usually do too.
2. Each anchor that occurs in multiple documents is assigned a bucket (the `home` column), which identifies a short
   byte range in one of those documents.
3. Consecutive windows in the same bucket form a passage, so a bucket holds a range of text and all its duplicates.
4. Passages are indexed in batches of buckets, and their matching statistics identify the duplicate windows.

Hashes are only used for partitioning; removal is based on exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.corpus import select_id_and_text, stored
from smeltery.llm.run_index import RunLengthIndex
from smeltery.llm.tasks import (
    Columns,
    partition_by_hash_range,
    map_cogroups,
    map_groups,
    map_small_groups,
    map_texts,
)
from smeltery.operators.joins import lookup

# Target text size per block of documents. Each block emits a given anchor at most twice.
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 256
MAX_PASSAGE_WINDOWS = 384
INDEX_BYTES = 1 << 19
MAX_GATHERED_BYTES = 3 << 19

_SCAN_BYTES = 1 << 16
# Composite key that distinguishes rows even when they share an ID.
_ROW_KEY = ["doc_id", "text_hash"]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, max_gathered_bytes: int = MAX_GATHERED_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that also occurs in a document with a smaller ID.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans` (`start` and `end`) and the
    `kept` bytes. Matches are computed on the original input and never cross document boundaries. Null text is treated
    as empty. Rows sharing an ID are not deduplicated against each other, and null IDs are excluded from matching.

    A bucket whose distinct passages exceed `max_gathered_bytes` is split into individual windows.
    """
    if window < 8:
        raise ValueError("the window must be at least 8 bytes long")
    docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    passages = _flag_duplicate_passages(_find_candidate_passages(docs.dropna(), window))

    deduped = passages.where(~F.col("repeats"))
    oversized = (
        deduped.groupBy("home")
        .agg((F.sum("length") > max_gathered_bytes).alias("crowded"))
        .where("crowded")
    )
    deduped = lookup(deduped, stored(oversized), ["home"])
    to_index = deduped.where(F.col("crowded").isNull()).select(
        "home", *_ROW_KEY, "start", "bytes"
    )
    windows = _flag_duplicate_passages(
        _explode_windows(deduped.where("crowded"), window)
    )

    span_schema = "doc_id long, text_hash long, start int, length int"
    spans = map_small_groups(
        to_index, "home", partial(_find_duplicate_spans, window), span_schema
    )
    for flagged in (passages, windows):
        spans = spans.union(flagged.where("repeats").select(spans.columns))
    row_spans = stored(
        spans.groupBy(_ROW_KEY).agg(
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("marks")
        )
    )
    output_schema = (
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    return map_texts(
        docs.join(row_spans, _ROW_KEY, "left"),
        _remove_spans,
        output_schema,
        ["text", "marks.start", "marks.length"],
    )


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages (`home`, row key, `start`, `bytes`) covering every window that may occur in another document."""
    num_blocks = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BLOCK_BYTES + 1
    docs = docs.where(F.octet_length("text") >= window).withColumn(
        "block", F.pmod(F.hash(*_ROW_KEY), F.lit(num_blocks))
    )

    def emit_candidate_buckets(block: pa.Table) -> Columns:
        row, start, _, anchors = _find_anchor_runs(
            *arrays.from_binary(block["text"]), window
        )
        order = np.argsort(anchors)
        run_starts = np.flatnonzero(arrays.is_run_start(anchors[order]))
        buckets = np.minimum.reduceat(
            ((block["doc_id"].to_numpy() << 16)[row] + start // BUCKET_BYTES)[order],
            run_starts,
        )
        counts = 1 + (
            np.minimum.reduceat(row[order], run_starts)
            != np.maximum.reduceat(row[order], run_starts)
        )
        candidates = partition_by_hash_range(
            anchors[order[run_starts]].repeat(counts),
            num_blocks,
            buckets.repeat(counts),
        )
        return *candidates, np.full(len(candidates[0]), block["block"][0].as_py())

    def assign_buckets(candidates: pa.Table) -> Columns:
        (anchors, offsets), (buckets, _) = arrays.from_lists(
            candidates["anchors"]
        ), arrays.from_lists(candidates["homes"])
        order = np.argsort(anchors)
        runs = arrays.run_offsets(anchors[order])
        run = np.empty_like(order)
        run[order] = arrays.row_indices(runs)
        shared = np.flatnonzero(np.diff(runs)[run] > 1)
        assigned = np.minimum.reduceat(buckets[order], runs[:-1])[run[shared]]
        offsets = np.searchsorted(shared, offsets)
        return (
            candidates["block"],
            arrays.to_lists(anchors[shared], offsets),
            arrays.to_lists(assigned, offsets),
        )

    list_fields = "anchors array<long>, homes array<long>"
    candidates = map_groups(
        docs, "block", emit_candidate_buckets, f"shard int, {list_fields}, block int"
    )
    assignments = map_groups(
        candidates, "shard", assign_buckets, f"block int, {list_fields}"
    ).where(F.size("anchors") > 0)
    passage_schema = "home long, doc_id long, text_hash long, start int, bytes binary"
    return map_cogroups(
        docs, assignments, "block", partial(_extract_passages, window), passage_schema
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, stop and anchor of each run of consecutive windows that share an anchor."""
    uint64_view = arrays.sliding_uint64(np.pad(data, (0, window)))
    ngram_size = max(window // 16 * 8, 8)
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[stops] = True
    starts, anchors = [], []
    for scan_start in range(0, len(data), _SCAN_BYTES):
        scan_size = min(_SCAN_BYTES, len(data) - scan_start)
        hashes = np.zeros(scan_size + window - ngram_size, np.uint64)
        for shift in range(scan_start, scan_start + ngram_size, 8):
            hashes = (
                hashes ^ hashes >> 32 ^ uint64_view[shift : shift + len(hashes)]
            ) * arrays.GOLDEN_RATIO
        covered = 1
        while step := min(covered, len(hashes) - scan_size):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        run_starts = np.flatnonzero(
            arrays.is_run_start(hashes)
            | is_boundary[scan_start : scan_start + scan_size]
        )
        starts.append(scan_start + run_starts)
        anchors.append(hashes[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    ends = np.append(starts[1:], len(data))
    row = arrays.row_indices(np.searchsorted(starts, offsets))
    valid = starts < stops[row]
    return (
        row[valid],
        (starts - offsets[row])[valid],
        (ends - offsets[row])[valid],
        arrays.mix64(anchors[valid]),
    )


def _extract_passages(window: int, block: pa.Table, chosen: pa.Table) -> Columns:
    data, offsets = arrays.from_binary(block["text"])
    row, start, stop, anchors = _find_anchor_runs(data, offsets, window)
    anchor_idx = arrays.lookup_indices(
        arrays.from_lists(chosen["anchors"])[0], anchors.view(np.int64)
    )
    row, start, stop, anchor_idx = (
        column[anchor_idx >= 0] for column in (row, start, stop, anchor_idx)
    )
    bucket = arrays.from_lists(chosen["homes"])[0][anchor_idx]

    gap_offset = start - arrays.sizes_to_offsets(stop - start)[:-1]
    runs = arrays.run_offsets(row, bucket, gap_offset)
    row, bucket, start, stop = (
        row[runs[:-1]],
        bucket[runs[:-1]],
        start[runs[:-1]],
        stop[runs[1:] - 1],
    )
    split_offsets = arrays.sizes_to_offsets(-(-(stop - start) // MAX_PASSAGE_WINDOWS))
    row, bucket, start, stop = (
        column.repeat(np.diff(split_offsets)) for column in (row, bucket, start, stop)
    )
    start = start + arrays.positions_within_rows(split_offsets) * MAX_PASSAGE_WINDOWS
    end = np.minimum(stop, start + MAX_PASSAGE_WINDOWS) + window - 1

    text = data.tobytes()
    passages = [
        text[low:high]
        for low, high in zip(
            (offsets[row] + start).tolist(), (offsets[row] + end).tolist()
        )
    ]
    return (
        bucket,
        block["doc_id"].take(row),
        block["text_hash"].take(row),
        start,
        passages,
    )


def _flag_duplicate_passages(passages: DataFrame) -> DataFrame:
    """Add `length` and a `repeats` flag for exact duplicates of a passage with a smaller ID, which can skip indexing."""
    passages = stored(passages.withColumn("length", F.length("bytes")))
    id_ranges = passages.groupBy("bytes").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    joined = lookup(
        passages, id_ranges.where(F.col("earliest") < F.col("latest")), ["bytes"]
    )
    flagged = joined.withColumn(
        "repeats", F.coalesce(F.col("doc_id") > F.col("earliest"), F.lit(False))
    )
    return stored(
        flagged.withColumn("bytes", F.when(~F.col("repeats"), F.col("bytes"))).drop(
            "earliest", "latest"
        )
    )


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    exploded = passages.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("length") - window))
    )
    window_bytes = F.substring("bytes", F.col("shift") + 1, window)
    return exploded.select(
        *_ROW_KEY,
        (F.col("start") + F.col("shift")).alias("start"),
        window_bytes.alias("bytes"),
    )


def _find_duplicate_spans(window: int, passages: pa.Table) -> Iterator[Columns]:
    """Yield spans of windows that also occur in a document with a smaller ID. `passages` must hold complete buckets."""
    data, offsets = arrays.from_binary(passages["bytes"])
    doc_ids, text_hashes, starts = (
        passages[name].to_numpy() for name in (*_ROW_KEY, "start")
    )
    bucket_offsets = arrays.run_offsets(passages["home"].to_numpy())
    for first_bucket, end_bucket in arrays.split_ranges_by_size(
        np.diff(offsets[bucket_offsets]), INDEX_BYTES
    ):
        first = bucket_offsets[first_bucket]
        end = bucket_offsets[end_bucket]
        index = RunLengthIndex(
            data[offsets[first] : offsets[end]],
            offsets[first : end + 1] - offsets[first],
        )
        rows, match_lengths = index.matching_statistics(window)

        # Identical windows occupy consecutive index rows, each matching the previous row for the full window length.
        suffix_doc_ids = np.empty(len(rows), np.int64)
        is_group_start = np.empty(len(rows), bool)
        suffix_doc_ids[rows], is_group_start[rows] = (
            doc_ids[first:end].repeat(np.diff(index.starts)),
            match_lengths < window,
        )
        group_offsets = np.append(np.flatnonzero(is_group_start), len(rows))
        is_duplicate = (
            np.minimum.reduceat(suffix_doc_ids, group_offsets[:-1]).repeat(
                np.diff(group_offsets)
            )
            < suffix_doc_ids
        )[rows]

        begin, stop = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        passage_idx = np.searchsorted(index.starts, begin, "right") - 1
        row = first + passage_idx
        yield doc_ids[row], text_hashes[row], starts[row] + begin - index.starts[
            passage_idx
        ], stop - begin + window - 1


def _remove_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> Columns:
    """Merge and remove each text's sorted spans. Return its original size, merged spans and remaining bytes."""
    data, offsets = arrays.from_binary(texts)
    (starts, span_offsets), (lengths, _) = arrays.from_lists(starts), arrays.from_lists(
        lengths
    )
    row = arrays.row_indices(span_offsets)
    starts = offsets[row] + starts
    max_end = np.maximum.accumulate(starts + lengths)
    group_starts = np.flatnonzero(
        arrays.is_run_start(row) | (starts > np.roll(max_end, 1))
    )
    row = row[group_starts]
    starts = starts[group_starts]
    ends = max_end[np.roll(group_starts, -1) - 1]

    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
    )
    retained = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    merged_offsets = np.searchsorted(row, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row], ends - offsets[row]], ["start", "end"]
    )
    retained_offsets = offsets - arrays.sizes_to_offsets(ends - starts)[merged_offsets]
    return (
        np.diff(offsets),
        arrays.to_lists(spans, merged_offsets),
        arrays.to_binary(retained, retained_offsets),
    )
