"""Cluster similar documents from candidate buckets without materializing all pairs within a bucket.

The first pass compares each member with its bucket's pivot, which links any number of duplicates at linear cost. The
second pass covers only buckets that still span multiple components, and compares only members outside the largest
component with the rest. Both passes split the work into bounded-size tiles, prefilter each tile on compact sketches,
and join the full sets only for documents that pass. Every similar pair that shares a bucket ends up connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.corpus import select_id_and_text, filter_by_ids, stored
from smeltery.llm.tasks import Columns, map_small_groups, map_texts
from smeltery.operators.components import connected_components, build_star_edges
from smeltery.operators.joins import lookup

# A tile compares two blocks. These are the approximate per-block limits on documents and set elements.
BLOCK_DOCUMENTS = 1024
MAX_BLOCK_MEMBERS = 1 << 20

RaggedArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Similarity definition: two texts match if the Jaccard similarity of their sets is at least `percent` / 100.

    `sets` returns the sorted set for each text, and `summarize` returns the sketch and bucket keys for each set.
    `may_match` takes two sketch matrices and returns a pairwise mask of the rows that could be similar.
    `narrow` optionally prunes the bucket keys, mapping `doc_id` and `buckets` to `doc_id`, `set_size` and `key` rows.
    """

    percent: int
    sets: Callable[[pa.Array], RaggedArray]
    summarize: Callable[[np.ndarray, np.ndarray], tuple[pa.ListArray, pa.ListArray]]
    may_match: Callable[[np.ndarray, np.ndarray], np.ndarray]
    narrow: Callable[[DataFrame], DataFrame] | None = None


def group_similar(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `doc_id`, `set_size` and `component_id` (the minimum id in the connected component) for each input row.

    Empty sets match nothing. Rows with the same id are treated as one document with the union of their edges. Rows
    with a null id match nothing and get a null component.
    """

    def compute_signatures(texts: pa.Array) -> Columns:
        elements, offsets = similarity.sets(texts)
        digests = [
            xxhash.xxh3_128_digest(elements[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return np.diff(offsets), digests, *similarity.summarize(elements, offsets)

    def serialize_sets(texts: pa.Array) -> Columns:
        elements, offsets = similarity.sets(texts)
        return [
            arrays.to_binary(elements.astype(np.uint64).view(np.uint8), offsets * 8)
        ]

    docs = select_id_and_text(docs)
    schema = "set_size long, digest binary, sketch array<long>, buckets array<long>"
    signatures = stored(map_texts(docs, compute_signatures, schema))
    eligible = signatures.where(F.col("doc_id").isNotNull() & (F.col("set_size") > 0))
    deduplicated = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *(F.first(name).alias(name) for name in ("set_size", "buckets")),
    )
    bucket_keys = deduplicated.select(
        "doc_id", "set_size", F.explode("buckets").alias("key")
    )
    members = stored(
        _find_shared_buckets(
            similarity.narrow(deduplicated) if similarity.narrow else bucket_keys
        )
    )
    sets = stored(
        map_texts(
            filter_by_ids(docs, members, "left_semi").distinct(),
            serialize_sets,
            "members binary",
        )
    )
    comparator = _BucketComparator(
        similarity, eligible.select("doc_id", "sketch"), sets
    )

    pivot_edges = comparator.links(_group_by_pivot(members))
    components = stored(
        _find_label_components(
            pivot_edges.unionByName(build_star_edges(eligible, "doc_id", ["digest"]))
        )
    )
    merged = _find_label_components(
        comparator.links(
            _filter_unresolved_buckets(_apply_label_mappings(members, components))
        )
    )
    labelled = _apply_label_mappings(
        signatures.select("doc_id", "set_size"), components, merged
    )
    return labelled.withColumnRenamed("label", "component_id")


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the members and `pivot` of each multi-document bucket, deduplicating buckets with identical members."""
    buckets = members.groupBy("key").agg(
        F.min("doc_id").alias("pivot"),
        F.max("doc_id").alias("last"),
        F.bit_xor(F.xxhash64("doc_id", "set_size")).alias("bucket"),
    )
    shared = lookup(
        members, buckets.where(F.col("pivot") != F.col("last")), ["key"], "inner"
    )
    return shared.select("bucket", "pivot", "doc_id", "set_size").distinct()


def _group_by_pivot(members: DataFrame) -> DataFrame:
    by_pivot = members.select(
        F.col("pivot").alias("bucket"), "doc_id", "set_size"
    ).distinct()
    return by_pivot.withColumns(
        {"label": F.col("doc_id"), "probes": F.col("doc_id") == F.col("bucket")}
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    members = stored(members)
    label_counts = members.groupBy("bucket", "label").count()
    buckets = label_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        F.count("*").alias("groups"),
    )
    unresolved = lookup(
        members, buckets.where(F.col("groups") > 1), ["bucket"], "inner"
    )
    return unresolved.select(
        "bucket",
        "doc_id",
        "set_size",
        "label",
        (F.col("label") != F.col("largest")).alias("probes"),
    )


def _find_label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select(F.col("node").alias("label"), "component")


def _apply_label_mappings(df: DataFrame, *mappings: DataFrame) -> DataFrame:
    """Add a `label` column initialized to `doc_id`, then apply each label-to-component mapping in order."""
    df = df.withColumn("label", F.col("doc_id"))
    for mapping in mappings:
        df = (
            lookup(df, mapping, ["label"])
            .withColumn("label", F.coalesce("component", "label"))
            .drop("component")
        )
    return df


@dataclass(frozen=True)
class _BucketComparator:
    similarity: Similarity
    sketches: DataFrame
    sets: DataFrame

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges between labels by comparing each member flagged `probes` with the rest of its `bucket`."""
        may_match = self.similarity.may_match
        percent = self.similarity.percent

        def filter_candidates(tiles: pa.Table) -> Iterator[Columns]:
            is_candidate = np.zeros(len(tiles), bool)
            for left, right, pair_mask in _iter_candidate_pairs(tiles, may_match):
                is_candidate[left[pair_mask.any(axis=1)]] = is_candidate[
                    right[pair_mask.any(axis=0)]
                ] = True
            yield tiles.filter(is_candidate).columns

        def verify_candidates(tiles: pa.Table) -> Iterator[Columns]:
            data, offsets = arrays.from_binary(tiles["members"])
            sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
            labels = tiles["label"].to_numpy().copy()
            candidates = _iter_candidate_pairs(tiles, may_match)
            yield list(
                zip(
                    *(
                        edge
                        for tile in candidates
                        for edge in _verify_and_merge_pairs(
                            *tile, sets, labels, percent
                        )
                    )
                )
            )

        with_sketches = lookup(
            _build_tiles(stored(members)), self.sketches, ["doc_id"], "inner"
        )
        filtered = map_small_groups(
            with_sketches, "tile", filter_candidates, with_sketches.schema.toDDL()
        )
        with_sets = lookup(filtered, self.sets, ["doc_id"], "inner")
        return map_small_groups(
            with_sets,
            "tile",
            verify_candidates,
            "one long, other long",
            order=["doc_id", "members"],
        )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Split each bucket into blocks, probe blocks first, and pair each probe block with itself and all later blocks."""

    def count_blocks(condition: Column) -> Column:
        load = F.greatest(
            F.lit(1 / BLOCK_DOCUMENTS), F.col("set_size") / MAX_BLOCK_MEMBERS
        )
        return F.ceil(F.sum(F.when(condition, F.least(load, F.lit(1))).otherwise(0)))

    is_probe = F.col("probes")
    block = F.col("block")
    other_block = F.col("other")
    block_counts = members.groupBy("bucket").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("resting"),
    )
    id_hash = F.xxhash64("doc_id")
    block_index = F.when(is_probe, F.pmod(id_hash, "probing")).otherwise(
        F.col("probing") + F.pmod(id_hash, "resting")
    )
    num_tiles = F.col("probing") + F.when(is_probe, F.col("resting")).otherwise(0)
    return (
        lookup(members, block_counts, ["bucket"])
        .select(
            "*",
            block_index.alias("block"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
        )
        .select(
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            (block <= other_block).alias("left"),
            (block >= other_block).alias("right"),
            "doc_id",
            "label",
        )
    )


def _iter_candidate_pairs(
    tiles: pa.Table, may_match: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's left and right row indices and a mask of the pairs that differ in label and may be similar."""
    tile_ids, is_left, is_right, labels = (
        tiles[name].to_numpy() for name in ("tile", "left", "right", "label")
    )
    sketches = arrays.from_lists(tiles["sketch"])[0].reshape(len(tiles), -1)
    for start, end in pairwise(arrays.run_offsets(tile_ids).tolist()):
        left = start + np.flatnonzero(is_left[start:end])
        right = start + np.flatnonzero(is_right[start:end])
        labels_differ = labels[left, None] != labels[right]
        if labels_differ.any():
            yield left, right, labels_differ & may_match(
                sketches[left], sketches[right]
            )


def _verify_and_merge_pairs(
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
    sets: list[np.ndarray],
    labels: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Verify candidates by exact Jaccard similarity, merge the matches' `labels` in place, and yield an edge per merge."""
    vocabulary, inverse = np.unique(
        np.concatenate([sets[row] for row in right]), return_inverse=True
    )
    sizes = np.array([len(sets[row]) for row in right])
    starts = arrays.sizes_to_offsets(sizes)[:-1]
    for row, is_candidate in zip(left, pair_mask):
        is_candidate = is_candidate & (labels[right] != labels[row])
        if is_candidate.any():
            indices = np.minimum(
                np.searchsorted(vocabulary, sets[row]), len(vocabulary) - 1
            )
            in_left_set = np.zeros(len(vocabulary), bool)
            in_left_set[indices[vocabulary[indices] == sets[row]]] = True
            overlap = np.add.reduceat(in_left_set[inverse], starts, dtype=np.int64)
            is_similar = is_candidate & (
                100 * overlap >= percent * (sizes + len(sets[row]) - overlap)
            )
            matched_labels, row_label = np.unique(labels[right[is_similar]]), int(
                labels[row]
            )
            yield from ((row_label, label) for label in matched_labels.tolist())
            for side in (left, right):
                labels[side[np.isin(labels[side], matched_labels)]] = row_label
