"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A spot signature is a stopword combined with the next few content words. Stopwords are frequent in prose and rare in
menus and advertisements, so the signatures capture a page's main content rather than its boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.blocks import (
    lookup_hash_counts,
    build_hash_lists,
    materialize_blocks,
    map_blocks_with_counts,
)
from smeltery.llm.corpus import stored
from smeltery.llm.linking import RaggedArray, Similarity, group_similar
from smeltery.llm.tasks import Columns, map_batches, map_texts
from smeltery.llm.words import plain_words

# Articles, prepositions, conjunctions and forms of "to be" in English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was were with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y"
)

# Target number of signatures per block and per partition when counting frequencies.
SIGNATURES_AT_ONCE = 1 << 20
_SKETCH_BITS = 1024
_SKETCH_BATCH_SIZE = 64


@dataclass(frozen=True)
class SpotSigs:
    """Spot signature extractor.

    Each stopword in `common_words` anchors a chain of the next `chain_length` content words, spaced `distance` apart.
    To cover lists and short texts, the first word of a text is also an anchor, as is any word with no stopword in the
    preceding `reach` words. Chains are truncated at the end of the text.
    """

    common_words: str = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1
    reach: int = 8

    @cached_property
    def _common(self) -> np.ndarray:
        return plain_words(pa.array([self.common_words])).hashes

    def signatures(self, texts: pa.Array) -> RaggedArray:
        """Return the set of 32-bit signatures for each text."""
        words = plain_words(texts)
        is_stopword = arrays.lookup_indices(self._common, words.hashes) >= 0
        position = np.arange(len(is_stopword))
        is_first = arrays.positions_within_rows(words.offsets) == 0
        anchor_distance = position - np.maximum.accumulate(
            np.where(is_stopword | is_first, position, 0)
        )
        anchors = np.flatnonzero(
            (anchor_distance == 0) | (anchor_distance > self.reach)
        )
        offsets = np.searchsorted(anchors, words.offsets)

        content = np.append(words.hashes[~is_stopword], np.uint64(0))
        ranks = arrays.sizes_to_offsets(~is_stopword)
        chain_start = ranks[anchors + 1]
        text_end = np.repeat(ranks[words.offsets[1:]], np.diff(offsets))
        chain_hashes = words.hashes[anchors]
        for step in range(1, self.chain_length + 1):
            word_idx = chain_start + step * self.distance - 1
            chain_hashes = (
                chain_hashes * arrays.GOLDEN_RATIO
                + content[np.where(word_idx < text_end, word_idx, -1)]
            )
        return arrays.sorted_unique_per_row(
            arrays.mix64(chain_hashes).astype(np.uint32).astype(np.int64), offsets
        )


def compute_fingerprints(
    df: DataFrame,
    text_cols: Mapping[str, str],
    keep: Sequence[str | Column] = ("doc_id",),
    method: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Return the `keep` columns plus a sorted signature array for each text column, without a shuffle.

    `text_cols` maps output column names to input text columns. The `keep` columns pass through unchanged. Identical
    texts have identical signatures. Null texts and texts without words produce an empty array.
    """

    def compute_signatures(*columns: pa.Array) -> Columns:
        return [arrays.to_lists(*method.signatures(column)) for column in columns]

    return map_texts(
        df,
        compute_signatures,
        ", ".join(f"{name} array<long>" for name in text_cols),
        list(text_cols.values()),
        keep,
    )


def format_fingerprint(signatures_col: str) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return F.array_join(
        F.transform(signatures_col, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(one: str, other: str, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature columns: 1 if both are empty, 0 if it is below `threshold`.

    The ratio of the set sizes is an upper bound on the similarity, so the intersection is skipped when it is too low.
    """
    min_size = F.least(F.size(one), F.size(other))
    max_size = F.greatest(F.size(one), F.size(other))

    def jaccard(intersection_size: Column) -> Column:
        similarity = intersection_size / (min_size + max_size - intersection_size)
        return F.when(similarity >= threshold, similarity).otherwise(0.0)

    score = F.transform(F.array(F.size(F.array_intersect(one, other))), jaccard)[
        0
    ]  # Evaluate the intersection once.
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size / max_size < threshold, 0.0)
        .otherwise(score)
    )


def cluster_near_duplicates(
    docs: DataFrame, percent: int = 75, method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `n_signatures` and `component_id`, the minimum ID in the component.

    Documents are linked if their `jaccard_similarity` is at least `percent` / 100, with no false negatives. Texts
    without words are never linked, rows sharing an ID count as one document, and a null ID has a null component.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")

    def summarize(
        signatures: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        return arrays.matrix_to_lists(
            _build_sketches(signatures, offsets)
        ), arrays.to_lists(signatures, offsets)

    may_match = partial(_may_match, percent)
    build_index = partial(_build_prefix_index, percent)
    similarity = Similarity(
        percent, method.signatures, summarize, may_match, build_index
    )
    return group_similar(docs, similarity).withColumnRenamed("set_size", "n_signatures")


def _build_sketches(signatures: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a sketch for each set: its size, followed by a bitmap in which each signature toggles one bit."""
    bitmaps = np.zeros((len(offsets) - 1, _SKETCH_BITS // 64), np.int64)
    bit_idx = signatures % _SKETCH_BITS
    np.bitwise_xor.at(
        bitmaps, (arrays.row_indices(offsets), bit_idx // 64), 1 << bit_idx % 64
    )
    return np.column_stack([np.diff(offsets), bitmaps])


def _may_match(percent: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the sketch pairs that could meet the similarity threshold.

    The size difference and the Hamming distance are both lower bounds on the size of the symmetric difference, so
    there are no false negatives.
    """
    is_candidate = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), _SKETCH_BATCH_SIZE):
        batch = left[start : start + _SKETCH_BATCH_SIZE]
        hamming = np.bitwise_count(
            (batch[:, None, 1:] ^ right[:, 1:]).view(np.uint64)
        ).sum(axis=2, dtype=np.int64)
        min_diff = np.maximum(hamming, np.abs(batch[:, :1] - right[:, 0]))
        total_size = batch[:, :1] + right[:, 0]
        is_candidate[start : start + len(batch)] = 100 * (
            total_size - min_diff
        ) >= percent * (total_size + min_diff)
    return is_candidate


def _build_prefix_index(percent: int, sets: DataFrame) -> DataFrame:
    """Index each set by its rarest signatures, in its own size partition and that of its smallest possible match.

    Similar sets must share at least one of their rarest signatures (prefix filtering), so frequent signatures are
    rarely indexed. Size partitions grow geometrically so that similar sets fall in the same or adjacent partitions.
    """
    set_size = F.col("set_size")
    min_match_size = F.ceil(set_size * percent / 100)
    partitions = F.array_distinct(
        F.array(*(F.floor(F.log(101 / percent, n)) for n in (set_size, min_match_size)))
    )
    postings = _select_rarest_signatures(percent, sets, SIGNATURES_AT_ONCE).withColumn(
        "part", F.explode(partitions)
    )
    return stored(
        postings.select("doc_id", set_size, F.xxhash64("key", "part").alias("key"))
    )


def _select_rarest_signatures(
    percent: int, sets: DataFrame, block_size: int
) -> DataFrame:
    """Return `doc_id`, `set_size` and `key` for each of a set's rarest signatures that also occurs in another set."""

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in arrays.split_ranges_by_size(
                batch["buckets"].value_lengths().to_numpy(), block_size
            ):
                signatures, offsets = arrays.from_lists(batch["buckets"][start:end])
                doc_ids = arrays.to_lists(batch["doc_id"][start:end], [0, end - start])
                yield doc_ids, [offsets], [signatures.astype(np.uint32).tobytes()], [
                    len(signatures)
                ]

    def decode_signatures(block: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(block["signatures"][0].as_py(), np.uint32).astype(
            np.uint64
        )

    def select_rarest(block: pa.Table, counts_table: pa.Table) -> Columns:
        signatures = decode_signatures(block)
        offsets = block["offsets"][0].values.to_numpy()
        counts = arrays.from_lists(counts_table.sort_by("partition")["counts"])[0]
        counts = counts[np.unique(signatures, return_inverse=True)[1]]
        row = arrays.row_indices(offsets)
        # The sort is stable and the sets are already sorted, so frequency ties break consistently across sets.
        frequency_order = np.lexsort((counts, row))
        set_size = np.diff(offsets)[row]
        rarest = frequency_order[
            arrays.positions_within_rows(offsets)
            <= set_size - np.ceil(set_size * percent / 100)
        ]
        shared = rarest[counts[rarest] > 0]
        return (
            block["doc_ids"][0].values.take(row[shared]),
            set_size[shared],
            signatures[shared].view(np.int64),
        )

    block_schema = (
        "doc_ids array<long>, offsets array<long>, signatures binary, size long"
    )
    blocks = materialize_blocks(
        map_batches(sets.select("doc_id", "buckets"), split_into_blocks, block_schema)
    )
    num_partitions = (blocks.agg(F.sum("size")).first()[0] or 0) // block_size + 1
    hash_lists = build_hash_lists(
        blocks.select("block", "signatures"),
        lambda block: decode_signatures(block) << 32,
        num_partitions,
    )
    counts = lookup_hash_counts(hash_lists, hash_lists, num_partitions, min_count=2)
    return map_blocks_with_counts(
        blocks,
        counts,
        num_partitions,
        select_rarest,
        "doc_id long, set_size long, key long",
    )
