"""Near-duplicate detection with b-bit MinHash (Li and König, 2010), verifying every match on the full shingle sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.corpus import filter_by_ids
from smeltery.llm.linking import RaggedArray, Similarity, group_similar
from smeltery.llm.words import split_on_whitespace


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of `shingle_words` words, with a Jaccard similarity threshold of `percent` / 100.

    A pair is a candidate if all `rows` min-hashes agree in any of the `bands` bands. It is pruned before exact
    verification if the estimate from the low `bits` bits is more than `deviations` standard errors below the threshold.
    With the defaults, the false negative rate is three in a million at the threshold and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    bits: int = 2
    deviations: float = 5.0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or not 0 < self.percent <= 100:
            raise ValueError("bits must be 1, 2, 4 or 8, and percent between 1 and 100")

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's hashed shingle set. The words of a text shorter than a shingle form a single shingle."""
        words = split_on_whitespace(texts)
        is_shingle_end = (
            arrays.positions_within_rows(words.offsets) >= self.shingle_words - 1
        )
        is_shingle_end[words.offsets[words.offsets > 0] - 1] = True
        ends = np.flatnonzero(is_shingle_end)
        return arrays.sorted_unique_per_row(
            words.ngrams(self.shingle_words)[ends], np.searchsorted(ends, words.offsets)
        )

    def summarize(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each set's b-bit signature, packed into 64-bit integers, and one LSH bucket key per band."""
        num_sets = len(offsets) - 1
        non_empty = np.flatnonzero(np.diff(offsets))
        seeds = arrays.mix64(
            np.arange(1, self.minima + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO
        )
        min_hashes = np.zeros((self.minima, num_sets), np.uint32)
        shingles32 = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(shingles32 * multiplier, starts)
        # Rehash so the low bits of different min-hashes collide independently, as the correction in `estimate` assumes.
        min_hashes = arrays.mix64(min_hashes.T + seeds)

        hashes_per_int = 64 // self.bits
        low_bits = np.pad(
            min_hashes & np.uint64(2**self.bits - 1),
            ((0, 0), (0, -self.minima % hashes_per_int)),
        )
        packed = (
            low_bits.reshape(num_sets, -1, hashes_per_int)
            << np.arange(0, 64, self.bits, dtype=np.uint64)
        ).sum(axis=2)
        band_keys = min_hashes.reshape(num_sets, self.bands, self.rows).sum(axis=2)
        return arrays.matrix_to_lists(packed.view(np.int64)), arrays.matrix_to_lists(
            band_keys.view(np.int64)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from packed signatures, correcting for random low-bit collisions."""
        low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        mismatches = np.zeros((len(left), len(right)), np.uint16)
        for left_column, right_column in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            diff_bits = left_column[:, None] ^ right_column
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> (1 << step)
            mismatches += np.bitwise_count(diff_bits & low_bit_mask)
        return 1 - mismatches / (self.minima * (1 - 0.5**self.bits))

    def may_match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.percent / 100) * no_collision_prob
        standard_error = (
            mismatch_prob * (1 - mismatch_prob) / self.minima
        ) ** 0.5 / no_collision_prob
        return (
            self.estimate(left, right)
            >= self.percent / 100 - self.deviations * standard_error
        )


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the minimum id in the connected component, and the document with that id is kept. Null texts and
    texts without words match nothing. Rows with the same id are treated as one document with the union of their edges,
    so they are kept or dropped together. Rows with a null id match nothing, get a null component and are kept.
    """
    groups = group_similar(
        docs,
        Similarity(
            minhash.percent, minhash.shingles, minhash.summarize, minhash.may_match
        ),
    )
    return groups.withColumnRenamed("set_size", "n_shingles").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, preserving all input columns."""
    return filter_by_ids(
        docs, group_near_duplicates(docs, minhash).where(~F.col("kept")), "left_anti"
    )
