"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorized across batches of queries."""

from __future__ import annotations

import numpy as np

from smeltery.llm import arrays

POSTINGS_PER_BLOCK = 16
_QUERY_BATCH_SIZE = 1024
# Up to this many (term, entry) pairs, seeks use a precomputed lookup table instead of binary search.
MAX_TABULATED = 1 << 22


class InvertedIndex:
    """An index of (term, entry, impact) postings. Ids are zero-based, and impacts sum to an entry's score.

    A cursor is an index into all postings ordered by entry, so sorting cursors sorts them by entry.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        # Each posting list ends with a sentinel past the last entry, where its cursor stays once exhausted.
        self._end = entries.max(initial=-1) + 1
        vocabulary = np.arange(terms.max(initial=-1) + 1)
        terms = np.append(terms, vocabulary)
        entries = np.append(entries, np.full(len(vocabulary), self._end))
        by_entry = np.lexsort((terms, entries))
        self._term = terms[by_entry]
        self._entry = entries[by_entry]
        self._impact = np.append(impacts, np.zeros(len(vocabulary)))[by_entry]

        self._listed = np.lexsort((self._entry, self._term))
        self._keys = self._key(self._listed, self._entry[self._listed])
        list_offsets = arrays.run_offsets(self._term[self._listed])
        self._first = self._listed[list_offsets[:-1]]
        list_maxima = np.maximum.reduceat(self._impact[self._listed], list_offsets[:-1])
        self._bound = np.where(self._entry < self._end, list_maxima[self._term], 0)

        block_starts = np.flatnonzero(
            arrays.positions_within_rows(list_offsets) % POSTINGS_PER_BLOCK == 0
        )
        block_sizes = np.diff(block_starts, append=len(self._listed))
        self._listed_entry, self._listed_impact = (
            self._entry[self._listed],
            self._impact[self._listed],
        )
        self._block_maximum = np.maximum.reduceat(
            self._listed_impact, block_starts
        ).repeat(block_sizes)
        self._block_end = (
            np.maximum.reduceat(self._listed_entry, block_starts).repeat(block_sizes)
            + 1
        )
        n_pairs = len(vocabulary) * (self._end + 1)
        self._places = (
            np.searchsorted(self._keys, np.arange(n_pairs)).astype("i4")
            if n_pairs <= MAX_TABULATED
            else None
        )

    def _key(self, cursors: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return self._term[cursors] * (self._end + 1) + entries

    def _seek(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of the first posting at or after each key, with all postings ordered by term."""
        return (
            np.searchsorted(self._keys, keys)
            if self._places is None
            else self._places[keys].astype(np.intp)
        )

    def retrieve(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return each (query, entry, score) reaching a positive `threshold`. A query is a row of distinct `terms`."""
        sizes = np.diff(offsets)
        cursors = self._first[terms]
        found = []
        reachable = (
            np.bincount(arrays.row_indices(offsets), self._bound[cursors], len(sizes))
            >= threshold
        )
        by_size = np.flatnonzero(reachable)[np.argsort(sizes[reachable])]
        cursors = np.append(cursors, len(self._entry) - 1)
        for start in range(0, len(by_size), _QUERY_BATCH_SIZE):
            queries = by_size[start : start + _QUERY_BATCH_SIZE]
            column = np.arange(sizes[queries[-1]])
            padded = cursors[
                np.where(
                    column < sizes[queries, None], offsets[queries, None] + column, -1
                )
            ]
            while len(queries):
                queries, padded = self._step(queries, padded, threshold, found)
        return found

    def _step(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: float, found: list
    ) -> tuple[np.ndarray, np.ndarray]:
        # The pivot is the first entry at which the cumulative upper bound of the posting lists reaches the threshold.
        cursors = np.sort(cursors, axis=1)
        meets_threshold = np.cumsum(self._bound[cursors], axis=1) >= threshold
        queries, cursors, meets_threshold = (
            arr[meets_threshold[:, -1]] for arr in (queries, cursors, meets_threshold)
        )
        entries = self._entry[cursors]
        pivots = entries[np.arange(len(queries)), meets_threshold.argmax(axis=1)]
        up_to_pivot = entries <= pivots[:, None]
        sizes = up_to_pivot.sum(axis=1)
        row_starts = arrays.sizes_to_offsets(sizes)[:-1]
        cursor_pivots = pivots.repeat(sizes)
        keys = self._key(cursors[up_to_pivot], cursor_pivots)

        # If the block maxima at the pivot sum to less than the threshold, skip ahead until one of the blocks ends.
        positions = self._seek(keys)
        is_candidate = (
            np.add.reduceat(self._block_maximum[positions], row_starts) >= threshold
        )
        min_block_end = np.minimum.reduceat(self._block_end[positions], row_starts)
        skip_to = np.minimum(
            min_block_end, np.where(up_to_pivot, self._end, entries).min(axis=1)
        )

        to_score = is_candidate.repeat(sizes)
        impacts = self._listed_impact[positions[to_score]] * (
            self._listed_entry[positions[to_score]] == cursor_pivots[to_score]
        )
        scores = np.add.reduceat(
            impacts, arrays.sizes_to_offsets(sizes[is_candidate])[:-1]
        )
        candidates = queries[is_candidate], pivots[is_candidate], scores
        found += zip(*(column[scores >= threshold].tolist() for column in candidates))
        cursors[up_to_pivot] = self._listed[
            self._seek(keys + np.where(is_candidate, 1, skip_to - pivots).repeat(sizes))
        ]
        return queries, cursors
