"""Run-length Burrows-Wheeler index built by each task over its passages (Gagie, Navarro and Prezza, 2018)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from smeltery.llm import arrays

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


class RunLengthIndex:
    """Index over separator-terminated passages that stores three integers per run instead of a suffix array.

    Row i corresponds to the i-th suffix in sorted order. The Burrows-Wheeler transform (BWT) holds the symbol
    preceding each suffix, so repeated text produces long runs.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts = offsets + np.arange(len(offsets))
        self._symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        self._symbols[-1] = _END
        suffixes = _build_suffix_array(self._symbols)
        bwt = self._symbols[suffixes - 1]
        run_offsets = arrays.run_offsets(bwt)
        symbol_order = np.argsort(bwt[run_offsets[:-1]], kind="stable")

        self._run_rows = run_offsets[:-1]
        # LF mapping (prepending the run's symbol) maps each run to consecutive rows. The suffix in the preceding row
        # comes from the suffix array sample at the end of the previous run in symbol order.
        self._next_rows, self._above = np.empty((2, len(symbol_order)), np.int64)
        self._next_rows[symbol_order] = arrays.sizes_to_offsets(
            np.diff(run_offsets)[symbol_order]
        )[:-1]
        self._above[symbol_order] = np.roll(
            suffixes[run_offsets[1:] - 1][symbol_order] - 1, 1
        ) % len(suffixes)
        self._separator_rows = np.argsort(suffixes[: len(offsets) - 1])

    @property
    def runs(self) -> int:
        return len(self._run_rows)

    def matching_statistics(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's row and its match length with the previous row's suffix, capped at `limit` bytes.

        All passages are traversed backwards in lockstep. Within a run, the match length increases by one. Text is only
        compared at the start of a run, against the sampled position.
        """
        lengths = np.diff(self.starts) - 1
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max())
        )
        windows = sliding_window_view(np.pad(self._symbols, (0, limit)), limit + 1)

        rows, match_lengths = np.zeros((2, len(self._symbols)), np.int32)
        position = self.starts[1:][longest_first] - 1
        row = self._separator_rows[longest_first]
        rows[position], match_len = row, np.zeros(len(row), np.int32)
        for bytes_read, count in enumerate(active_counts.tolist(), 1):
            run = np.searchsorted(self._run_rows, row[:count], "right") - 1
            offset_in_run = row[:count] - self._run_rows[run]
            position = position[:count] - 1
            row = self._next_rows[run] + offset_in_run
            match_len = match_len[:count] + 1
            run_heads = np.flatnonzero(offset_in_run == 0)
            mismatches = (
                windows[position[run_heads]] != windows[self._above[run[run_heads]]]
            )
            mismatches[:, min(bytes_read, limit)] = True
            match_len[run_heads] = mismatches.argmax(axis=1)
            rows[position], match_lengths[position] = row, match_len
        return rows, np.minimum(match_lengths, limit)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array of 9-bit symbols by prefix doubling on tied suffixes. The last symbol must be unique."""
    size, prefix_len = len(symbols), 7
    padded = np.pad(symbols, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << 9 | padded[offset : offset + size]
    suffix_array, rank = np.empty((2, size), np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = arrays.is_run_start(keys[sort_order])
        suffix_array[rows], rank[suffixes] = suffixes, np.maximum.accumulate(
            rows * is_group_start
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array
