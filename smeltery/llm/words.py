"""Tokenize batches of texts into word hashes without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm import arrays

_SPACE = ord(" ")
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Matches a Chinese or Japanese character (scripts written without spaces), or non-ASCII whitespace or punctuation.
_CJK_OR_PUNCTUATION = r"([\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}])|[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def _build_normalization_table(separators: str) -> bytes:
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


_AT_WHITESPACE = _build_normalization_table(string.whitespace)
_AT_PUNCTUATION = _build_normalization_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class Words:
    """64-bit word hashes for a batch of texts. The words of text i are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word within each text, with 0 for the first word."""
        shifted = np.concatenate([np.zeros(1, values.dtype), values])
        shifted[self.offsets] = 0
        return shifted[:-1]

    def ngrams(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words ending at each word, using shorter n-grams at the start of a text."""
        ngram_hashes = self.hashes
        for _ in range(length - 1):
            ngram_hashes = (
                self.previous(ngram_hashes) * arrays.GOLDEN_RATIO + self.hashes
            )
        return arrays.mix64(ngram_hashes)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only A to Z."""
    return split_with_offsets(texts)[0]


def plain_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words without punctuation. Each Chinese or Japanese character counts as a word."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _CJK_OR_PUNCTUATION, r" \1 "
    )
    return split_with_offsets(spaced, _AT_PUNCTUATION)[0]


def split_with_offsets(
    texts: pa.Array, normalization_table: bytes = _AT_WHITESPACE
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words with their start and end byte offsets in the concatenated texts."""
    data, offsets = arrays.from_binary(texts)
    data = np.frombuffer(data.tobytes().translate(normalization_table), np.uint8)
    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return (
        Words(_hash_spans(data, starts, ends), np.searchsorted(starts, offsets)),
        starts,
        ends,
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each salted with the number of bytes remaining."""
    windows = arrays.sliding_uint64(data)

    def hash_chunk(position: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - position
        salt = remaining.astype(np.uint64) * arrays.GOLDEN_RATIO
        return arrays.mix64(
            (windows[position] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]) + salt
        )

    hashes = hash_chunk(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    tail_offsets = arrays.sizes_to_offsets(
        (ends[long_spans] - starts[long_spans] - 1) // 8
    )
    span_ids = long_spans[arrays.row_indices(tail_offsets)]
    hashes[long_spans] += np.add.reduceat(
        hash_chunk(
            starts[span_ids] + 8 * (arrays.positions_within_rows(tail_offsets) + 1),
            ends[span_ids],
        ),
        tail_offsets[:-1],
    )
    return hashes
