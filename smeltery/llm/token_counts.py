"""Exact token counts for every prefix of every text, used to answer token budget queries in Spark.

Truncating a text changes its final tokens, so prefix counts cannot be derived from the full encoding. In BPE, however,
every prefix has exactly one final token that does not merge with the final token of the text before it. Dynamic
programming over the prefixes therefore finds all counts in one pass (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smeltery.llm import arrays
from smeltery.llm.corpus import select_id_and_text
from smeltery.llm.tasks import Columns, map_texts
from smeltery.llm.tokenizer import (
    SLICE_BYTES,
    ChunkCache,
    broadcast_tokenizer,
    load_tokenizer,
)

# Sequences that pre-tokenize differently at the end of a text: whitespace runs and a truncated 're, 've or 'll.
_RESPLIT_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2,}|'[rvl]")


def count_prefix_tokens(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return `doc_id`, `text`, `prefix_tokens` and `longest_prefixes` for each input row, without a shuffle.

    Element n (1-based) of `prefix_tokens` is the token count of the first n code points when encoded on their own.
    Element n of `longest_prefixes` is the length of the longest prefix with at most n tokens.
    Null text becomes an empty string with empty arrays. Null and duplicate IDs pass through.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> Columns:
        deltas, offsets = _get_token_delta_cache(definition.value)(texts)
        counts = np.empty_like(deltas)
        longest_prefixes = []
        for start, end in pairwise(offsets.tolist()):
            doc_counts = np.cumsum(deltas[start:end], out=counts[start:end])
            max_lengths = np.zeros(doc_counts.max(initial=0) + 1, np.int32)
            np.maximum.at(
                max_lengths,
                doc_counts,
                np.arange(1, len(doc_counts) + 1, dtype=np.int32),
            )
            longest_prefixes.append(np.maximum.accumulate(max_lengths[1:]))
        return arrays.to_lists(counts, offsets), longest_prefixes

    docs = select_id_and_text(docs).fillna("", "text")
    fields = "prefix_tokens array<int>, longest_prefixes array<int>"
    return map_texts(
        docs, count_tokens, fields, keep=["doc_id", "text"], slice_bytes=2 * SLICE_BYTES
    )


def total_tokens() -> Column:
    """Return the token count of the full text. Requires `count_prefix_tokens` output."""
    return tokens_in_prefix(F.size("prefix_tokens"))


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first `num_chars` code points. Requires `count_prefix_tokens` output."""
    return _element_or_last("prefix_tokens", num_chars)


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens. Requires `count_prefix_tokens` output.

    Token counts are not monotonic in prefix length, so this finds the longest prefix within the budget even if a
    shorter one exceeds it.
    """
    return _element_or_last("longest_prefixes", budget)


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most `budget` tokens. Requires `count_prefix_tokens` output."""
    return F.left("text", max_prefix_length(budget))


def _element_or_last(array_col: str, position: Column | int) -> Column:
    return F.coalesce(
        F.get(array_col, F.least(F.lit(position), F.size(array_col)) - 1), F.lit(0)
    )


@lru_cache(maxsize=1)
def _get_token_delta_cache(definition: str) -> ChunkCache:
    """Return the per-worker cache that maps texts to the token count delta at each code point."""
    tokenizer = load_tokenizer(definition)
    counter = _PrefixCounter(tokenizer)

    def compute_deltas(chunks: list[str]) -> pa.ListArray:
        deltas = [
            [after - before for before, after in pairwise(counter.count(chunk))]
            for chunk in chunks
        ]
        return pa.array(deltas, pa.list_(pa.int32()))

    return ChunkCache(tokenizer, compute_deltas)


class _PrefixCounter:
    """Prefix token counter. Each method returns counts for all prefixes of its input, starting with the empty one."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        encode = tokenizer.model.tokenize
        self._stays_apart = lru_cache(1 << 18)(
            lambda prev_token, token: encode(prev_token + token)[-1].value == token
        )
        added_patterns = [
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = re.compile("|".join(added_patterns) or "(?!)")
        self._vocabulary = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._vocabulary.add_word(token, token)
        self._vocabulary.make_automaton()

    def count(self, text: str) -> list[int]:
        """Count tokens per prefix, treating a partial added token as ordinary text and a complete one as one token."""
        counts = [0]
        for match in self._added.finditer(text):
            offset, base_count = len(counts) - 1, counts[-1]
            counts += [
                base_count + count
                for count in self._ordinary(text[offset : match.end() - 1])[1:]
            ]
            counts.append(counts[match.start()] + 1)
        return counts + [
            counts[-1] + count for count in self._ordinary(text[len(counts) - 1 :])[1:]
        ]

    def _ordinary(self, text: str) -> list[int]:
        counts, pieces = [0], self._split(text)
        for piece, _ in pieces:
            counts += [counts[-1] + count for count in self._piece(piece)[1:]]
        if not text.isascii():
            counts = [
                counts[end]
                for end in accumulate(
                    (len(character.encode()) for character in text), initial=0
                )
            ]
        piece_starts = {start for _, (start, _) in pieces}
        for match in reversed(list(_RESPLIT_PATTERN.finditer(text))):
            if match.start() in piece_starts:
                suffix_count = sum(
                    self._piece(piece)[-1] for piece, _ in self._split(match[0])
                )
                counts[match.end()] = counts[match.start()] + suffix_count
        return counts

    def _piece(self, piece: str) -> list[int]:
        """Count tokens for each byte prefix of one pre-tokenized piece using dynamic programming."""
        counts, last_tokens = [0], [""]
        for end, token in self._vocabulary.iter(piece):
            start = end + 1 - len(token)
            if len(counts) == end + 1 and self._stays_apart(last_tokens[start], token):
                counts.append(counts[start] + 1)
                last_tokens.append(token)
        return counts
