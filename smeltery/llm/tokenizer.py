"""Byte-level BPE tokenization in Spark tasks, with results cached per distinct word."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from smeltery.llm import arrays

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_CACHED_CHUNKS = 700_000
# Look up texts in large slices, because each lookup also scans the entire cache.
SLICE_BYTES = 3 << 20


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a `tokenizers` JSON file to the executors. Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_FILE}"
        )
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model["dropout"]
            or model.get("ignore_merges")
        )
        and all(_is_context_independent(token) for token in config["added_tokens"])
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE, without a normalizer or a prefix space"
        )
    return spark.sparkContext.broadcast(definition)


def _is_context_independent(token: dict) -> bool:
    return not (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("latin-1")))


class ChunkCache:
    """Splits texts into chunks, caches the integer list computed for each chunk, and concatenates the lists per text.

    A chunk starts where whitespace follows non-whitespace or punctuation follows a letter. No token crosses such a
    boundary, and the two sides tokenize independently, both in the full text and in any prefix of it.
    """

    _SPACES, _LETTERS = _build_byte_mask(string.whitespace), _build_byte_mask(
        string.ascii_letters
    )
    # Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
    _IN_WIDE_SPACES = _build_byte_mask("\x80\x81\x9a\xc2")

    def __init__(
        self, tokenizer: Tokenizer, compute: Callable[[list[str]], pa.ListArray]
    ):
        reserved_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = _build_byte_mask(
            "".join(char for char in string.punctuation if char not in reserved_chars)
        )
        self._compute = compute
        self._chunks = pa.array([], pa.binary())
        self._results = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values for all texts and the per-text offsets."""
        data, offsets = arrays.from_binary(texts)
        boundaries = self._cuts(data, offsets)
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays(
            [self._chunks, arrays.to_binary(data, boundaries)]
        ).dictionary_encode()
        chunks = encoded.dictionary
        uncached = (
            chunks.slice(start, 10_000).cast(pa.string())
            for start in range(num_cached, len(chunks), 10_000)
        )
        results = pa.concat_arrays(
            [self._results, *(self._compute(batch.to_pylist()) for batch in uncached)]
        )
        values, chunk_offsets = arrays.from_lists(
            results.take(encoded.indices[num_cached:])
        )

        # Evict the newest chunks on overflow, since those seen first tend to be the most frequent.
        cache_size = (
            len(chunks)
            if len(chunks) <= MAX_CACHED_CHUNKS
            else MAX_CACHED_CHUNKS * 3 // 4
        )
        self._chunks, self._results = chunks[:cache_size], results[:cache_size]
        return values, chunk_offsets[np.searchsorted(boundaries, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero((self._SPACES | self._marks)[data[2:]]) + 2
        byte = data[positions]
        prev_byte = data[positions - 1]
        after_space = (
            self._SPACES[prev_byte]
            | (prev_byte > 0x7F) & self._IN_WIDE_SPACES[data[positions - 2]]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = np.where(
            self._SPACES[byte], ~after_space, self._LETTERS[prev_byte]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def encoder(definition: str) -> ChunkCache:
    """Return the per-worker cached encoder that maps texts to token IDs without adding special tokens."""
    tokenizer = load_tokenizer(definition)

    def encode(chunks: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        return arrays.to_lists(np.array(encoding.ids, np.int32), offsets)

    return ChunkCache(tokenizer, encode)
