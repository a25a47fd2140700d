"""Document scoring with a corpus-wide Stupid Backoff n-gram model (Brants et al., 2007).

The model is one count table per n-gram length, partitioned by n-gram hash. Documents are exploded into n-grams and
joined to the count tables, and the per-word log scores are summed for each document.

Records are shuffled as lists: documents are grouped into blocks, n-gram counts are pre-aggregated within each block,
and each row holds one block's data for one partition. This avoids skew: an n-gram is sent to its partition only once
per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.blocks import (
    lookup_hash_counts,
    build_hash_lists,
    materialize_blocks,
    map_blocks_with_counts,
)
from smeltery.llm.corpus import select_id_and_text
from smeltery.llm.tasks import Columns, map_batches, slice_text_batches
from smeltery.llm.words import Words, plain_words
from smeltery.operators.joins import union_by_name

BLOCK_BYTES = 6 << 20
WORDS_PER_PARTITION = 1 << 20


def score_documents(
    docs: DataFrame,
    train_docs: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    words_per_partition: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_unknown`, `log_score` (natural log) and `perplexity` for each input row.

    A word's score is its relative frequency given the previous `order` - 1 words. For an unseen n-gram, it is
    `backoff` times the score with one less word of context. The unigram score is the word's count (0.5 if out of
    vocabulary) divided by one more than the model's total word count. The start of a text is a separate context.
    N-grams are identified by their 64-bit hashes.

    The model is trained on all of `train_docs`. If omitted, scoring is leave-one-out, since a model never backs off on
    a document it was trained on; duplicate rows therefore still contribute to each other's counts. A text that is null
    or has no words gets a log score of 0 and a null perplexity. Null and duplicate IDs are preserved.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    leave_out = train_docs is None
    blocks = _build_word_blocks(docs)
    train_blocks = blocks if leave_out else _build_word_blocks(train_docs)
    num_words, num_texts = _totals(train_blocks)
    partitions = (
        num_words if leave_out else max(num_words, _totals(blocks)[0])
    ) // words_per_partition + 1

    count_dfs = []
    for length in range(1, order + 1):
        ngrams = _build_ngram_hash_lists(blocks, length, partitions)
        # With leave-one-out, singleton n-grams can be pruned because they occur in no other row.
        train_ngrams, min_count = (
            (ngrams, 2)
            if leave_out
            else (_build_ngram_hash_lists(train_blocks, length, partitions), 1)
        )
        count_dfs.append(
            lookup_hash_counts(ngrams, train_ngrams, partitions, min_count).withColumn(
                "length", F.lit(length)
            )
        )

    score_block = partial(_sum_scores, order, backoff, leave_out, num_words, num_texts)
    schema = "doc_id long, n_words long, n_unknown long, log_score double"
    scores = map_blocks_with_counts(
        blocks, union_by_name(count_dfs), partitions, score_block, schema
    )
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    )


def _build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into word hashes and materialize one row per block of documents."""

    def tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in slice_text_batches(batches, BLOCK_BYTES):
            words = plain_words(block["text"])
            doc_ids = arrays.to_lists(block["doc_id"], [0, len(block)])
            num_texts = np.count_nonzero(np.diff(words.offsets))
            yield doc_ids, [words.offsets], [words.hashes.tobytes()], [
                len(words.hashes)
            ], [num_texts]

    schema = "doc_ids array<long>, offsets array<long>, hashes binary, words long, texts long"
    return materialize_blocks(
        map_batches(select_id_and_text(docs), tokenize_blocks, schema)
    )


def _totals(blocks: DataFrame) -> tuple[int, int]:
    return tuple(
        total or 0 for total in blocks.agg(F.sum("words"), F.sum("texts")).first()
    )


def _decode_block_words(block: pa.Table | pa.RecordBatch) -> Words:
    return Words(
        np.frombuffer(block["hashes"][0].as_py(), np.uint64),
        block["offsets"][0].values.to_numpy(),
    )


def _build_ngram_hash_lists(
    blocks: DataFrame, length: int, partitions: int
) -> DataFrame:
    word_blocks = blocks.select("block", "offsets", "hashes")
    return build_hash_lists(
        word_blocks, lambda block: _decode_block_words(block).ngrams(length), partitions
    )


def _sum_scores(
    order: int,
    backoff: float,
    leave_out: bool,
    model_words: int,
    model_texts: int,
    block: pa.Table,
    joined: pa.Table,
) -> Columns:
    words, joined = _decode_block_words(block), joined.sort_by(
        [("length", "ascending"), ("partition", "ascending")]
    )
    doc_indices = arrays.row_indices(words.offsets)
    doc_lengths = np.diff(words.offsets)

    def get_ngram_counts(length: int) -> np.ndarray:
        """Return the model's count of the n-gram ending at each word."""
        model_counts = arrays.from_lists(
            joined["counts"].filter(joined["length"].to_numpy() == length)
        )[0]
        _, ngram_indices = np.unique(words.ngrams(length), return_inverse=True)
        if not leave_out:
            return model_counts[ngram_indices]
        _, doc_ngram_indices, doc_ngram_counts = np.unique(
            doc_indices << 32 | ngram_indices, return_inverse=True, return_counts=True
        )
        return np.maximum(
            model_counts[ngram_indices] - doc_ngram_counts[doc_ngram_indices], 0
        )

    counts = get_ngram_counts(1)
    unknown_counts = np.bincount(doc_indices[counts == 0], minlength=len(doc_lengths))
    scores = (
        np.maximum(counts, 0.5)
        / (model_words - leave_out * doc_lengths + 1)[doc_indices]
    )
    for length in range(2, order + 1):
        context_counts = words.previous(counts)
        counts = get_ngram_counts(length)
        context_counts[words.offsets[:-1][doc_lengths > 0]] = model_texts - leave_out
        scores = np.where(
            counts > 0, counts / np.maximum(context_counts, 1), backoff * scores
        )
    return (
        block["doc_ids"][0].values,
        doc_lengths,
        unknown_counts,
        np.bincount(doc_indices, np.log(scores), len(doc_lengths)),
    )
