"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic space."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.corpus import (
    select_id_and_text,
    sample_labelled_examples,
    row_as_struct,
)
from smeltery.llm.tasks import Columns, map_texts
from smeltery.llm.words import Words, split_with_offsets

MIN_SCORE = 0.7

# Each word contributes three terms: its hash bucket, its word shape, and the distance since its trigram last occurred.
WORD_SLOTS, SHAPES, RECURRENCES = 768, 6**3, 8
NUM_TERMS = WORD_SLOTS + SHAPES + RECURRENCES
# Character classes for word shapes. Lowercase letters and non-ASCII characters fall into the default class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

_BYTE_TO_CLASS = np.zeros(256, np.int64)
for _kind, _characters in enumerate(CHARACTER_CLASSES, 1):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind

_BLOCK_ROWS = 256


@dataclass(frozen=True)
class KnnQualityModel:
    """k-NN model holding labelled documents as unit `vectors` and the `projection` that embeds term weights."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours by exact cosine similarity."""
        if not len(self.labels):
            return compute_term_weights(texts).any(axis=1).astype(float)
        similarities = (
            _l2_normalize(compute_term_weights(texts) @ self.projection)
            @ self.vectors.T
        )
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k]
        text_indices, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity, 1e-6)[:, None]
        )
        weights = similarities[text_indices, neighbour_indices]
        positive, total = (
            np.bincount(text_indices, votes, len(texts))
            for votes in (weights * self.labels[neighbour_indices], weights)
        )
        return (positive / np.maximum(total, 1e-12)).round(4)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    dimensions: int = 64,
    neighbours: int = 7,
) -> KnnQualityModel:
    """Fit a k-NN model on up to `max_examples` labelled documents (1 = good), embedded by truncated SVD of TF-IDF.

    `max_examples` also bounds the data collected (4 kB per example) and broadcast (4 bytes per dimension per example).
    """
    weights, train_labels = _collect_training_data(
        sample_labelled_examples(docs, labels, max_examples)
    )
    pa.default_memory_pool().release_unused()
    idf = (
        1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    ).astype(np.float32)
    tf_idf = _l2_normalize(weights * idf)
    _, eigenvectors = np.linalg.eigh(tf_idf.T @ tf_idf)
    projection = (
        idf[:, None] * eigenvectors[:, -min(dimensions, max(len(weights), 1)) :]
    )
    return KnnQualityModel(
        projection, _l2_normalize(weights @ projection), train_labels, neighbours
    )


def _collect_training_data(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the examples' term weights and labels to the driver, in an order independent of partitioning."""

    def vectorize(texts: pa.Array) -> Columns:
        return [arrays.matrix_to_lists(compute_term_weights(texts))]

    passthrough_columns = ["label", F.xxhash64("text", "label").alias("lot")]
    table = map_texts(
        examples, vectorize, "weights array<float>", keep=passthrough_columns
    ).toArrow()
    order = np.argsort(table["lot"].to_numpy())
    weights = np.array(list(table["weights"].to_numpy()[order]), np.float32).reshape(
        -1, NUM_TERMS
    )
    return weights, table["label"].to_numpy()[order]


def score_quality(docs: DataFrame, model: KnnQualityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each input row, without shuffling the documents.

    The score depends only on the text, so null and duplicate ids pass through. Examples tied with the k-th neighbour
    are also included. Texts without words score 0. If the model has no training examples, all other texts score 1.
    """
    return _with_quality_score(select_id_and_text(docs), model, ["doc_id"])


def filter_by_quality(
    docs: DataFrame, model: KnnQualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score` under `score_quality`, preserving all input columns."""
    return (
        _with_quality_score(docs, model, [row_as_struct()])
        .where(F.col("score") >= min_score)
        .select("row.*")
    )


def _with_quality_score(
    docs: DataFrame, model: KnnQualityModel, passthrough_columns: Sequence[str | Column]
) -> DataFrame:
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        blocks = (
            texts.slice(start, _BLOCK_ROWS)
            for start in range(0, len(texts), _BLOCK_ROWS)
        )
        return [np.concatenate([model_broadcast.value.vote(block) for block in blocks])]

    return map_texts(docs, score_batch, "score double", keep=passthrough_columns)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a matrix of square-root term frequencies with one row per text and `NUM_TERMS` columns."""
    words, starts, ends = split_with_offsets(texts)
    data, _ = arrays.from_binary(texts)
    first, second, last = (
        _BYTE_TO_CLASS[data[indices]]
        for indices in (starts, np.minimum(starts + 1, ends - 1), ends - 1)
    )
    text_indices = arrays.row_indices(words.offsets)
    feature_groups = (
        (words.hashes % WORD_SLOTS).astype(np.int64),
        WORD_SLOTS + (first * 6 + second) * 6 + last,
        WORD_SLOTS + SHAPES + _bucket_repeat_distances(words, text_indices),
    )
    counts = np.bincount(
        np.concatenate([text_indices * NUM_TERMS + terms for terms in feature_groups]),
        minlength=len(texts) * NUM_TERMS,
    )
    return np.sqrt(counts.astype(np.float32)).reshape(-1, NUM_TERMS)


def _bucket_repeat_distances(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Return the log-bucketed distance since the trigram ending at each word last occurred in its text, or 0 if new."""
    trigram_hashes = words.ngrams(3) + text_indices.astype(np.uint64)
    order = np.argsort(trigram_hashes, kind="stable")
    repeats = np.flatnonzero(~arrays.is_run_start(trigram_hashes[order]))
    distances = np.zeros(len(trigram_hashes), np.int64)
    distances[order[repeats]] = np.minimum(
        1 + np.log2(order[repeats] - order[repeats - 1]) // 2, RECURRENCES - 1
    )
    return distances


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
