"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from smeltery.llm import language_model
from smeltery.llm.language_model import score_documents
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, mutate_text, generate_text

ROWS = [
    *enumerate(
        [
            *(generate_text(seed, seed) for seed in range(40)),
            mutate_text(generate_text(39, 39), 1, 4),
            "rare rare rare",
        ]
    ),
    *(row for row in EDGE_CASE_ROWS if "漢" not in (row[1] or "")),
]


def count_ngrams(text: str | None, order: int) -> Counter:
    words = ["<start>"] * order + (text or "").split()
    counts = Counter(
        tuple(words[end - n : end])
        for end in range(order + 1, len(words) + 1)
        for n in range(order + 1)
    )
    return counts + Counter(("<start>",) * n for n in range(1, order) if counts)


def compute_reference_score(
    text: str | None, counts: Counter, excluded_counts: Counter, order: int
) -> tuple[int, int, float]:
    def count(ngram: tuple) -> int:
        return counts[ngram] - excluded_counts[ngram]

    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (count(ngram) or 0.5) / (count(()) + 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = ["<start>"] * order + (text or "").split()
    ngrams = [
        tuple(words[end - order : end]) for end in range(order + 1, len(words) + 1)
    ]
    return (
        len(ngrams),
        sum(not count(ngram[-1:]) for ngram in ngrams),
        math.fsum(map(math.log, map(score, ngrams))),
    )


@pytest.mark.parametrize(
    ("order", "training"),
    [(3, None), (4, ROWS[20:41]), (2, [])],
    ids=["own", "other", "empty"],
)
def test_scores_match_reference_implementation(spark, order, training):
    counts = Counter()
    for _, text in ROWS if training is None else training:
        counts.update(count_ngrams(text, order))
    excluded_counts = {
        text: count_ngrams(text if training is None else None, order)
        for _, text in ROWS
    }
    training_docs = None if training is None else documents(spark, training)
    scores = score_documents(
        documents(spark, ROWS, 3), training_docs, order, words_per_partition=7000
    )
    expected = [
        (doc_id, *compute_reference_score(text, counts, excluded_counts[text], order))
        for doc_id, text in ROWS
    ]
    assert_same_rows(collect_sorted_rows(scores.drop("perplexity")), expected)


def test_perplexity_matches_hand_computed_value(spark):
    scores = score_documents(
        documents(spark, enumerate(["A b, x!", "a b", "a c", None])), order=2
    )
    actual = collect_sorted_rows(scores, "doc_id", "n_unknown", "perplexity")
    assert actual[0] == (
        0,
        1,
        pytest.approx((2 / 2 * 1 / 2 * 0.4 * 0.5 / 5) ** (-1 / 3)),
    ) and actual[3] == (3, 0, None)


def test_empty_input_returns_no_scores(spark):
    assert collect_sorted_rows(score_documents(documents(spark, []))) == []


def test_each_word_block_is_written_as_separate_row_group(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    (file_path,) = language_model._build_word_blocks(
        documents(spark, ROWS).coalesce(1)
    ).inputFiles()
    metadata = pq.read_metadata(file_path)
    assert metadata.num_row_groups == metadata.num_rows > 5


def test_partition_count_scales_with_word_count(spark):
    docs = documents(spark, enumerate(["a b c d e"] * 48))
    assert (
        score_documents(docs, order=1, words_per_partition=10).rdd.getNumPartitions()
        >= 12
    )
