"""Tests for the k-nearest-neighbour quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    compute_term_weights,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, labels, generate_text


def generate_quality_variants(seed: int) -> list[str]:
    """Return one high-quality text followed by three kinds of low-quality text."""
    words = [generate_text((seed, variant), 80).split() for variant in range(4)]
    return [
        " ".join(words[0]),
        "!! ".join(words[1]).upper(),
        " | ".join(words[2]),
        " ".join(sorted(words[3][:3] * 30)),
    ]


@pytest.fixture(scope="module")
def voters(spark):
    texts = [text for seed in range(20) for text in generate_quality_variants(seed)]
    training_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(len(texts))]
    edge_case_labels = [
        (0, 1),
        (1, None),
        (None, 1),
        (-9001, 1),
        (-9004, 0),
        (-9004, 1),
    ]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    return fit_quality_model(
        docs, labels(spark, training_labels + edge_case_labels), dimensions=16
    )


def test_filter_drops_unseen_low_quality_texts_and_preserves_columns(spark, voters):
    docs = documents(
        spark,
        enumerate(
            text for seed in range(100, 110) for text in generate_quality_variants(seed)
        ),
    )
    assert len(voters.labels) == 80
    assert collect_sorted_rows(filter_by_quality(docs, voters)) == collect_sorted_rows(
        docs.where("doc_id % 4 = 0")
    )


def test_scores_match_brute_force_weighted_knn(spark, voters):
    texts = [
        f"{generate_quality_variants(seed)[0]} {generate_quality_variants(seed)[1 + seed % 3][: 2 * seed]}"
        for seed in range(300)
    ]
    expected = []
    for text in texts:
        vector = (compute_term_weights(pa.array([text])) @ voters.projection)[0]
        cosines = (voters.vectors @ vector / np.linalg.norm(vector)).tolist()
        neighbours = sorted(zip(cosines, voters.labels), reverse=True)[
            : voters.neighbours
        ]
        expected.append(
            sum(cosine * label for cosine, label in neighbours)
            / sum(cosine for cosine, _ in neighbours)
        )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(documents(spark, enumerate(texts), 1), voters)
        )
    ]
    assert scores == pytest.approx(expected, abs=1e-3) and any(
        0.1 < score < 0.9 for score in scores
    )


def test_edge_case_rows_are_scored_and_texts_without_words_score_zero(spark, voters):
    scores = collect_sorted_rows(
        score_quality(documents(spark, EDGE_CASE_ROWS), voters)
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {
        (-9001, 0),
        (-9002, 0),
        (-9003, 0),
        (None, 0),
        (None, 1),
        (-9008, 1),
    } <= set(scores)


def test_includes_tied_neighbours_and_respects_max_examples(spark):
    docs = documents(spark, [(1, "same text"), (2, "same text")])
    training_labels = labels(spark, [(1, 0), (2, 1)])
    assert collect_sorted_rows(
        score_quality(docs, fit_quality_model(docs, training_labels, neighbours=1))
    ) == [(1, 0.5), (2, 0.5)]
    assert len(fit_quality_model(docs, training_labels, max_examples=1).labels) == 1


def test_empty_model_scores_any_text_with_words_as_high_quality(spark):
    empty_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "word"), (2, None)]), empty_model)
    ) == [(1, 1.0), (2, 0.0)]
    assert (
        collect_sorted_rows(filter_by_quality(documents(spark, []), empty_model)) == []
    )
