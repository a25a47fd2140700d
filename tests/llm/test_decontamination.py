"""Tests for block-max WAND against exhaustive scoring, and for contamination detection on synthetic benchmark items."""

import numpy as np
import pytest

from smeltery.llm import arrays, wand
from smeltery.llm.decontamination import (
    ContaminationCriteria,
    build_contamination_report,
    decontaminate,
)
from smeltery.llm.wand import InvertedIndex
from smeltery.session import create_local_dataframe
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, mutate_text, generate_text

BENCHMARK_ITEMS = [
    f"{generate_text(('question', n), 10 + 9 * n)}? {generate_text(('answer', n), 5)}."
    for n in range(12)
]


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        *enumerate(BENCHMARK_ITEMS),
        (3, BENCHMARK_ITEMS[3]),
        (20, None),
        (21, ""),
        (22, "of the"),
        (None, generate_text("nameless", 20)),
    ]
    return create_local_dataframe(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("threshold", [0.2, 1.0, 2.0])
@pytest.mark.parametrize("max_tabulated", [0, wand.MAX_TABULATED])
def test_wand_matches_exhaustive_scoring(monkeypatch, threshold, max_tabulated):
    monkeypatch.setattr(wand, "MAX_TABULATED", max_tabulated)
    rng = np.random.default_rng(1)
    impacts = rng.random((60, 400)) ** 4 * (
        rng.random((60, 400)) < rng.random((60, 1)) ** 3
    )
    query_term_mask = rng.random((300, 60)) < rng.random((300, 1))
    index = InvertedIndex(*np.nonzero(impacts), impacts[impacts > 0])
    query_term_mask[:, np.nonzero(impacts)[0].max() + 1 :] = False
    hits = sorted(
        index.retrieve(
            np.nonzero(query_term_mask)[1],
            arrays.sizes_to_offsets(query_term_mask.sum(axis=1)),
            threshold,
        )
    )
    expected_scores = query_term_mask @ impacts
    assert (
        hits
        and [[query, entry] for query, entry, _ in hits]
        == np.argwhere(expected_scores >= threshold).tolist()
    )
    assert np.allclose(
        [score for *_, score in hits], expected_scores[expected_scores >= threshold]
    )


@pytest.mark.parametrize(
    "max_index_words", [1_000_000, 500], ids=["one pass", "two passes"]
)
def test_detects_embedded_and_modified_items_but_not_reordered_words(
    spark, items, max_index_words
):
    cases = [
        *(
            (
                f"{generate_text(n, n)} {BENCHMARK_ITEMS[n % 12]} {generate_text(-n, n % 40)}",
                [n % 12],
            )
            for n in range(70)
        ),
        (f"{generate_text(1, 20_000)} {BENCHMARK_ITEMS[0]}", [0]),
        (f"{BENCHMARK_ITEMS[5]} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[5]}", [2, 5]),
        (BENCHMARK_ITEMS[4].upper().replace(" ", " -\n"), [4]),
        (mutate_text(BENCHMARK_ITEMS[6], 1, 6), [6]),
        (generate_text("nameless", 20), [None]),
        (" ".join(sorted(BENCHMARK_ITEMS[2].split())), []),
        (f"{generate_text(2)} {BENCHMARK_ITEMS[11][:100]}", []),
        *((generate_text(("clean", seed), 300), []) for seed in range(30)),
    ]
    docs = documents(spark, [*enumerate(text for text, _ in cases), *EDGE_CASE_ROWS])
    report = build_contamination_report(
        docs, items, ContaminationCriteria(max_index_words=max_index_words)
    )
    expected = [
        *enumerate(item_ids for _, item_ids in cases),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    actual = collect_sorted_rows(
        report.select("doc_id", "matches.item_id", "contaminated")
    )
    assert actual == sort_rows((*row, bool(row[1])) for row in expected)


def test_question_and_answer_overlap_are_computed_separately(spark):
    question = generate_text("question", 20)
    answer = generate_text("answer", 6)
    benchmark = create_local_dataframe(
        spark, [(1, question, answer)], "item_id int, question string, answer string"
    )
    docs = documents(spark, enumerate([f"{question} So: {answer}", question, answer]))
    report = build_contamination_report(docs, benchmark)
    overlaps = report.select(
        "doc_id", "matches.question_overlap", "matches.answer_overlap"
    )
    assert collect_sorted_rows(overlaps) == [
        (0, [1.0], [1.0]),
        (1, [1.0], [0.0]),
        (2, [], []),
    ]


def test_decontaminate_preserves_clean_rows_and_all_columns(spark, items):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, BENCHMARK_ITEMS[1]), (None, BENCHMARK_ITEMS[2])]
    )
    assert collect_sorted_rows(decontaminate(docs, items)) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert collect_sorted_rows(
        decontaminate(docs, items.limit(0))
    ) == collect_sorted_rows(docs)
    assert collect_sorted_rows(decontaminate(documents(spark, []), items)) == []
