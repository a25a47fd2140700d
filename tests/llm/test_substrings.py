"""Test the run-length index and substring deduplication against brute-force implementations."""

import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import arrays, substrings
from smeltery.llm.run_index import RunLengthIndex
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, Rows, documents, mutate_text, generate_text


def remove_substrings_reference(rows: Rows, window: int) -> list[tuple]:
    rows, first_doc_ids, result = (
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
        {},
        [],
    )
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in rows:
        duplicate_mask = [False] * len(data)
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if first_doc_ids[data[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = [True] * window
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                retained_bytes,
                [span[0] for span in spans],
                [span[-1] + 1 for span in spans],
            )
        )
    return sort_rows(result)


def removed(spark, rows: Rows, **options) -> list[tuple]:
    result_df = substrings.remove_duplicate_substrings(
        documents(spark, rows), **options
    )
    return collect_sorted_rows(
        result_df.select("doc_id", "n_bytes", "kept", "spans.start", "spans.end")
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), min_size=1, max_size=6))
def test_matching_statistics_equal_common_prefix_lengths_of_adjacent_suffixes(passages):
    ranks, match_lengths = RunLengthIndex(
        *arrays.from_binary(pa.array(passages))
    ).matching_statistics(limit=9)
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage) + 1)
    ]
    ranked_suffixes = [suffixes[position] for position in np.argsort(ranks)]
    assert sorted(ranks) == list(range(len(suffixes))) and ranked_suffixes == sorted(
        suffixes
    )
    expected = [
        min(len(os.path.commonprefix(pair)), 9)
        for pair in zip(["", *ranked_suffixes], ranked_suffixes)
    ]
    assert match_lengths[np.argsort(ranks)].tolist() == expected


def test_duplicate_texts_barely_increase_run_count():
    baseline_runs, duplicated_runs = (
        RunLengthIndex(
            *arrays.from_binary(pa.array([generate_text(1)] * num_copies))
        ).runs
        for num_copies in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 4


@pytest.mark.parametrize(
    "max_gathered_bytes", [substrings.MAX_GATHERED_BYTES, 600], ids=["indexed", "split"]
)
def test_substring_deduplication_matches_brute_force(
    spark_at_scale, monkeypatch, max_gathered_bytes
):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 60_000)
    base = generate_text("base", 400)
    shared_line = generate_text("line", 14)
    digits = "".join(map(str, range(100)))
    texts = [
        *(mutate_text(base, seed, seed % 7) for seed in range(14)),
        *(
            f"{generate_text(seed, 9)} {shared_line} {generate_text(-seed, 9)} {shared_line}"
            for seed in range(40)
        ),
        *(f"{marker}{digits[: 49 + marker // 2]}{marker}" for marker in range(4)),
        generate_text("self") * 3,
        "z" * 70,
        "ab" * 900,
        "b" + "ab" * 40,
        generate_text("long", 30_000)[50_000:120_000],
        generate_text("no id"),
        generate_text("two texts"),
    ]
    rows = [
        *zip(random.Random(1).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    assert removed(
        spark_at_scale, rows, max_gathered_bytes=max_gathered_bytes
    ) == remove_substrings_reference(rows, 50)


def test_short_windows_on_binary_alphabet_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    assert removed(spark, rows, window=13) == remove_substrings_reference(rows, 13)


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []
