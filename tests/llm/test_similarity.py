"""Test MinHash clustering and SpotSigs against a brute-force all-pairs comparison."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smeltery.llm import arrays, corpus, linking, spotsigs
from smeltery.llm.minhash import MinHash, drop_near_duplicates, group_near_duplicates
from smeltery.llm.spotsigs import COMMON_WORDS, SpotSigs
from smeltery.session import create_local_dataframe
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    find_connected_components,
    generate_text,
)


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def chains(text: str, length: int = 2, distance: int = 1) -> set:
    words = text.split()
    stop_words = COMMON_WORDS.split()
    signatures = set()
    last_anchor = 0
    for index, word in enumerate(words):
        last_anchor = index if word in stop_words else last_anchor
        if index == last_anchor or index - last_anchor > 8:
            content_words = [
                token for token in words[index + 1 :] if token not in stop_words
            ]
            signatures.add((word, *content_words[distance - 1 :: distance][:length]))
    return signatures


def generate_near_duplicate_texts() -> list[str]:
    """Generate variants above and below the threshold, a chain of cumulative edits, and texts with a shared passage."""
    base = generate_text("base", 150)
    edit_chain = [generate_text("chain", 100)]
    for step in range(12):
        edit_chain.append(mutate_text(edit_chain[-1], step, 2))
    variants = [mutate_text(base, seed, 8 - seed % 9) for seed in range(120)]
    return [
        *variants,
        *edit_chain,
        *(
            f"{generate_text('shared', 50)} {generate_text(seed, 3 + seed)}"
            for seed in range(25)
        ),
    ]


def test_minhash_groups_match_brute_force_with_small_blocks(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    at_threshold = ["a b c d e f g", "A\tb  c d e f g h"]
    below_threshold = ["i j k l m n", "i j k l m n o"]
    texts = [
        *generate_near_duplicate_texts(),
        *at_threshold,
        *below_threshold,
        "É b",
        "é b",
        "É B\n",
        " ",
        " ",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (500, generate_text("one id")),
        (501, generate_text("two texts")),
        (502, generate_text("no id")),
    ]
    group_ids = find_connected_components(
        [(doc_id, shingles(text)) for doc_id, text in rows], 75
    )
    expected = (
        (doc_id, len(shingles(text)), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, text in rows
    )
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark_at_scale, rows))
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_document_per_group_with_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, generate_text(1)),
            (2, mutate_text(generate_text(1), 1, 1)),
            (4, generate_text(1)),
            (5, None),
            (None, generate_text(1)),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        docs_df.where("doc_id IS NULL OR doc_id IN (2, 5)")
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_b_bit_minhash_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits)
    originals = [generate_text(seed, 100) for seed in range(200)]
    variants = [
        mutate_text(text, seed, seed % 30) for seed, text in enumerate(originals)
    ]
    sketches = (
        minhash.summarize(*minhash.shingles(pa.array(texts)))[0]
        for texts in (originals, variants)
    )
    estimates = minhash.estimate(
        *(arrays.from_lists(packed)[0].reshape(200, -1) for packed in sketches)
    )
    exact = [
        len(left & right) / len(left | right)
        for left, right in zip(map(shingles, originals), map(shingles, variants))
    ]
    errors = np.diagonal(estimates) - exact
    assert (
        abs(errors.mean()) < 0.015
        and errors.std() < 0.07
        and abs(np.triu(estimates, 1).mean()) < 0.005
    )


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_fingerprint_similarity_equals_jaccard_similarity_of_chains(
    spark, length, distance
):
    item_list = " ".join(f"item{i}" for i in range(40))
    pairs = [
        (text, mutate_text(text, 1, num_edits))
        for text in (generate_text(1), generate_text(2, 12), item_list)
        for num_edits in (0, 2, 9)
    ]
    pairs_df = create_local_dataframe(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    fingerprints_df = spotsigs.compute_fingerprints(
        pairs_df,
        {"a": "a", "b": "b"},
        method=SpotSigs(chain_length=length, distance=distance),
    )
    similarity_df = fingerprints_df.select(
        "doc_id",
        *(
            spotsigs.jaccard_similarity("a", "b", threshold).alias(str(threshold))
            for threshold in (0, 0.6)
        ),
    )
    for pair, (_, similarity, pruned) in zip(
        pairs, collect_sorted_rows(similarity_df), strict=True
    ):
        left, right = (chains(text, length, distance) for text in pair)
        assert similarity == pytest.approx(
            len(left & right) / len(left | right)
        ) and pruned == similarity * (similarity >= 0.6)


def test_fingerprints_depend_only_on_text_and_are_empty_for_blank_text(spark):
    fingerprints_df = spotsigs.compute_fingerprints(
        documents(spark, EDGE_CASE_ROWS), {"marks": "text"}, keep=["text"]
    )
    derived_columns = {
        "printed": spotsigs.format_fingerprint("marks"),
        "to_itself": spotsigs.jaccard_similarity("marks", "marks"),
    }
    rows = collect_sorted_rows(
        fingerprints_df.withColumns(derived_columns), "text", *derived_columns
    )
    signatures_by_text = {
        text: SpotSigs().signatures(pa.array([text], pa.string()))[0]
        for _, text in EDGE_CASE_ROWS
    }
    assert rows == sort_rows(
        (
            text,
            " ".join(f"{signature:X}" for signature in signatures_by_text[text]),
            1.0,
        )
        for _, text in EDGE_CASE_ROWS
    )
    assert {text for text, fingerprint, _ in rows if not fingerprint} == {
        None,
        "",
        " \t\n",
    }


def test_length_partitioning_misses_no_similar_fingerprints(spark):
    texts = [
        *generate_near_duplicate_texts(),
        *(generate_text("growing", int(1.25**step)) for step in range(4, 24)),
    ]
    rows = [*enumerate(texts), (-1, None), (-2, ""), (None, texts[0]), (5, texts[5])]
    group_ids = find_connected_components(
        [(doc_id, chains(text or "")) for doc_id, text in rows], 70
    )
    expected = sort_rows(
        (doc_id, len(chains(text or "")), group_ids[doc_id]) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            spotsigs.cluster_near_duplicates(documents(spark, rows), percent=70)
        )
        == expected
    )


def test_empty_input_returns_no_groups_or_fingerprints(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, []))) == []
    assert (
        collect_sorted_rows(
            spotsigs.compute_fingerprints(documents(spark, []), {"marks": "text"})
        )
        == []
    )


def test_prefix_index_contains_only_rare_shared_signatures_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(spotsigs, "SIGNATURES_AT_ONCE", 4)
    signature_sets = [[1, 5, 6, 15], [2, 5, 6, 15], [3, 4, 7, 15], [8, 9, 10, 15]]
    rows = [
        (doc_id, [signature << 28 for signature in signatures])
        for doc_id, signatures in enumerate(signature_sets)
    ]
    index_df = spotsigs._build_prefix_index(
        75, create_local_dataframe(spark, rows, "doc_id long, buckets array<long>")
    )
    assert collect_sorted_rows(
        index_df.groupBy("key")
        .agg(F.min("doc_id"), F.max("doc_id"))
        .drop("key")
        .distinct()
    ) == [(0, 1)]


def test_sketch_filter_keeps_similar_pairs_and_rejects_unrelated_texts_of_equal_length():
    texts = [
        *generate_near_duplicate_texts(),
        *(generate_text(f"unrelated {seed}", 150) for seed in range(20)),
    ]
    signatures, offsets = SpotSigs().signatures(pa.array(texts))
    signature_sets = list(map(set, np.split(signatures, offsets[1:-1])))
    sketches = spotsigs._build_sketches(signatures, offsets)
    for threshold_percent in (50, 75, 100):
        is_similar = np.array(
            [
                [
                    100 * len(left & right) >= threshold_percent * len(left | right)
                    for right in signature_sets
                ]
                for left in signature_sets
            ]
        )
        assert spotsigs._may_match(threshold_percent, sketches, sketches)[
            is_similar
        ].all()
    assert (spotsigs._may_match(75, sketches[-20:], sketches[-20:]) == np.eye(20)).all()
