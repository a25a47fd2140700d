"""Test word splitting and hashing against plain string operations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.words import plain_words, split_on_whitespace


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aA\x00É \t\n", max_size=40), max_size=6))
def test_word_and_ngram_hashes_are_equal_iff_values_are_equal(texts):
    expected_words = [
        re.findall(r"[^ \t-\r]+", (text or "").replace("A", "a")) for text in texts
    ]
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        end - start for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(len, expected_words))
    for length in (1, 3):
        ngrams = [
            tuple(tokens[max(end - length, 0) : end])
            for tokens in expected_words
            for end in range(1, len(tokens) + 1)
        ]
        hashes = words.ngrams(length).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * 40] + [
        "a" * index + "b" + "a" * (39 - index) for index in range(40)
    ]
    assert len(set(split_on_whitespace(pa.array(variants)).hashes)) == 41


def test_plain_words_ignores_case_and_punctuation_and_splits_chinese_characters():
    actual, expected = (
        plain_words(pa.array([text])).hashes
        for text in ("“ÉTÉ”—it's\u00a0漢字。", "été it s 漢 字")
    )
    assert actual.tolist() == expected.tolist() and len(actual) == 5
