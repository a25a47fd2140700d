"""Test token counting and sequence packing against the `tokenizers` library."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from smeltery.llm import packing, token_counts
from smeltery.llm.packing import BestFitPacker, Piece
from smeltery.llm.tokenizer import DEFAULT_FILE
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

# Fragments whose boundaries exercise interactions between the pre-tokenization rules.
FRAGMENTS = (
    *(" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "\x1c", "\x00"),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "'v",
        "e",
        "l",
        ".",
        "...",
        "!",
        "-" * 9,
        "<|",
        "|>",
        "<|endoftext|>",
    ),
    *("the", "international", "aaaaaaa", "2024", "é", "à", "漢", "🙂", "“"),
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def test_prefix_token_counts_match_encoding_each_prefix(spark, encode):
    texts = [*generate_edge_case_texts(1500), generate_text(1, 80)]
    counts_df = token_counts.count_prefix_tokens(documents(spark, enumerate(texts)))
    derived_columns = {
        "cut": token_counts.truncate_to_budget(5),
        "tenth": token_counts.tokens_in_prefix(10),
    }
    rows = collect_sorted_rows(
        counts_df.withColumns(derived_columns),
        "doc_id",
        "prefix_tokens",
        *derived_columns
    )
    for text, (_, counts, truncated, prefix_count) in zip(texts, rows, strict=True):
        expected = [len(encode(text[:length])) for length in range(len(text) + 1)]
        assert counts == expected[1:], repr(text)
        assert (
            truncated
            == text[
                : max(length for length, count in enumerate(expected) if count <= 5)
            ]
        )
        assert prefix_count == len(encode(text[:10]))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_counts_tokens_for_every_row(spark, encode, rows):
    counts_df = token_counts.count_prefix_tokens(documents(spark, rows))
    totals_df = counts_df.select(
        "doc_id",
        token_counts.total_tokens().alias("all"),
        token_counts.truncate_to_budget(0).alias("cut"),
    )
    assert collect_sorted_rows(totals_df) == sort_rows(
        (doc_id, len(encode(text)), "") for doc_id, text in rows
    )


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        token_counts.count_prefix_tokens(
            documents(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        )


def test_packs_every_token_once_into_contiguous_nearly_full_sequences(spark, encode):
    rows = [
        *enumerate(
            [
                *generate_edge_case_texts(300),
                *(generate_text(seed, seed) for seed in range(200)),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = packing.pack_documents(
        documents(spark, rows, partitions=3),
        sequence_length=256,
        open_windows=8,
        max_padding=4,
    )
    packed_tokens = Counter()
    sequences = defaultdict(list)
    for piece in pieces_df.toArrow().sort_by("offset").to_pylist():
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert piece["length"] == len(ids) > 0 and piece["offset"] == len(
            sequences[piece["sequence_id"]]
        )
        packed_tokens.update(
            (piece["doc_id"], piece["doc_tokens"], *indexed_token)
            for indexed_token in enumerate(ids, piece["start"])
        )
        sequences[piece["sequence_id"]] += ids

    encoded_docs = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    lengths = sorted(map(len, sequences.values()))
    assert lengths[1] >= 252 and lengths[-1] == 256

    assembled = collect_sorted_rows(
        packing.assemble_sequences(pieces_df, 256, padding_id=7), "sequence_id", "ids"
    )
    padded = {
        sequence_id: ids + [7] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in assembled
    } == padded


@pytest.mark.parametrize(
    ("lengths", "max_padding", "closed", "still_open"),
    [
        ([5, 7, 2], 0, [], [[7, 2], [5]]),
        ([5, 7, 3], 0, [[7, 3]], [[5]]),
        ([5, 7, 8], 3, [[7]], [[8], [5]]),
        ([5, 7, 9], 2, [[7, 3]], [[6], [5]]),
        ([5, 24], 0, [[10], [10]], [[5, 4]]),
    ],
)
def test_packer_uses_best_fit_and_evicts_fullest_window(
    lengths, max_padding, closed, still_open
):
    packer = BestFitPacker(capacity=10, limit=2, max_padding=max_padding)
    for doc_id, length in zip(accumulate(lengths), lengths):
        packer.place(Piece(doc_id, 0, length, bytes(4 * length)))
    piece_lengths = [
        [[piece.length for piece in window.pieces] for window in windows]
        for windows in (packer.closed, packer.open)
    ]
    assert piece_lengths == [closed, still_open]


def test_packing_empty_input_returns_no_pieces(spark):
    assert collect_sorted_rows(packing.pack_documents(documents(spark, []))) == []
