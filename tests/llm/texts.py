"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.session import create_local_dataframe

VOCABULARY = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ke", "mo", "nu", "ré", "sa", "tü", "vo", "ze"], repeat=3
    )
]
STOP_WORDS = ["the", "of", "and", "a", "in"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row score label matches found names surrogates text_hash id_hash block home kept marks merge start kind column0"
).split()

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: object, num_words: int = 60) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        rng.choice(STOP_WORDS if rng.random() < 0.3 else VOCABULARY)
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


EDGE_CASE_ROWS: Rows = [
    (-9001, None),
    (-9002, ""),
    (-9003, " \t\n"),
    (-9004, "x"),
    (-9005, "漢字 \x00 🙂 ǅ İ"),
    (-9006, generate_text("long", 30_000)),
    (-9007, "z" * 3000),
    (-9008, generate_text("twice")),
    (-9008, generate_text("twice")),
    (-9009, generate_text("one id")),
    (-9009, generate_text("two texts")),
    (None, generate_text("no id")),
    (None, None),
    (2**63 - 1, generate_text("greatest id")),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 2,
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to expose column name collisions."""
    docs_df = create_local_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(partitions)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), "doc_id long, label int")


def find_connected_components(
    doc_features: list[tuple[int | None, set]], threshold_percent: int
) -> dict[int | None, int | None]:
    """Map each document ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    component_ids = {doc_id: doc_id for doc_id, _ in doc_features}
    valid_docs = [
        (doc_id, features)
        for doc_id, features in doc_features
        if features and doc_id is not None
    ]
    for index, (left_id, left) in enumerate(valid_docs):
        for right_id, right in valid_docs[:index]:
            if component_ids[left_id] != component_ids[right_id] and 100 * len(
                left & right
            ) >= threshold_percent * len(left | right):
                min_id, max_id = sorted(
                    (component_ids[left_id], component_ids[right_id])
                )
                component_ids = {
                    doc_id: min_id if component_id == max_id else component_id
                    for doc_id, component_id in component_ids.items()
                }
    return component_ids
