"""Benchmark contamination detection: BM25 retrieval for each document passage, followed by an n-gram overlap check.

Items are indexed in parts of at most PART_WORDS words. Passages are twice as long and overlap by half, so any
occurrence of a part in a document is fully contained in at least one passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.corpus import select_id_and_text, stored, row_as_struct
from smeltery.llm.tasks import Columns, map_texts
from smeltery.llm.wand import InvertedIndex
from smeltery.llm.words import Words, plain_words

PART_WORDS = 32
# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_MATCHES_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_LAST_SENTENCE_PATTERN = r"(?s)^(.*[.?!:]\s)(.*\w.*)$"


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for matching a benchmark item in a document. Case, punctuation and whitespace are ignored.

    A passage retrieves every part for which it scores at least `min_score` times the part's BM25 self-score. Overlap
    is the fraction of the item's words covered by n-grams of length `run_words` that also occur around the passage.
    The question, or the question and answer combined, must reach both `min_overlap` and `min_words` overlapping words,
    unless the entire item overlaps. Items of `run_words` words or fewer are too short to be conclusive and are skipped.

    Each broadcast index is limited to about `max_index_words` words, so larger benchmarks take multiple passes.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4
    min_words: int = 8
    max_index_words: int = 1_000_000


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the `matches`, sorted by `item_id`, for each input row.

    A match also has the retrieval `score`, `question_overlap` and `answer_overlap` (null if there is no answer).
    `benchmark` has an integer `item_id` and either a `text` whose last sentence is used as the answer, or `question`
    and `answer` columns. Items are deduplicated, and null texts on either side never match. Null and duplicate
    document IDs are preserved. The documents are not shuffled.
    """
    matches_df = _with_matches(
        select_id_and_text(docs), ["doc_id"], benchmark, criteria
    )
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that `build_contamination_report` flags as contaminated, preserving all columns."""
    return (
        _with_matches(docs, [row_as_struct()], benchmark, criteria)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame,
    keep_cols: Sequence[str | Column],
    benchmark: DataFrame,
    criteria: ContaminationCriteria,
) -> DataFrame:
    if criteria.min_score <= 0:
        raise ValueError("min_score must be above 0")
    items = stored(
        _prepare_benchmark_items(benchmark).where(F.size("words") > criteria.run_words)
    )
    num_shards = (
        items.agg(F.sum(F.size("words"))).first()[0] or 0
    ) // criteria.max_index_words + 1
    postings = _build_postings(items)

    df = docs.select(*keep_cols, F.array().cast(_MATCHES_TYPE).alias("matches"), "text")
    for remaining_shards in reversed(range(num_shards)):
        in_shard = F.pmod("item", F.lit(num_shards)) == remaining_shards
        searcher = _BenchmarkSearcher(
            items.where(in_shard).toArrow(),
            postings.where(in_shard).toArrow(),
            criteria,
        )
        broadcast_searcher = docs.sparkSession.sparkContext.broadcast(searcher)
        df = _append_search_matches(
            df, broadcast_searcher, df.columns if remaining_shards else df.columns[:-1]
        )
        if remaining_shards:
            df = stored(df)
            broadcast_searcher.destroy()
    return df


def _append_search_matches(
    df: DataFrame, searcher: Broadcast[_BenchmarkSearcher], keep_cols: Sequence[str]
) -> DataFrame:
    df = map_texts(
        df,
        lambda texts: [searcher.value.search(texts)],
        f"found {_MATCHES_TYPE}",
        keep=keep_cols,
    )
    return df.withColumn("matches", F.sort_array(F.concat("matches", "found"))).drop(
        "found"
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return each distinct item's surrogate key `item`, `item_id`, hashed `words` and question word count."""
    if "text" in benchmark.columns:
        question, answer = (
            F.regexp_extract("text", _LAST_SENTENCE_PATTERN, group) for group in (1, 2)
        )
        question = F.when(answer == "", F.col("text")).otherwise(question)
        benchmark = benchmark.select(
            "item_id", question.alias("question"), answer.alias("answer")
        )

    def tokenize(*columns: pa.Array) -> Columns:
        return [
            arrays.to_lists(words.hashes.view(np.int64), words.offsets)
            for words in map(plain_words, columns)
        ]

    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    items = map_texts(
        distinct_items,
        tokenize,
        "question array<long>, answer array<long>",
        ["question", "answer"],
        ["item_id"],
    )
    return items.select(
        F.xxhash64(F.monotonically_increasing_id()).alias("item"),
        "item_id",
        F.concat("question", "answer").alias("words"),
        F.size("question").alias("question_words"),
    )


def _build_postings(items: DataFrame) -> DataFrame:
    """Compute the `impact` per `item`, `part` and `term`: the term's BM25 weight normalized by the part's total."""
    num_parts = F.ceil(F.size("words") / PART_WORDS)
    total_parts, total_words = items.agg(
        F.sum(num_parts), F.sum(F.size("words"))
    ).first()
    term_counts = (
        items.select(
            "item",
            (num_parts / F.size("words")).alias("pace"),
            F.posexplode("words").alias("place", "term"),
        )
        .groupBy("item", F.floor(F.col("place") * F.col("pace")).alias("part"), "term")
        .count()
    )
    doc_freq = F.count("*")
    idf = term_counts.groupBy("term").agg(
        F.log1p(((total_parts or 0) - doc_freq + 0.5) / (doc_freq + 0.5)).alias(
            "rarity"
        )
    )
    part_window = Window.partitionBy("item", "part")
    term_freq = F.col("count")
    relative_length = (
        F.sum(term_freq).over(part_window) * (total_parts or 0) / (total_words or 1)
    )
    weight = (
        F.col("rarity")
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * relative_length))
    )
    term_weights = term_counts.join(idf, "term").withColumn("weight", weight)
    return term_weights.select(
        "item",
        "part",
        "term",
        (F.col("weight") / F.sum("weight").over(part_window)).alias("impact"),
    )


class _BenchmarkSearcher:
    def __init__(
        self, items: pa.Table, postings: pa.Table, criteria: ContaminationCriteria
    ):
        postings = postings.sort_by([("item", "ascending"), ("part", "ascending")])
        item_keys, part_ids, term_hashes, impacts = (
            column.to_numpy() for column in postings.columns
        )
        part_offsets = arrays.run_offsets(item_keys, part_ids)
        self._vocabulary, term_ids = np.unique(term_hashes, return_inverse=True)
        self._index = InvertedIndex(term_ids, arrays.row_indices(part_offsets), impacts)
        self._item_of_part = arrays.lookup_indices(
            items["item"].to_numpy(), item_keys[part_offsets[:-1]]
        )
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_pylist()
        self._words, self._offsets = arrays.from_lists(items["words"])
        self._criteria = criteria

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best verified match per benchmark item for each text."""
        words = plain_words(texts)
        passage_offsets = arrays.sizes_to_offsets(
            np.maximum((np.diff(words.offsets) - 1) // PART_WORDS, 1)
        )
        passage_to_doc = arrays.row_indices(passage_offsets)
        hashes = words.hashes.view(np.int64)
        best_matches = {}
        for passage_idx, part_idx, score in self._index.retrieve(
            *self._queries(words, passage_offsets), self._criteria.min_score
        ):
            doc_idx = passage_to_doc[passage_idx]
            item_idx = self._item_of_part[part_idx]
            start = (passage_idx - passage_offsets[doc_idx]) * PART_WORDS
            margin = self._offsets[item_idx + 1] - self._offsets[item_idx]
            doc_hashes = hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            if overlaps := self._verified(
                item_idx,
                doc_hashes[
                    max(start - margin, 0) : start + 2 * PART_WORDS + margin
                ].tolist(),
            ):
                best_matches[doc_idx, item_idx] = max(
                    (*overlaps, round(score, 6)),
                    best_matches.get((doc_idx, item_idx), ()),
                )
        matches = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), (
            _,
            question_overlap,
            answer_overlap,
            score,
        ) in best_matches.items():
            matches[doc_idx].append(
                (self._item_ids[item_idx], score, question_overlap, answer_overlap)
            )
        return matches

    def _queries(
        self, words: Words, passage_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct in-vocabulary term IDs of each passage, and their offsets."""
        term_ids = arrays.lookup_indices(self._vocabulary, words.hashes.view(np.int64))
        in_vocab_positions = np.flatnonzero(term_ids >= 0)
        doc_indices = arrays.row_indices(
            np.searchsorted(in_vocab_positions, words.offsets)
        )
        last_passage = (
            passage_offsets[doc_indices]
            + (in_vocab_positions - words.offsets[doc_indices]) // PART_WORDS
        )
        containing_passages = np.maximum(
            last_passage - 1, passage_offsets[doc_indices]
        ), np.minimum(last_passage, passage_offsets[doc_indices + 1] - 1)
        keys = np.sort(
            np.concatenate(
                [
                    passage_indices << 32 | term_ids[in_vocab_positions]
                    for passage_indices in containing_passages
                ]
            )
        )
        keys = keys[arrays.is_run_start(keys)]
        return keys & 0xFFFFFFFF, np.searchsorted(
            keys, np.arange(passage_offsets[-1] + 1) << 32
        )

    def _verified(
        self, item_idx: int, context_words: list[int]
    ) -> tuple[int, float | None, float | None] | None:
        """Return the overlapping word count and the question and answer overlap ratios, or None if there is no match."""
        words = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].tolist()
        criteria = self._criteria
        context_ngrams = set(
            zip(*(context_words[shift:] for shift in range(criteria.run_words)))
        )
        overlap_mask = [False] * len(words)
        for start, ngram in enumerate(
            zip(*(words[shift:] for shift in range(criteria.run_words)))
        ):
            if ngram in context_ngrams:
                overlap_mask[start : start + len(ngram)] = [True] * len(ngram)
        question_mask = overlap_mask[: self._question_words[item_idx]]
        answer_mask = overlap_mask[self._question_words[item_idx] :]

        def meets_threshold(mask: list[bool]) -> bool:
            return sum(mask) >= max(
                criteria.min_words, criteria.min_overlap * len(mask)
            )

        if not (
            meets_threshold(question_mask)
            or meets_threshold(overlap_mask)
            or all(overlap_mask)
        ):
            return None
        return sum(overlap_mask), *(
            sum(mask) / len(mask) if mask else None
            for mask in (question_mask, answer_mask)
        )
