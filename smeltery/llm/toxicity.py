"""Toxicity scoring with a weighted lexicon learned from labelled documents and matched with Aho-Corasick."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.corpus import select_id_and_text, sample_labelled_examples, stored
from smeltery.llm.tasks import Columns, map_texts

# Cyrillic and Greek homoglyphs with their Latin equivalents, and invisible characters.
CYRILLIC_HOMOGLYPHS = "авекмнорстухѕіјԁ", "abekmhopctyxsijd"
GREEK_HOMOGLYPHS = "αβεικνορτυχω", "abeikvoptuxw"
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Leetspeak digits and symbols with the letters they replace.
SUBSTITUTIONS = "0134578@$", "oieastbas"
# Allowlist of benign phrases that contain an otherwise toxic term.
EXCEPTIONS = (
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# A candidate term must be at least this many times as dense in toxic texts as in clean ones.
MIN_DENSITY_RATIO = 8
STEM_LENGTHS = range(3, 9)
# Scales up the fitted weights to compensate for terms in new texts that the training examples lack.
UNSEEN_TERMS_ALLOWANCE = 1.4

_HOMOGLYPHS = {
    **dict(zip(*CYRILLIC_HOMOGLYPHS)),
    **dict(zip(*GREEK_HOMOGLYPHS)),
    **dict.fromkeys(INVISIBLE, ""),
}
_HOMOGLYPH = re.compile(f"[{''.join(_HOMOGLYPHS)}]")
_STAND_INS = re.compile("[0-9@$][0-9@$]*")
_AS_LETTERS = str.maketrans(*SUBSTITUTIONS)
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term that ends in * matches as a prefix.

    A text's log-odds of being toxic are `bias` plus the total weight of its matches divided by the square root of its
    word count. Matches inside one of the `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    bias: float
    exceptions: Sequence[str] = EXCEPTIONS


def fold(text: str | None) -> str:
    """Normalize case, homoglyphs and leetspeak, and return the words joined by single spaces.

    Both i and l map to i, since a 1 can replace either. Numbers that are not adjacent to a letter are unchanged.
    """

    def decode_leetspeak(match: re.Match) -> str:
        in_word = (
            text[match.start() - 1 : match.start()].isalpha()
            or text[match.end() : match.end() + 1].isalpha()
        )
        return (
            match[0].translate(_AS_LETTERS)
            if in_word and "$$$" not in match[0]
            else match[0]
        )

    text = _HOMOGLYPH.sub(
        lambda match: _HOMOGLYPHS[match[0]],
        unicodedata.normalize("NFKC", text or "").casefold(),
    )
    return " ".join(
        _WORD.findall(
            _STAND_INS.sub(decode_leetspeak, text).replace("l", "i").replace("_", " ")
        )
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each input row, returning `doc_id`, a `score` from 0 to 1, `n_words` and the lexicon's `n_matches`.

    The score depends only on the text, so null and duplicate ids pass through. A text without matches, such as an
    empty or null one, is scored from the bias alone.
    """
    matcher = _Matcher(list(lexicon.weights), lexicon.exceptions)
    weights = np.array(list(lexicon.weights.values()), float)

    def compute_match_stats(texts: pa.Array) -> Columns:
        folded = [fold(text) for text in texts.to_pylist()]
        matches = [matcher.find(text) for text in folded]
        return (
            [weights[term_ids].sum() for term_ids in matches],
            list(map(_word_count, folded)),
            list(map(len, matches)),
        )

    match_stats = map_texts(
        select_id_and_text(docs),
        compute_match_stats,
        "weight double, n_words long, n_matches long",
    )
    log_odds = lexicon.bias + F.col("weight") / F.sqrt(F.greatest("n_words", F.lit(1)))
    return match_stats.select(
        "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "n_words", "n_matches"
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn up to `max_terms` terms from at most `max_examples` documents with a `label`, which is 1 if toxic.

    Spark selects candidate words and stems that are much denser in toxic texts and computes an evidence score for each.
    A sparse logistic regression then scales the evidence into weights, adding per-term weight where the labels require
    it. Unless both classes are present, the lexicon is empty and its bias reflects the class proportions.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    folded = map_texts(
        examples,
        lambda texts: [list(map(fold, texts.to_pylist()))],
        "text string",
        keep=["label"],
    )
    folded = stored(folded.where(F.col("text") != ""))
    terms, evidence = _find_candidate_terms(folded, max_terms)
    matcher = _Matcher(terms, exceptions)

    def extract_features(text: str) -> tuple[list[int], np.ndarray]:
        """Return sparse features: the density of each matched term, followed by that of their total evidence."""
        term_ids = matcher.find(text)
        raw_features = {**Counter(term_ids), len(terms): evidence[term_ids].sum()}
        return (
            list(raw_features),
            np.array(list(raw_features.values())) / _word_count(text) ** 0.5,
        )

    schema = "terms array<int>, densities array<double>"
    features = map_texts(
        folded,
        lambda texts: list(zip(*map(extract_features, texts.to_pylist()))),
        schema,
        keep=["label"],
    )
    coefficients, bias = _fit_weights(features.toArrow(), len(terms) + 1)
    weights = (
        (UNSEEN_TERMS_ALLOWANCE * (coefficients[:-1] + coefficients[-1] * evidence))
        .round(2)
        .tolist()
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight},
        round(bias, 2),
        exceptions,
    )


def _find_candidate_terms(
    folded: DataFrame, limit: int
) -> tuple[list[str], np.ndarray]:
    """Return candidate terms and their evidence: the log of a conservative density ratio, or 0 for rare terms."""
    words = F.split("text", " ")
    is_toxic = F.col("label") == 1
    vocabulary = stored(
        folded.select(
            "label",
            (1 / F.sqrt(F.size(words))).alias("density"),
            F.array_distinct(words).alias("set"),
        )
        .select("label", "density", F.explode("set").alias("word"))
        .groupBy("word")
        .agg(
            F.sum(F.when(is_toxic, F.col("density")).otherwise(0)).alias("toxic"),
            F.sum(F.when(~is_toxic, F.col("density")).otherwise(0)).alias("clean"),
            F.count_if(is_toxic).alias("uses"),
        )
    )
    total_toxic, total_clean = vocabulary.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return [], np.zeros(0)

    stems = (
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in STEM_LENGTHS
    )
    next_letter = F.when(F.col("uses") > 0, F.substring("word", F.length("term"), 1))
    terms = (
        vocabulary.withColumn("term", F.explode(F.array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean", "uses")),
            (F.min(F.ascii(next_letter)) != F.max(F.ascii(next_letter))).alias(
                "branches"
            ),
        )
    )
    is_predictive = (F.col("uses") > 1) & (
        F.col("toxic") / total_toxic >= MIN_DENSITY_RATIO * F.col("clean") / total_clean
    )
    # A stem always followed by the same letter is redundant: it only adds false positives over the longer stem.
    is_non_redundant = F.col("branches") | ~F.col("term").endswith("*")
    top_terms = (
        terms.where(is_predictive & is_non_redundant)
        .orderBy(F.round("toxic", 6).desc(), "term")
        .limit(limit)
    )
    smoothed_ratio = (
        (F.col("toxic") * total_clean / total_toxic + 1) / (F.col("clean") + 1) / 3
    )
    candidates = top_terms.select(
        "term", F.log(F.greatest(smoothed_ratio, F.lit(1))).alias("evidence")
    ).toArrow()
    return candidates["term"].to_pylist(), candidates["evidence"].to_numpy()


def _fit_weights(
    features: pa.Table, n_features: int, l1_penalty: float = 0.05
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression by coordinate descent with damped Newton steps."""
    labels = features["label"].to_numpy()
    (term_ids, offsets), (densities, _) = arrays.from_lists(
        features["terms"]
    ), arrays.from_lists(features["densities"])
    order = np.argsort(term_ids, kind="stable")
    splits = np.searchsorted(term_ids[order], np.arange(1, n_features))
    columns = list(
        zip(
            np.split(arrays.row_indices(offsets)[order], splits),
            np.split(densities[order], splits),
        )
    )
    weights = np.zeros(n_features)
    scores = np.zeros(len(labels))
    bias = 0.0
    l2_penalty = l1_penalty / 100

    def sigmoid(log_odds: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    best_loss = np.inf
    while True:
        # One pseudo-observation with a label of 0.4 keeps the bias finite for any set of labels.
        probs = sigmoid(np.append(scores, 0) + bias)
        bias -= np.clip(
            (probs.sum() - labels.sum() - 0.4) / (probs @ (1 - probs)), -1, 1
        )
        for index, (rows, values) in enumerate(columns):
            probs = sigmoid(scores[rows] + bias)
            max_step = 1 / values.max(initial=0.01)
            gradient = (
                values @ (probs - labels[rows])
                + l1_penalty
                + l2_penalty * weights[index]
            )
            step = -gradient / (values**2 @ (probs * (1 - probs)) + l2_penalty)
            step = max(min(step, max_step), -max_step, -weights[index])
            weights[index] += step
            scores[rows] += step * values
        loss = (
            np.logaddexp(0, np.where(labels, -1, 1) * (scores + bias)).sum()
            + np.logaddexp(0, bias)
            - 0.4 * bias
        )
        loss += l1_penalty * weights.sum() + l2_penalty / 2 * weights @ weights
        if loss > best_loss * (1 - 1e-3):
            return weights, float(bias)
        best_loss = loss


def _word_count(folded: str) -> int:
    return folded.count(" ") + bool(folded)


@dataclass
class _Matcher:
    terms: Sequence[str]
    exceptions: Sequence[str]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(self.terms),
            *((None, phrase) for phrase in self.exceptions),
        ]:
            if fold(term):
                pattern = f" {fold(term)}" if term.endswith("*") else f" {fold(term)} "
                automaton.add_word(pattern, (term_id, len(pattern)))
        automaton.make_automaton()
        return automaton

    def find(self, folded: str) -> list[int]:
        """Return the term index of each match that is not inside an exception phrase."""
        matches = (
            list(self._automaton.iter(f" {folded} ")) if len(self._automaton) else []
        )
        excluded = {
            pos
            for end, (term_id, size) in matches
            if term_id is None
            for pos in range(end - size + 1, end + 1)
        }
        return [
            term_id
            for end, (term_id, size) in matches
            if not excluded.issuperset(range(end - size + 1, end + 1))
        ]
