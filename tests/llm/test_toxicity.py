"""Test toxicity scoring with a weighted lexicon. The insults and their obfuscated spellings are synthetic."""

import math

import pytest

from smeltery.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, labels, generate_text

LEXICON = Lexicon({"idiot": 6.0, "trash": 4.0, "stup*": 3.0, "go away": 1.0}, bias=-2.0)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T!!", "idiot"),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t",
            "idiot",
        ),
        ("ｉｄ\N{ZERO WIDTH SPACE}ｉｏｔ", "idiot"),
        ("1053r, w0r7h1e$$", "loser worthless"),
        ("$cum$$$", "scum"),
    ],
)
def test_fold_normalizes_obfuscated_words(disguised, plain):
    assert fold(disguised) == fold(plain)


def test_fold_does_not_treat_numbers_as_leetspeak():
    assert fold("455 and $5") == "455 and 5"


def test_score_normalizes_match_weights_by_length_and_skips_exceptions(spark):
    cases = {
        "you 1d10t, go  away": 7 / 2,
        "idiot idiot stupid stupor": 18 / 2,
        "idiotic ashtrash": 0,
        "trash in the trash can": 4 / 5**0.5,
        "idiot " + generate_text(1, 99): 6 / 10,
    }
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(cases)), LEXICON), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        [1 / (1 + math.exp(2 - weight)) for weight in cases.values()]
    )


def test_learned_lexicon_flags_unseen_stem_variants_but_not_clean_text(spark):
    clean_texts = [generate_text(seed) for seed in range(60)]
    toxic_texts = [
        f"{generate_text(-n, 30)} grob{'aeiou'[n % 5]}x {generate_text(n / 7, 30)} grob{'kmnp'[n % 4]}"
        for n in range(1, 13)
    ]
    training_labels = [
        (doc_id, int(text in toxic_texts))
        for doc_id, text in enumerate(clean_texts + toxic_texts)
    ]
    edge_case_labels = [
        (0, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (-9001, 1),
        (-9003, 1),
        (777, 1),
    ]
    lexicon = learn_lexicon(
        documents(spark, [*enumerate(clean_texts + toxic_texts), *EDGE_CASE_ROWS]),
        labels(spark, training_labels + edge_case_labels),
    )
    unseen_texts = [generate_text("new"), f"{generate_text('new')} GR0BZY gr0bwa"]
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(unseen_texts)), lexicon),
        "doc_id",
        "score",
    )
    assert "grob*" in lexicon.weights and clean_score < 0.1 and toxic_score > 0.9


def test_edge_case_rows_get_bias_only_score(spark):
    scored_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), LEXICON)
    expected = sort_rows((doc_id,) for doc_id, _ in EDGE_CASE_ROWS)
    assert collect_sorted_rows(scored_df, "doc_id", "score") == [
        (*row, pytest.approx(1 / (1 + math.exp(2)))) for row in expected
    ]


def test_lexicon_learned_from_empty_input_flags_nothing(spark):
    lexicon = learn_lexicon(documents(spark, []), labels(spark, []))
    assert not lexicon.weights and lexicon.bias < 0
    assert collect_sorted_rows(score_toxicity(documents(spark, []), lexicon)) == []
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "idiot")]), lexicon), "n_matches"
    ) == [(0,)]
