"""Tests for the generic operators, checked against brute-force Python implementations."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators import cooccurrence
from smeltery.operators.as_of import as_of_join
from smeltery.operators.bloom import BloomFilter
from smeltery.operators.calendar import count_active_intervals, date_interval
from smeltery.operators.components import connected_components
from smeltery.operators.joins import having_key, lacking_key, lookup
from smeltery.operators.latest import latest_per_key
from smeltery.operators.markov import absorption_probabilities
from smeltery.operators.one_edit import find_one_edit_pairs
from smeltery.operators.ranking import exact_median
from smeltery.operators.sequences import (
    first_after,
    last_before,
    build_sequences,
    sum_after,
    sum_before,
)
from smeltery.session import create_local_dataframe
from tests.compare import assert_same_rows, sort_rows, collect_sorted_rows
from tests.rows import DAY


@pytest.fixture
def dice() -> Random:
    return Random(7)


def test_semi_and_anti_joins_handle_duplicate_and_null_keys(any_spark):
    df = create_local_dataframe(
        any_spark,
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "")],
        "n int, key string",
    )
    keys_df = create_local_dataframe(
        any_spark, [("a",), ("a",), (None,), ("",)], "key string"
    )
    assert collect_sorted_rows(having_key(df, keys_df)) == [(1, "a"), (2, "a"), (5, "")]
    assert collect_sorted_rows(lacking_key(df, keys_df)) == [(3, "b"), (4, None)]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        lookup(create_local_dataframe(spark, [], "id int"), spark.range(1), ["id"])


def test_latest_per_key_ranks_nulls_lowest_and_breaks_ties_in_column_order(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, None),
        ("a", 1, "b"),
        ("a", 1, "b"),
        ("b", None, None),
        (None, 1, "x"),
    ]
    latest_df = latest_per_key(
        create_local_dataframe(spark, rows, "key string, time int, text string"),
        ["key"],
        ["time", "text"],
    )
    assert collect_sorted_rows(latest_df) == [
        (None, 1, "x"),
        ("a", 1, "b"),
        ("b", None, None),
    ]


@pytest.mark.parametrize("group", [["key"], []])
def test_sequences_match_window_functions(any_spark, dice, group):
    keys = ["hot"] * 4 + [None] * 2 + list("abcd")
    values = [None] * 20 + [-3, 1, 5]
    rows = [
        (dice.choice(keys), dice.choice([None, 1, 1, 2]), row_id, dice.choice(values))
        for row_id in range(600)
    ]
    df = create_local_dataframe(
        any_spark,
        [*rows, ("lone", 1, -1, 1)],
        "key string, time int, id int, value int",
    )
    value = F.col("value")
    window = Window.partitionBy(*group).orderBy("time", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    sequences = build_sequences(df, group, ["time", "id"]).measure(
        a=sum_before(value),
        b=sum_after(value),
        c=last_before(value),
        d=first_after(value),
    )
    sum_cols = (
        F.coalesce(F.sum(value).over(frame), F.lit(0)).alias(name)
        for name, frame in zip("ab", (preceding, following))
    )
    nearest_cols = F.last(value, True).over(preceding).alias("c"), F.first(
        value, True
    ).over(following).alias("d")
    assert collect_sorted_rows(sequences.rows) == collect_sorted_rows(
        df.select("*", *sum_cols, *nearest_cols)
    )


def test_medians_are_exact(any_spark, dice):
    groups = {
        size: [dice.randrange(size * 2) for _ in range(size)]
        for size in (1, 2, 3, 4, 200, 201)
    }
    groups[0] = [1, 1, 5, 5]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_local_dataframe(any_spark, rows, "key int, value int"), ["key"], "value"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_as_of_join_selects_latest_version_at_or_before_event_time(any_spark, dice):
    keys = ["hot", "hot", "cold", None]
    times = [None, *range(40)]
    events = [
        (event_id, dice.choice([*keys, "unknown"]), dice.choice(times))
        for event_id in range(300)
    ]
    versions = list({(dice.choice(keys), dice.choice(times)) for _ in range(20)})

    def get_version_as_of(key, event_time):
        version_times = (
            valid_from
            for version_key, valid_from in versions
            if version_key == key and None not in (key, event_time, valid_from)
        )
        return max(
            (valid_from for valid_from in version_times if valid_from <= event_time),
            default=None,
        )

    joined_df = as_of_join(
        create_local_dataframe(any_spark, events, "id int, key string, at int"),
        create_local_dataframe(any_spark, versions, "key string, since int"),
        ["key"],
        event_id="id",
        event_time="at",
        version_time="since",
    )
    assert collect_sorted_rows(joined_df) == [
        (event_id, key, event_time, get_version_as_of(key, event_time))
        for event_id, key, event_time in events
    ]


def test_counts_active_intervals_per_date(spark, dice):
    days = [DAY + timedelta(offset) for offset in range(-5, 15)]
    intervals = [(dice.choice(days), dice.choice([*days, None])) for _ in range(100)]
    df = create_local_dataframe(spark, intervals, "since date, until date")
    counts_df = count_active_intervals(
        df,
        [date_interval("open", F.col("since"), F.col("until"))],
        ["open"],
        days[5],
        days[14],
    )
    expected = [
        (day, sum(start <= day and (not end or day < end) for start, end in intervals))
        for day in days[5:15]
    ]
    assert collect_sorted_rows(counts_df) == expected


def test_connected_components_handles_chains_stars_and_cycles(any_spark, dice):
    nodes = [f"n{i}" for i in range(100)]
    dice.shuffle(nodes)
    chain = nodes[:60]
    star = nodes[60:95]
    cycle = nodes[95:]
    edges = [
        *pairwise(chain),
        *product(star[:1], star),
        *pairwise([*cycle, cycle[0]]),
        *pairwise(cycle[::-1]),
    ]
    components_df = connected_components(
        create_local_dataframe(any_spark, edges, "one string, other string")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component), len(component))
        for component in (chain, star, cycle)
        for node in component
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return (
            sum(left_char != right_char for left_char, right_char in zip(left, right))
            == 1
        )
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_one_edit_pairs_match_brute_force(spark):
    groups = {
        "short": [
            "".join(chars)
            for length in range(5)
            for chars in product("aé\U0001f600", repeat=length)
        ]
    }
    for length in (5, 6, 7, 8, 9, 23):
        text = "abcdefghijklmnopqrstuvw"[:length]
        for pos in range(length + 1):
            groups[f"inserted {length} {pos}"] = [text, text[:pos] + "#" + text[pos:]]
            groups[f"replaced {length} {pos}"] = [
                text,
                text[:pos] + "#" + text[pos + 1 :],
            ]
            groups[f"swapped {length} {pos}"] = [
                text,
                text[:pos] + text[pos : pos + 2][::-1] + text[pos + 2 :],
            ]
    groups["long"] = ["x" * 3000 + "a", "x" * 3000 + "b", "x" * 3000 + "cc"]
    df = create_local_dataframe(
        spark,
        [(key, text) for key, texts in groups.items() for text in texts],
        "key string, t string",
    )
    pairs = (
        (key, *pair)
        for key, texts in groups.items()
        for pair in combinations(sorted(texts), 2)
    )
    assert collect_sorted_rows(find_one_edit_pairs(df, ["key"], "t")) == sorted(
        pair for pair in pairs if is_one_edit_apart(*pair[1:])
    )


@pytest.mark.parametrize("tile_items", [4, 256])
def test_cooccurrence_counts_match_brute_force(spark, dice, monkeypatch, tile_items):
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", tile_items)
    baskets = [
        list(range(60)),
        list(range(20, 70)),
        *(dice.sample(range(80), dice.randrange(8)) for _ in range(60)),
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert collect_sorted_rows(
        cooccurrence.count_cooccurrences(
            create_local_dataframe(spark, basket_items, "holder int, item int")
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("max_dense_moves", [2000, 7])
def test_absorption_probabilities_match_fixed_point_iteration(spark, max_dense_moves):
    transitions = [
        ("a", "b", 3),
        ("a", "lost", 1),
        ("b", "a", 2),
        ("b", "won", 5),
        ("b", "c", 1),
        ("c", "dead end", 1),
    ]
    transitions += [
        ("c", "x", 2),
        ("c", "won", 1),
        ("x", "y", 1),
        ("y", "x", 1),
        ("won", "a", 9),
        ("d", "a", 4),
    ]
    outgoing_counts = Counter()
    for state, _, count in transitions:
        outgoing_counts[state] += count
    absorbing_states = {"won": np.array([1.0, 0.0]), "lost": np.array([0.0, 1.0])}
    probabilities = dict(absorbing_states)
    for _ in range(200):
        next_probabilities = defaultdict(lambda: np.zeros(2))
        for state, next_state, count in transitions:
            next_probabilities[state] += (
                probabilities.get(next_state, 0) * count / outgoing_counts[state]
            )
        probabilities = {**next_probabilities, **absorbing_states}

    transitions_df = create_local_dataframe(
        spark, transitions, "state string, next_state string, moves long"
    )
    actual = collect_sorted_rows(
        absorption_probabilities(
            transitions_df, {"p_won": "won", "p_lost": "lost"}, max_dense_moves
        )
    )
    assert_same_rows(
        actual, [(state, *values.tolist()) for state, values in probabilities.items()]
    )
    assert ("x", 0.0, 0.0) in actual


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(any_spark):
    keys_df = any_spark.range(40_000).select(
        "id", F.concat(F.lit("C"), "id").alias("key")
    )
    bloom_filter = BloomFilter.of(keys_df.where("id < 20000"), "key")
    min_absent_id, absent_count = (
        bloom_filter.surely_absent(keys_df, "key")
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert min_absent_id >= 20_000 and absent_count > 0.99 * 20_000
    assert bloom_filter.size < 20_000 / 2
