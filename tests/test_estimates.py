"""Test sketches, sampling and probability estimates against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from smeltery.analytics import estimates, order_flow, queries
from smeltery.operators import bloom
from smeltery.plans.sql import CLEANING_CTES
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import december, order, orders


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_data) -> str:
    return awkward_data if request.param == "awkward" else str(samples / "sf0.1")


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(f"{CLEANING_CTES} {sql}", data_dir))


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    exact = run_exact_query(
        """SELECT grain, date_trunc(grain, sold_on)::DATE AS start, count(*), count(DISTINCT customer_id)
           FROM valid_orders, unnest(['day', 'month', 'year']) grains(grain) GROUP BY ALL""",
        data_dir,
    )
    estimated = collect_sorted_rows(queries.approx_unique_customers(spark, data_dir))
    assert estimated == [
        (*fields, pytest.approx(n_customers, rel=0.05, abs=2))
        for *fields, n_customers in exact
    ]
    assert min(row[-1] for row in estimated) >= 1


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT date_trunc('month', sold_on)::DATE, list_sort(list(amount)) FROM current_orders GROUP BY ALL"
    estimated = collect_sorted_rows(
        queries.approx_order_value_quantiles(spark, data_dir)
    )
    for (month, count, *quantiles), (expected_month, amounts) in zip(
        estimated, run_exact_query(sql, data_dir), strict=True
    ):
        assert (month, count, quantiles) == (
            expected_month,
            len(amounts),
            sorted(quantiles),
        )
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value)
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank < max_rank
                and min_rank <= (q + 0.005) * count + 1
                and max_rank >= (q - 0.005) * count - 1
            )


def assert_heavy_hitters(
    actual: list[tuple], exact_counts: dict[str, int], total: int
) -> None:
    assert {key for key, count in exact_counts.items() if count > 0.005 * total} <= {
        row[0] for row in actual
    }
    for key, estimate, reported_total in actual:
        assert (
            exact_counts[key] >= 0.003 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total + 1
        )
        assert reported_total == total


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, data_dir):
    counts = dict(
        run_exact_query(
            "SELECT customer_id, count(customer_id) FROM raw_orders GROUP BY ALL",
            data_dir,
        )
    )
    assert_heavy_hitters(
        collect_sorted_rows(queries.approx_heavy_customers(spark, data_dir)),
        counts,
        sum(counts.values()),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = "CASE WHEN id < 2100 THEN 'first' WHEN id >= 397900 THEN '' WHEN id % 400 = 0 THEN 'light' ELSE id || '' END"
    df = spark.range(400_000, numPartitions=5).select(F.expr(key).alias("customer_id"))
    assert_heavy_hitters(
        collect_sorted_rows(estimates.find_heavy_hitter_customers(df)),
        {"first": 2100, "": 2100},
        400_000,
    )


@pytest.mark.parametrize("broadcast_words", [bloom.MAX_BROADCAST_WORDS, 0])
def test_orphan_screen_has_no_false_positives_and_high_recall(
    spark, data_dir, monkeypatch, broadcast_words
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", broadcast_words)
    orphans = run_exact_query(
        """SELECT customer_id, count(*), min(dt) FROM raw_orders ANTI JOIN valid_customers USING (customer_id)
           WHERE customer_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    detected = collect_sorted_rows(queries.approx_orphan_screen(spark, data_dir))
    assert set(detected) <= set(orphans) and len(orphans) - len(detected) <= max(
        3, 0.03 * len(orphans)
    )


def test_sample_contains_ten_percent_of_customers_with_all_their_rows(spark, data_dir):
    population = run_exact_query(
        """SELECT customer_id, count(known), count(ordered)
           FROM (SELECT customer_id, 1 AS known FROM raw_customers
                 UNION ALL BY NAME SELECT customer_id, 1 AS ordered FROM raw_orders)
           WHERE customer_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    sample = collect_sorted_rows(queries.dev_customer_sample(spark, data_dir))
    assert (
        set(sample) <= set(population)
        and abs(len(sample) - len(population) / 10)
        <= 1.5 * math.sqrt(len(population)) + 1
    )


def test_sample_membership_is_independent_of_other_rows(spark):
    is_sampled = estimates.in_sample(F.col("id").cast("string"), 0.1, seed=1)
    resampled_df = spark.range(5000).repartition(3).where(is_sampled).where("id < 1000")
    assert collect_sorted_rows(
        spark.range(1000).where(is_sampled)
    ) == collect_sorted_rows(resampled_df)


def test_outcome_probabilities_handle_cycles_and_ignore_transitions_from_terminal_states(
    spark,
):
    status_paths = [
        ["pending", " PENDING ", "SHIPPED", "DELIVERED", "PENDING"],
        ["PENDING", "SHIPPED", "PENDING", "CANCELLED"],
        ["PENDING", "LOST"],
        [""],
    ]
    versions = [
        order(f"R{i}", status=status, updated_at=december(day))
        for i, path in enumerate(status_paths)
        for day, status in enumerate(path, 1)
    ]
    expected = [
        ("PENDING", 4, 1 / 3, 1 / 3),
        ("SHIPPED", 2, 2 / 3, 1 / 6),
        ("LOST", 0, 0.0, 0.0),
        ("", 0, 0.0, 0.0),
    ]
    expected += [("DELIVERED", 0, 1.0, 0.0), ("CANCELLED", 0, 0.0, 1.0)]
    raw_df = orders(
        spark,
        *versions,
        *versions,
        order(None),
        order(status=None),
        order(updated_at=None),
    )
    assert_same_rows(
        collect_sorted_rows(order_flow.compute_outcome_probabilities(raw_df)), expected
    )
