"""Test model accuracy on the post-cutoff holdout period and check for data leakage from that period."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from smeltery.learning import customers, queries
from smeltery.learning.cancellation import cancellation_risk
from smeltery.learning.forecast import revenue_forecast
from smeltery.learning.glm import fit_logistic_regression
from smeltery.learning.queries import CUTOFF
from smeltery.learning.recommendations import recommend_products
from smeltery.operators.mixture import cluster_baskets
from smeltery.plans.current import current_orders, read_current_orders
from smeltery.plans.sql import CLEANING_CTES
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import order, orders, purchase, table


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


def validate_model_result(result_df, reference_sql: str, data_dir: str) -> pd.DataFrame:
    """Assert that the non-prediction columns match the reference SQL, then return the result as a pandas DataFrame."""
    actual = result_df.toArrow()
    expected = run_sql(f"{CLEANING_CTES} {reference_sql}", data_dir)
    assert_same_rows(
        collect_sorted_rows(actual, *expected.column_names),
        collect_sorted_rows(expected),
    )
    return actual.to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(spark, data_dir):
    reference_sql = """
        SELECT customer_id, DATE '2024-10-01' - max(sold_on) FILTER (sold_on < '2024-10-01') AS recency_days,
               NOT bool_or(sold_on BETWEEN '2024-10-01' AND '2024-12-29') AS churned
        FROM current_orders GROUP BY customer_id HAVING recency_days IS NOT NULL"""
    pdf = validate_model_result(
        queries.churn_prediction(spark, data_dir), reference_sql, data_dir
    )
    assert pdf.churn_probability.between(0, 1).all()
    recency_auc = compute_roc_auc(pdf.recency_days, pdf.churned)
    assert compute_roc_auc(pdf.churn_probability, pdf.churned) >= recency_auc - 0.03
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)


def test_predicted_value_ranks_customers_better_than_past_value(spark, data_dir):
    reference_sql = """
        SELECT customer_id, sum(amount) FILTER (sold_on < '2024-08-01') AS past_value,
               sum(if(sold_on BETWEEN '2024-08-01' AND '2024-10-29', amount, 0)) AS actual_value
        FROM current_orders GROUP BY customer_id HAVING past_value IS NOT NULL"""
    pdf = validate_model_result(
        queries.customer_value_prediction(spark, data_dir), reference_sql, data_dir
    )
    spearman_corr = pdf.drop(columns="customer_id").rank().corr().actual_value
    assert spearman_corr.predicted_value > spearman_corr.past_value
    assert (
        pdf.predicted_value >= 0
    ).all() and 0.5 < pdf.predicted_value.sum() / pdf.actual_value.sum() < 2


def test_forecast_beats_moving_average_baseline(spark, data_dir):
    reference_sql = """
        SELECT day::DATE AS sales_date, coalesce(sum(amount), 0) AS actual_revenue,
               (SELECT sum(amount) / 30 FROM current_orders WHERE last_day(sold_on) = '2024-09-30') AS baseline_revenue
        FROM generate_series(DATE '2024-10-01', DATE '2024-10-28', INTERVAL 1 DAY) days(day)
        LEFT JOIN current_orders ON sold_on = day GROUP BY day"""
    pdf = validate_model_result(
        queries.daily_revenue_forecast(spark, data_dir), reference_sql, data_dir
    )
    mae = (
        pdf[["forecast_revenue", "baseline_revenue"]]
        .sub(pdf.actual_revenue, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_revenue < mae.baseline_revenue


def test_forecast_captures_weekly_seasonality_despite_outliers(spark):
    def get_seasonal_revenue(day: date) -> int:
        return 100 * (day.weekday() + 3)

    revenue = {
        day: get_seasonal_revenue(day)
        for day in (CUTOFF - timedelta(lag) for lag in range(1, 200))
    }
    revenue[date(2024, 9, 20)], revenue[date(2024, 9, 4)] = 50_000, 0
    orders_df = orders(
        spark,
        *(
            order(str(day), order_date=str(day), amount=str(total))
            for day, total in revenue.items()
        ),
    )
    forecast = collect_sorted_rows(
        revenue_forecast(current_orders(orders_df), CUTOFF),
        "sales_date",
        "forecast_revenue",
    )
    assert forecast == [
        (day, pytest.approx(get_seasonal_revenue(day)))
        for day in (CUTOFF + timedelta(step) for step in range(28))
    ]


def test_cancellation_model_matches_amount_auc_and_is_calibrated(spark, data_dir):
    reference_sql = """
        SELECT order_id, amount, status = 'CANCELLED' AS cancelled
        FROM current_orders WHERE status IN ('DELIVERED', 'CANCELLED') AND sold_on >= '2024-10-01'"""
    pdf = validate_model_result(
        queries.order_cancellation_risk(spark, data_dir), reference_sql, data_dir
    )
    assert (
        compute_roc_auc(pdf.cancel_probability, pdf.cancelled)
        >= compute_roc_auc(pdf.amount, pdf.cancelled) - 0.02
    )
    assert pdf.cancel_probability.mean() == pytest.approx(
        pdf.cancelled.mean(), abs=0.05
    )


def test_clustering_has_low_inertia_and_assigns_customers_to_nearest_centroid(
    spark, data_dir
):
    reference_sql = """
        SELECT customer_id, DATE '2025-01-01' - max(sold_on) AS recency_days, count(*) AS total_orders,
               sum(amount) AS lifetime_value
        FROM current_orders WHERE sold_on < '2025-01-01' GROUP BY customer_id"""
    pdf = validate_model_result(
        queries.customer_clusters(spark, data_dir), reference_sql, data_dir
    )
    log_features = np.log1p(pdf[["recency_days", "total_orders", "lifetime_value"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.97
    assert (
        squared_distances[pdf.index, pdf.cluster_no].sum()
        <= 0.35 * (scaled_features**2).to_numpy().sum()
    )


def test_identical_customers_share_a_cluster(spark):
    orders_df = current_orders(
        orders(spark, *(order(f"R{i}", f"C{i}") for i in range(8)))
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    customers.cluster_by_behaviour(orders_df, date(2025, 1, 1)),
                    "cluster_no",
                )
            )
        )
        == 1
    )


def test_recommendation_hit_rate_is_at_least_bestseller_baseline(spark, data_dir):
    purchases_sql = """
        SELECT user_id, lower(trim(product_name, ' ')) AS product, min(created_at) < '2024-10-01' AS known
        FROM db_orders WHERE user_id IS NOT NULL AND product IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""
    purchases_pdf = run_sql(purchases_sql, data_dir).to_pandas()
    train, holdout = (
        purchases_pdf[purchases_pdf.known == is_train]
        .groupby("user_id")["product"]
        .apply(set)
        for is_train in (True, False)
    )
    buyer_counts = (
        purchases_pdf[purchases_pdf.known]["product"].value_counts().to_dict()
    )
    bestsellers = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))

    pdf = (
        queries.product_recommendations(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["user_id", "place"])
    )
    model_recs = pdf.groupby("user_id")["product"].apply(set)
    assert (
        list(pdf.place) == list(range(1, 11)) * len(train)
        and not (pdf.groupby("user_id").score.diff() > 0).any()
    )
    assert all(
        len(model_recs[user] - products) == 10 for user, products in train.items()
    )

    returning_users = holdout.index.intersection(train.index)
    baseline_recs = {
        user: [name for name in bestsellers if name not in train[user]][:10]
        for user in returning_users
    }
    model_hits, baseline_hits = (
        sum(not holdout[user].isdisjoint(recs[user]) for user in returning_users)
        for recs in (model_recs, baseline_recs)
    )
    assert model_hits >= baseline_hits


def test_logistic_regression_fits_small_dataset_without_overconfidence(spark):
    train_df = spark.range(4)
    probability_col = fit_logistic_regression(
        train_df, [F.col("id"), F.lit(1)], F.col("id") > 1
    )
    probs = [
        value
        for _, value in collect_sorted_rows(
            train_df.withColumn("chance", probability_col)
        )
    ]
    assert (
        probs == sorted(set(probs))
        and 0.02 < probs[0] < 0.45
        and 0.55 < probs[-1] < 0.98
    )


def test_cluster_baskets_groups_small_dataset_by_items(spark):
    baskets_df = spark.range(60).selectExpr(
        "id % 20 AS holder", "concat(id % 2, ':', id div 20) AS item"
    )
    assignments = collect_sorted_rows(
        cluster_baskets(baskets_df, 4)
        .selectExpr("holder % 2 AS kind", "taste")
        .distinct()
    )
    assert len(assignments) == len({cluster_id for _, cluster_id in assignments}) == 2


def test_recommends_all_remaining_products_and_excludes_purchased(spark):
    names = [f"pan {i}" for i in range(12)]
    purchases = (
        [(1, name) for name in names]
        + [(2, f" {name.upper()} ") for name in names[3:]]
        + [(None, "x"), (3, None)]
    )
    orders_df = table(
        spark, "db_orders", [purchase(i, *pair) for i, pair in enumerate(purchases)]
    )
    expected = [(2, rank, name) for rank, name in enumerate(names[:3], 1)]
    assert (
        collect_sorted_rows(
            recommend_products(orders_df), "user_id", "place", "product"
        )
        == expected
    )


@pytest.mark.parametrize(
    "model",
    [customers.churn_risk, customers.future_value, revenue_forecast, cancellation_risk],
)
def test_post_cutoff_data_does_not_leak_into_predictions(spark, awkward_data, model):
    orders_df = read_current_orders(spark, awkward_data)
    train_df, holdout_df = (
        orders_df.where((F.col("order_date_only") < CUTOFF) == is_train)
        for is_train in (True, False)
    )
    if model is cancellation_risk:
        perturbed_holdout_df = holdout_df.replace(
            {"DELIVERED": "CANCELLED", "CANCELLED": "DELIVERED"}, subset="status"
        )
    else:
        perturbed_holdout_df = holdout_df.limit(0)
    results = (
        collect_sorted_rows(model(df, CUTOFF))
        for df in (orders_df, train_df.union(perturbed_holdout_df))
    )
    original, perturbed = (
        [(key, prediction) for key, *_, prediction in rows] for rows in results
    )
    assert original and all(
        0 <= prediction < float("inf") for _, prediction in original
    )
    assert original == [
        (key, pytest.approx(prediction)) for key, prediction in perturbed
    ]
