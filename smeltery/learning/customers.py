"""Customer churn prediction, value prediction and clustering, trained on current orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.measures import sum_if
from smeltery.learning.glm import fit_poisson_regression, fit_logistic_regression
from smeltery.storage.scratch import materialize

LOOKBACK_WINDOWS_DAYS = (30, 90, 180)
# Time constant of `recent_pace`: an order's weight decays by a factor of e over this many days.
MEMORY_DAYS = 90
# Weight, in orders, of the prior that smooths a customer's average order value toward the global average.
PRIOR_ORDERS = 2


def churn_risk(orders: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Return each customer's probability at `cutoff` of not ordering within the horizon, and the actual outcome."""
    train_df, scoring_df = _build_train_and_scoring_histories(
        orders, cutoff, horizon_days
    )
    churned = F.col("future_orders") == 0
    probability = fit_logistic_regression(
        train_df, _build_behaviour_features(), churned
    )
    return scoring_df.select(
        "customer_id",
        "recency_days",
        churned.alias("churned"),
        probability.alias("churn_probability"),
    )


def future_value(orders: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Return each customer's revenue before `cutoff`, and their actual and predicted revenue within the horizon.

    The prediction is the expected order count times the customer's smoothed average order value.
    """
    train_df, scoring_df = _build_train_and_scoring_histories(
        orders, cutoff, horizon_days
    )
    expected_orders = fit_poisson_regression(
        train_df, _build_behaviour_features(), F.col("future_orders")
    )
    global_mean = (
        scoring_df.agg(F.try_divide(F.sum("past_value"), F.sum("orders"))).first()[0]
        or 0.0
    )
    smoothed_order_value = (F.col("past_value") + PRIOR_ORDERS * global_mean) / (
        F.col("orders") + PRIOR_ORDERS
    )
    predicted = (expected_orders * smoothed_order_value).alias("predicted_value")
    return scoring_df.select(
        "customer_id",
        "past_value",
        F.col("future_value").alias("actual_value"),
        predicted,
    )


def cluster_by_behaviour(
    orders: DataFrame, as_of: date, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with orders before `as_of` by k-means on standardized log recency, order count and value."""
    rfm_df = materialize(
        orders.where(F.col("order_date_only") < as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date_only")).alias("recency_days"),
            F.count("*").alias("total_orders"),
            F.sum("amount").alias("lifetime_value"),
        )
    )
    log_features = [F.log1p(name) for name in rfm_df.columns[1:]]
    num_customers, *stats = rfm_df.agg(
        F.count("*"), *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if num_customers < 2:
        return rfm_df.withColumn("cluster_no", F.lit(0))
    standardized = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    )
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*standardized)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _build_train_and_scoring_histories(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Aggregate each customer's past and future orders as of one horizon before `cutoff`, and as of `cutoff`.

    The earlier snapshot's label window ends at the cutoff, so training on it leaks no later data.
    """
    age = F.col("age")
    snapshot_dates = F.lit([cutoff - timedelta(horizon_days), cutoff])
    is_past = age > 0
    is_in_horizon = age.between(1 - horizon_days, 0)
    histories = materialize(
        orders.withColumn("seen_from", F.explode(snapshot_dates))
        .withColumn("age", F.datediff("seen_from", "order_date_only"))
        .groupBy("seen_from", "customer_id")
        .agg(
            F.count_if(is_past).alias("orders"),
            F.min(F.when(is_past, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            *(
                F.count_if(age.between(1, days)).alias(f"orders_{days}")
                for days in LOOKBACK_WINDOWS_DAYS
            ),
            sum_if(is_past, F.exp(-age / MEMORY_DAYS)).alias("recent_pace"),
            sum_if(is_past, "amount").alias("past_value"),
            F.count_if(is_in_horizon).alias("future_orders"),
            sum_if(is_in_horizon, "amount").alias("future_value"),
        )
        .where(F.col("orders") > 0)
    )
    return histories.where(F.col("seen_from") < cutoff), histories.where(
        F.col("seen_from") == cutoff
    )


def _build_behaviour_features() -> list[Column]:
    """Build order history features, using logs and ratios to limit the influence of large accounts and old dates."""
    numeric_cols = (
        "recency_days",
        "tenure_days",
        "orders",
        *(f"orders_{days}" for days in LOOKBACK_WINDOWS_DAYS),
    )
    inactivity_ratio = F.col("recency_days") / F.col("tenure_days")
    return [
        *map(F.log1p, numeric_cols),
        F.log(F.col("recent_pace") + 0.01),
        inactivity_ratio,
        F.col("orders") == 1,
    ]
