"""Basket clustering with a multinomial mixture model, fitted by expectation maximization (EM)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.columns import with_columns_evaluated_once
from smeltery.operators.joins import lookup
from smeltery.storage.scratch import IterationMaterializer

# Smoothing prior: the total pseudocount per cluster, distributed across items by their overall frequency.
PRIOR_PSEUDOCOUNT = 50.0


def cluster_baskets(
    basket_items: DataFrame, num_clusters: int, tolerance: float = 2e-3, seed: int = 1
) -> DataFrame:
    """Return each `holder` with its most likely cluster (`taste`, 0 to `num_clusters` - 1) and its basket `size`.

    `basket_items` has one row per holder and item. The model is a DataFrame with one row per item, so each iteration
    takes two joins and two aggregations, regardless of catalog or basket size. Iteration stops once the relative
    improvement in log-likelihood falls below `tolerance`.
    """
    if num_clusters < 1 or tolerance <= 0:
        raise ValueError(
            "there must be at least one group, and the tolerance must be positive"
        )
    cluster_cols = [f"group_{i}" for i in range(num_clusters)]
    materializer = IterationMaterializer()
    random_scores = (
        (F.xxhash64("item", F.lit(name), F.lit(seed)) / 2**62).alias(name)
        for name in cluster_cols
    )
    memberships = _compute_responsibilities(
        basket_items.select("holder", *random_scores), dict.fromkeys(cluster_cols, 0.0)
    )
    log_likelihood = None
    memberships = materializer.materialize(
        memberships.withColumn("likelihood", F.lit(-math.inf))
    )
    while True:
        cluster_sums = (
            F.struct(F.sum(name), F.sum(F.col(name) * F.col("size"))).alias(name)
            for name in cluster_cols
        )
        totals = memberships.agg(
            F.count("*"), F.sum("size"), F.sum("likelihood"), *cluster_sums
        ).first()
        (num_baskets, total_items, log_likelihood), prev_log_likelihood = (
            totals[:3],
            log_likelihood,
        )
        if (
            not num_baskets
            or prev_log_likelihood is not None
            and log_likelihood - prev_log_likelihood <= tolerance * (1 - log_likelihood)
        ):
            probabilities = F.array(*cluster_cols)
            cluster_id = (
                F.array_position(probabilities, F.array_max(probabilities)) - 1
            ).cast("int")
            return memberships.select("holder", cluster_id.alias("taste"), "size")

        prior = PRIOR_PSEUDOCOUNT * F.count("*") / total_items
        item_log_probs = (
            F.log((F.sum(name) + prior) / (totals[name][1] + PRIOR_PSEUDOCOUNT)).alias(
                name
            )
            for name in cluster_cols
        )
        model = (
            lookup(basket_items, memberships, ["holder"])
            .groupBy("item")
            .agg(*item_log_probs)
        )
        log_weights = {
            name: math.log((totals[name][0] + 1) / (num_baskets + num_clusters))
            for name in cluster_cols
        }
        memberships = materializer.materialize(
            _compute_responsibilities(
                lookup(basket_items, model, ["item"]), log_weights
            )
        )


def _compute_responsibilities(
    scored_items: DataFrame, log_weights: dict[str, float]
) -> DataFrame:
    """E-step: return each holder's basket `size`, log-`likelihood` and one probability column per cluster."""
    scores = (
        (F.sum(name) + log_weight).alias(name)
        for name, log_weight in log_weights.items()
    )
    baskets = scored_items.groupBy("holder").agg(F.count("*").alias("size"), *scores)
    baskets = with_columns_evaluated_once(
        baskets, best=F.array_max(F.array(*log_weights))
    )
    sum_exp = sum(F.exp(F.col(name) - F.col("best")) for name in log_weights)
    baskets = with_columns_evaluated_once(
        baskets, likelihood=F.col("best") + F.log(sum_exp)
    )
    return baskets.withColumns(
        {name: F.exp(F.col(name) - F.col("likelihood")) for name in log_weights}
    ).drop("best")
