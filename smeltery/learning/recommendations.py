"""Product recommendations for the second shop's users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.analytics.products import get_distinct_purchases
from smeltery.operators.joins import lookup
from smeltery.operators.mixture import cluster_baskets
from smeltery.operators.sequences import build_sequences, sum_before
from smeltery.storage.scratch import materialize

NUM_TASTE_CLUSTERS = 24
# Weight, in users, of the prior that smooths a cluster's purchase rate toward the product's global popularity.
PRIOR_USERS = 20


def recommend_products(
    database_orders: DataFrame, top_n: int = 10, tastes: int = NUM_TASTE_CLUSTERS
) -> DataFrame:
    """Return each user's `top_n` highest-scoring unpurchased products, or all of them if fewer remain.

    Users are grouped into `tastes` clusters by purchase history. A product's `score` is its smoothed purchase rate in
    the user's cluster. Every product is ranked in every cluster, and a user with k purchased products needs only the
    cluster's top k + `top_n` as candidates, so the results are exact without scoring every user-product pair.
    """
    purchases = materialize(get_distinct_purchases(database_orders))
    num_products, num_users = purchases.agg(
        F.count_distinct("item"), F.count_distinct("holder")
    ).first()
    user_clusters = materialize(cluster_baskets(purchases, tastes))

    popularity = purchases.groupBy("item").agg(
        (F.count("*") / num_users).alias("popularity")
    )
    buyer_counts = (
        lookup(purchases, user_clusters, ["holder"])
        .groupBy("taste", "item")
        .agg(F.count("*").alias("buyers"))
    )
    score = (F.coalesce("buyers", F.lit(0)) + PRIOR_USERS * F.col("popularity")) / (
        F.col("members") + PRIOR_USERS
    )
    scores = (
        popularity.withColumn("taste", F.explode(F.lit(list(range(tastes)))))
        .join(buyer_counts, ["taste", "item"], "left")
        .join(
            user_clusters.groupBy("taste").agg(F.count("*").alias("members")), "taste"
        )
        .select("taste", "item", score.alias("score"), (-score).alias("descending"))
    )
    rankings = (
        build_sequences(materialize(scores), ["taste"], ["descending", "item"])
        .measure(rank=sum_before(F.lit(1)))
        .rows
    )

    num_candidates = F.least(F.col("size") + top_n, F.lit(num_products))
    candidate_ranks = user_clusters.withColumn(
        "rank", F.explode(F.sequence(F.lit(0), num_candidates - 1))
    )
    candidates = lookup(candidate_ranks, rankings, ["taste", "rank"])
    recommendation_rank = F.row_number().over(
        Window.partitionBy("holder").orderBy("rank")
    )
    return (
        lookup(candidates, purchases, ["holder", "item"], "left_anti")
        .withColumn("place", recommendation_rank)
        .where(F.col("place") <= top_n)
        .select(
            F.col("holder").alias("user_id"),
            "place",
            F.col("item").alias("product"),
            "score",
        )
    )
