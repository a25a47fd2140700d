"""Markov chain absorption probabilities from observed transition counts."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import having_key, lacking_key, lookup, union_by_name
from smeltery.session import create_local_dataframe
from smeltery.storage.scratch import materialize


def absorption_probabilities(
    transitions: DataFrame,
    absorbing_states: Mapping[str, str],
    max_dense_transitions: int = 2000,
) -> DataFrame:
    """Compute the probability that each source or absorbing `state` eventually reaches each absorbing state.

    `transitions` has one row per pair of the string columns state and next_state, with a positive weight in `moves`.
    `absorbing_states` maps output column names to states, whose outgoing transitions are ignored. A chain of up to
    `max_dense_transitions` rows is solved as one linear system. A larger one, such as free-text states produce, is
    first reduced on the cluster by state elimination, which preserves the remaining states' probabilities. Those of
    the eliminated states are then back-substituted from their successors.
    """
    spark = transitions.sparkSession
    weighted = transitions.select(
        "state", "next_state", F.col("moves").cast("double").alias("weight")
    )
    chain = weighted.where(
        (F.col("state") != F.col("next_state"))
        & ~F.col("state").isin(list(absorbing_states.values()))
    )
    eliminated = []
    for iteration in count():
        local_chain = chain.limit(max_dense_transitions + 1).toPandas()
        if len(local_chain) <= max_dense_transitions:
            break
        outgoing = materialize(
            _transition_probabilities(
                having_key(chain, _select_independent_states(chain, iteration))
            )
        )
        eliminated.append(outgoing)
        chain = materialize(_eliminate_states(chain, outgoing))

    schema = ", ".join(
        ["state string", *(f"{name} double" for name in absorbing_states)]
    )
    probs = create_local_dataframe(
        spark, _solve_absorption(local_chain, list(absorbing_states.values())), schema
    )
    for outgoing in reversed(eliminated):
        successors = lookup(
            outgoing, probs.withColumnRenamed("state", "next_state"), ["next_state"]
        ).fillna(0.0)
        means = (
            F.least(F.sum(F.col("share") * F.col(name)), F.lit(1.0)).alias(name)
            for name in absorbing_states
        )
        probs = materialize(
            union_by_name([probs, successors.groupBy("state").agg(*means)])
        )
    # A state whose only transitions formed a cycle has been dropped by now, and reaches no absorbing state.
    missing_states = lacking_key(
        transitions.select("state").distinct(), probs.select("state")
    )
    return union_by_name([probs, missing_states]).fillna(0.0)


def _transition_probabilities(chain: DataFrame) -> DataFrame:
    totals = chain.groupBy("state").agg(F.sum("weight").alias("total"))
    probability = F.col("weight") / F.col("total")
    return lookup(chain, totals, ["state"]).select(
        "state", "next_state", probability.alias("share")
    )


def _select_independent_states(chain: DataFrame, seed: int) -> DataFrame:
    """Select an independent set: source states with lower degree than any adjacent source, ties broken by hash."""
    forward = chain.select(
        "state", F.col("next_state").alias("neighbour"), F.lit(True).alias("leaves")
    )
    backward = chain.select(
        F.col("next_state").alias("state"),
        F.col("state").alias("neighbour"),
        F.lit(False),
    )
    edges = forward.union(backward)
    cost = F.struct(
        F.count("*").alias("links"),
        F.xxhash64("state", F.lit(seed)).alias("lot"),
        "state",
    )
    costs = (
        edges.groupBy("state")
        .agg(cost.alias("cost"), F.max("leaves").alias("moves"))
        .where("moves")
        .drop("moves")
    )
    neighbour_costs = lookup(
        edges, costs.toDF("neighbour", "rival"), ["neighbour"], "inner"
    )
    excluded = lookup(neighbour_costs, costs, ["state"], "inner").where(
        F.col("rival") < F.col("cost")
    )
    return lacking_key(costs.select("state"), excluded.select("state"))


def _eliminate_states(chain: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Remove the source states of `outgoing`, redirecting their incoming transitions to their successors."""
    redirects = outgoing.select(
        F.col("state").alias("next_state"), F.col("next_state").alias("beyond"), "share"
    )
    return (
        lacking_key(chain, outgoing.select("state"))
        .join(redirects, "next_state", "left")
        .groupBy("state", F.coalesce("beyond", "next_state").alias("next_state"))
        .agg(F.sum(F.col("weight") * F.coalesce("share", F.lit(1.0))).alias("weight"))
        .where(F.col("state") != F.col("next_state"))
    )


def _solve_absorption(chain: pd.DataFrame, absorbing_states: list[str]) -> list[tuple]:
    states = pd.Index(
        list(dict.fromkeys([*absorbing_states, *chain["state"], *chain["next_state"]]))
    )
    transition_matrix = np.zeros((len(states), len(states)))
    transition_probs = chain["weight"] / chain.groupby("state")["weight"].transform(
        "sum"
    )
    transition_matrix[
        states.get_indexer(chain["state"]), states.get_indexer(chain["next_state"])
    ] = transition_probs
    probs = np.zeros((len(states), len(absorbing_states)))
    for target in range(len(absorbing_states)):
        # Excluding states that cannot reach the target keeps their probability exactly 0 and the system nonsingular.
        is_target = np.arange(len(states)) == target
        can_reach, frontier = is_target.copy(), is_target
        while frontier.any():
            frontier = transition_matrix[:, frontier].any(axis=1) & ~can_reach
            can_reach |= frontier
        system = (
            np.eye(can_reach.sum()) - transition_matrix[np.ix_(can_reach, can_reach)]
        )
        probs[can_reach, target] = np.linalg.solve(
            system, is_target[can_reach].astype(float)
        )
    output_states = {*absorbing_states, *chain["state"]}
    return [
        (state, *row)
        for state, row in zip(states, probs.clip(0, 1).tolist())
        if state in output_states
    ]
