"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.operators.latest import sorted_aggregate
from smeltery.session import rows_per_task
from smeltery.storage.scratch import IterationMaterializer, materialize


def build_star_edges(df: DataFrame, node_column: str, key: Sequence[str]) -> DataFrame:
    """Connect nodes that share a non-null `key` to the smallest node in their group, avoiding all-pairs edges."""
    members = df.select(node_column, *key).dropna()
    hubs = sorted_aggregate(
        members, key, F.min(node_column).alias("hub"), F.max(node_column).alias("last")
    )
    joined = lookup(members, hubs.where(F.col("hub") != F.col("last")), key, "inner")
    return joined.select(F.col(node_column).alias("one"), F.col("hub").alias("other"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected `node` with its `component` (the smallest node id in it) and the component's `size`.

    `input_edges` has the id columns `one` and `other`. Each iteration merges every node into the node with the lowest
    seeded hash among itself and its neighbours. This shrinks any graph, even a long chain, by a constant fraction, so
    the number of iterations is logarithmic in its size. Iteration stops once the remaining edges fit in one task.
    """
    materializer = IterationMaterializer()
    contractions = []
    edges = materializer.materialize(_normalize_edges(input_edges))
    while not contractions or edges.count() > rows_per_task(input_edges.sparkSession):
        leaders = _elect_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        for side in ("one", "other"):
            edges = (
                lookup(edges, leaders.toDF(side, "leader"), [side])
                .withColumn(side, F.col("leader"))
                .drop("leader")
            )
        edges = materializer.materialize(_normalize_edges(edges))

    roots = _union_find_roots(edges)
    for leaders in reversed(contractions):
        resolved = lookup(leaders, roots.toDF("leader", "root"), ["leader"])
        roots = resolved.select("node", F.coalesce("root", "leader").alias("root"))
    roots = materialize(roots)
    components = sorted_aggregate(
        roots, ["root"], F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, ["root"]).drop("root")


def _union_find_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to the `root` of its component using union-find. The graph must fit in one task."""

    def union_find(graph: pa.Table) -> pa.Table:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = node = parents[parents[node]]
            return node

        for src, dst in zip(graph["one"].to_pylist(), graph["other"].to_pylist()):
            low, high = sorted((find_root(src), find_root(dst)))
            parents[high] = low
        nodes = list(parents)
        return pa.table(
            [nodes, list(map(find_root, nodes))], graph.select(["one", "other"]).schema
        )

    return (
        edges.groupBy(F.lit("all"))
        .applyInArrow(union_find, edges.schema)
        .toDF("node", "root")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return edges.where(F.col("one") != F.col("other")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_priority(name: str) -> Column:
        return F.struct(
            F.xxhash64(name, F.lit(seed)).alias("lot"), F.col(name).alias("node")
        )

    min_priority = F.least(build_priority("one"), build_priority("other"))
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"), min_priority.alias("best")
    )
    return materialize(
        sorted_aggregate(candidates, ["node"], F.min("best")["node"].alias("leader"))
    )
