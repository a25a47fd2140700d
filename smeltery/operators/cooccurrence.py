"""Exact co-occurrence counts: the number of holders shared by each pair of items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.storage.scratch import materialize

# Target number of items per tile. Larger baskets are split into tiles to limit the pairs generated in one task.
TILE_ITEMS = 256


def count_cooccurrences(holdings: DataFrame) -> DataFrame:
    """Return holders_a, holders_b and holders_both for each pair item_a < item_b with at least two common holders.

    `holdings` has one row per holder and item. It is read several times, so it should be materialized.

    The largest basket would generate a quadratic number of pairs that no other holder shares. To avoid this, each item
    is removed from the basket of its largest holder, its anchor. A pair with two holders is still generated from the
    smaller basket, and a lookup then checks whether its anchors also hold it.
    """
    basket_sizes = holdings.groupBy("holder").agg(F.count("*").alias("size"))
    item_stats = materialize(
        lookup(holdings, basket_sizes, ["holder"])
        .groupBy("item")
        .agg(
            F.count("*").alias("holders"),
            F.max(F.struct("size", "holder"))["holder"].alias("anchor"),
        )
    )
    non_anchor_holdings = lookup(holdings, item_stats, ["item"]).where(
        F.col("holder") != F.col("anchor")
    )
    pairs = _count_pairs(
        lookup(non_anchor_holdings.select("holder", "item"), basket_sizes, ["holder"])
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns)),
            [f"item_{side}"],
        )
    for side, other_side in ("ab", "ba"):
        key = [f"anchor_{side}", f"item_{other_side}"]
        pairs = lookup(
            pairs,
            holdings.select("holder", "item", F.lit(1)).toDF(*key, f"held_by_{side}"),
            key,
        )
    anchor_b_count = F.when(F.col("anchor_a") != F.col("anchor_b"), F.col("held_by_b"))
    holders_both = (
        F.col("baskets")
        + F.coalesce("held_by_a", F.lit(0))
        + F.coalesce(anchor_b_count, F.lit(0))
    )
    pair_counts = pairs.select(
        "item_a", "item_b", "holders_a", "holders_b", holders_both.alias("holders_both")
    )
    return pair_counts.where(F.col("holders_both") >= 2)


def _count_pairs(holdings: DataFrame) -> DataFrame:
    """Count the `baskets` containing each item pair. Grouping by tile pair spreads a large basket across tasks."""
    n_tiles = F.ceil(F.col("size") / TILE_ITEMS)
    own_tile = F.col("own")
    other_tile = F.col("other")
    low_tile = F.least(own_tile, other_tile)
    high_tile = F.greatest(own_tile, other_tile)
    tile_pairs = (
        holdings.withColumn("own", F.pmod(F.xxhash64("item"), n_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .groupBy("holder", low_tile.alias("low"), high_tile.alias("high"))
        .agg(
            F.collect_list(F.when(own_tile == low_tile, F.col("item"))).alias(
                "low_items"
            ),
            F.collect_list(F.when(own_tile == high_tile, F.col("item"))).alias(
                "high_items"
            ),
        )
    )
    left_item = F.col("one")
    right_item = F.col("another")
    return (
        tile_pairs.withColumn("one", F.explode("low_items"))
        .withColumn("another", F.explode("high_items"))
        .where((F.col("low") != F.col("high")) | (left_item < right_item))
        .groupBy(
            F.least(left_item, right_item).alias("item_a"),
            F.greatest(left_item, right_item).alias("item_b"),
        )
        .agg(F.count("*").alias("baskets"))
    )
