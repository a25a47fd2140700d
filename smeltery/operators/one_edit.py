"""Find string pairs at edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import having_key
from smeltery.storage.scratch import materialize

# Segments per string in the blocking pass. More segments make that pass costlier but leave fewer candidates to match.
NUM_SEGMENTS = 4


def find_one_edit_pairs(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return all pairs `<text_col>_a` < `<text_col>_b` per group at a Levenshtein distance of one code point.

    Each string is indexed by itself and by its single-character deletions. For a substitution, two deletions at the
    same position match; for an insertion, a deletion matches a full string. The join therefore yields only true pairs,
    regardless of group size, and the edit distance is computed only to rule out hash collisions.
    """
    candidates = _find_candidates_by_segment(
        df.select(*group_cols, text_col).dropna(), group_cols, text_col
    )
    strings = materialize(candidates.withColumn("_id", F.monotonically_increasing_id()))

    position = F.col("_place")
    variant = F.when(position == 0, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), position, 1)
    )
    variant_index = strings.withColumn("_place", F.explode("_places")).select(
        "_id", F.xxhash64(*group_cols, variant).alias("_variant"), position
    )
    probes = variant_index.where(position > 0).select(
        F.col("_id").alias("_other_id"),
        "_variant",
        F.explode(F.array(position, F.lit(0))).alias("_place"),
    )
    other_strings = strings.select("_id", F.struct(*group_cols), text_col).toDF(
        "_other_id", "_group", "_other"
    )
    # Spark's size estimate ignores the explode, so without the hint it would broadcast all the deletion variants.
    return materialize(
        probes.join(variant_index.hint("merge"), ["_variant", "_place"])
        .where(F.col("_id") != F.col("_other_id"))
        .join(strings, "_id")
        .join(other_strings, "_other_id")
        .where(
            (F.struct(*group_cols) == F.col("_group"))
            & (F.levenshtein(text_col, "_other", 1) == 1)
        )
        .select(
            *group_cols,
            F.least(text_col, "_other").alias(f"{text_col}_a"),
            F.greatest(text_col, "_other").alias(f"{text_col}_b"),
        )
        .distinct()
    )


def _find_candidates_by_segment(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return strings that match another in their group on all but one segment, with deletion positions in `_places`.

    A single edit falls within one segment of the longer string, so no pair is missed. To match that string, the
    shorter one is also segmented as if it were one character longer. Position 0 means no deletion.
    """
    length = F.col("_length")
    segment = F.col("_stretch")
    start, end = (
        F.floor(length * boundary / NUM_SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    segmented = (
        df.withColumns(
            {"_text": F.xxhash64(text_col), "_group": F.xxhash64(F.lit(0), *group_cols)}
        )
        .select(
            "*",
            F.posexplode(F.array(F.length(text_col), F.length(text_col) + 1)).alias(
                "_padding", "_length"
            ),
        )
        .withColumn("_stretch", F.explode(F.lit(list(range(NUM_SEGMENTS)))))
        .withColumn(
            "_outline",
            F.xxhash64(
                "_group",
                length,
                segment,
                F.left(text_col, start),
                F.right(text_col, length - end),
            ),
        )
    )
    is_unpadded = F.col("_padding") == 0
    is_candidate = (F.min("_text") != F.max("_text")) & F.bool_or(is_unpadded)
    candidate_keys = (
        segmented.groupBy("_outline")
        .agg(is_candidate.alias("_promising"))
        .where("_promising")
    )
    positions = F.sequence(
        F.min(F.when(is_unpadded, start + 1)), F.max(F.when(is_unpadded, end))
    )
    return (
        having_key(segmented, materialize(candidate_keys.select("_outline")))
        .groupBy(*group_cols, text_col)
        .agg(F.coalesce(F.array_append(positions, 0), F.lit([0])).alias("_places"))
    )
