"""As-of join: match each event to the version of its key in effect at the event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import union_by_name
from smeltery.operators.sequences import last_before, build_sequences


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    *,
    event_id: str,
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    `versions` must have one row per key and time, and `event_id` must be unique. Null keys and times never match.
    Both sides are sorted into one sequence per key, which avoids joining each event to every version of its key.
    """
    value_columns = [name for name in versions.columns if name not in key]
    changes = versions.dropna(subset=[*key, version_time]).select(
        *key,
        F.col(version_time).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.struct(*value_columns).alias("_version"),
    )
    timeline = union_by_name(
        [
            events.withColumns({"_time": F.col(event_time), "_is_event": F.lit(True)}),
            changes,
        ]
    )
    matched = build_sequences(timeline, key, ["_time", "_is_event", event_id]).measure(
        _held=last_before(F.col("_version"))
    )
    return matched.rows.where("_is_event").select(*events.columns, "_held.*")
