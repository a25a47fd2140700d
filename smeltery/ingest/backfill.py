"""Idempotent backfill of a range of execution dates. An interrupted run neither loses nor duplicates rows."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from smeltery.dates import as_date, date_range
from smeltery.functions.times import is_in_dates
from smeltery.ingest.config import IngestConfig, Target
from smeltery.ingest.job import Digests, extraction, land
from smeltery.session import run_concurrently
from smeltery.storage import files

log = logging.getLogger(__name__)

# Holds one numbered file per step, listing the dates it completed. Readers of the landing folder skip it.
_LEDGER_DIR = "_landed_dates"


def backfill(
    spark: SparkSession,
    config: IngestConfig,
    first: date | str,
    last: date | str,
    *,
    dates_per_step: int | None = None,
) -> list[date]:
    """Ingest the incomplete dates from `first` to `last` and return them.

    A date is complete if its source record count and checksum still match what was landed. A new date is therefore
    ingested whenever it appears, and a late-arriving file triggers a reload of its dates. A date that now has fewer
    source records is skipped with a warning, because its older exports may have been purged.

    By default, one step writes all dates in a single Spark job; `dates_per_step` limits the work lost on interruption.
    Each step overwrites its partitions before it is recorded in the ledger, so an unfinished step is simply rerun.
    """
    if config.target.write_disposition == "merge" or not config.target.partition_column:
        raise ValueError("a backfill needs a partitioned target folder")
    if dates_per_step is not None and dates_per_step < 1:
        raise ValueError("a step must take at least one date")
    target = replace(config.target, write_disposition="replace")
    with extraction(spark, config, *date_range(first, last)) as (
        records,
        counts,
        digests,
        quarantine,
    ):
        pending = _find_pending_dates(digests, read_completed_dates(spark, target))

        def write_batches() -> None:
            batch_size = dates_per_step or len(pending) or 1
            for days in (
                pending[start : start + batch_size]
                for start in range(0, len(pending), batch_size)
            ):
                land(records.where(is_in_dates(target.partition_column, days)), target)
                _record_completed_dates(
                    spark, target, {str(day): digests[day] for day in days}
                )

        # Create the folder so a table can be declared over it even if nothing is written.
        files.make_folder(spark, target.path)
        run_concurrently(spark, write_batches, quarantine)
    log.info(
        "landed %d dates in %s; %d lines are in quarantine",
        len(pending),
        target.path,
        counts.quarantined,
    )
    return pending


def read_completed_dates(spark: SparkSession, target: Target) -> Digests:
    """Return the record count and checksum of each date already backfilled into the target."""
    ledger = files.join(target.path, _LEDGER_DIR)
    entries = (
        json.loads(files.read_text(spark, files.join(ledger, name)))
        for name in files.list_names(spark, ledger)
    )
    return {
        as_date(day): tuple(digest)
        for entry in entries
        for day, digest in entry.items()
    }


def _find_pending_dates(digests: Digests, completed: Digests) -> list[date]:
    pending = []
    for day, digest in sorted(digests.items()):
        if digest[0] < completed.get(day, digest)[0]:
            log.warning(
                "%s keeps its %d records; the source now has only %d",
                day,
                completed[day][0],
                digest[0],
            )
        elif digest != completed.get(day):
            pending.append(day)
    return pending


def _record_completed_dates(
    spark: SparkSession, target: Target, digests: dict[str, tuple[int, int]]
) -> None:
    ledger = files.join(target.path, _LEDGER_DIR)
    name = f"{len(files.list_names(spark, ledger)):010d}_{min(digests)}_{max(digests)}.json"
    files.publish_text(spark, files.join(ledger, name), json.dumps(digests))
