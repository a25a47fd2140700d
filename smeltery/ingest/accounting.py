"""Ingest whole CSV files for all dates and reconcile counts: every record is landed or quarantined with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.parsing import (
    leading_day,
    parse_timestamp,
    parse_zoned_timestamp,
)
from smeltery.functions.text import quoted_name
from smeltery.ingest.job import (
    QUARANTINE_DIR,
    TIMESTAMP_COLUMNS,
    IngestionCounts,
    with_timestamps,
)
from smeltery.operators.joins import having_key, lacking_key, union_by_name
from smeltery.session import run_concurrently
from smeltery.sources.csv_exports import parse_lines
from smeltery.sources.csv_files import parse_archive_records, read_folder_records
from smeltery.storage import files
from smeltery.storage.scratch import materialize, short_lived_scratch

LANDED = "landed"

_RECORD_KEY = ("file_name", "record_no")
_RESERVED_COLUMNS = {*_RECORD_KEY, "part", "outcome", "csv_header", "content", "dt"}
_QUARANTINE_SCHEMA = "file_name string, record_no long, part long, outcome string, csv_header string, content binary"


class ReconciliationError(RuntimeError):
    """Raised when the landed and quarantined record counts don't add up to the number of records read."""


@dataclass(frozen=True)
class ReconciledLanding:
    """A landing folder at `path` that stores each record's `columns` with its source file name and record number.

    Records are partitioned by the date in the first token of `date_column`. With `zoned_timestamps`, timestamps may
    omit seconds and end in Z or an offset such as +01:00. Already stored records are skipped, so an interrupted run
    is safe to retry; a corrected file therefore needs a new name.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str]
    date_column: str = "created_at"
    zoned_timestamps: bool = False

    def __post_init__(self) -> None:
        if conflicts := sorted(
            _RESERVED_COLUMNS.intersection(map(str.lower, self.columns))
        ):
            raise ValueError(
                f"the columns {conflicts} are added by the job and cannot be taken from the files"
            )

    def take_archive(self, archive: DataFrame) -> IngestionCounts:
        """Ingest files stored as rows of file_name, file_encoding and file_bytes."""
        return self._take(parse_archive_records(archive, self.date_column))

    def take_folder(self, source_path: str, encoding: str = "utf-8") -> IngestionCounts:
        """Ingest the files under `source_path`, regardless of their size."""
        with short_lived_scratch():
            return self._take(
                read_folder_records(self.spark, source_path, encoding, self.date_column)
            )

    def landed(self) -> DataFrame:
        dtypes = {
            name: "timestamp_ntz" if name in TIMESTAMP_COLUMNS else "string"
            for name in self.columns
        }
        fields = "".join(
            f"{quoted_name(name)} {dtype}, " for name, dtype in dtypes.items()
        )
        return self._read(
            self.path, f"file_name string, record_no long, {fields}dt date"
        )

    def quarantined(self) -> DataFrame:
        """Return the `outcome` and `content` of rejected records (with headers) and unusable files (as record 0)."""
        return self._read(self._quarantine, _QUARANTINE_SCHEMA)

    def account(self) -> DataFrame:
        """Return one row per stored record or unusable file, with its `outcome` and, if 'landed', its values."""
        landed = self.landed().withColumn("outcome", F.lit(LANDED))
        rejected = (
            self.quarantined().where(F.col("part") == 0).select(*_RECORD_KEY, "outcome")
        )
        return union_by_name([rejected, landed])

    @property
    def _quarantine(self) -> str:
        return files.join(self.path, QUARANTINE_DIR, "files")

    def _read(self, folder: str, schema: str) -> DataFrame:
        with files.batched_listing(self.spark):
            return self.spark.read.schema(schema).parquet(
                *([folder] if files.exists(self.spark, folder) else [])
            )

    def _take(self, records: DataFrame) -> IngestionCounts:
        is_landed = F.col("outcome") == LANDED
        with short_lived_scratch():
            classified = materialize(self._judged(records))
            new_valid = _filter_new_rows(
                self.landed(), classified.where(is_landed), _RECORD_KEY
            )
            new_rejected = _filter_new_rows(
                self.quarantined(), classified.where(~is_landed), [*_RECORD_KEY, "part"]
            )
            read_count, *_ = run_concurrently(
                self.spark,
                classified.where(F.col("part") == 0).count,
                partial(
                    files.partitioned(new_valid, "dt").parquet, self.path, "append"
                ),
                partial(new_rejected.write.parquet, self._quarantine, "append"),
            )
            stored = having_key(self.account(), classified.select("file_name"))
            landed, quarantined = stored.agg(
                F.count_if(is_landed), F.count_if(~is_landed)
            ).first()
        if landed + quarantined != read_count:
            raise ReconciliationError(
                f"{read_count} records were read, but {self.path} holds {landed + quarantined}"
            )
        return IngestionCounts(landed, quarantined, other_dates=0)

    def _judged(self, records: DataFrame) -> DataFrame:
        parsed = parse_lines(
            records, list(dict.fromkeys([*self.columns, self.date_column]))
        )
        dated = parsed.withColumn("dt", leading_day(F.col("record")[self.date_column]))
        reject_reason = F.when(F.isnotnull("reason"), "wrong_field_count").when(
            F.isnull("dt"), "no_date"
        )
        classified = dated.withColumn(
            "outcome", F.coalesce("fault", reject_reason, F.lit(LANDED))
        )
        content = F.coalesce("content", F.col("csv_line").cast("binary"))
        raw_fields = {"csv_header": F.col("csv_header"), "content": content}
        reject_cols = (
            F.when(F.col("outcome") != LANDED, value).alias(name)
            for name, value in raw_fields.items()
        )
        data_cols = (F.col("record")[name].alias(name) for name in self.columns)
        parse = (
            partial(parse_zoned_timestamp, short_offsets=False)
            if self.zoned_timestamps
            else parse_timestamp
        )
        return with_timestamps(
            classified.select(
                *_RECORD_KEY, "part", "outcome", *reject_cols, *data_cols, "dt"
            ),
            parse,
        )


def _filter_new_rows(
    existing: DataFrame, incoming: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows whose key is not in `existing`, projected to the columns of `existing`."""
    incoming = incoming.select(*map(quoted_name, existing.columns))
    return (
        incoming
        if existing.isEmpty()
        else lacking_key(incoming, existing.select(*key_columns))
    )
