"""A versioned Parquet table that supports overwrites and upserts with concurrent readers.

Plain Parquet has no MERGE, and a failed overwrite destroys the existing data. Each write therefore goes to a new
folder under `data/` and is committed by a small manifest under `_versions/` that lists the table's current paths.
Until the manifest exists, readers see the previous version, even if the job fails.

Upserts are merge-on-read: each writes only its batch and records it as pending. Pending batches are merged into the
base files once they reach a set fraction of the table's size, which keeps upsert cost proportional to batch size.
"""

from __future__ import annotations

import dataclasses
import json
import posixpath
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.text import quoted_name
from smeltery.operators.bloom import split_by_bloom_filter
from smeltery.operators.joins import having_key, lacking_key, lookup, union_by_name
from smeltery.operators.latest import latest_per_key
from smeltery.session import estimated_bytes, is_small, create_local_dataframe
from smeltery.storage import files
from smeltery.storage.scratch import materialize, scratch_dir, short_lived_scratch

CommitMetadata = Mapping[str, object]

# At MAX_PENDING, pending batches are compacted into one, or merged if they reach this fraction of the base files' size.
MAX_PENDING = 8
SETTLING_SHARE = 0.25

# Number of dates spread across all shuffle partitions: one date each on a cluster, date ranges with fewer partitions.
_DATES_PER_SHUFFLE = 256

# Rows to replace are flagged in bitmasks covering 64 consecutive rows each. Up to this many masks are broadcast.
MAX_BROADCAST_MASKS = 2_000_000
# A row position holds the file index in its high bits and the row index within the file in this many low bits.
_ROW_BITS = 40


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int
    paths: list[str]
    schema: StructType
    notes: dict
    pending: Sequence[str] = ()
    key: Sequence[str] = ()
    recency: Sequence[str] = ()
    # Files of the pending batches merged by this version. Set only if the commit made no other changes.
    settled: Sequence[str] = ()


_EMPTY_VERSION = _Version(0, [], StructType(), {})


class StoredTable:
    """A versioned table at `path` that supports a single writer and any number of concurrent readers.

    `cluster_by` names a date column to cluster rows by. Changes to recent rows then rewrite only recent files, and
    filters on that column benefit from data skipping.

    Every write accepts `notes`, JSON metadata that is committed atomically with the data and carried forward to later
    versions. Jobs record their progress there to make reruns idempotent.

    Folders written by this instance are deleted once the latest `keep_versions` versions no longer reference them, so
    streaming jobs don't fill the disk. Files from earlier runs are never deleted; see `unused_files`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cluster_by: str | None = None,
        keep_versions: int = 100,
    ):
        self.spark = spark
        self.path = path
        self.cluster_by = cluster_by
        self.keep_versions = keep_versions
        self._known = _EMPTY_VERSION
        self._last_needed: dict[files.ManagedFolder, int] = {}

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits so far."""
        return self._current().number

    @property
    def notes(self) -> dict:
        return dict(self._current().notes)

    def exists(self) -> bool:
        return self.version > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes don't affect the result."""
        snapshot = self._current() if version is None else self._load(version)
        if not snapshot.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._rows(snapshot)

    def as_sql(self) -> str:
        """Merge pending upserts and return a Spark SQL query that reads the current rows without this library."""
        self.settle()
        path_glob = files.join(
            files.qualify_path(self.spark, self.path),
            f"{{{','.join(self._current().paths)}}}",
        )
        return f"SELECT * FROM parquet.{quoted_name(path_glob)}"

    def last_appended(self) -> DataFrame:
        """Return the rows from the latest write to an append-only table."""
        snapshot = self._current()
        return self._scan(snapshot.paths[-1:], snapshot.schema)

    def changes_since(self, version: int, columns: Sequence[str]) -> DataFrame:
        """Return the values of `columns` added or removed since `version`, with the net row count change in `copies`.

        If neither that version nor the current one has pending upserts, only the files that differ are read. If all
        writes in between were upserts, only rows that may match the upserted keys are compared.
        """
        old = self._load(version)
        new = self._current()
        keys_df = None
        if old.pending or new.pending:
            removed_df = self._rows(old)
            added_df = self._rows(new)
        else:
            old_files = set(self._files(old))
            new_files = set(self._files(new))
            removed_df = self._scan(sorted(old_files - new_files), old.schema)
            added_df = self._scan(sorted(new_files - old_files), new.schema)
            keys_df = self._upserted_keys(old, new)
        sides = ((added_df, 1), (removed_df, -1))
        signed_df = union_by_name(
            df.select(*columns, F.lit(sign).alias("_sign")) for df, sign in sides
        )
        if keys_df is not None:
            # Both sides use the same Bloom filter, so unchanged rows that pass as false positives cancel out.
            signed_df, _ = split_by_bloom_filter(
                union_by_name(
                    df.withColumn("_sign", F.lit(sign)) for df, sign in sides
                ),
                keys_df,
            )
        net_changes_df = signed_df.groupBy(*columns).agg(F.sum("_sign").alias("copies"))
        return net_changes_df.where(F.col("copies") != 0)

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        *,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `df`. `check` receives the written data and can raise to abort the commit."""
        base = self._current()
        folder = self._write(self._clustered(df), files.COMPACT_CODEC)
        if check:
            check(self._scan([folder], df.schema))
        self._publish(base, notes, paths=[folder], schema=df.schema, pending=[])

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append `df`, creating the table if needed."""
        self.settle()
        base = self._changeable(df.schema)
        self._publish(
            base,
            notes,
            paths=[*base.paths, self._write(self._clustered(df), files.COMPACT_CODEC)],
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        notes: CommitMetadata | None = None,
        *,
        recency: Sequence[str] = (),
    ) -> None:
        """Delete existing rows whose `key` appears in `df`, then insert all of `df`. Null keys never match.

        With `recency`, keep only the latest row per key instead, ordering existing and new rows by those columns. Keys
        must not be null in this mode.
        """
        merge_spec = {"key": list(key), "recency": list(recency)}
        if any(
            getattr(self._current(), name) != columns
            for name, columns in merge_spec.items()
        ):
            self.settle()
        base = self._changeable(df.schema)
        if not base.number:
            self._create(df, key, recency, notes)
            return
        snapshot = self._publish(
            base, notes, pending=[*base.pending, self._write(df)], **merge_spec
        )
        if len(snapshot.pending) >= MAX_PENDING:
            pending_df, base_df = (
                self._scan(paths, snapshot.schema)
                for paths in (snapshot.pending, snapshot.paths)
            )
            if estimated_bytes(pending_df) >= SETTLING_SHARE * estimated_bytes(base_df):
                self.settle()
            else:
                self._publish(
                    snapshot,
                    None,
                    pending=[
                        self._write(
                            self._winners(snapshot, self._scan([], snapshot.schema))
                        )
                    ],
                )

    def settle(self) -> None:
        """Merge pending upserts into the base files that contain their keys, removing the merge-on-read cost."""
        snapshot = self._current()
        if snapshot.pending:
            keys_df = self._scan(snapshot.pending, snapshot.schema).select(
                *snapshot.key
            )
            batch_files = self._files(
                dataclasses.replace(snapshot, paths=snapshot.pending)
            )
            self._rewrite(
                snapshot,
                keys_df,
                lambda matched_df: self._winners(snapshot, matched_df),
                None,
                settled=batch_files,
            )

    def merge(
        self,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Pass the existing rows that match `keys_df` to `merge_fn` and replace them with its result."""
        self._merge(self._measured(keys_df), merge_fn, notes)

    def fold(
        self,
        df: DataFrame,
        key: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Apply `reduce_fn` to the union of `df` and any existing rows with the same keys, replacing those rows."""
        if self.exists():
            df = self._measured(df)
            self._merge(
                df.select(*key),
                lambda matched_df: reduce_fn(matched_df.select(*df.columns).union(df)),
                notes,
            )
        else:
            self.replace(reduce_fn(df), notes)

    def overwrite_keys(
        self, keys_df: DataFrame, df: DataFrame, notes: CommitMetadata | None = None
    ) -> None:
        """Replace rows matching `keys_df` with `df`, creating the table if needed. Keys absent from `df` are deleted."""
        if self.exists():
            self.merge(keys_df, lambda _: df, notes)
        else:
            self.replace(df, notes)

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by many small writes."""
        self.replace(self.read())

    def unused_files(self, keep_versions: int = 1) -> list[str]:
        """List data files unreferenced by the latest `keep_versions` versions, to delete once no reader needs them.

        The result includes uncommitted files from in-progress writes, so call this only while no job is writing.
        """
        latest_version = self.version
        retained_snapshots = map(
            self._load,
            range(latest_version, max(latest_version - max(keep_versions, 1), 0), -1),
        )
        referenced_files = {
            path
            for snapshot in retained_snapshots
            for path in self._files(snapshot, *snapshot.pending)
        }
        all_files = (
            self._files(dataclasses.replace(self._current(), paths=["data/*"]))
            if latest_version
            else []
        )
        return [
            files.join(self.path, path)
            for path in all_files
            if path not in referenced_files
        ]

    def _create(
        self,
        df: DataFrame,
        key: Sequence[str],
        recency: Sequence[str],
        notes: CommitMetadata | None,
    ) -> None:
        """Create the table from its first upsert. Large loads shuffle only possible duplicates for deduplication."""
        if not recency or is_small(df):
            self.replace(latest_per_key(df, key, recency) if recency else df, notes)
            return
        with short_lived_scratch():
            hashed_df = materialize(df, self.spark, files.COMPACT_CODEC).withColumn(
                "_hash", F.xxhash64(*key)
            )
            duplicate_hashes_df = materialize(
                hashed_df.groupBy("_hash")
                .count()
                .where(F.col("count") > 1)
                .select("_hash")
            )
            candidates_df, unique_df = (
                part.drop("_hash")
                for part in split_by_bloom_filter(hashed_df, duplicate_hashes_df)
            )
            self.replace(
                unique_df.union(latest_per_key(candidates_df, key, recency)), notes
            )

    def _upserted_keys(self, old: _Version, new: _Version) -> DataFrame | None:
        """Return the keys upserted between two fully merged versions.

        Return None unless every write in between was an upsert whose batch files are still retained.
        """
        if not 0 < new.number - old.number <= self.keep_versions:
            return None
        rewrites = [
            snapshot
            for snapshot in map(self._load, range(old.number + 1, new.number + 1))
            if not snapshot.pending
        ]
        if not all(
            snapshot.settled and snapshot.key == new.key for snapshot in rewrites
        ):
            return None
        batch_files = [path for snapshot in rewrites for path in snapshot.settled]
        if not all(
            files.exists(self.spark, files.join(self.path, path))
            for path in batch_files
        ):
            return None
        return self._scan(batch_files, new.schema).select(*new.key)

    def _rows(self, snapshot: _Version) -> DataFrame:
        base_df = self._scan(snapshot.paths, snapshot.schema)
        if not snapshot.pending:
            return base_df
        keys_df = self._scan(snapshot.pending, snapshot.schema).select(*snapshot.key)
        candidates_df, unmatched_df = (
            (base_df, base_df.limit(0))
            if is_small(keys_df)
            else split_by_bloom_filter(base_df, keys_df)
        )
        return union_by_name(
            [
                unmatched_df,
                lacking_key(candidates_df, keys_df),
                self._winners(snapshot, having_key(candidates_df, keys_df)),
            ]
        )

    def _winners(self, snapshot: _Version, matched_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in the pending batches, given their base rows in `matched_df`."""
        if snapshot.recency:
            return latest_per_key(
                matched_df.union(self._scan(snapshot.pending, snapshot.schema)),
                snapshot.key,
                snapshot.recency,
            )
        if len(snapshot.pending) == 1:
            return self._scan(snapshot.pending, snapshot.schema)
        batches = enumerate(
            self._scan([folder], snapshot.schema) for folder in snapshot.pending
        )
        pending_df = union_by_name(
            batch.withColumn("_batch", F.lit(index)) for index, batch in batches
        )
        joined_df = lookup(
            pending_df,
            pending_df.groupBy(*snapshot.key).agg(F.max("_batch").alias("_last")),
            snapshot.key,
        )
        return joined_df.where(F.col("_batch") == F.coalesce("_last", "_batch")).drop(
            "_batch", "_last"
        )

    def _merge(
        self,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None,
    ) -> None:
        self.settle()
        self._rewrite(self._current(), keys_df, merge_fn, notes)

    def _rewrite(
        self,
        base: _Version,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None,
        **changes,
    ) -> None:
        matched_df, unmatched_df, unchanged_paths = self._divide(base, keys_df)
        merged_df = merge_fn(matched_df)
        self._require_columns(base, merged_df.schema)
        rewritten_path = self._write(
            unmatched_df.unionByName(self._clustered(merged_df)), files.COMPACT_CODEC
        )
        self._publish(
            base, notes, paths=[*unchanged_paths, rewritten_path], pending=[], **changes
        )

    def _measured(self, batch: DataFrame) -> DataFrame:
        """Materialize `batch` unless both it and the table are small.

        This makes it cheap to reread, and accurate size statistics let Spark broadcast a small key set.
        """
        return (
            batch
            if is_small(self.read()) and is_small(batch)
            else materialize(batch, self.spark)
        )

    def _divide(
        self, snapshot: _Version, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the base rows matching `keys_df`, the unmatched rows in the affected files, and the unchanged paths."""
        if (
            snapshot.paths
            and not is_small(keys_df)
            and not is_small(self._scan(snapshot.paths, snapshot.schema))
        ):
            return self._divide_by_place(snapshot, keys_df)
        affected_paths, unchanged_paths = self._locate(snapshot, keys_df)
        affected_df = self._scan(affected_paths, snapshot.schema)
        return (
            having_key(affected_df, keys_df),
            self._untouched(affected_df, keys_df),
            unchanged_paths,
        )

    def _divide_by_place(
        self, snapshot: _Version, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Split like `_divide`, by row position, for key sets too large to broadcast. Shuffles keys, not full rows."""
        paths = self._files(snapshot)
        file_index_df = create_local_dataframe(
            self.spark,
            list(enumerate(map(posixpath.basename, paths))),
            "_file long, _name string",
        )

        def scan_with_positions(file_paths: Sequence[str]) -> DataFrame:
            metadata_cols = F.col("_metadata.file_name").alias("_name"), F.col(
                "_metadata.row_index"
            ).alias("_row")
            df = (
                self._scan(file_paths, snapshot.schema)
                .select("*", *metadata_cols)
                .join(F.broadcast(file_index_df), "_name")
            )
            position = F.shiftleft("_file", _ROW_BITS) + F.col("_row")
            return df.withColumn("_place", position).drop("_name", "_file", "_row")

        mask_index = F.shiftright("_place", 6)
        row_bit = F.expr("shiftleft(1L, int(_place % 64))")
        candidates_df, _ = split_by_bloom_filter(
            scan_with_positions(paths).select(*keys_df.columns, "_place"), keys_df
        )
        positions_df = having_key(candidates_df, keys_df)
        masks_df = materialize(
            positions_df.groupBy(mask_index.alias("_run")).agg(
                F.bit_or(row_bit).alias("_mask")
            ),
            self.spark,
        )
        mask_counts_by_file = dict(
            masks_df.groupBy(F.shiftright("_run", _ROW_BITS - 6)).count().collect()
        )
        can_broadcast = sum(mask_counts_by_file.values()) <= MAX_BROADCAST_MASKS
        affected_paths = [
            path for index, path in enumerate(paths) if index in mask_counts_by_file
        ]
        unchanged_paths = [
            path for index, path in enumerate(paths) if index not in mask_counts_by_file
        ]

        joined_df = (
            scan_with_positions(affected_paths)
            .withColumn("_run", mask_index)
            .join(F.broadcast(masks_df) if can_broadcast else masks_df, "_run", "left")
        )
        is_match = F.coalesce(F.col("_mask").bitwiseAND(row_bit), F.lit(0)) != 0
        matched_df, unmatched_df = (
            joined_df.where(condition).drop("_run", "_place", "_mask")
            for condition in (is_match, ~is_match)
        )
        return (
            matched_df,
            unmatched_df if can_broadcast else self._clustered(unmatched_df),
            unchanged_paths,
        )

    def _locate(
        self, snapshot: _Version, keys_df: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Split a snapshot's paths into those to rewrite for `keys_df` and those to leave unchanged."""
        base_df = self._scan(snapshot.paths, snapshot.schema)
        if not snapshot.paths or is_small(base_df):
            return snapshot.paths, []
        matched_df = having_key(
            base_df.select(
                *keys_df.columns, F.col("_metadata.file_name").alias("_file")
            ),
            keys_df,
        )
        affected_names = {
            row["_file"] for row in matched_df.select("_file").distinct().collect()
        }
        affected_paths, unchanged_paths = [], []
        for path in self._files(snapshot):
            (
                affected_paths
                if posixpath.basename(path) in affected_names
                else unchanged_paths
            ).append(path)
        return affected_paths, unchanged_paths

    def _files(self, snapshot: _Version, *extra_paths: str) -> list[str]:
        """List a snapshot's base files and the files under `extra_paths`, relative to the table root."""
        uris = self._scan(
            [*snapshot.paths, *extra_paths], snapshot.schema, recursiveFileLookup=True
        ).inputFiles()
        return sorted(uri[uri.rindex("/data/") + 1 :] for uri in uris)

    def _scan(self, paths: Sequence[str], schema: StructType, **options) -> DataFrame:
        with files.batched_listing(self.spark):
            return self.spark.read.schema(schema).parquet(
                *(files.join(self.path, path) for path in paths), **options
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        if self.cluster_by is None or is_small(df):
            return df
        days_per_bucket = max(
            _DATES_PER_SHUFFLE
            // int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            1,
        )
        bucketed_df = df.withColumn(
            "_dates", F.floor(F.unix_date(self.cluster_by) / days_per_bucket)
        )
        return (
            bucketed_df.hint("rebalance", "_dates")
            .drop("_dates")
            .sortWithinPartitions(self.cluster_by)
        )

    def _untouched(self, base_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return rows not matching `keys_df`. Recluster if the keys are too large to broadcast, as the join shuffles."""
        unmatched_df = lacking_key(base_df, keys_df)
        return unmatched_df if is_small(keys_df) else self._clustered(unmatched_df)

    def _write(self, df: DataFrame, codec: str | None = None) -> str:
        folder = files.ManagedFolder(self.spark, files.join(self.path, "data"), "rows")
        self._last_needed[folder] = self._known.number
        df.write.mode("append").parquet(folder.path, compression=codec)
        return files.join("data", folder.name)

    def _changeable(self, schema: StructType) -> _Version:
        """Return the base version for a write, validating `schema` against it if the table exists."""
        base = self._current()
        if not base.number:
            return _Version(0, [], schema, {})
        self._require_columns(base, schema)
        return base

    def _require_columns(self, snapshot: _Version, schema: StructType) -> None:
        expected, actual = (
            {field.simpleString() for field in fields}
            for fields in (snapshot.schema, schema)
        )
        if expected != actual:
            raise ValueError(
                f"the rows differ from {self.path} in the columns {sorted(expected ^ actual)}"
            )

    def _version_file(self, number: int) -> str:
        return files.join(self.path, "_versions", f"{number:010d}.json")

    def _current(self) -> _Version:
        if not self._known.number or files.exists(
            self.spark, self._version_file(self._known.number + 1)
        ):
            manifest_names = files.list_names(
                self.spark, files.join(self.path, "_versions")
            )
            if manifest_names:
                self._known = self._load(int(manifest_names[-1].removesuffix(".json")))
        return self._known

    def _load(self, number: int) -> _Version:
        if not number:
            return _EMPTY_VERSION
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        return _Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _publish(
        self, base: _Version, notes: CommitMetadata | None, **changes
    ) -> _Version:
        changes.setdefault("settled", ())
        snapshot = dataclasses.replace(
            base,
            number=base.number + 1,
            notes={**base.notes, **(notes or {})},
            **changes,
        )
        manifest = {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        files.publish_text(
            self.spark, self._version_file(snapshot.number), json.dumps(manifest)
        )
        self._known = snapshot
        self._retire_own_folders(snapshot)
        return snapshot

    def _retire_own_folders(self, snapshot: _Version) -> None:
        referenced_folders = {
            path.split("/")[1] for path in (*snapshot.paths, *snapshot.pending)
        }
        for folder, last_referenced_version in list(self._last_needed.items()):
            if folder.name in referenced_folders:
                self._last_needed[folder] = snapshot.number
            elif snapshot.number - last_referenced_version >= self.keep_versions:
                folder.remove()
                del self._last_needed[folder]


def create_scratch_table(
    spark: SparkSession, name: str, cluster_by: str | None = None
) -> StoredTable:
    """Create a table in scratch storage."""
    return StoredTable(spark, scratch_dir(spark, name), cluster_by)
