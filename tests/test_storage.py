"""Tests for stored tables, scratch directories and session helpers."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smeltery.operators import bloom
from smeltery.session import (
    BROADCAST_LIMIT,
    run_concurrently,
    is_small,
    create_local_dataframe,
    scoped_settings,
)
from smeltery.storage import files
from smeltery.storage import table as stored_tables
from smeltery.storage.scratch import materialize, scratch_dir, short_lived_scratch
from smeltery.storage.table import StoredTable
from tests.compare import collect_sorted_rows
from tests.faults import (
    INJECTED_FAILURE_MESSAGE,
    failing_when_read,
    stops_before_publishing,
)


@pytest.fixture
def table(any_spark, tmp_path) -> StoredTable:
    return StoredTable(any_spark, str(tmp_path / "data" / "a table"))


def create_key_value_df(table: StoredTable, *rows: tuple):
    return create_local_dataframe(table.spark, rows, "key int, value string").coalesce(
        1
    )


def test_upsert_replaces_all_rows_for_matching_keys_and_preserves_others(table):
    table.upsert(
        create_key_value_df(table, (1, "a"), (2, "b"), (2, "c"), (None, "d")), ["key"]
    )
    table.upsert(
        create_key_value_df(table, (2, "x"), (3, "y"), (3, "y"), (None, "z")), ["key"]
    )
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (None, "z"),
        (1, "a"),
        (2, "x"),
        (3, "y"),
        (3, "y"),
    ]
    assert collect_sorted_rows(table.changes_since(1, ["value"])) == [
        ("b", -1),
        ("c", -1),
        ("x", 1),
        ("y", 2),
        ("z", 1),
    ]


def test_overwrite_keys_deletes_keys_without_replacement_rows(table):
    table.replace(create_key_value_df(table, (1, "a"), (2, "b"), (3, "c")))
    table.overwrite_keys(
        create_key_value_df(table, (1, ""), (2, "")).select("key"),
        create_key_value_df(table, (2, "x")),
    )
    assert collect_sorted_rows(table.read()) == [(2, "x"), (3, "c")]


def test_large_table_rewrites_only_files_with_changed_keys(spark_at_scale, tmp_path):
    table = StoredTable(spark_at_scale, str(tmp_path))
    for key in (0, 10, 20):
        table.append(create_key_value_df(table, (key, "old"), (key + 1, "old")))
    original_files = set(table.read().inputFiles())
    max_value = F.max("value").alias("value")
    table.fold(
        create_key_value_df(table, (10, "recent")),
        ["key"],
        lambda df: df.groupBy("key").agg(max_value),
    )
    assert len(original_files - set(table.read().inputFiles())) == 1
    assert collect_sorted_rows(table.read().where("key in (10, 11)")) == [
        (10, "recent"),
        (11, "old"),
    ]


def test_merge_preserves_date_clustering_after_shuffle(spark_at_scale, tmp_path):
    table = StoredTable(spark_at_scale, str(tmp_path), cluster_by="day")
    df = spark_at_scale.range(4000).withColumn(
        "day", F.date_from_unix_date((F.col("id") / 4).cast("int"))
    )
    with scoped_settings(
        spark_at_scale, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        table.replace(df)
        table.overwrite_keys(df.where("id % 100 = 0").select("id"), df.limit(0))
    day_files_df = table.read().select("day", "_metadata.file_name").distinct()
    assert (
        day_files_df.count() == 1000
        and day_files_df.select("file_name").distinct().count() > 1
    )


def test_failed_or_interrupted_write_preserves_previous_version(table):
    table.replace(create_key_value_df(table, (1, "a")), {"load": 1})
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(
            failing_when_read(create_key_value_df(table, (2, "b"))), {"load": 2}
        )
    with stops_before_publishing(table.path):
        table.upsert(create_key_value_df(table, (1, "b")), ["key"], {"load": 3})
    reopened = StoredTable(table.spark, table.path)
    assert (collect_sorted_rows(reopened.read()), reopened.notes) == (
        [(1, "a")],
        {"load": 1},
    )


def test_readers_keep_snapshot_when_table_is_rebuilt_from_itself(table):
    table.replace(create_key_value_df(table, (1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.upper("value")))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(1))
        == [(1, "a")]
    )
    assert collect_sorted_rows(table.read()) == [(1, "A")]


def test_concurrent_write_conflict_fails_later_commit(table):
    concurrent_writer = StoredTable(table.spark, table.path)
    with pytest.raises(FileExistsError):
        table.replace(
            create_key_value_df(table, (1, "slow")),
            check=lambda _: concurrent_writer.replace(
                create_key_value_df(table, (1, "quick"))
            ),
        )
    assert collect_sorted_rows(table.read()) == [(1, "quick")]


def test_missing_table_and_schema_mismatch_raise_errors(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(table))
    with pytest.raises(ValueError, match="value:string"):
        table.append(create_key_value_df(table).drop("value"))


def test_reads_match_before_and_after_pending_upserts_are_merged(table, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_PENDING", 3)
    monkeypatch.setattr(stored_tables, "SETTLING_SHARE", 100)
    table.replace(create_key_value_df(table, (0, "kept"), (1, "first")))
    for batch in (
        [(1, "a"), (2, "a"), (None, "a")],
        [(2, "b"), (2, "b"), (3, "b")],
        [(None, "c")],
        [(3, "d")],
    ):
        table.upsert(create_key_value_df(table, *batch), ["key"])
    pre_merge_version = table.version
    table.append(create_key_value_df(table))
    expected = [
        (None, "a"),
        (None, "c"),
        (0, "kept"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "d"),
    ]
    assert (
        collect_sorted_rows(table.read(pre_merge_version))
        == collect_sorted_rows(table.read())
        == expected
    )


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_upsert_writes_only_its_batch_without_reading_existing_files(
    spark, tmp_path, size
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        spark.range(size).select(
            F.col("id").cast("int").alias("key"), F.lit("m").alias("value")
        )
    )
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }
    # Corrupt the existing files so the upsert fails if it opens them.
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    table.upsert(
        create_key_value_df(table, (1, "z"), (2, "a"), (-1, "a")),
        ["key"],
        recency=["value"],
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - set(original_contents)
        )
        == 3
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted_rows(table.read().where("key < 3")) == [
        (-1, "a"),
        (0, "m"),
        (1, "z"),
        (2, "m"),
    ]


def test_retention_deletes_only_expired_directories_from_current_run(spark, tmp_path):
    previous_writer, table = (
        StoredTable(spark, str(tmp_path), keep_versions=2) for _ in range(2)
    )
    previous_writer.replace(create_key_value_df(table, (0, "a")))
    for key in range(1, 5):
        table.replace(create_key_value_df(table, (key, "a")))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/data/*"), "key") == [
        (0,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(table.read(table.version - 1), "key") == [(3,)]


def test_unused_files_lists_files_replaced_by_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(create_key_value_df(table, (1, "a")))
    table.upsert(create_key_value_df(table, (2, "b")), ["key"])
    assert table.unused_files() == []
    original_files = sorted(map(str, tmp_path.rglob("*.parquet")))
    table.compact()
    assert (table.unused_files(), table.unused_files(keep_versions=2)) == (
        original_files,
        [],
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_directories(spark):
    persistent_dir = Path(scratch_dir(spark, "lasting"))
    with short_lived_scratch():
        scoped_dirs = run_concurrently(
            spark, *[partial(scratch_dir, spark, "passing")] * 2
        )
        assert all(Path(path).exists() for path in scoped_dirs)
    assert persistent_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert persistent_dir.exists() and not any(
        Path(path).exists() for path in scoped_dirs
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(cluster_session, "rows")


@pytest.mark.parametrize(
    ("limit", "small"),
    [("10MB", True), ("1g", True), ("1k", False), ("9b", False), (-1, False)],
)
def test_is_small_uses_broadcast_threshold(spark, limit, small):
    df = materialize(spark.range(10_000))
    with scoped_settings(spark, {BROADCAST_LIMIT: limit}):
        assert is_small(df) is small


def test_settings_are_restored_after_concurrent_overrides(spark):
    def toggle_batched_listing() -> None:
        for _ in range(20):
            with files.batched_listing(spark):
                continue

    run_concurrently(spark, *[toggle_batched_listing] * 4)
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )


@pytest.mark.parametrize("masks", [1000, 0])
def test_merging_upserts_shuffles_unchanged_rows_only_above_broadcast_mask_limit(
    spark_at_scale, tmp_path, monkeypatch, masks
):
    monkeypatch.setattr(stored_tables, "MAX_BROADCAST_MASKS", masks)
    table = StoredTable(spark_at_scale, str(tmp_path))
    changed_keys = (0, 63, 64, 127, 199, 500)
    table.replace(
        create_key_value_df(table, *((key, "old") for key in (*range(200), None, 63)))
    )
    table.upsert(
        create_key_value_df(table, *((key, "new") for key in changed_keys)), ["key"]
    )
    table.settle()
    unchanged_keys = [row.key for row in table.read().where("value = 'old'").collect()]
    expected = [*(key for key in range(200) if key not in changed_keys), None]
    assert (
        unchanged_keys if masks else sorted(unchanged_keys, key=expected.index)
    ) == expected
    assert collect_sorted_rows(table.read().where("value = 'new'"), "key") == [
        (key,) for key in changed_keys
    ]


@pytest.mark.parametrize("words", [bloom.MAX_SCREEN_WORDS, 1])
def test_upserts_and_changes_are_exact_regardless_of_bloom_filter_saturation(
    spark_at_scale, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(bloom, "MAX_SCREEN_WORDS", words)
    table = StoredTable(spark_at_scale, str(tmp_path))
    initial_rows = [
        *((key, "a") for key in range(200)),
        *((key, "b") for key in range(20)),
    ]
    table.upsert(create_key_value_df(table, *initial_rows), ["key"], recency=["value"])
    table.upsert(
        create_key_value_df(table, *((key, "c") for key in (*range(10, 30), None))),
        ["key"],
    )
    table.settle()
    for version in (2, 3):
        assert collect_sorted_rows(table.read(version).groupBy("value").count()) == [
            ("a", 170),
            ("b", 10),
            ("c", 21),
        ]
    assert collect_sorted_rows(table.changes_since(1, ["value"])) == [
        ("a", -10),
        ("b", -10),
        ("c", 21),
    ]


def test_changes_since_includes_other_writes_between_upserts(table):
    table.replace(create_key_value_df(table, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(create_key_value_df(table, (1, "x")), ["key"])
    table.overwrite_keys(
        create_key_value_df(table, (2, "")).select("key"), create_key_value_df(table)
    )
    table.upsert(create_key_value_df(table, (4, "y")), ["key"])
    table.settle()
    assert collect_sorted_rows(table.changes_since(1, ["value"])) == [
        ("a", -1),
        ("b", -1),
        ("x", 1),
        ("y", 1),
    ]


def test_changes_since_works_after_upsert_batches_expire(spark_at_scale, tmp_path):
    table = StoredTable(spark_at_scale, str(tmp_path), keep_versions=1)
    table.replace(create_key_value_df(table, (1, "a")))
    table.upsert(create_key_value_df(table, (2, "b")), ["key"])
    table.settle()
    assert collect_sorted_rows(
        StoredTable(spark_at_scale, table.path).changes_since(1, ["value"])
    ) == [("b", 1)]
