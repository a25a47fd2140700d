"""Tests for ingesting CSV exports and Parquet dumps. The exports, corrupt lines and all credentials are synthetic."""

import csv
import io
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smeltery.ingest import landing, queries
from smeltery.storage import files
from tests.compare import collect_sorted_rows, run_sql
from tests.faults import INJECTED_FAILURE_MESSAGE
from tests.rows import DAY, order, orders

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "landed"


def landed(spark, landing_dir: Path, *columns: str) -> list[tuple]:
    return collect_sorted_rows(spark.read.parquet(str(landing_dir)), *columns)


def test_compaction_deduplicates_rows_within_each_partition(spark, awkward_data):
    sql = "SELECT dt, count(*) AS a, count(DISTINCT r) AS b, a - b AS c, 1 AS d FROM raw_orders r GROUP BY dt"
    assert collect_sorted_rows(
        queries.landing_compaction(spark, awkward_data)
    ) == collect_sorted_rows(run_sql(sql, awkward_data))


def test_compaction_overwrites_selected_partitions_without_data_loss_on_failure(
    spark, folder, monkeypatch
):
    next_day = date(2024, 12, 2)
    distinct_df = orders(
        spark, order(), order(dt=next_day), order(None, "x"), order("x", None)
    )
    for df in (
        distinct_df,
        distinct_df,
        distinct_df.where("dt = '2024-12-01'").selectExpr("*", "'kept' AS note"),
    ):
        df.write.mode("append").partitionBy("dt").parquet(str(folder))

    original_partitioned = files.partitioned
    original_move = files.move

    def fail_before_backup(spark, names, source: str, into: str) -> None:
        if landing.REPLACED_DIR in into:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_move(spark, names, source, into)

    for attr_name, stub, expected_error in (
        (
            "partitioned",
            lambda df, column: original_partitioned(df.dropna(), column),
            landing.CompactionMismatchError,
        ),
        ("move", fail_before_backup, OSError),
    ):
        with monkeypatch.context() as patch, pytest.raises(expected_error):
            patch.setattr(files, attr_name, stub)
            landing.compact(spark, str(folder), DAY, DAY)
    assert collect_sorted_rows(landing.compact(spark, str(folder), DAY, DAY)) == [
        (DAY, 15, 6, 9, 1)
    ]
    assert collect_sorted_rows(landing.compact(spark, str(folder))) == [
        (DAY, 6, 6, 0, 1),
        (next_day, 2, 1, 1, 1),
    ]
