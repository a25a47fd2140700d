"""Tests that streaming jobs restarted after a mid-batch failure match an uninterrupted run."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from smeltery import schemas
from smeltery.history.sql import CUSTOMER_VERSIONS
from smeltery.incremental.sql import LATEST_ACCEPTED_ORDERS
from smeltery.session import create_local_dataframe
from smeltery.sources.tables import read_table, split_at
from smeltery.streaming import JOBS, sql
from smeltery.streaming.job import read_file_stream
from smeltery.streaming.landing import LandOrderLines
from smeltery.streaming.replay import replay
from smeltery.streaming.sales import CloseSalesDays
from smeltery.streaming.signups import match_orders_to_signups
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.faults import stops_after_publishing, stops_before_publishing
from tests.rows import DAY, NOON, order, orders


@pytest.mark.parametrize(
    ("name", "stop", "at_table", "expected"),
    [
        (
            "dedupe-orders",
            stops_before_publishing,
            "records",
            sql.DISTINCT_ORDER_RECORDS,
        ),
        (
            "dedupe-orders",
            stops_after_publishing,
            "records",
            sql.DISTINCT_ORDER_RECORDS,
        ),
        ("silver-orders", stops_after_publishing, "orders", LATEST_ACCEPTED_ORDERS),
        ("customer-history", stops_after_publishing, "timeline", CUSTOMER_VERSIONS),
        ("customer-totals", stops_before_publishing, "totals", sql.CUSTOMER_TOTALS),
        ("daily-sales", stops_after_publishing, "figures", sql.DAILY_METRICS),
        ("daily-sales", stops_after_publishing, "buyers", sql.DAILY_METRICS),
        ("daily-close", stops_after_publishing, "ledger", sql.CLOSED_DAYS),
        ("quality-monitor", stops_after_publishing, "periods", sql.FAULT_COUNTS),
        ("signup-orders", stops_before_publishing, "matches", sql.SIGNUP_ORDERS),
    ],
    ids=lambda value: "sql" if "SELECT" in str(value) else None,
)
def test_batch_retry_does_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, name, stop, at_table, expected
):
    job_class = JOBS[name]
    split_dates = [date(2024, 7, 1), date(2024, 11, 30)]
    batches = {
        table: split_at(read_table(spark, awkward_data, table), "dt", split_dates)
        for table in job_class.streamed
    }

    def write_batch(batch_index: int) -> None:
        for table in batches:
            batches[table][batch_index].write.mode("append").parquet(
                f"{tmp_path}/{table}"
            )

    def run_job():
        job = job_class(
            spark,
            f"{tmp_path}/job",
            *(read_table(spark, awkward_data, table) for table in job_class.fixed),
        )
        job.run(
            *(
                read_file_stream(spark, f"{tmp_path}/{table}", schemas.TABLES[table])
                for table in batches
            )
        )
        return job

    write_batch(0)
    run_job()
    write_batch(1)
    with stop(f"job/{at_table}/"):
        run_job()
    write_batch(2)
    assert_matches_sql(run_job().read(), expected, awkward_data)


def test_every_line_is_either_ingested_or_quarantined(spark, awkward_data, tmp_path):
    job = LandOrderLines(spark, str(tmp_path))
    lines_df = read_table(spark, awkward_data, "order_csv_lines")
    ingested_df = replay(job, lines_df, clock="line_id", deliveries=2)
    quarantined_df = spark.read.parquet(job.folder("quarantine"))
    assert collect_sorted_rows(
        ingested_df.select("line_id").union(quarantined_df.select("line_id"))
    ) == collect_sorted_rows(lines_df, "line_id")
    reasons = {reason for (reason,) in collect_sorted_rows(quarantined_df, "reason")}
    assert reasons == {
        "empty",
        "bad_quoting",
        "too_few_fields",
        "too_many_fields",
        "no_creation_date",
    }
    assert (tmp_path / "orders" / "dt=2024-12-01").is_dir()


def test_running_job_closes_each_day_once_and_cleans_up_scratch(spark, tmp_path):
    def process_batch(day_offset: int, *rows: dict) -> list[tuple]:
        batch_df = orders(
            spark, *({**row, "dt": DAY + timedelta(day_offset)} for row in rows)
        )
        batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
        query.processAllAvailable()
        return collect_sorted_rows(job.closed_days.read())

    input_dir = tmp_path / "inbox"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_dir.mkdir()
    scratch_before = set(checkpoint_dir.iterdir())
    job = CloseSalesDays(spark, str(tmp_path / "job"), interval="100 milliseconds")
    (query,) = job.start(read_file_stream(spark, str(input_dir), schemas.RAW_ORDERS))
    try:
        assert process_batch(3, order("R1"), order("R2")) == []
        assert process_batch(4, order("invalid", amount=None)) == [(DAY, 2, 20.0)]
        assert process_batch(5, order("R1", amount="99"), order("late")) == [
            (DAY, 2, 20.0)
        ]
    finally:
        query.stop()
    assert collect_sorted_rows(job.late_orders.read(), "order_id") == [("late",)]
    assert collect_sorted_rows(job.read()) == [(DAY, 2, 20.0, 1, 10.0, True)]
    assert set(checkpoint_dir.iterdir()) == scratch_before


def test_signup_window_includes_both_bounds_and_deduplicates_orders(spark):
    day = timedelta(1)
    microsecond = timedelta(microseconds=1)
    order_offsets = [
        ("early", -microsecond),
        ("first", 0 * day),
        ("first", microsecond),
        ("last", day),
        ("late", day + microsecond),
    ]
    order_rows = [("C1", NOON + offset, order_id) for order_id, offset in order_offsets]
    matched_df = match_orders_to_signups(
        create_local_dataframe(
            spark, [("C1", NOON), ("C2", NOON)], "customer_id string, at timestamp_ntz"
        ),
        create_local_dataframe(
            spark, order_rows, "customer_id string, at timestamp_ntz, order_id string"
        ),
    )
    assert collect_sorted_rows(matched_df) == [
        ("C1", NOON, 2, NOON),
        ("C2", NOON, 0, None),
    ]


def test_multi_file_batch_writes_one_file_per_date_partition(spark, tmp_path):
    column_exprs = (
        "'f' AS file_name",
        "'created_at' AS csv_header",
        "concat('2024-12-0', id % 3 + 1) AS csv_line",
    )
    spark.range(90, numPartitions=6).selectExpr(
        "id AS line_id", *column_exprs
    ).write.parquet(f"{tmp_path}/lines")
    job = LandOrderLines(spark, f"{tmp_path}/job")
    job.run(read_file_stream(spark, f"{tmp_path}/lines", schemas.CSV_LINES))
    assert (job.read().count(), len(job.read().inputFiles())) == (90, 3)
