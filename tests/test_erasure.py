"""Test PII erasure for dormant customers. All personal data is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smeltery.ingest.erasure import erase_dormant_customers
from smeltery.ingest.landing import compact
from smeltery.storage import files
from tests.compare import sort_rows, collect_sorted_rows
from tests.faults import INJECTED_FAILURE_MESSAGE
from tests.rows import customer, customers, order, orders

SPRING = date(2023, 4, 1)
SUMMER = date(2023, 7, 1)
AUTUMN = date(2023, 10, 1)
CUTOFF = date(2024, 1, 1)
PII_COLUMNS = ("customer_id", "email", "first_name", "last_name")
RAW_CUSTOMERS = [
    *[customer("gone", "gone@shop.example", dt=SPRING)] * 2,
    customer("buyer", dt=SPRING),
    customer("gone", "gone at shop", first_name=None, dt=SUMMER),
    customer(None, None, dt=SUMMER),
    customer("updated", dt=AUTUMN),
    customer("updated", None, dt=CUTOFF),
    customer(None, dt=CUTOFF),
]
EXPECTED_AFTER_ERASURE = sort_rows(
    [
        *[("gone", "erased@erased.invalid", "erased", "erased")] * 2,
        ("buyer", "ada@shop.example", "Ada", "Quill"),
        ("gone", "erased", None, "erased"),
        (None, None, "erased", "erased"),
        ("updated", "ada@shop.example", "Ada", "Quill"),
        ("updated", None, "Ada", "Quill"),
        (None, "ada@shop.example", "Ada", "Quill"),
    ]
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    customers_df = customers(spark, *RAW_CUSTOMERS).withColumn("tier", F.lit("gold"))
    files.partitioned(customers_df, "dt").parquet(str(tmp_path / "customers"))
    return str(tmp_path / "customers")


def erase(spark, table_dir: str) -> int:
    recent_orders = (
        order(None, "buyer", amount="N/A", dt=CUTOFF),
        order("R2", None, dt=CUTOFF),
        order("R3", "GONE", dt=CUTOFF),
    )
    return erase_dormant_customers(
        table_dir, orders(spark, order("R1", "gone", dt=AUTUMN), *recent_orders), CUTOFF
    )


def read_parquet_bytes(table_dir: str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(table_dir).rglob("*.parquet")}


def test_erasure_rewrites_only_dormant_customer_files_and_is_idempotent(
    any_spark, folder
):
    before = read_parquet_bytes(folder)
    assert erase(any_spark, folder) == 4
    after = read_parquet_bytes(folder)
    assert after.keys() == before.keys()
    assert {path.parent.name for path in after if after[path] != before[path]} == {
        f"dt={SPRING}",
        f"dt={SUMMER}",
    }
    assert (
        collect_sorted_rows(
            any_spark.read.parquet(folder).where("tier = 'gold'"), *PII_COLUMNS
        )
        == EXPECTED_AFTER_ERASURE
    )
    assert erase(any_spark, folder) == 0 and read_parquet_bytes(folder) == after


def test_erasure_also_removes_pii_from_files_replaced_by_compaction(spark, folder):
    compact(spark, folder)
    assert any("_replaced" in path.parts for path in read_parquet_bytes(folder))
    erase(spark, folder)
    emails = {
        email
        for path in read_parquet_bytes(folder)
        for email in pq.ParquetFile(path).read()["email"].to_pylist()
    }
    assert emails == {None, "ada@shop.example", "erased", "erased@erased.invalid"}


def test_failure_between_file_updates_does_not_lose_or_duplicate_rows(spark, folder):
    original_update = files.update

    def update_then_fail(*args) -> None:
        original_update(*args)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(files, "update", update_then_fail)
        erase(spark, folder)
    assert collect_sorted_rows(spark.read.parquet(folder), "customer_id") == [
        row[:1] for row in EXPECTED_AFTER_ERASURE
    ]
    assert erase(spark, folder) == 2
    assert (
        collect_sorted_rows(spark.read.parquet(folder), *PII_COLUMNS)
        == EXPECTED_AFTER_ERASURE
    )


def test_failure_between_file_and_checksum_updates_leaves_table_readable(spark, folder):
    original_replace = Path.replace

    def replace_then_fail(*args) -> None:
        original_replace(*args)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Path, "replace", replace_then_fail)
        erase(spark, folder)
    assert erase(spark, folder) == 2
    assert (
        collect_sorted_rows(spark.read.parquet(folder), *PII_COLUMNS)
        == EXPECTED_AFTER_ERASURE
    )
