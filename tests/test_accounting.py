"""Test whole-file CSV ingestion with record-level reconciliation. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import codecs
import csv
import io
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smeltery.ingest.accounting import ReconciledLanding, ReconciliationError
from smeltery.ingest.queries import ingest_csv_accounting
from smeltery.session import scoped_settings
from smeltery.sources.tables import table_path
from tests.compare import sort_rows, collect_sorted_rows
from tests.rows import DAY, NOON, table

# The UTF-16 encoding of these characters contains the bytes of a line feed, in either byte order.
EDGE_CASE_CHARS = "ĀੁĀĊ"
CSV_TEXTS = {
    "good": (
        f'id,name,created_at\r\n1,"Ada\r\n\r\n""{EDGE_CASE_CHARS}""",2024-12-01 13:00+01:00\r\n\r\n'
        "2,short\n3,Bo,2024-12-01T12:00\nid,name,created_at\n4,,2024-12-01 13:00+0100\n"
    ),
    "narrow": f"\ncreated_at,id\n2024-12-01 12:00Z,{EDGE_CASE_CHARS}",
    "headed": "id,created_at\n",
    "misquoted": 'id,name\n1,Ada\n2,5" nail\n3,Bo',
    "undated": "id,name\n1,Ada",
    "blank": "",
}
EXPECTED_AUDIT_ROWS = [
    ("blank", 0, "no_date_column", None, None, None, None),
    ("corrupt", 0, "undecodable", None, None, None, None),
    ("good", 1, "landed", "1", f'Ada\r\n\r\n"{EDGE_CASE_CHARS}"', NOON, DAY),
    ("good", 2, "wrong_field_count", None, None, None, None),
    ("good", 3, "no_date", None, None, None, None),
    ("good", 4, "no_date", None, None, None, None),
    ("good", 5, "landed", "4", "", None, DAY),
    ("misquoted", 0, "bad_quoting", None, None, None, None),
    ("narrow", 1, "landed", EDGE_CASE_CHARS, None, NOON, DAY),
    ("undated", 0, "no_date_column", None, None, None, None),
]


def encode_exports(codec: str = "utf-8", bom: bytes = b"") -> dict[str, bytes]:
    exports = {name: bom + text.encode(codec) for name, text in CSV_TEXTS.items()}
    return exports | {"corrupt": exports["misquoted"] + b"\xff"}


def create_csv_files_df(spark, exports: dict[str, bytes], encoding: str = "utf-8"):
    rows = (
        {"file_name": name, "file_encoding": encoding, "file_bytes": content}
        for name, content in exports.items()
    )
    return table(spark, "user_csv_files", rows)


def write_exports(base_dir: Path, exports: dict[str, bytes]) -> str:
    (base_dir / "new exports").mkdir()
    for name, content in exports.items():
        (base_dir / "new exports" / name).write_bytes(content)
    return str(base_dir / "new exports")


def landing(spark, base_dir: Path) -> ReconciledLanding:
    return ReconciledLanding(
        spark,
        str(base_dir / "users"),
        ("id", "name", "created_at"),
        zoned_timestamps=True,
    )


def strip_file_directories(df):
    return df.withColumn("file_name", F.substring_index("file_name", "/", -1))


def test_every_record_is_landed_or_quarantined_once(spark, tmp_path):
    users_landing = landing(spark, tmp_path)
    exports = encode_exports()
    users_landing.take_archive(create_csv_files_df(spark, {"good": exports["good"]}))
    assert users_landing.take_archive(create_csv_files_df(spark, exports)) == (3, 7, 0)
    assert collect_sorted_rows(users_landing.account()) == EXPECTED_AUDIT_ROWS
    quarantined = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            users_landing.quarantined(), "file_name", "record_no", "content"
        )
    }
    assert (
        quarantined["corrupt", 0] == exports["corrupt"]
        and quarantined["good", 2] == b"2,short"
    )
    assert users_landing.take_archive(
        create_csv_files_df(spark, {"foreign": exports["good"]}, "no-such-encoding")
    ) == (0, 1, 0)
    with pytest.raises(ReconciliationError):
        users_landing.take_archive(
            create_csv_files_df(spark, {"good": exports["narrow"]})
        )


@pytest.mark.parametrize(
    ("declared", "codec", "mark"),
    [
        pytest.param("utf-8", "utf-8", b"", id="utf-8"),
        pytest.param("utf-16", "utf-16-le", codecs.BOM_UTF16_LE, id="little-endian"),
        pytest.param("utf-16", "utf-16-be", codecs.BOM_UTF16_BE, id="big-endian"),
    ],
)
def test_files_split_across_tasks_produce_same_audit_rows(
    spark, tmp_path, declared, codec, mark
):
    users_landing = landing(spark, tmp_path)
    exports = encode_exports(codec, mark)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 41}):
        users_landing.take_folder(write_exports(tmp_path, exports), declared)
    assert (
        collect_sorted_rows(strip_file_directories(users_landing.account()))
        == EXPECTED_AUDIT_ROWS
    )
    parts = collect_sorted_rows(
        strip_file_directories(users_landing.quarantined()).where(
            "file_name = 'corrupt'"
        ),
        "part",
        "content",
    )
    assert b"\n".join(content for _, content in parts) == exports["corrupt"]


def test_record_numbers_are_sequential_across_file_splits(spark_at_scale, tmp_path):
    text = "id,name,created_at\n" + "".join(
        f'{record_no},"{EDGE_CASE_CHARS}\n{record_no}",2024-12-01\n'
        for record_no in range(1, 60)
    )
    users_landing = landing(spark_at_scale, tmp_path)
    with scoped_settings(spark_at_scale, {"spark.sql.files.maxPartitionBytes": 501}):
        users_landing.take_folder(
            write_exports(tmp_path, {"long": text.encode("utf-16")}), "utf-16"
        )
    assert collect_sorted_rows(users_landing.landed(), "record_no", "name") == [
        (n, f"{EDGE_CASE_CHARS}\n{n}") for n in range(1, 60)
    ]


def compute_reference_audit(
    file_name: str, file_encoding: str, file_bytes: bytes
) -> list[tuple]:
    """Compute a file's expected audit rows (file_name, record_no, outcome, email, dt) with Python's CSV reader."""
    try:
        text = file_bytes.decode(file_encoding).removeprefix("\N{BYTE ORDER MARK}")
        header, *records = filter(
            None, csv.reader(io.StringIO(text, newline=""), strict=True)
        )
    except UnicodeError:
        return [(file_name, 0, "undecodable", None, None)]
    except csv.Error:
        return [(file_name, 0, "bad_quoting", None, None)]

    def classify_record(fields: list[str]) -> tuple[str, str | None, date | None]:
        if len(fields) != len(header):
            return "wrong_field_count", None, None
        record = dict(zip(header, fields))
        try:
            return (
                "landed",
                record["email"],
                datetime.strptime(record["created_at"].split()[0], "%Y-%m-%d").date(),
            )
        except (IndexError, ValueError):
            return "no_date", None, None

    return [
        (file_name, record_no, *classify_record(fields))
        for record_no, fields in enumerate(records, 1)
    ]


def test_sample_export_audit_matches_python_csv_reader(spark, samples):
    data_dir = str(samples / "sf0.1")
    exports = pq.read_table(table_path(data_dir, "user_csv_files")).to_pylist()
    expected = sort_rows(
        row for export in exports for row in compute_reference_audit(**export)
    )
    audit_df = ingest_csv_accounting(spark, data_dir)
    assert (
        collect_sorted_rows(
            audit_df, "file_name", "record_no", "outcome", "email", "dt"
        )
        == expected
    )
