"""Data quality audits that detect which CSV export data ingestion would skip or lose."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.parsing import leading_day
from smeltery.ingest.job import TIMESTAMP_COLUMNS, record_date, with_timestamps
from smeltery.sources.csv_exports import parse_lines, read_records


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their reason: 'empty', 'bad_quoting', 'too_few_fields' or 'too_many_fields'."""
    malformed = parse_lines(lines).where(F.col("reason").isNotNull())
    return malformed.select("line_id", "file_name", "reason", "field_count", "csv_line")


def count_timestamp_losses(lines: DataFrame) -> DataFrame:
    """Count records, unparseable timestamps and records that no daily run selects, per record date `dt`."""
    records = read_records(lines, TIMESTAMP_COLUMNS)
    parsed = with_timestamps(
        records.withColumn("execution_date", leading_day(F.col("created_at")))
    )
    return parsed.groupBy(record_date(parsed).alias("dt")).agg(
        F.count("*").alias("records"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"bad_{name}")
            for name in TIMESTAMP_COLUMNS
        ),
        F.count_if(F.col("execution_date").isNull()).alias("never_sliced"),
    )


def detect_header_drift(
    lines: DataFrame, expected_cols: Sequence[str], date_column: str = "created_at"
) -> DataFrame:
    """Report each distinct header's file and line counts, drift from `expected_cols`, and date column presence."""
    actual = F.split("csv_header", ",")
    expected = F.lit(list(expected_cols))
    headers = lines.groupBy("csv_header").agg(
        F.count_distinct("file_name").alias("n_files"), F.count("*").alias("n_lines")
    )
    return headers.withColumns(
        {
            "missing_columns": F.array_join(F.array_except(expected, actual), ","),
            "extra_columns": F.array_join(F.array_except(actual, expected), ","),
            "reordered": F.array_intersect(actual, expected)
            != F.array_intersect(expected, actual),
            "sliceable": F.array_contains(actual, date_column),
        }
    )
