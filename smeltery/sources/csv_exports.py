"""Normalize CSV exports to one row per record, holding its `csv_line` and its file's `csv_header`.

Each record is parsed against its own header, so files with schema drift can be loaded together. Bad input is retained:
an unreadable line or file is flagged with a `fault`, and each line's bytes are kept in `content`.
"""

from __future__ import annotations

import codecs
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.csv import (
    decode_text,
    get_field_by_name,
    split_fields,
    split_header,
    split_records,
)
from smeltery.operators.columns import with_columns_evaluated_once
from smeltery.operators.joins import lookup
from smeltery.operators.sequences import last_before, build_sequences, sum_before
from smeltery.storage.scratch import materialize

# Config key for the maximum number of distinct column names. Exceeding it suggests the files have no header row.
MAX_COLUMNS = "spark.smeltery.maxCsvColumns"
# Input after an unclosed quote is rejected in chunks of this many lines instead of being collected into one value.
MAX_RECORD_LINES = 100_000


class Exports(NamedTuple):
    """CSV export `lines`, paired with the cheapest DataFrame to scan for all of their `headers`."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> Exports:
        return cls(lines, lines)


def read_splittable_files(
    spark: SparkSession,
    path: str,
    encoding: str,
    required_column: str,
    multiline: bool = False,
) -> Exports:
    """Read files with single-byte line feeds in parallel splits. `multiline` allows line breaks in quoted fields.

    A first line counts as a header only if it contains `required_column`, so header detection does not have to retain
    the text of data lines. Repeated header lines, as found in concatenated exports, are dropped.
    """
    text_df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
    )
    metadata_cols = F.col("_metadata.file_path").alias("file_name"), F.col(
        "_metadata.file_block_start"
    ).alias("_offset")
    lines = text_df.select(
        *metadata_cols, F.monotonically_increasing_id().alias("_place"), "value"
    )
    if multiline:
        lines = merge_quoted_lines(materialize(lines))
    line = F.col("csv_line")
    lines = lines.withColumn(
        "csv_line", decode_line(F.col("value"), encoding)
    ).withColumns(
        {
            "csv_line": F.when(
                line.endswith("\r"), F.left(line, F.length(line) - 1)
            ).otherwise(line),
            "fault": F.when(line.isNull(), "bad_encoding"),
            "content": F.col("value").cast("binary"),
        }
    )
    headers = materialize(
        lines.where(F.col("_offset") == 0)
        .groupBy(
            "file_name",
            F.when(line.contains(required_column), line)
            .otherwise("")
            .alias("_candidate"),
        )
        .agg(F.min("_place").alias("_place"))
        .groupBy("file_name")
        .agg(F.min_by("_candidate", "_place").alias("csv_header"))
    )
    with_header = lookup(
        lines.drop("_offset", "_place", "value"), headers, ["file_name"], "inner"
    )
    return Exports(with_header.where(~line.eqNullSafe(F.col("csv_header"))), headers)


def decode_line(value: Column, encoding: str) -> Column:
    """Decode a line's bytes, returning null if they are invalid for `encoding`."""
    match codecs.lookup(encoding).name:
        case "utf-8":
            return F.try_validate_utf8(value)
        case "iso8859-1":
            return F.decode(value.cast("binary"), "ISO-8859-1")
    return decode_text(value.cast("binary"), F.lit(encoding))


def merge_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records: a line preceded by an odd number of quotes in its file continues the prior line."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    line_no = F.col("_number")
    record_start = F.when(F.col("_quotes") % 2 == 0, F.col("_number"))
    ordered_lines = build_sequences(lines, ["file_name"], ["_offset", "_place"])
    with_counts = ordered_lines.measure(
        _number=sum_before(F.lit(1)), _quotes=sum_before(quote_count)
    )
    lines = with_counts.measure(_opened=last_before(record_start)).rows
    record_id = (
        line_no - (line_no - F.coalesce(record_start, "_opened")) % MAX_RECORD_LINES
    )
    value = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, "value")))["value"], "\n"
    )
    return lines.groupBy("file_name", record_id.alias("_place")).agg(
        value.alias("value"), F.lit(0).alias("_offset")
    )


def read_whole_files(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read non-splittable exports as one row per file, with file_name, file_encoding and file_bytes."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select(
        F.col("path").alias("file_name"),
        F.lit(encoding).alias("file_encoding"),
        F.col("content").alias("file_bytes"),
    )


def split_whole_files(exports: DataFrame) -> DataFrame:
    """Split files into records, keeping quoted line breaks. Bad encoding or quoting yields one fault row per file."""
    decoded = exports.select(
        "file_name",
        decode_text(F.col("file_bytes"), F.col("file_encoding")).alias("_text"),
    )
    with_records = decoded.withColumn("_records", split_records(F.col("_text")))
    fault = F.when(F.col("_text").isNull(), "bad_encoding").when(
        F.col("_records").isNull(), "bad_quoting"
    )
    with_header = with_records.select(
        "file_name",
        "_records",
        F.get("_records", 0).alias("csv_header"),
        fault.alias("fault"),
    )
    exploded = with_header.select(
        "*", F.posexplode_outer("_records").alias("_place", "csv_line")
    ).drop("_records")
    lines = exploded.where((F.col("_place") > 0) | F.col("fault").isNotNull()).drop(
        "_place"
    )
    return lines.withColumn("content", F.col("csv_line").cast("binary"))


def header_columns(headers: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, ordered by earliest position and then by name."""
    max_columns = int(headers.sparkSession.conf.get(MAX_COLUMNS, "10000"))
    name_rows = (
        headers.select("csv_header")
        .distinct()
        .select(F.posexplode(split_header(F.col("csv_header"))))
        .groupBy(F.col("col").alias("name"))
        .agg(F.min("pos").alias("pos"))
        .orderBy("pos", "name")
        .take(max_columns + 1)
    )
    if len(name_rows) > max_columns:
        raise ValueError(
            f"the headers name more than {max_columns} columns; if they really are headers, raise {MAX_COLUMNS}"
        )
    columns = [row["name"] for row in name_rows if row["name"]]
    lowercase_counts = Counter(map(str.lower, columns))
    case_conflicts = sorted(
        name for name in columns if lowercase_counts[name.lower()] > 1
    )
    if case_conflicts:
        raise ValueError(
            f"the headers {case_conflicts} differ only in case; list the source's columns to choose among them"
        )
    return columns


def parse_lines(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add each line's `field_count`, rejection `reason` and parsed `record`, which is valid only if `reason` is null.

    The record holds the requested columns as unmodified strings. Empty fields remain empty strings, and columns missing
    from the line's header are null.
    """
    tokenized = with_columns_evaluated_once(
        lines,
        _names=split_header(F.col("csv_header")),
        _fields=split_fields(F.col("csv_line")),
    )
    names, fields = F.col("_names"), F.col("_fields")
    field_count = F.array_size(fields)
    expected_count = F.array_size(names)
    reason = (
        F.when(field_count == expected_count, None)
        .when(F.col("csv_line") == "", "empty")
        .when(field_count.isNull(), "bad_quoting")
        .when(field_count < expected_count, "too_few_fields")
        .otherwise("too_many_fields")
    )
    record = F.struct(
        *(get_field_by_name(fields, names, name).alias(name) for name in columns)
    )
    return tokenized.withColumns(
        {"field_count": field_count, "reason": reason, "record": record}
    ).drop("_names", "_fields")


def read_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the requested columns from every valid line."""
    return (
        parse_lines(lines, columns).where(F.col("reason").isNull()).select("record.*")
    )
