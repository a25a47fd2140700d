"""Read CSV files into numbered records, accepting or rejecting each file as a whole.

Both readers return one row per data record of a valid file: `file_name`, a 1-based `record_no`, `csv_header` and
`csv_line`. Empty lines are skipped. A rejected file instead has `record_no` 0, its first `fault` ('undecodable',
'bad_quoting' or 'no_date_column') and its bytes in `content`, either as a single row or as one row per numbered `part`.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.csv import (
    decode_text,
    split_fields,
    split_header,
    split_records,
)
from smeltery.operators.columns import with_columns_evaluated_once
from smeltery.operators.joins import lookup, union_by_name
from smeltery.operators.sequences import last_before, build_sequences, sum_before
from smeltery.session import create_local_dataframe
from smeltery.sources.csv_exports import (
    decode_line,
    merge_quoted_lines,
    read_whole_files,
)
from smeltery.storage.scratch import materialize

_FILE = ["file_name"]
_POSITION = ["_offset", "_place"]
_COLUMNS = (
    "file_name",
    "record_no",
    "part",
    "csv_header",
    "csv_line",
    "fault",
    "content",
)


def parse_archive_records(archive: DataFrame, date_column: str) -> DataFrame:
    """Extract records from files stored as rows of file_name, file_encoding and file_bytes, without a shuffle."""
    decoded = archive.withColumn(
        "_text", decode_text(F.col("file_bytes"), F.col("file_encoding"))
    )
    with_records = with_columns_evaluated_once(
        decoded, _records=split_records(F.col("_text"))
    )
    with_header = with_records.withColumn("csv_header", F.get("_records", 0))
    validated = with_header.withColumn(
        "fault",
        _file_reject_reason(F.isnull("_text"), F.isnull("_records"), date_column),
    )
    is_valid = F.isnull("fault")
    payload_cols = F.when(is_valid, F.col("_records")).alias("_records"), F.when(
        ~is_valid, F.col("file_bytes")
    ).alias("content")
    projected = validated.select("file_name", "csv_header", "fault", *payload_cols)
    exploded = projected.select(
        "*", F.posexplode_outer("_records").alias("_place", "csv_line")
    )
    index_cols = {
        "record_no": F.coalesce("_place", F.lit(0)).cast("long"),
        "part": F.lit(0).cast("long"),
    }
    return (
        exploded.where(~is_valid | (F.col("_place") > 0))
        .withColumns(index_cols)
        .select(*_COLUMNS)
    )


def read_folder_records(
    spark: SparkSession, path: str, encoding: str, date_column: str
) -> DataFrame:
    """Read records from the files under `path` in parallel splits; only UTF-32 files are read whole.

    A rejected file is returned as parts, split on its line feed bytes.
    """
    codec = _codec_name(encoding)
    if codec.startswith("utf-32"):
        return parse_archive_records(
            read_whole_files(spark, path, encoding), date_column
        )
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    metadata_cols = {
        "file_name": _normalize_uri(F.col("_metadata.file_path")),
        "_size": F.col("_metadata.file_size"),
        "_offset": F.col("_metadata.file_block_start"),
        "_place": F.monotonically_increasing_id(),
    }
    chunks = materialize(text_df.withColumns(metadata_cols))
    if codec.startswith("utf-16"):
        lines = materialize(_decode_utf16_lines(chunks, codec))
    else:
        lines = chunks.withColumn(
            "value",
            decode_line(F.col("value"), codec) if codec else F.lit(None).cast("string"),
        )
    records = materialize(_number_records(lines.where(F.isnotnull("value"))))

    # Zero-byte files produce no rows, so take the file names from Spark's file listing.
    input_files = create_local_dataframe(
        spark, [(name,) for name in text_df.inputFiles()], "path string"
    )
    validated = _validate_files(
        input_files.select(_normalize_uri(F.col("path")).alias("file_name")),
        lines,
        records,
        date_column,
    )
    valid_files = validated.where(F.isnull("fault"))
    rejected_files = validated.where(F.isnotnull("fault"))
    rejected_chunks = build_sequences(
        lookup(chunks, rejected_files.select(_FILE), _FILE, "left_semi"),
        _FILE,
        _POSITION,
    )
    parts = rejected_chunks.measure(part=sum_before(F.lit(1))).rows.withColumn(
        "content", F.col("value").cast("binary")
    )
    rejected_rows = lookup(parts, rejected_files, _FILE, "right").withColumn(
        "content", F.coalesce("content", F.lit(b""))
    )
    valid_rows = lookup(
        records.where(F.col("record_no") > 0), valid_files, _FILE, "inner"
    )
    return (
        union_by_name([valid_rows, rejected_rows])
        .fillna(0, ["record_no", "part"])
        .select(*_COLUMNS)
    )


def _file_reject_reason(
    is_undecodable: Column, has_bad_quoting: Column, date_column: str
) -> Column:
    has_date = F.coalesce(
        F.array_contains(split_header(F.col("csv_header")), date_column), F.lit(False)
    )
    return (
        F.when(is_undecodable, "undecodable")
        .when(has_bad_quoting, "bad_quoting")
        .when(~has_date, "no_date_column")
    )


def _validate_files(
    file_names: DataFrame, lines: DataFrame, records: DataFrame, date_column: str
) -> DataFrame:
    """Return the `csv_header` and `fault` of each file; `fault` is null for valid files."""
    line = F.col("csv_line")
    has_bad_quoting = line.contains('"') & split_fields(line).isNull()
    check_results = [
        file_names,
        records.where(F.col("record_no") == 0).select(
            "file_name", line.alias("csv_header")
        ),
        records.where(has_bad_quoting).select("file_name", F.lit(True).alias("quotes")),
        lines.where(F.isnull("value")).select("file_name", F.lit(True).alias("bytes")),
    ]
    file_summary = (
        union_by_name(check_results)
        .groupBy(_FILE)
        .agg(*(F.max(name).alias(name) for name in ("csv_header", "quotes", "bytes")))
    )
    fault = _file_reject_reason(F.col("bytes"), F.col("quotes"), date_column)
    return materialize(
        file_summary.select("file_name", "csv_header", fault.alias("fault"))
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Assemble and number the non-empty records of each file, starting with the header at 0."""
    records = merge_quoted_lines(lines).withColumn(
        "csv_line", F.regexp_replace("value", r"\r\z", "")
    )
    ordered_records = build_sequences(
        records.where(F.col("csv_line") != "").drop("value"), _FILE, ["_place"]
    )
    return ordered_records.measure(record_no=sum_before(F.lit(1))).rows.select(
        "file_name", "record_no", "csv_line"
    )


def _decode_utf16_lines(chunks: DataFrame, codec: str) -> DataFrame:
    """Reassemble and decode UTF-16 lines from chunks that were split on every 0x0A byte.

    Many UTF-16 characters contain 0x0A; it is a line feed only if the other byte of its code unit is zero. The file's
    endianness and the chunk's byte offset determine whether that other byte comes before or after it.
    """
    data = F.col("value").cast("binary")
    offset = F.col("_start")
    is_first = F.col("_start") == 0
    detected_big_endian = (
        F.substring(data, 1, 2) == F.lit(codecs.BOM_UTF16_BE)
        if codec == "utf-16"
        else F.lit(codec == "utf-16-be")
    )
    is_big_endian = F.coalesce("_big_endian", detected_big_endian)
    follows_line_feed = F.when(
        is_big_endian, (offset % 2 == 0) & F.col("_after_zero")
    ).otherwise((offset % 2 == 1) & (F.substring(data, 1, 1) == F.lit(b"\0")))
    line_start = F.when(is_first | follows_line_feed, offset)
    ends_in_zero = F.substring(data, -1, 1) == F.lit(b"\0")
    with_offsets = (
        build_sequences(chunks, _FILE, _POSITION)
        .measure(
            _start=sum_before(F.length(data) + 1), _after_zero=last_before(ends_in_zero)
        )
        .measure(_big_endian=last_before(F.when(is_first, detected_big_endian)))
        .measure(_opened=last_before(line_start))
    )
    restored_bytes = F.when(offset + F.length(data) == F.col("_size"), data).otherwise(
        F.concat(data, F.lit(b"\n"))
    )
    ordered_chunks = F.sort_array(
        F.collect_list(F.struct(offset, restored_bytes.alias("bytes")))
    )["bytes"]
    by_line = with_offsets.rows.groupBy(
        "file_name",
        "_size",
        is_big_endian.alias("_is_big"),
        F.coalesce(line_start, "_opened").alias("_place"),
    )
    lines = by_line.agg(
        F.aggregate(
            ordered_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
        ).alias("_bytes")
    )

    # In little-endian files, the split leaves a line feed's zero byte on the next line, so restore it here.
    line_offset = F.col("_place")
    line_is_big_endian = F.col("_is_big")
    line_bytes = F.col("_bytes")
    trailing_zero = F.when(
        ~line_is_big_endian & (line_offset + F.length(line_bytes) < F.col("_size")),
        F.lit(b"\0"),
    ).otherwise(F.lit(b""))
    # Decoding strips one leading byte order mark (BOM), so prepend one to every line after the first.
    bom = (
        F.when(line_offset == 0, F.lit(b""))
        .when(line_is_big_endian, F.lit(codecs.BOM_UTF16_BE))
        .otherwise(F.lit(codecs.BOM_UTF16_LE))
    )
    aligned_bytes = F.concat(
        bom,
        F.when(line_offset % 2 == 1, F.substr(line_bytes, F.lit(2))).otherwise(
            line_bytes
        ),
        trailing_zero,
    )
    text = F.regexp_replace(
        decode_text(
            aligned_bytes,
            F.when(line_is_big_endian, "utf-16-be").otherwise("utf-16-le"),
        ),
        r"\n\z",
        "",
    )
    return lines.select(
        "file_name", F.lit(0).alias("_offset"), line_offset, text.alias("value")
    )


def _codec_name(encoding: str) -> str:
    """Return the canonical codec name for an encoding, or an empty string if it is unknown."""
    try:
        return codecs.lookup(encoding).name
    except LookupError:
        return ""


def _normalize_uri(uri: Column) -> Column:
    return F.replace(uri, F.lit(":///"), F.lit(":/"))
