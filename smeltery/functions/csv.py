"""RFC 4180 CSV parsing as column expressions.

Spark's CSV reader repairs malformed quoting and converts empty fields to nulls. Ingestion must do neither, so the
grammar is defined here as regexes. Possessive quantifiers keep matching linear in the input length.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_LINE_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_FILE_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_LINE_PATTERN = rf"\A{_LINE_FIELD_PATTERN}(?:,{_LINE_FIELD_PATTERN})*+\z"
_VALID_FILE_PATTERN = (
    rf"\A{_FILE_FIELD_PATTERN}(?:(?:,|\r?\n){_FILE_FIELD_PATTERN})*+\z"
)
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values. Return null if it is empty or has malformed quoting."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_LINE_FIELD_PATTERN})"), 1
    )
    return (
        F.when(record == "", None)
        .when(~record.contains('"'), F.split(record, ","))
        .when(record.rlike(_VALID_LINE_PATTERN), F.transform(quoted_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_header(header: Column) -> Column:
    """Split a header line into column names, falling back to a plain comma split if it is malformed."""
    return F.coalesce(split_fields(header), F.split(header, ","))


def get_field_by_name(fields: Column, column_names: Column, name: str) -> Column:
    """Return the field at the first occurrence of `name` in `column_names`, or null if there is none."""
    return F.get(fields, F.array_position(column_names, name).cast("int") - 1)


def split_records(text: Column) -> Column:
    """Split a file's contents into records, skipping blank lines. Return null if the quoting is malformed."""
    return F.when(
        text.rlike(_VALID_FILE_PATTERN),
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0),
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode a file or line and strip any byte-order mark. Return null if it cannot be decoded with `encoding`.

    This uses a pandas UDF because Spark's `decode` either fails the job or replaces invalid bytes.
    """

    def decode(data: bytes, codec: str) -> str | None:
        try:
            text = bytes(data).decode(codec).removeprefix("\N{BYTE ORDER MARK}")
            # Some codecs allow unpaired surrogates, which are invalid text. A UTF-8 round trip rejects them.
            return text.encode().decode()
        except (LookupError, ValueError):
            return None

    @F.pandas_udf("string")
    def decode_udf(contents: pd.Series, encodings: pd.Series) -> pd.Series:
        return pd.Series(list(map(decode, contents, encodings)), dtype=object)

    return decode_udf(content, encoding)
