"""Strict parsers for numeric, date and timestamp strings. Each returns null for invalid input.

Spark's casts alone are too lenient for raw data (they accept '1d' as a number and '2024' as a date), so a
regex validates the format and the cast then validates the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER_PATTERN = r"\A[0-9.]{1,20}+\z"
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


def parse_amount(text: Column) -> Column:
    """Parse a finite double. Allow surrounding whitespace and exponents; reject NaN, Infinity, '$' and commas."""
    number = text.try_cast("double")
    is_finite = text.rlike(_PLAIN_NUMBER_PATTERN) | (
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf"))
    )
    return F.when(is_finite, number)


def parse_day(text: Column) -> Column:
    """Parse a valid leading YYYY-MM-DD date, ignoring any trailing text."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS with up to six fractional digits."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_zoned_timestamp(text: Column, short_offsets: bool = True) -> Column:
    """Parse like `parse_timestamp`, but allow missing seconds and convert times ending in Z or an offset to UTC.

    Offsets use the format +01:00. With `short_offsets`, +0100 and +01 are also accepted.
    """
    offset_minutes = "(?::?([0-5][0-9]))?" if short_offsets else ":([0-5][0-9])"
    pattern = (
        r"\A(.{11}[0-9]{2}:[0-9]{2})(:[0-9.]++)?(?:Z|([+-])([01][0-9]|2[0-3])"
        + offset_minutes
        + r")?\z"
    )
    prefix, seconds, sign, *offset = (
        F.regexp_extract(text, pattern, group) for group in range(1, 6)
    )
    local_timestamp = parse_timestamp(
        F.concat(prefix, F.when(seconds == "", ":00").otherwise(seconds))
    )
    hours, minutes = (F.concat(sign, F.lit("0"), part).cast("int") for part in offset)
    return F.coalesce(
        parse_timestamp(text),
        local_timestamp - F.make_dt_interval(F.lit(0), hours, minutes),
    )


def leading_day(text: Column) -> Column:
    """Parse the first whitespace-separated token as a date: '2024-12-01 x' is valid, '2024-12-01T10' is not."""
    return F.regexp_extract(text, rf"(?U)\A\s*+({_DATE_PATTERN})(?:\s|\z)", 1).try_cast(
        "date"
    )


def cents(amount: Column) -> Column:
    """Convert dollars to integer cents using decimal half-up rounding, so 10.005 becomes 1001.

    Values or sums beyond the bigint range (9.2e16 dollars) fail the job with an overflow; they are never truncated.
    """
    return (amount.cast("decimal(21,2)") * 100).cast("bigint")
