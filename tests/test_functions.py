"""Unit tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from smeltery import dates
from smeltery.functions import labels
from smeltery.functions.csv import split_fields, split_records
from smeltery.functions.parsing import (
    cents,
    leading_day,
    parse_amount,
    parse_day,
    parse_timestamp,
    parse_zoned_timestamp,
)
from smeltery.functions.text import looks_like_email, trimmed_upper
from smeltery.functions.times import is_in_dates, is_in_date_range
from smeltery.session import create_local_dataframe
from tests.rows import DAY


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, data_type: str = "string") -> None:
        df = create_local_dataframe(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_outputs


def test_parse_zoned_timestamp_converts_to_utc(check):
    noon = datetime(2024, 12, 1, 12)
    valid = [
        "2024-12-01 12:00:00",
        "2024-12-01T12:00",
        "2024-12-01T12:00:00.0Z",
        "2024-12-01T08:30-03:30",
    ]
    invalid = ["2024-12-01T25:00Z", "2024-12-01T12:00+1", "noon", None]
    check(
        parse_zoned_timestamp,
        dict.fromkeys([*valid, "2024-12-02T01:00+13"], noon) | dict.fromkeys(invalid),
    )


def test_parse_amount_accepts_only_finite_decimal_numbers(check):
    invalid = [
        None,
        "",
        ".",
        "1.2.3",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "$5",
        "1,000",
        "1d",
        "0x1p3",
        "1 2",
    ]
    valid = {
        "12.50": 12.5,
        " 1e3 ": 1000.0,
        "-1": -1.0,
        "+.5": 0.5,
        "5.": 5.0,
        "0": 0.0,
        "1" + "0" * 30: 1e30,
    }
    check(parse_amount, valid | dict.fromkeys(invalid))


def test_cents_uses_decimal_half_up_rounding(check):
    check(cents, {10.005: 1001, 1.005: 101, 0.004: 0, 19.99: 1999}, "double")


def test_parse_day_uses_first_ten_characters(check):
    invalid = [
        None,
        "2024",
        "2024-12",
        "2024-12-1",
        "2023-02-29",
        " 2024-12-01",
        "01/12/2024",
        "0000-01-01",
    ]
    check(
        parse_day,
        dict.fromkeys(["2024-12-01", "2024-12-01T99", "2024-12-011"], DAY)
        | dict.fromkeys(invalid),
    )


def test_leading_day_parses_first_token(check):
    valid = [
        "2024-12-01",
        "2024-12-01 10:00:00",
        "2024-12-01 25:61",
        " \t2024-12-01\tx",
    ]
    invalid = [
        None,
        "",
        "2024-12-01T10:00:00",
        "2024-12-011",
        "2024-02-30 10:00:00",
        "x 2024-12-01",
    ]
    check(leading_day, dict.fromkeys(valid, DAY) | dict.fromkeys(invalid))


def test_parse_timestamp_requires_full_time_or_date_only(check):
    valid = [
        "2024-12-01",
        "2024-12-01 23:59:59",
        "2024-12-01T10:00:00.5",
        "2024-03-10 02:30:00.000001",
    ]
    invalid_times = [
        "24:00:00",
        "10:00",
        "10:00:60",
        "10:00:00Z",
        "10:00:00.1234567",
        "10:00:00\n",
    ]
    invalid = [
        None,
        "",
        "2024",
        *(f"2024-12-01 {time_str}" for time_str in invalid_times),
    ]
    check(
        parse_timestamp,
        {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(invalid),
    )


def test_date_range_includes_first_and_last_microsecond(check):
    start = datetime(2024, 12, 1)
    microsecond = timedelta(microseconds=1)
    end = start + timedelta(1)
    expected = {
        start - microsecond: False,
        start: True,
        end - microsecond: True,
        end: False,
        None: None,
    }
    check(lambda ts: is_in_date_range(ts, DAY, DAY), expected, "timestamp_ntz")


def test_is_in_dates_handles_extreme_dates_and_empty_list(check):
    check(
        lambda _: is_in_dates("value", [date.min, date.max]),
        {date.min: True, date.max: True, DAY: False},
        "date",
    )
    check(lambda _: is_in_dates("value", []), {DAY: False}, "date")


def test_email_requires_dot_after_at_sign(check):
    check(
        looks_like_email,
        {
            "a@b.c": True,
            "@.": True,
            "a@\n.": True,
            "a.b@c": False,
            "": False,
            None: None,
        },
    )


def test_trimming_removes_only_spaces(check):
    check(
        trimmed_upper,
        {" retourné ": "RETOURNÉ", "\tpaid": "\tPAID", "paid\u00a0": "PAID\u00a0"},
    )


def test_segment_boundaries(check):
    never_ordered, one_time, repeat, vip = labels.SEGMENTS
    check(
        labels.segment,
        {
            None: never_ordered,
            0: never_ordered,
            1: one_time,
            2: repeat,
            5: repeat,
            6: vip,
        },
        "long",
    )


def test_activity_boundaries_are_inclusive(check):
    statuses = {-1: "Active", 30: "Active", 31: "At Risk", 90: "At Risk", 91: "Churned"}
    expected = {DAY - timedelta(days): status for days, status in statuses.items()} | {
        None: "Never Ordered"
    }
    check(
        lambda last_order_date: labels.activity_status(last_order_date, DAY),
        expected,
        "date",
    )


def test_csv_fields_round_trip(check):
    expected = {}
    edge_cases = ["", " a ", '"', '""', ",", '","', "\\", '\\"', "é\n"]
    for fields, quoting in product(
        product(edge_cases, repeat=3), (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = list(fields)
    malformed_lines = ["", '"', 'a"b', '"a"b', '"a,b', ' "a"', '"a" ,b', '"a\\"b"']
    check(split_fields, expected | dict.fromkeys(malformed_lines))


def test_large_csv_input_is_not_truncated(check):
    check(
        lambda line: F.size(split_fields(line)),
        {'"' + 'a""' * 200_000 + '",' + "b," * 50_000: 50_002},
    )
    check(
        lambda text: F.size(split_records(text)), {'a,"b\r\nc"\r\n\n' * 50_000: 50_000}
    )


@pytest.mark.parametrize(
    "text",
    ["2024-12-1", "20241201", "2024-02-30", "2024-12-01 ", "2024-W48-7", "", None],
)
def test_rejects_malformed_execution_dates(text):
    with pytest.raises(ValueError):
        dates.as_date(text)


def test_date_range_rejects_end_before_start():
    assert dates.date_range("2024-12-01") == (DAY, DAY)
    with pytest.raises(ValueError, match="before it starts"):
        dates.date_range("2024-12-02", DAY)
