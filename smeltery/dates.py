"""Helpers for execution dates and other date arguments to jobs."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta

ONE_DAY = timedelta(days=1)

# Default reporting dates for the built-in queries; each query accepts overrides as keyword arguments.
EXECUTION_DATE = date(2024, 12, 1)
AS_OF_DATE = date(2025, 1, 1)
REPORT_YEAR = 2024


def as_date(value: date | str) -> date:
    """Convert a date, datetime or strict YYYY-MM-DD string to a date. Raise ValueError for anything else."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if not (
        isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
    ):
        raise ValueError(f"{value!r} is not a date of the form YYYY-MM-DD")
    return date.fromisoformat(value)


def date_range(first: date | str, last: date | str | None = None) -> tuple[date, date]:
    """Check an inclusive range of dates. Without `last` it is the single date `first`."""
    start = as_date(first)
    end = start if last is None else as_date(last)
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return start, end


def year_range(year: int) -> tuple[date, date]:
    return date(year, 1, 1), date(year, 12, 31)


def now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def today() -> date:
    return now().date()


def yesterday() -> date:
    return today() - ONE_DAY
