"""Date and timestamp_ntz expressions, all independent of the session time zone."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.text import quoted_name


def day_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports years before 1000, found in open ranges and dirty data."""
    return F.lit(day.isoformat()).cast("date")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in `dates`, using a literal IN list to enable file skipping."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return (
        F.expr(f"{quoted_name(column)} IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )


def instant(moment: date | datetime) -> Column:
    """Return a timestamp_ntz literal. A date is treated as midnight at the start of that day."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def is_in_date_range(moment: Column, first: date, last: date) -> Column:
    """Check whether a timestamp falls within the dates `first` to `last`, inclusive. Supports predicate pushdown."""
    return moment.between(instant(first), instant(datetime.combine(last, time.max)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a double with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def explode_periods(day: Column, grains: Sequence[str]) -> Column:
    """Explode a date into one (`grain`, `period_start`) row per grain ('day', 'week', 'month', 'quarter', 'year')."""
    starts = {grain: day if grain == "day" else F.trunc(day, grain) for grain in grains}
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return F.inline(F.array(*periods))
