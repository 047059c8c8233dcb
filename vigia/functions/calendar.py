"""Date, shift and duration helpers. Timestamps are wall-clock times; all logic is time zone independent."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.domain import SHIFT_HOURS, SHIFTS
from vigia.functions.expressions import ColumnOrName, as_column

_MAX_PERIODS = 32


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of the entire first and last day."""

    first: date
    last: date

    @classmethod
    def ending(cls, end_date: date, days: int) -> Self:
        if days < 1:
            raise ValueError(f"A period has at least one day, not {days}.")
        return cls(end_date - timedelta(days=days - 1), end_date)

    @classmethod
    def of_months(cls, day: date, start_offset: int, end_offset: int) -> Self:
        """Build a period of full calendar months relative to ``day``: -1 is the previous month, 0 the same month."""
        return cls(
            _first_of_month(day, start_offset),
            _first_of_month(day, end_offset + 1) - timedelta(days=1),
        )

    def holds(self, ts_col: str) -> Column:
        """Return a range predicate on the raw column, so it can be pushed down to the Parquet scan."""
        return (F.col(ts_col) >= midnight(self.first)) & (
            F.col(ts_col) < midnight(self.last + timedelta(days=1))
        )

    def days(self) -> Column:
        return F.sequence(F.lit(self.first), F.lit(self.last))


def on_days(ts_col: str, days: Collection[date]) -> Column:
    """Check whether ``ts_col`` falls on one of ``days``.

    Adds a bounded number of range predicates that skip the largest gaps, for Parquet predicate pushdown.
    """
    if not days:
        return F.lit(False)
    gaps = sorted(
        (start - end, start, end)
        for start, end in pairwise(sorted(days))
        if (end - start).days > 1
    )
    bounds = sorted(
        [
            min(days),
            max(days),
            *(day for gap in gaps[: _MAX_PERIODS - 1] for day in gap[1:]),
        ]
    )
    range_filters = (
        Period(first, last).holds(ts_col)
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return reduce(or_, range_filters) & F.expr(f"date({ts_col}) IN ({date_literals})")


def _first_of_month(day: date, month_offset: int) -> date:
    year, month = divmod(12 * day.year + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def month_start(ts_col: ColumnOrName) -> Column:
    return F.trunc(F.to_date(ts_col), "month")


def weekend_flag(ts_col: ColumnOrName) -> Column:
    return (F.weekday(ts_col) >= 5).cast("int")


def hours_of_day() -> Column:
    return F.sequence(F.lit(0), F.lit(23))


def hour_label(hour: ColumnOrName) -> Column:
    """Format ``hour`` as a zero-padded string, '00' to '23'."""
    return F.lpad(as_column(hour).cast("string"), 2, "0")


def shift_codes(start_code: Column | int = 0) -> Column:
    """Return an array of a day's shift codes, starting at ``start_code``."""
    return F.sequence(F.lit(start_code), F.lit(len(SHIFTS) - 1))


def shift_code(ts_col: ColumnOrName) -> Column:
    """Return the shift code (0 to 3) for a timestamp."""
    return (F.hour(ts_col) / SHIFT_HOURS).cast("int")


def shift_name(code: ColumnOrName) -> Column:
    return F.elt(as_column(code) + 1, *map(F.lit, SHIFTS))


def shift_start(day: ColumnOrName, code: Column) -> Column:
    """Return the start timestamp of shift ``code`` on ``day``; code 4 is the next midnight."""
    return as_column(day).cast("timestamp_ntz") + F.make_dt_interval(
        hours=SHIFT_HOURS * code
    )


def interval(hours: Column | int = 0, minutes: int = 0) -> Column:
    return F.make_dt_interval(hours=F.lit(hours), mins=F.lit(minutes))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def time_slot(ts_col: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide time bucket containing ``ts_col``, counted from the epoch."""
    epoch_day = F.unix_date(F.to_date(ts_col)).cast("bigint")
    return F.floor(
        (24 * 60 * epoch_day + 60 * F.hour(ts_col) + F.minute(ts_col)) / minutes
    )
