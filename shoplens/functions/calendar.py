"""Reporting periods.

Every dashboard view covers a window that ends with yesterday.  The
reporting day ("today") is always a parameter, never the clock, so a job
re-run for a past day gives the same answer.  Periods are half-open
``[start, end)`` intervals of whole days; their bounds are computed on the
driver and reach the plan as literals, which Catalyst folds and pushes down
to the scan (and to ``purchase_day`` partition pruning on the loaded table).
"""

from __future__ import annotations

import calendar as _calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column

from shoplens.functions.columns import as_col, ts_lit


def add_months(day: date, months: int) -> date:
    """Calendar month arithmetic, clamping to the month's last day."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = _calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(day.day, last))


def as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """Whole days from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(f"period start {self.start} is after its end {self.end}")

    @classmethod
    def days(cls, first_day, last_day) -> "Period":
        """Inclusive day range as entered in a search form; rejects start > end."""
        first_day, last_day = as_date(first_day), as_date(last_day)
        if first_day > last_day:
            raise ValueError(f"start date {first_day} is after end date {last_day}")
        return cls(first_day, last_day + timedelta(days=1))

    def contains(self, ts) -> Column:
        """Predicate on a timestamp column: start <= ts < end."""
        ts = as_col(ts)
        return (ts >= ts_lit(self.start)) & (ts < ts_lit(self.end))

    def contains_day(self, day_col) -> Column:
        """Predicate on a date column (e.g. the ``purchase_day`` partition column)."""
        from shoplens.functions.columns import date_lit

        d = as_col(day_col)
        return (d >= date_lit(self.start)) & (d < date_lit(self.end))

    def scope(self, df, ts: str = "purchase_ts", day: str = "purchase_day"):
        """Rows of ``df`` whose ``ts`` lies in the period.

        When ``df`` also has the day column (the loaded order-line table is
        partitioned by it), the equivalent day range is added so that the
        scan only lists the period's partitions.
        """
        cond = self.contains(ts)
        if day in df.columns:
            cond = cond & self.contains_day(day)
        return df.where(cond)

    def months(self) -> list[date]:
        """First days of the calendar months the period touches, ascending."""
        first = self.start.replace(day=1)
        out = []
        while first < self.end:
            out.append(first)
            first = add_months(first, 1)
        return out

    def day_list(self) -> list[date]:
        return [self.start + timedelta(days=i) for i in range((self.end - self.start).days)]


def yesterday(today) -> date:
    return as_date(today) - timedelta(days=1)


def twelve_calendar_months(today) -> Period:
    """The twelve calendar months ending with yesterday's month."""
    today = as_date(today)
    first = add_months(yesterday(today).replace(day=1), -11)
    return Period(first, today)


def trailing_year(today) -> Period:
    """From yesterday minus twelve months up to today."""
    today = as_date(today)
    return Period(add_months(yesterday(today), -12), today)


def last_months(today, n: int) -> Period:
    """From today minus ``n`` months, at midnight, up to today."""
    today = as_date(today)
    return Period(add_months(today, -n), today)


def last_days(today, n: int) -> Period:
    """The ``n`` whole days ending with yesterday."""
    today = as_date(today)
    return Period(today - timedelta(days=n), today)


def before(day) -> Period:
    """Everything strictly before ``day``."""
    return Period(date(1, 1, 1), as_date(day))
