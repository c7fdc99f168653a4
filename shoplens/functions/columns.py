"""Small helpers for building Column expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime | date) -> Column:
    """A TIMESTAMP_NTZ literal, constant-folded and pushed down like any literal."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    text = f"{value.year:04d}-{value.month:02d}-{value.day:02d} {value.hour:02d}:{value.minute:02d}:{value.second:02d}"
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def date_lit(value: date) -> Column:
    """A DATE literal."""
    return F.expr(f"DATE'{value.year:04d}-{value.month:02d}-{value.day:02d}'")
