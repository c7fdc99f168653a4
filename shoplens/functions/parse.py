"""Column expressions that turn the back office's raw text into typed values.

Every raw field is text.  The loader writes the literal text ``nan`` for a
field it could not find, money looks like ``$1,200`` or ``-$150`` and times
are ``YYYY-MM-DD HH:MM`` with optional seconds.  All parsers here are
null-safe and never raise under ANSI mode: anything unreadable becomes NULL,
so one bad row cannot fail a job over billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.columns import as_col

MISSING_TEXT = "nan"

_MONEY_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_PLAIN_MONEY = r"\A-?\$?[0-9][0-9,]*\z"
_INTEGER = r"^[+-]?[0-9]+$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def nan_to_null(c) -> Column:
    """The exact text ``nan`` becomes NULL; every other value is kept as is."""
    c = as_col(c)
    return F.when(c == F.lit(MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def parse_money(c, dtype: str = "decimal(18,2)") -> Column:
    """``$1,200`` -> 1200.00, ``-$150`` -> -150.00, anything unreadable -> NULL.

    Surrounding white space is stripped and every ``$`` and ``,`` removed; the
    rest must be a plain signed decimal number.  Whole amounts as the back
    office writes them take a short way to the same result.
    """
    c = as_col(c)
    digits = F.regexp_replace(c, r"^\s+|\s+$|[$,]", "")
    return F.when(c.rlike(_PLAIN_MONEY), F.translate(c, "$,", "")).when(digits.rlike(_MONEY_NUMBER), digits).try_cast(dtype)


def parse_int(c, dtype: str = "int") -> Column:
    """A plain signed integer, else NULL (``nan``, ``1.5`` and blanks included)."""
    c = as_col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast(dtype))


def _known_year(c: Column) -> Column:
    """Year 0000 marks an unknown date (Spark would read it as 1 BC)."""
    return ~c.startswith("0000")


def parse_ts(c) -> Column:
    """``YYYY-MM-DD HH:MM[:SS]`` -> timestamp without zone; bad or zero dates -> NULL."""
    c = as_col(c)
    return F.when(c.rlike(_TIMESTAMP) & _known_year(c), c.try_cast("timestamp_ntz"))


def parse_date(c) -> Column:
    """``YYYY-MM-DD`` -> date; year 0000 and impossible dates -> NULL."""
    c = as_col(c)
    return F.when(c.rlike(_DATE) & _known_year(c), c.try_cast("date"))
