"""Business expressions: ratios, bands, labels and display formats.

All are native Column expressions, so they stay inside whole-stage codegen.
Money stays decimal end to end; ratios are computed at a wide scale and
rounded half up once, at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.columns import as_col

MONEY = "decimal(18,2)"
_WIDE = "decimal(38,12)"
# A quotient of two such numbers keeps 16 places, too many for a second rounding to change the result.
_EXACT = "decimal(22,2)"


def ratio(numerator, denominator, scale: int = 2, on_zero=0, dtype: str = MONEY) -> Column:
    """numerator / denominator, both with at most 2 places, rounded half up to ``scale`` places.

    ``on_zero`` is returned when the denominator is 0 or NULL (a month with
    no orders shows 0, not an error or infinity).
    """
    n, d = as_col(numerator), as_col(denominator)
    quotient = F.round(n.cast(_EXACT) / d.cast(_EXACT), scale)
    fallback = F.lit(on_zero).cast(dtype) if on_zero is not None else F.lit(None).cast(dtype)
    return F.when(d.isNull() | (d == 0), fallback).otherwise(quotient.cast(dtype))


def percent(part, whole, scale: int = 2, on_zero=0) -> Column:
    """part / whole * 100, rounded half up."""
    return ratio(as_col(part).cast(_WIDE) * 100, whole, scale, on_zero)


def pct_change(new, old, scale: int = 2) -> Column:
    """(new - old) / old * 100; NULL when there is no baseline."""
    new, old = as_col(new), as_col(old)
    return ratio((new.cast(_WIDE) - old.cast(_WIDE)) * 100, old, scale, on_zero=None)


def brand_of(sku) -> Column:
    """The brand is the SKU's first character, case and white space kept."""
    return F.substring(as_col(sku), 1, 1)


def spelling_key(text) -> Column:
    """Fold the two spellings of 'Tai' (臺 and 台) so either matches."""
    return F.translate(as_col(text), "臺", "台")


def county_key(address) -> Column:
    """The first three characters of an address, spelling-folded, untrimmed."""
    return spelling_key(F.substring(as_col(address), 1, 3))


def age_in(year: int, birthday) -> Column:
    """Age as the reporting year minus the birth year; month and day ignored."""
    return F.lit(year) - F.year(as_col(birthday))


def band_index(value, width: int, count: int | None = None, clamp_high: bool = False) -> Column:
    """Right-closed bands 1..count: values up to ``width`` go to band 1.

    Band k holds ``(k-1)*width + 1 .. k*width``.  With ``clamp_high`` values
    above the last band fall into it; otherwise they get NULL (dropped).
    Unlike ``width_bucket`` a value equal to ``width`` stays in band 1.
    """
    v = as_col(value)
    idx = F.greatest(F.ceil(v / F.lit(width)), F.lit(1)).cast("int")
    if count is None:
        return idx
    if clamp_high:
        return F.least(idx, F.lit(count))
    return F.when(idx <= count, idx)


def band_label(index, width: int) -> Column:
    """Label of a right-closed band: 1 -> '1-10', 2 -> '11-20', ..."""
    i = as_col(index)
    return F.concat(((i - 1) * width + 1).cast("string"), F.lit("-"), (i * width).cast("string"))


def decode(c, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map codes to labels; unknown or NULL codes get ``default``."""
    c = as_col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def format_money(c) -> Column:
    """'$' followed by the value with two decimals and no thousands separator."""
    return F.concat(F.lit("$"), as_col(c).cast(MONEY).cast("string"))


def format_change(c) -> Column:
    """'+12.50%' above zero, '0.00%' or '-4.17%' otherwise, NULL stays NULL."""
    c = as_col(c).cast(MONEY)
    text = F.concat(c.cast("string"), F.lit("%"))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c > 0, F.concat(F.lit("+"), text)).otherwise(text)


def count_tag(count, tag: str) -> Column:
    """Empty for a count of exactly 0, otherwise the campaign tag (NULL counts get the tag)."""
    c = as_col(count)
    return F.when(c.isNotNull() & (c == 0), F.lit("")).otherwise(F.lit(tag))



def time_bucket(ts, unit: str) -> Column:
    """Hour of day (0-23), calendar day, or first day of the month of a timestamp."""
    ts = as_col(ts)
    if unit == "hour":
        return F.hour(ts)
    if unit == "day":
        return F.to_date(ts)
    if unit == "month":
        return F.trunc(F.to_date(ts), "month")
    raise ValueError(f"unknown time unit: {unit!r}")


def days_between(a, b) -> Column:
    """Absolute difference in calendar days between two dates or timestamps."""
    return F.abs(F.datediff(F.to_date(as_col(a)), F.to_date(as_col(b))))


def county_of(address) -> Column:
    """The first three characters of an address; blank for store pickup ('＝＝...')."""
    first = F.substring(as_col(address), 1, 3)
    return F.when(first.contains("＝＝"), F.lit("")).otherwise(first)


def escape_html(c) -> Column:
    """Escape text for HTML: & first, then < > and quotes."""
    c = as_col(c)
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(char), F.lit(entity))
    return c


def strip_label(c, prefix: str = "", suffix: str = "") -> Column:
    """Text without a fixed prefix and suffix (each removed only when present)."""
    c = as_col(c)
    if prefix:
        c = F.when(c.startswith(prefix), c.substr(F.lit(len(prefix) + 1), F.char_length(c))).otherwise(c)
    if suffix:
        c = F.when(c.endswith(suffix), c.substr(F.lit(1), F.char_length(c) - F.lit(len(suffix)))).otherwise(c)
    return c
