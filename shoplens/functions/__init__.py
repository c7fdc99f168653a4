"""Column-level building blocks: parsing, calendar periods and metrics."""

from shoplens.functions.calendar import (
    Period,
    add_months,
    before,
    last_days,
    last_months,
    trailing_year,
    twelve_calendar_months,
    yesterday,
)
from shoplens.functions.columns import as_col, date_lit, ts_lit
from shoplens.functions.metrics import (
    MONEY,
    age_in,
    band_index,
    band_label,
    brand_of,
    count_tag,
    county_key,
    decode,
    format_change,
    format_money,
    pct_change,
    percent,
    ratio,
    spelling_key,
)
from shoplens.functions.parse import (
    nan_to_null,
    parse_date,
    parse_int,
    parse_money,
    parse_ts,
    strip_ws,
)

__all__ = [
    "MONEY", "Period", "add_months", "age_in", "as_col", "band_index", "band_label", "before",
    "brand_of", "count_tag", "county_key", "date_lit", "decode", "format_change", "format_money",
    "last_days", "last_months", "nan_to_null", "parse_date", "parse_int", "parse_money", "parse_ts",
    "pct_change", "percent", "ratio", "spelling_key", "strip_ws", "trailing_year", "ts_lit",
    "twelve_calendar_months", "yesterday",
]
