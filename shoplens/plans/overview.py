"""Daily overview dashboard for the reporting day (yesterday and the day before)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions import last_days
from shoplens.operators import overview as ops
from shoplens.plans.common import REPORTING_DAY, store_lines, store_members, write_json_records
from shoplens.plans.lines_sql import rational_sql, ratio_sql, with_lines, with_members


def daily_overview(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """48 hourly rows of revenue, orders, order value and sign-ups."""
    return ops.daily_overview(spark, store_lines(spark, tables_dir, last_days(today, 2)), store_members(spark, tables_dir), today)


def hourly_revenue(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.hourly_sales(spark, store_lines(spark, tables_dir, last_days(today, 2)), today).select("day", "hour", "revenue")


def hourly_orders(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.hourly_sales(spark, store_lines(spark, tables_dir, last_days(today, 2)), today).select("day", "hour", "orders")


def hourly_order_value(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.hourly_sales(spark, store_lines(spark, tables_dir, last_days(today, 2)), today).select("day", "hour", "order_value")


def hourly_signups(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.hourly_signups(spark, store_members(spark, tables_dir), today)


def day_over_day(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.day_over_day(spark, store_lines(spark, tables_dir, last_days(today, 2)), store_members(spark, tables_dir), today)


def formatted_headlines(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.formatted_headlines(day_over_day(spark, tables_dir, today))


def signups_by_channel(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.signups_by_channel(spark, store_members(spark, tables_dir), today)


def series_peaks(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    members = store_members(spark, tables_dir)
    overview = ops.daily_overview(spark, store_lines(spark, tables_dir, last_days(today, 2)), members, today)
    return ops.series_peaks(overview, ops.signups_by_channel(spark, members, today))


def hourly_comparison(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.hourly_comparison(daily_overview(spark, tables_dir, today), today)


def run_daily_overview(spark: SparkSession, lines: DataFrame, members: DataFrame, out_dir: str,
                       today, mode: str = "errorifexists") -> dict[str, str]:
    """Write the overview's hourly rows, day-over-day changes, channel sign-ups and peaks as JSON."""
    overview = ops.daily_overview(spark, lines, members, today).cache()
    channels = ops.signups_by_channel(spark, members, today).cache()
    outputs = {
        "hourly": overview,
        "day_over_day": ops.day_over_day(spark, lines, members, today),
        "signups_by_channel": channels,
        "series_peaks": ops.series_peaks(overview, channels),
    }
    written = {}
    try:
        for name, df in outputs.items():
            path = os.path.join(out_dir, name)
            write_json_records(df, path, mode, single_file=True)
            written[name] = path
    finally:
        overview.unpersist()
        channels.unpersist()
    return written


# --- Expected results as SQL (DuckDB over the raw stores) ------------------------------------------------

_DAYS = "TIMESTAMP '2024-06-29 00:00:00'", "TIMESTAMP '2024-07-01 00:00:00'"
_HOURS = ("SELECT CAST(d AS DATE) AS day, CAST(h AS INTEGER) AS hour FROM "
          "generate_series(DATE '2024-06-29', DATE '2024-06-30', INTERVAL 1 DAY) t(d), range(24) r(h)")

HOURLY_SALES_SQL = with_lines(f""",
agg AS (
  SELECT CAST(purchase_ts AS DATE) AS day, CAST(hour(purchase_ts) AS INTEGER) AS hour,
    sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
  FROM lines WHERE purchase_ts >= {_DAYS[0]} AND purchase_ts < {_DAYS[1]} GROUP BY 1, 2),
spine AS ({_HOURS})
SELECT s.day, s.hour, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders,
  {ratio_sql('coalesce(revenue, 0)', 'orders')} AS order_value
FROM spine s LEFT JOIN agg USING (day, hour)""")

HOURLY_REVENUE_SQL = f"SELECT day, hour, revenue FROM ({HOURLY_SALES_SQL}) q"
HOURLY_ORDERS_SQL = f"SELECT day, hour, orders FROM ({HOURLY_SALES_SQL}) q"
HOURLY_ORDER_VALUE_SQL = f"SELECT day, hour, order_value FROM ({HOURLY_SALES_SQL}) q"

HOURLY_SIGNUPS_SQL = with_members(f""",
agg AS (
  SELECT CAST(join_ts AS DATE) AS day, CAST(hour(join_ts) AS INTEGER) AS hour, count(*) AS signups
  FROM members WHERE join_ts >= {_DAYS[0]} AND join_ts < {_DAYS[1]} GROUP BY 1, 2),
spine AS ({_HOURS})
SELECT s.day, s.hour, CAST(coalesce(signups, 0) AS BIGINT) AS signups
FROM spine s LEFT JOIN agg USING (day, hour)""")

SIGNUPS_BY_CHANNEL_SQL = with_members(""",
agg AS (
  SELECT CAST(join_ts AS DATE) AS day, channel, count(*) AS signups FROM members
  WHERE join_ts >= TIMESTAMP '2024-06-16' AND join_ts < TIMESTAMP '2024-07-01'
    AND channel IN ('First party', 'LINE', '臉書') GROUP BY 1, 2),
spine AS (
  SELECT CAST(d AS DATE) AS day, c AS channel
  FROM generate_series(DATE '2024-06-16', DATE '2024-06-30', INTERVAL 1 DAY) t(d),
    (VALUES ('First party'), ('LINE'), ('臉書')) v(c))
SELECT s.day, s.channel, CAST(coalesce(signups, 0) AS BIGINT) AS signups
FROM spine s LEFT JOIN agg USING (day, channel)""")

DAILY_OVERVIEW_SQL = f"""
SELECT s.day, s.hour, s.revenue, s.orders, s.order_value, g.signups
FROM ({HOURLY_SALES_SQL}) s JOIN ({HOURLY_SIGNUPS_SQL}) g USING (day, hour)"""

HOURLY_COMPARISON_SQL = f"""WITH o AS ({DAILY_OVERVIEW_SQL}),
b AS (SELECT * FROM o WHERE day = DATE '2024-06-29'), y AS (SELECT * FROM o WHERE day = DATE '2024-06-30')
SELECT hour, b.revenue AS revenue_before, y.revenue AS revenue_yesterday,
  CAST((b.revenue + y.revenue) / 2 AS DECIMAL(18,2)) AS revenue_mid,
  b.orders AS orders_before, y.orders AS orders_yesterday,
  CAST(CAST(b.orders + y.orders AS DECIMAL(20,2)) / 2 AS DECIMAL(18,2)) AS orders_mid,
  b.signups AS signups_before, y.signups AS signups_yesterday,
  CAST(CAST(b.signups + y.signups AS DECIMAL(20,2)) / 2 AS DECIMAL(18,2)) AS signups_mid
FROM b JOIN y USING (hour)"""

SERIES_PEAKS_SQL = f"""
SELECT max(revenue) AS peak_revenue, max(orders) AS peak_orders, max(order_value) AS peak_order_value,
  max(signups) AS peak_signups, (SELECT max(signups) FROM ({SIGNUPS_BY_CHANNEL_SQL}) c) AS peak_channel_signups
FROM ({DAILY_OVERVIEW_SQL}) o"""

# Day totals in cents and counts, then exact rational percentage changes.
_TOTALS = f""",
t AS (SELECT
  CAST(round(coalesce(sum(CASE WHEN CAST(purchase_ts AS DATE) = DATE '2024-06-29' THEN line_total END), 0) * 100)
    AS HUGEINT) AS rb,
  CAST(round(coalesce(sum(CASE WHEN CAST(purchase_ts AS DATE) = DATE '2024-06-30' THEN line_total END), 0) * 100)
    AS HUGEINT) AS ry,
  count(DISTINCT CASE WHEN CAST(purchase_ts AS DATE) = DATE '2024-06-29' THEN order_id END) AS ob,
  count(DISTINCT CASE WHEN CAST(purchase_ts AS DATE) = DATE '2024-06-30' THEN order_id END) AS oy,
  (SELECT count(*) FROM members WHERE CAST(join_ts AS DATE) = DATE '2024-06-29') AS sb,
  (SELECT count(*) FROM members WHERE CAST(join_ts AS DATE) = DATE '2024-06-30') AS sy
  FROM lines WHERE purchase_ts >= {_DAYS[0]} AND purchase_ts < {_DAYS[1]})"""

DAY_OVER_DAY_SQL = with_lines(_TOTALS + f"""
SELECT 'revenue' AS metric, CAST(rb / 100.0 AS DECIMAL(18,2)) AS day_before, CAST(ry / 100.0 AS DECIMAL(18,2)) AS yesterday,
  {rational_sql('(ry - rb) * 100', 'rb')} AS change_pct FROM t
UNION ALL
SELECT 'orders', CAST(ob AS DECIMAL(18,2)), CAST(oy AS DECIMAL(18,2)), {rational_sql('(oy - ob) * 100', 'ob')} FROM t
UNION ALL
SELECT 'order_value',
  CASE WHEN ob = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE {rational_sql('rb', 'ob * 100')} END,
  CASE WHEN oy = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE {rational_sql('ry', 'oy * 100')} END,
  CASE WHEN ob = 0 OR rb = 0 THEN NULL WHEN oy = 0 THEN CAST(-100 AS DECIMAL(18,2))
    ELSE {rational_sql('(ry * ob - rb * oy) * 100', 'rb * oy')} END FROM t
UNION ALL
SELECT 'signups', CAST(sb AS DECIMAL(18,2)), CAST(sy AS DECIMAL(18,2)), {rational_sql('(sy - sb) * 100', 'sb')} FROM t""",
    members=True)

FORMATTED_HEADLINES_SQL = f"""
SELECT metric,
  CASE WHEN metric IN ('revenue', 'order_value') THEN '$' || CAST(yesterday AS VARCHAR)
       ELSE CAST(CAST(yesterday AS BIGINT) AS VARCHAR) END AS yesterday_text,
  CASE WHEN change_pct IS NULL THEN NULL
       WHEN change_pct > 0 THEN '+' || CAST(change_pct AS VARCHAR) || '%'
       ELSE CAST(change_pct AS VARCHAR) || '%' END AS change_text
FROM ({DAY_OVER_DAY_SQL}) d"""
