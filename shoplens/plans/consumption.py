"""Consumption dashboard: monthly metrics, headline totals and member rankings.

Each function taking ``(spark, tables_dir)`` reads the raw stores of a
tables folder and returns one view of the dashboard for the reporting day.
:func:`run_consumption_report` is the nightly job that writes them all.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import last_months, twelve_calendar_months
from shoplens.operators import consumption as ops
from shoplens.plans.common import REPORTING_DAY, store_lines, write_json_records
from shoplens.plans.lines_sql import months_series, ratio_sql, with_lines
from shoplens.work import materialize

_TWELVE = twelve_calendar_months(REPORTING_DAY)
_LAST3 = last_months(REPORTING_DAY, 3)
_LAST6 = last_months(REPORTING_DAY, 6)


def _monthly(spark, tables_dir, today) -> DataFrame:
    return ops.monthly_consumption(spark, store_lines(spark, tables_dir), twelve_calendar_months(today))


def consumption_report(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """The five monthly metrics of paid lines over twelve calendar months."""
    return _monthly(spark, tables_dir, today)


def monthly_revenue(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return _monthly(spark, tables_dir, today).select("month", "revenue")


def monthly_orders(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return _monthly(spark, tables_dir, today).select("month", "orders")


def monthly_items_per_order(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return _monthly(spark, tables_dir, today).select("month", "items_per_order")


def monthly_order_value(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return _monthly(spark, tables_dir, today).select("month", "order_value")


def monthly_revenue_per_customer(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return _monthly(spark, tables_dir, today).select("month", "revenue_per_customer")


def consumption_summary(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """Headline metrics over the twelve calendar months."""
    return ops.consumption_summary(store_lines(spark, tables_dir), twelve_calendar_months(today))


def consumption_last_months(spark: SparkSession, tables_dir: str, today=REPORTING_DAY, n: int = 3) -> DataFrame:
    """Headline metrics recomputed over only the last ``n`` months, cut at midnight."""
    return ops.consumption_summary(store_lines(spark, tables_dir), last_months(today, n))


def brand_monthly_revenue(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.brand_monthly_revenue(spark, store_lines(spark, tables_dir), twelve_calendar_months(today))


def utm_source_monthly_revenue(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """Paid revenue and orders per campaign source and month over twelve calendar months."""
    return ops.source_monthly_revenue(store_lines(spark, tables_dir), twelve_calendar_months(today))


def top_by_spend(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.top_by_spend(store_lines(spark, tables_dir), twelve_calendar_months(today))


def top_by_orders(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.top_by_orders(store_lines(spark, tables_dir), twelve_calendar_months(today))


def top_by_items_per_order(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.top_by_items_per_order(store_lines(spark, tables_dir), twelve_calendar_months(today))


def top_by_order_value(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.top_by_order_value(store_lines(spark, tables_dir), twelve_calendar_months(today))


def top_by_spend_last_months(spark: SparkSession, tables_dir: str, today=REPORTING_DAY, n: int = 6) -> DataFrame:
    """Top spenders recomputed from the lines of the last ``n`` months only."""
    return ops.top_by_spend(store_lines(spark, tables_dir), last_months(today, n))


def _rankings(lines: DataFrame, today, months: int, cfg: ShopConfig = DEFAULT) -> dict[str, DataFrame]:
    """The four rankings over the last ``months`` months, each with its figure as ``value``."""
    period = last_months(today, months)
    found = {"spend": ops.top_by_spend(lines, period, cfg), "orders": ops.top_by_orders(lines, period, cfg),
             "items_per_order": ops.top_by_items_per_order(lines, period, cfg),
             "order_value": ops.top_by_order_value(lines, period, cfg)}
    return {name: df.select(F.lit(months).alias("months"), F.lit(name).alias("ranking"), "rank", "member_id", "buyer_name",
                            F.col(name).cast("decimal(18,2)").alias("value")) for name, df in found.items()}


def rankings_last_months(spark: SparkSession, tables_dir: str, today=REPORTING_DAY, months: tuple[int, ...] = (6, 3)) -> DataFrame:
    """All four rankings, each over the last 6 and the last 3 months, counted from the lines of that period only."""
    recent = last_months(today, max(months)).scope(store_lines(spark, tables_dir))
    lines = materialize(recent.select("line_seq", "member_id", "order_id", "buyer_name", "payment_status", "unit_price",
                                      "quantity", "line_total", "purchase_ts"))
    return reduce(DataFrame.unionByName, (df for n in months for df in _rankings(lines, today, n).values()))


def run_consumption_report(spark: SparkSession, lines: DataFrame, out_dir: str, today,
                           cfg: ShopConfig = DEFAULT, mode: str = "errorifexists") -> dict[str, str]:
    """Write the consumption dashboard as JSON records; returns the written folders.

    ``lines`` is the loaded order-line table; the period is derived from
    ``today`` (a parameter, never the clock).
    """
    period = twelve_calendar_months(today)
    outputs = {
        "monthly": ops.monthly_consumption(spark, lines, period, cfg),
        "summary": ops.consumption_summary(lines, period, cfg),
        "top_by_spend": ops.top_by_spend(lines, period, cfg),
        "top_by_orders": ops.top_by_orders(lines, period, cfg),
        "top_by_items_per_order": ops.top_by_items_per_order(lines, period, cfg),
        "top_by_order_value": ops.top_by_order_value(lines, period, cfg),
    }
    for months in (6, 3):
        outputs |= {f"top_by_{name}_{months}_months": df for name, df in _rankings(lines, today, months, cfg).items()}
    written = {}
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        write_json_records(df, path, mode, single_file=True)
        written[name] = path
    return written


# --- Expected results as SQL (DuckDB over the raw stores) ------------------------------------------------

def _paid_in(period) -> str:
    return (f"payment_status = '已付款' AND purchase_ts >= TIMESTAMP '{period.start}' "
            f"AND purchase_ts < TIMESTAMP '{period.end}'")


MONTHLY_CONSUMPTION_SQL = with_lines(f""",
agg AS (
  SELECT date_trunc('month', purchase_ts)::DATE AS month, sum(line_total) AS revenue,
    count(DISTINCT order_id) AS orders,
    sum(CASE WHEN line_total <> 0 THEN quantity END) AS items,
    count(DISTINCT CASE WHEN line_total <> 0 THEN order_id END) AS item_orders,
    count(DISTINCT member_id) AS customers
  FROM lines WHERE {_paid_in(_TWELVE)} GROUP BY 1),
spine AS ({months_series(_TWELVE.months()[0], _TWELVE.months()[-1])})
SELECT s.month, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders,
  {ratio_sql('coalesce(items, 0)', 'item_orders')} AS items_per_order,
  {ratio_sql('coalesce(revenue, 0)', 'orders')} AS order_value,
  {ratio_sql('coalesce(revenue, 0)', 'customers')} AS revenue_per_customer
FROM spine s LEFT JOIN agg USING (month) ORDER BY s.month""")


def _monthly_column_sql(column: str) -> str:
    return f"SELECT month, {column} FROM ({MONTHLY_CONSUMPTION_SQL}) q"


MONTHLY_REVENUE_SQL = _monthly_column_sql("revenue")
MONTHLY_ORDERS_SQL = _monthly_column_sql("orders")
MONTHLY_ITEMS_PER_ORDER_SQL = _monthly_column_sql("items_per_order")
MONTHLY_ORDER_VALUE_SQL = _monthly_column_sql("order_value")
MONTHLY_REVENUE_PER_CUSTOMER_SQL = _monthly_column_sql("revenue_per_customer")


def _summary_sql(period) -> str:
    return with_lines(f""",
agg AS (
  SELECT coalesce(sum(line_total), 0) AS revenue, count(DISTINCT order_id) AS orders,
    coalesce(sum(CASE WHEN line_total <> 0 THEN quantity END), 0) AS items,
    count(DISTINCT CASE WHEN line_total <> 0 THEN order_id END) AS item_orders,
    count(DISTINCT member_id) AS customers
  FROM lines WHERE {_paid_in(period)}),
cm AS (
  SELECT count(*) AS customer_months FROM (
    SELECT DISTINCT date_trunc('month', purchase_ts), member_id FROM lines
    WHERE {_paid_in(period)} AND member_id IS NOT NULL))
SELECT CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
  {ratio_sql('items', 'item_orders')} AS items_per_order,
  {ratio_sql('revenue', 'orders')} AS order_value,
  {ratio_sql('revenue', 'customers')} AS revenue_per_customer,
  {ratio_sql('revenue', 'customer_months')} AS revenue_per_customer_month
FROM agg, cm""")


CONSUMPTION_SUMMARY_SQL = _summary_sql(_TWELVE)
CONSUMPTION_LAST_MONTHS_SQL = _summary_sql(_LAST3)

BRAND_MONTHLY_REVENUE_SQL = with_lines(f""",
agg AS (
  SELECT date_trunc('month', purchase_ts)::DATE AS month, substr(sku, 1, 1) AS brand,
    sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
  FROM lines WHERE {_paid_in(_TWELVE)} AND substr(sku, 1, 1) IN ('D', 'Z', 'C', 'L') GROUP BY 1, 2),
spine AS (SELECT month, brand FROM ({months_series(_TWELVE.months()[0], _TWELVE.months()[-1])}) m,
  (VALUES ('D'), ('Z'), ('C'), ('L')) b(brand))
SELECT s.month, s.brand, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders
FROM spine s LEFT JOIN agg USING (month, brand)""")


UTM_SOURCE_MONTHLY_REVENUE_SQL = with_lines(f"""
SELECT date_trunc('month', purchase_ts)::DATE AS month,
  nullif(lower(regexp_replace(utm_source, '^\\s+|\\s+$', '', 'g')), '') AS utm_source,
  CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM lines WHERE {_paid_in(_TWELVE)} GROUP BY 1, 2""")


def _ranking_sql(period, measure_sql: str, name: str, price_filter: str) -> str:
    return with_lines(f""",
scoped AS (SELECT * FROM lines WHERE {_paid_in(period)} AND member_id IS NOT NULL {price_filter}),
per_member AS (
  SELECT member_id, {measure_sql} AS {name},
    arg_max_null(buyer_name, (purchase_ts, line_seq)) AS buyer_name
  FROM scoped GROUP BY member_id)
SELECT CAST(row_number() OVER (ORDER BY {name} DESC, member_id ASC) AS INTEGER) AS rank,
  member_id, buyer_name, {name}
FROM per_member ORDER BY {name} DESC, member_id ASC LIMIT 50""")


_NOT_SHIPPING = "AND (unit_price IS NULL OR unit_price <> 10)"
_NOT_GIFT_OR_SHIPPING = "AND (unit_price IS NULL OR unit_price NOT IN (0, 10))"

TOP_BY_SPEND_SQL = _ranking_sql(_TWELVE, "CAST(sum(line_total) AS DECIMAL(18,2))", "spend", _NOT_SHIPPING)
TOP_BY_SPEND_LAST_MONTHS_SQL = _ranking_sql(_LAST6, "CAST(sum(line_total) AS DECIMAL(18,2))", "spend",
                                            _NOT_SHIPPING)
TOP_BY_ORDERS_SQL = _ranking_sql(_TWELVE, "CAST(count(DISTINCT order_id) AS BIGINT)", "orders", "")
TOP_BY_ITEMS_PER_ORDER_SQL = _ranking_sql(
    _TWELVE, ratio_sql("coalesce(sum(quantity), 0)", "count(DISTINCT order_id)"), "items_per_order",
    _NOT_GIFT_OR_SHIPPING)
TOP_BY_ORDER_VALUE_SQL = _ranking_sql(
    _TWELVE, ratio_sql("sum(line_total)", "count(DISTINCT order_id)"), "order_value", _NOT_SHIPPING)
