"""Customer profile dashboard over the twelve calendar months ending yesterday."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import last_months, twelve_calendar_months
from shoplens.operators import profile as ops
from shoplens.plans.common import REPORTING_DAY, store_lines, store_members, write_json_records
from shoplens.plans.lines_sql import months_series, with_lines
from shoplens.work import materialize

_PERIOD = twelve_calendar_months(REPORTING_DAY)


def monthly_customers(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.monthly_customers(spark, store_lines(spark, tables_dir), twelve_calendar_months(today))


def customers_by_county(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.customers_by_county(spark, store_lines(spark, tables_dir), twelve_calendar_months(today))


def customers_by_age(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.customers_by_age(spark, store_lines(spark, tables_dir), store_members(spark, tables_dir),
                                twelve_calendar_months(today), today)


def customers_by_sex(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.customers_by_sex(spark, store_lines(spark, tables_dir), store_members(spark, tables_dir),
                                twelve_calendar_months(today))


def purchasing_members(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.purchasing_members(store_lines(spark, tables_dir), store_members(spark, tables_dir),
                                  twelve_calendar_months(today))


def _views(spark, lines, members, today, months: int | None = None):
    """The four views over twelve calendar months, or over the last ``months`` months only."""
    period = last_months(today, months) if months else twelve_calendar_months(today)
    return (ops.monthly_customers(spark, period.scope(lines), twelve_calendar_months(today)),
            ops.customers_by_county(spark, lines, period),
            ops.customers_by_age(spark, lines, members, period, today),
            ops.customers_by_sex(spark, lines, members, period))


def customer_profile(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """The four profile views as one long result of 46 rows."""
    return ops.customer_profile(*_views(spark, store_lines(spark, tables_dir), store_members(spark, tables_dir), today))


def customer_profile_last_months(spark: SparkSession, tables_dir: str, today=REPORTING_DAY, months: tuple[int, ...] = (6, 3)) -> DataFrame:
    """The four profile views over the last 6 and the last 3 months; the monthly view keeps its twelve months."""
    recent = last_months(today, max(months)).scope(store_lines(spark, tables_dir))
    lines = materialize(recent.select("member_id", "order_id", "payment_status", "address", "purchase_ts"))
    members = store_members(spark, tables_dir)
    found = (ops.customer_profile(*_views(spark, lines, members, today, n)).select(F.lit(n).alias("months"), "*") for n in months)
    return reduce(DataFrame.unionByName, found)


def run_customer_profile(spark: SparkSession, lines: DataFrame, members: DataFrame, out_dir: str,
                         today, mode: str = "errorifexists") -> dict[str, str]:
    """Write the four profile views as JSON records."""
    written = {}
    for suffix, months in (("", None), ("_6_months", 6), ("_3_months", 3)):
        for view, df in zip(("monthly", "county", "age", "sex"), _views(spark, lines, members, today, months), strict=True):
            name = view + suffix
            written[name] = os.path.join(out_dir, name)
            write_json_records(df, written[name], mode, single_file=True)
    return written


# --- Expected results as SQL (DuckDB over the raw stores) ------------------------------------------------

_IN_PERIOD = (f"purchase_ts >= TIMESTAMP '{_PERIOD.start}' AND purchase_ts < TIMESTAMP '{_PERIOD.end}'")
_PAID = f"payment_status = '已付款' AND {_IN_PERIOD} AND member_id IS NOT NULL"

MONTHLY_CUSTOMERS_SQL = with_lines(f""",
agg AS (SELECT date_trunc('month', purchase_ts)::DATE AS month, count(DISTINCT member_id) AS customers
        FROM lines WHERE {_PAID} GROUP BY 1),
spine AS ({months_series(_PERIOD.months()[0], _PERIOD.months()[-1])})
SELECT s.month, CAST(coalesce(customers, 0) AS BIGINT) AS customers FROM spine s LEFT JOIN agg USING (month)""")

CUSTOMERS_BY_COUNTY_SQL = with_lines(f""",
counties AS (
  SELECT county, CAST(display_order AS INTEGER) AS display_order, replace(county, '臺', '台') AS key
  FROM (SELECT unnest(['台北市','新北市','基隆市','宜蘭縣','桃園市','新竹市','新竹縣','苗栗縣','台中市','彰化縣',
    '南投縣','雲林縣','嘉義市','嘉義縣','台南市','高雄市','屏東縣','花蓮縣','臺東縣','澎湖縣','金門縣','連江縣'])
    AS county, unnest(range(1, 23)) AS display_order)),
agg AS (SELECT replace(substr(address, 1, 3), '臺', '台') AS key, count(DISTINCT member_id) AS customers
        FROM lines WHERE {_PAID} GROUP BY 1)
SELECT county, display_order, CAST(coalesce(customers, 0) AS BIGINT) AS customers
FROM counties LEFT JOIN agg USING (key)""")

_PURCHASERS = f"""
purchasers AS (SELECT * FROM members WHERE member_id IN (
  SELECT member_id FROM lines WHERE {_IN_PERIOD} AND member_id IS NOT NULL))"""

CUSTOMERS_BY_AGE_SQL = with_lines(f""",{_PURCHASERS},
aged AS (SELECT member_id,
  CAST(least(greatest(ceil((2024 - year(birthday)) / 10.0), 1), 10) AS INTEGER) AS display_order
  FROM purchasers WHERE birthday IS NOT NULL),
agg AS (SELECT display_order, count(DISTINCT member_id) AS customers FROM aged GROUP BY 1),
bands AS (SELECT CAST(i AS INTEGER) AS display_order,
  CAST((i - 1) * 10 + 1 AS VARCHAR) || '-' || CAST(i * 10 AS VARCHAR) AS band FROM range(1, 11) t(i))
SELECT band, display_order, CAST(coalesce(customers, 0) AS BIGINT) AS customers
FROM bands LEFT JOIN agg USING (display_order)""", members=True)

CUSTOMERS_BY_SEX_SQL = with_lines(f""",{_PURCHASERS},
codes AS (SELECT * FROM (VALUES ('1', 'female', 1), ('2', 'male', 2)) v(sex_code, sex, display_order)),
agg AS (SELECT sex_code, count(DISTINCT member_id) AS customers FROM purchasers GROUP BY 1)
SELECT sex, CAST(display_order AS INTEGER) AS display_order, CAST(coalesce(customers, 0) AS BIGINT) AS customers
FROM codes LEFT JOIN agg USING (sex_code)""", members=True)

PURCHASING_MEMBERS_SQL = with_lines(f""",
per_member AS (SELECT member_id, count(DISTINCT order_id) AS orders, min(purchase_ts) AS first_purchase_ts,
  max(purchase_ts) AS last_purchase_ts FROM lines WHERE {_IN_PERIOD} AND member_id IS NOT NULL GROUP BY 1)
SELECT p.member_id, CAST(orders AS BIGINT) AS orders, first_purchase_ts, last_purchase_ts,
  m.channel, m.sex_code, m.birthday
FROM per_member p JOIN members m USING (member_id)""", members=True)

CUSTOMER_PROFILE_SQL = f"""
SELECT 'month' AS view, strftime(month, '%Y-%m-%d') AS bucket,
  CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS display_order, customers
FROM ({MONTHLY_CUSTOMERS_SQL}) m
UNION ALL SELECT 'county', county, display_order, customers FROM ({CUSTOMERS_BY_COUNTY_SQL}) c
UNION ALL SELECT 'age', band, display_order, customers FROM ({CUSTOMERS_BY_AGE_SQL}) a
UNION ALL SELECT 'sex', sex, display_order, customers FROM ({CUSTOMERS_BY_SEX_SQL}) s"""
