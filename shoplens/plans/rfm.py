"""RFM dashboard over the trailing year, with a comparison period."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions import Period, add_months, trailing_year
from shoplens.functions.calendar import as_date
from shoplens.operators import rfm as ops
from shoplens.plans.common import REPORTING_DAY, materialize, store_lines, write_json_records
from shoplens.plans.lines_sql import with_lines

# Cells whose members the segment detail lists by default: the best
# customers (4,4,4), their neighbours (4,4,3) and the lapsed low spenders.
DEFAULT_CELLS = ((4, 4, 4), (4, 4, 3), (1, 1, 1))

_YEAR = trailing_year(REPORTING_DAY)


def previous_year(period: Period) -> Period:
    """The twelve months before ``period`` starts: [start - 12 months, start)."""
    return Period(add_months(period.start, -12), period.start)


def _base(spark, tables_dir, today) -> DataFrame:
    """The per-member base, written once: quartiles, scores and cells all read it."""
    return materialize(ops.rfm_base(store_lines(spark, tables_dir), trailing_year(today)))


def _scores(spark, tables_dir, today):
    base = _base(spark, tables_dir, today)
    return base, ops.rfm_scores(base, ops.rfm_quartiles(base))


def rfm_base(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.rfm_base(store_lines(spark, tables_dir), trailing_year(today))


def rfm_quartiles(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.rfm_quartiles(_base(spark, tables_dir, today))


def rfm_quartiles_approx(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ops.rfm_quartiles_approx(rfm_base(spark, tables_dir, today))


def rfm_scores(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    _, scores = _scores(spark, tables_dir, today)
    return scores.select("member_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def rfm_analysis(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    _, scores = _scores(spark, tables_dir, today)
    return ops.rfm_cells(scores)


def rfm_segments(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    _, scores = _scores(spark, tables_dir, today)
    return ops.rfm_segments(spark, scores)


def rfm_segment_members(spark: SparkSession, tables_dir: str, today=REPORTING_DAY,
                        cells=DEFAULT_CELLS) -> DataFrame:
    _, scores = _scores(spark, tables_dir, today)
    return ops.rfm_segment_members(scores, cells)


def rfm_compare(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    lines = store_lines(spark, tables_dir)
    period = trailing_year(today)
    base = materialize(ops.rfm_base(lines, period))
    scores = ops.rfm_scores(base, ops.rfm_quartiles(base))
    return ops.rfm_compare(spark, lines, scores, previous_year(period))


def run_rfm_analysis(spark: SparkSession, lines: DataFrame, out_dir: str, period: Period,
                     vs_period: Period | None = None, mode: str = "errorifexists") -> dict[str, str]:
    """Write quartiles, cell metrics, comparisons and member scores as JSON records.

    The per-member base is written once to the checkpoint folder and the
    scored members are cached; every output reuses them.
    """
    base = materialize(ops.rfm_base(lines, period))
    quartiles = ops.rfm_quartiles(base).cache()
    scores = ops.rfm_scores(base, quartiles).cache()
    outputs = {
        "quartiles": quartiles,
        "segments": ops.rfm_segments(spark, scores),
        "compare": ops.rfm_compare(spark, lines, scores, vs_period or previous_year(period)),
        "members": ops.rfm_cells(scores),
    }
    written = {}
    try:
        for name, df in outputs.items():
            path = os.path.join(out_dir, name)
            write_json_records(df, path, mode)
            written[name] = path
    finally:
        scores.unpersist()
        quartiles.unpersist()
    return written



# --- Expected results as SQL (DuckDB over the raw stores) ------------------------------------------------

_BASE = f""",
base AS (SELECT member_id, max(purchase_ts) AS last_purchase_ts,
  CAST(date_diff('day', CAST(max(purchase_ts) AS DATE), DATE '{_YEAR.end}') AS INTEGER) AS recency_days,
  CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, CAST(sum(line_total) AS DECIMAL(18,2)) AS monetary,
  arg_max_null(buyer_name, (purchase_ts, line_seq)) AS buyer_name
  FROM lines WHERE payment_status = '已付款' AND member_id IS NOT NULL
    AND purchase_ts >= TIMESTAMP '{_YEAR.start}' AND purchase_ts < TIMESTAMP '{_YEAR.end}'
  GROUP BY member_id)"""

RFM_BASE_SQL = with_lines(_BASE + "\nSELECT * FROM base")

_QUARTILES = """,
quart AS (
  SELECT 'recency' AS dimension, CAST(min(recency_days) AS DOUBLE) AS min,
    quantile_cont(recency_days, 0.25) AS q1, quantile_cont(recency_days, 0.5) AS q2,
    quantile_cont(recency_days, 0.75) AS q3, CAST(max(recency_days) AS DOUBLE) AS max FROM base
  UNION ALL
  SELECT 'frequency', CAST(min(frequency) AS DOUBLE), quantile_cont(frequency, 0.25), quantile_cont(frequency, 0.5),
    quantile_cont(frequency, 0.75), CAST(max(frequency) AS DOUBLE) FROM base
  UNION ALL
  SELECT 'monetary', CAST(min(monetary) AS DOUBLE), quantile_cont(CAST(monetary AS DOUBLE), 0.25),
    quantile_cont(CAST(monetary AS DOUBLE), 0.5), quantile_cont(CAST(monetary AS DOUBLE), 0.75),
    CAST(max(monetary) AS DOUBLE) FROM base)"""

RFM_QUARTILES_SQL = with_lines(_BASE + _QUARTILES + """
SELECT dimension, min, CAST(q1 AS DOUBLE) AS q1, CAST(q2 AS DOUBLE) AS q2, CAST(q3 AS DOUBLE) AS q3, max FROM quart""")


def _below(value: str, dim: str) -> str:
    q = f"(SELECT {{}} FROM quart WHERE dimension = '{dim}')"
    return " + ".join(f"CASE WHEN {q.format(c)} < {value} THEN 1 ELSE 0 END" for c in ("q1", "q2", "q3"))


_SCORES = f""",
scores AS (SELECT b.*,
  CAST(4 - ({_below('recency_days', 'recency')}) AS INTEGER) AS r_score,
  CAST(1 + ({_below('frequency', 'frequency')}) AS INTEGER) AS f_score,
  CAST(1 + ({_below('CAST(monetary AS DOUBLE)', 'monetary')}) AS INTEGER) AS m_score FROM base b)"""

RFM_SCORES_SQL = with_lines(_BASE + _QUARTILES + _SCORES + """
SELECT member_id, recency_days, frequency, monetary, r_score, f_score, m_score FROM scores""")

RFM_ANALYSIS_SQL = with_lines(_BASE + _QUARTILES + _SCORES + """
SELECT member_id, recency_days, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS cell FROM scores""")

_CELLS = """,
cells AS (SELECT CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score, CAST(m AS INTEGER) AS m_score
  FROM range(1, 5) a(r), range(1, 5) b(f), range(1, 5) c(m))"""

RFM_SEGMENTS_SQL = with_lines(_BASE + _QUARTILES + _SCORES + _CELLS + """,
agg AS (SELECT r_score, f_score, m_score, count(*) AS customers, sum(frequency) AS orders, sum(monetary) AS spend
  FROM scores GROUP BY 1, 2, 3)
SELECT r_score, f_score, m_score, CAST(coalesce(customers, 0) AS BIGINT) AS customers,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend
FROM cells LEFT JOIN agg USING (r_score, f_score, m_score)""")

RFM_SEGMENT_MEMBERS_SQL = with_lines(_BASE + _QUARTILES + _SCORES + """
SELECT member_id, buyer_name, last_purchase_ts, recency_days, frequency, monetary, r_score, f_score, m_score
FROM scores WHERE (r_score, f_score, m_score) IN ((4, 4, 4), (4, 4, 3), (1, 1, 1))""")


RFM_COMPARE_SQL = with_lines(_BASE + _QUARTILES + _SCORES + _CELLS + f""",
cmp AS (SELECT member_id, count(DISTINCT order_id) AS compare_orders, sum(line_total) AS compare_spend FROM lines
  WHERE payment_status = '已付款' AND member_id IS NOT NULL
    AND purchase_ts >= TIMESTAMP '2022-06-30' AND purchase_ts < TIMESTAMP '2023-06-30' GROUP BY member_id),
agg AS (SELECT r_score, f_score, m_score, count(*) AS customers, sum(frequency) AS orders, sum(monetary) AS spend,
  sum(coalesce(compare_orders, 0)) AS compare_orders, sum(coalesce(compare_spend, 0)) AS compare_spend
  FROM scores LEFT JOIN cmp USING (member_id) GROUP BY 1, 2, 3)
SELECT r_score, f_score, m_score, CAST(coalesce(customers, 0) AS BIGINT) AS customers,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend,
  CAST(coalesce(compare_orders, 0) AS BIGINT) AS compare_orders,
  CAST(coalesce(compare_spend, 0) AS DECIMAL(18,2)) AS compare_spend
FROM cells LEFT JOIN agg USING (r_score, f_score, m_score)""")
