"""Order-grain views, new-versus-returning customers and repurchase cycles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions import trailing_year
from shoplens.operators import orders as order_ops
from shoplens.operators import repurchase as rep
from shoplens.operators import retention as ret
from shoplens.plans.common import REPORTING_DAY, store_lines, stored, write_json_records
from shoplens.plans.lines_sql import months_series, ratio_sql, with_lines
from shoplens.sources.exports import write_csv
from shoplens.sources.tables import read_table

_YEAR = trailing_year(REPORTING_DAY)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.order_totals(store_lines(spark, tables_dir))


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.repeat_buyers(store_lines(spark, tables_dir))


def repeat_buyer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.repeat_buyer_orders(store_lines(spark, tables_dir))


def returning_orders(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ret.returning_orders(store_lines(spark, tables_dir), trailing_year(today))


def new_customer_orders(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ret.new_customer_orders(store_lines(spark, tables_dir), trailing_year(today))


def new_returning_counts(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ret.new_returning_counts(store_lines(spark, tables_dir), trailing_year(today))


def return_rate(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ret.return_rate(store_lines(spark, tables_dir), trailing_year(today))


def new_vs_returning(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """Monthly revenue and orders per customer label over the trailing year (26 rows)."""
    return ret.new_returning_monthly(spark, store_lines(spark, tables_dir), trailing_year(today))


def new_returning_monthly_revenue(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return new_vs_returning(spark, tables_dir, today).select("month", "label", "revenue")


def new_returning_monthly_orders(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return new_vs_returning(spark, tables_dir, today).select("month", "label", "orders")


def new_returning_share(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return ret.new_returning_share(spark, store_lines(spark, tables_dir), trailing_year(today))


def cohort_retention(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """How many members of each first-purchase month buy again in each later month, and what they spend."""
    return ret.cohort_retention(store_lines(spark, tables_dir), today)


def run_new_vs_returning(spark: SparkSession, lines: DataFrame, out_dir: str, period, mode: str = "errorifexists") -> dict[str, str]:
    """Write the monthly rows, counts, return rate and shares as JSON records for ``period``."""
    orders = stored(ret.labelled_orders(lines, period), "labelled-orders")
    outputs = {
        "monthly": ret.new_returning_monthly(spark, lines, period, orders=orders),
        "counts": ret.new_returning_counts(lines, period, orders=orders),
        "return_rate": ret.return_rate(lines, period, orders=orders),
        "share": ret.new_returning_share(spark, lines, period, orders=orders),
    }
    return _write_all(outputs, out_dir, mode)


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.purchase_gaps(store_lines(spark, tables_dir))


def repurchase_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.repurchase_histogram(spark, store_lines(spark, tables_dir))


def repurchase_cycles(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return rep.repurchase_cycles(store_lines(spark, tables_dir), today)


def repurchase_analysis(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    return rep.repurchase_analysis(store_lines(spark, tables_dir), today)


def repurchase_reminder_list(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """Whom to remind: LINE ids of overdue repeat buyers with the campaign tag."""
    return rep.repurchase_reminders(store_lines(spark, tables_dir), read_table(spark, tables_dir, "member_exports"), today)


def run_repurchase_reminders(lines: DataFrame, exports: DataFrame, today, path: str, mode: str = "errorifexists") -> None:
    """Write the messaging import files (userid, tag1) of the overdue repeat buyers, one for each part of the list."""
    write_csv(rep.repurchase_reminders(lines, exports, today).select("userid", "tag1"), path, mode)


def run_repurchase_analysis(spark: SparkSession, lines: DataFrame, out_dir: str, today, mode: str = "errorifexists") -> dict[str, str]:
    """Write the histogram rows and the numbered cycle rows as JSON records."""
    orders = stored(rep.repurchase_orders(lines), "repurchase-orders")
    write_json_records(rep.repurchase_histogram(spark, lines, orders=orders), f"{out_dir}/histogram", mode, single_file=True)
    write_json_records(rep.repurchase_analysis(lines, today, orders=orders), f"{out_dir}/cycles", mode)
    return {"histogram": f"{out_dir}/histogram", "cycles": f"{out_dir}/cycles"}


def _write_all(outputs: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    written = {}
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        write_json_records(df, path, mode)
        written[name] = path
    return written


# --- Expected results as SQL (DuckDB over the raw stores) ------------------------------------------------

ORDER_TOTALS_SQL = with_lines("""
SELECT order_id, arg_max_null(member_id, (purchase_ts, line_seq)) AS member_id, max(purchase_ts) AS purchase_ts,
  arg_max_null(buyer_name, (purchase_ts, line_seq)) AS buyer_name,
  arg_max_null(payment_status, (purchase_ts, line_seq)) AS payment_status,
  CAST(count(*) AS BIGINT) AS lines, CAST(sum(line_total) AS DECIMAL(18,2)) AS total
FROM lines GROUP BY order_id""")

_REPEAT = """
repeat AS (SELECT member_id, CAST(count(DISTINCT order_id) AS BIGINT) AS paid_orders FROM lines
  WHERE payment_status = '已付款' AND member_id IS NOT NULL {cond}
  GROUP BY member_id HAVING count(DISTINCT order_id) >= 2)"""

REPEAT_BUYERS_SQL = with_lines("," + _REPEAT.format(cond="") + "\nSELECT * FROM repeat")

REPEAT_BUYER_ORDERS_SQL = with_lines("," + _REPEAT.format(cond="") + """,
o AS (SELECT order_id, arg_max_null(member_id, (purchase_ts, line_seq)) AS member_id, max(purchase_ts) AS purchase_ts,
  CAST(sum(line_total) AS DECIMAL(18,2)) AS total
  FROM lines WHERE member_id IN (SELECT member_id FROM repeat) AND (unit_price IS NULL OR unit_price <> 0)
  GROUP BY order_id)
SELECT o.order_id, o.member_id, o.purchase_ts, o.total, r.paid_orders FROM o JOIN repeat r USING (member_id)""")

_LABELLED = f""",
po AS (SELECT order_id, arg_max_null(member_id, (purchase_ts, line_seq)) AS member_id, max(purchase_ts) AS purchase_ts,
  CAST(sum(line_total) AS DECIMAL(18,2)) AS total FROM lines
  WHERE payment_status = '已付款' AND member_id IS NOT NULL
    AND purchase_ts >= TIMESTAMP '{_YEAR.start}' AND purchase_ts < TIMESTAMP '{_YEAR.end}'
  GROUP BY order_id),
prior AS (SELECT DISTINCT member_id FROM lines WHERE purchase_ts < TIMESTAMP '{_YEAR.start}' AND member_id IS NOT NULL),
labelled AS (SELECT po.*, CASE WHEN po.member_id IN (SELECT member_id FROM prior) THEN 'returning' ELSE 'new' END
  AS label FROM po)"""

RETURNING_ORDERS_SQL = with_lines(_LABELLED + """
SELECT order_id, member_id, purchase_ts, total FROM labelled WHERE label = 'returning'""")

NEW_CUSTOMER_ORDERS_SQL = with_lines(_LABELLED + """
SELECT order_id, member_id, purchase_ts, total FROM labelled WHERE label = 'new'""")

NEW_RETURNING_COUNTS_SQL = with_lines(_LABELLED + """
SELECT CAST(count(DISTINCT CASE WHEN label = 'new' THEN member_id END) AS BIGINT) AS new_customers,
  CAST(count(DISTINCT CASE WHEN label = 'returning' THEN member_id END) AS BIGINT) AS returning_customers,
  CAST(count(DISTINCT member_id) AS BIGINT) AS total_customers FROM labelled""")

RETURN_RATE_SQL = with_lines(_LABELLED + "," + _REPEAT.format(cond=f"AND purchase_ts < TIMESTAMP '{_YEAR.end}'") + f""",
rc AS (SELECT count(DISTINCT member_id) AS returning_customers FROM labelled WHERE label = 'returning'),
rb AS (SELECT count(*) AS repeat_buyers FROM repeat)
SELECT CAST(returning_customers AS BIGINT) AS returning_customers, CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
  {ratio_sql('returning_customers * 100', 'repeat_buyers')} AS return_rate_pct FROM rc, rb""")

NEW_VS_RETURNING_SQL = with_lines(_LABELLED + f""",
agg AS (SELECT date_trunc('month', purchase_ts)::DATE AS month, label, sum(total) AS revenue, count(*) AS orders
  FROM labelled GROUP BY 1, 2),
spine AS (SELECT month, label FROM ({months_series(_YEAR.months()[0], _YEAR.months()[-1])}) m,
  (VALUES ('new'), ('returning')) v(label))
SELECT s.month, s.label, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders FROM spine s LEFT JOIN agg USING (month, label)""")

NEW_RETURNING_MONTHLY_REVENUE_SQL = f"SELECT month, label, revenue FROM ({NEW_VS_RETURNING_SQL}) q"
NEW_RETURNING_MONTHLY_ORDERS_SQL = f"SELECT month, label, orders FROM ({NEW_VS_RETURNING_SQL}) q"

NEW_RETURNING_SHARE_SQL = with_lines(_LABELLED + f""",
agg AS (SELECT v.label, coalesce(sum(total), 0) AS revenue, count(order_id) AS orders
  FROM (VALUES ('new'), ('returning')) v(label) LEFT JOIN labelled l USING (label) GROUP BY v.label),
tot AS (SELECT sum(revenue) AS all_revenue, sum(orders) AS all_orders FROM agg)
SELECT label, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
  {ratio_sql('revenue * 100', 'all_revenue')} AS revenue_pct,
  {ratio_sql('orders * 100', 'all_orders')} AS orders_pct FROM agg, tot""")

_REPURCHASE_ORDERS = """,
ro AS (SELECT order_id, arg_max_null(member_id, (purchase_ts, line_seq)) AS member_id, max(purchase_ts) AS t,
  arg_max_null(buyer_name, (purchase_ts, line_seq)) AS buyer_name, max((purchase_ts, line_seq)) AS last_key
  FROM lines WHERE payment_status = '已付款' AND member_id IS NOT NULL AND (unit_price IS NULL OR unit_price <> 0)
  GROUP BY order_id),
seq AS (SELECT *, lag(order_id) OVER (PARTITION BY member_id ORDER BY t, order_id) AS prev_order_id,
  lag(t) OVER (PARTITION BY member_id ORDER BY t, order_id) AS prev_t,
  row_number() OVER (PARTITION BY member_id ORDER BY t DESC, order_id DESC) AS from_last FROM ro)"""

PURCHASE_GAPS_SQL = with_lines(_REPURCHASE_ORDERS + """
SELECT member_id, order_id, prev_order_id, CAST(date_diff('day', CAST(prev_t AS DATE), CAST(t AS DATE)) AS INTEGER)
  AS gap_days FROM seq WHERE prev_order_id IS NOT NULL""")

REPURCHASE_HISTOGRAM_SQL = with_lines(_REPURCHASE_ORDERS + """,
recent AS (SELECT member_id, date_diff('day', CAST(prev_t AS DATE), CAST(t AS DATE)) AS gap FROM seq
  WHERE from_last = 1 AND prev_order_id IS NOT NULL),
binned AS (SELECT CAST(greatest(ceil(gap / 10.0), 1) AS INTEGER) AS bin_no FROM recent WHERE gap <= 730),
agg AS (SELECT bin_no, count(*) AS members FROM binned GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin_no, CAST((i - 1) * 10 + 1 AS VARCHAR) || '-' || CAST(i * 10 AS VARCHAR)
  AS label FROM range(1, 74) t(i))
SELECT bin_no, label, CAST(coalesce(members, 0) AS BIGINT) AS members FROM bins LEFT JOIN agg USING (bin_no)""")

REPURCHASE_CYCLES_SQL = with_lines(_REPURCHASE_ORDERS + f""",
pm AS (SELECT member_id, count(*) AS n, min(CAST(t AS DATE)) AS first_day, max(CAST(t AS DATE)) AS last_day,
  arg_max_null(buyer_name, last_key) AS buyer_name FROM ro GROUP BY member_id HAVING count(*) >= 2),
calc AS (SELECT *, CAST(round(CAST(date_diff('day', first_day, last_day) AS DECIMAL(20,6)) / (n - 1)) AS INTEGER) AS mg,
  CAST(date_diff('day', last_day, DATE '{REPORTING_DAY}') AS INTEGER) AS ds FROM pm)
SELECT member_id, buyer_name, mg AS mean_gap, CAST(n - 1 AS BIGINT) AS repurchases, ds AS days_since,
  ds - mg AS overdue FROM calc""")

REPURCHASE_ANALYSIS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY overdue DESC, member_id ASC) AS INTEGER) AS position, *
FROM ({REPURCHASE_CYCLES_SQL}) c"""

REPURCHASE_REMINDER_LIST_SQL = f"""
SELECT line_user_id AS userid, '結帳頁拿回購金' AS tag1, member_id, mean_gap, days_since, overdue
FROM ({REPURCHASE_CYCLES_SQL}) c JOIN member_exports e ON e.member_no = c.member_id
WHERE overdue > 0 AND trim(line_user_id, ' \t\n\r　') <> ''
QUALIFY row_number() OVER (PARTITION BY line_user_id ORDER BY overdue DESC, member_id) = 1"""

COHORT_RETENTION_SQL = with_lines(f""",
paid AS (SELECT member_id, date_trunc('month', purchase_ts)::DATE AS month, line_total FROM lines
  WHERE payment_status = '已付款' AND member_id IS NOT NULL AND purchase_ts < TIMESTAMP '{REPORTING_DAY}'),
firsts AS (SELECT member_id, min(month) AS cohort FROM paid GROUP BY member_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, CAST(m AS DATE) AS month FROM sizes,
  LATERAL (SELECT unnest(generate_series(cohort, DATE '{REPORTING_DAY}' - 1, INTERVAL 1 MONTH)) AS m)),
agg AS (SELECT cohort, month, count(DISTINCT member_id) AS customers, sum(line_total) AS revenue
  FROM paid JOIN firsts USING (member_id) GROUP BY cohort, month)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size,
  coalesce(customers, 0) AS customers, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  {ratio_sql('coalesce(customers, 0) * 100', 'cohort_size')} AS retention_pct
FROM grid LEFT JOIN agg USING (cohort, month)""")
