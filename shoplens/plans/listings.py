"""Order and member listings, searches, reports and the upload tools.

The registered functions run the dashboard's saved searches (defaults
below); every criterion is a parameter.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT
from shoplens.functions import Period
from shoplens.operators import reports as rep
from shoplens.operators import search as srch
from shoplens.plans.common import REPORTING_DAY, fresh_folder, store_lines, store_members
from shoplens.plans.lines_sql import with_lines, with_members
from shoplens.sources.exports import export_whole, read_export_csv, write_csv, write_csv_per_upload
from shoplens.sources.schemas import MEMBER_EXPORTS, ORDER_EXPORTS
from shoplens.sources.tables import read_table

# The saved searches of the listings: June 2024, brand D, paid, face masks (面膜);
# members who joined in June 2024 with '12' in their id and a LINE sign-up.
ORDER_SEARCH = srch.OrderCriteria(period=Period.days(date(2024, 6, 1), date(2024, 6, 30)), brand="D",
                                  payment_status="已付款", product="面膜")
MEMBER_SEARCH = srch.MemberCriteria(period=Period.days(date(2024, 6, 1), date(2024, 6, 30)),
                                    member_id="12", channel="line")
ORDER_FRAGMENT = "1005"
MEMBER_IDS = "10000 10001 10002 99999999 10001"
HISTORY_PERIOD = Period(date(2024, 6, 1), date(2024, 7, 1))
PURGE_CUTOFF = datetime(2024, 6, 1, 0, 0, 0)

ORDER_SEARCH_COLUMNS = ("position", "line_seq", "order_id", "product", "sku", "quantity", "line_total",
                        "payment_status", "purchase_ts", "member_id")


def order_search(spark: SparkSession, tables_dir: str, criteria: srch.OrderCriteria = ORDER_SEARCH) -> DataFrame:
    """Matching lines, newest first, numbered from 1."""
    return srch.search_orders(store_lines(spark, tables_dir, criteria.period), criteria, ORDER_SEARCH_COLUMNS[1:]).select(*ORDER_SEARCH_COLUMNS)


def order_lookup(spark: SparkSession, tables_dir: str, fragment: str = ORDER_FRAGMENT) -> DataFrame:
    """All lines of orders with ``fragment`` in their id, over all history, newest first, numbered from 1."""
    columns = ("line_seq", "order_id", "product", "sku", "quantity", "line_total", "payment_status", "order_status",
               "purchase_ts", "member_id")
    found = srch.search_orders(store_lines(spark, tables_dir), srch.OrderCriteria(order_id=fragment), columns)
    return found.select("position", *columns)


def order_page(spark: SparkSession, tables_dir: str, criteria: srch.OrderCriteria = ORDER_SEARCH,
               number: int = 2) -> DataFrame:
    columns = ("line_seq", "order_id", "product", "line_total", "purchase_ts")
    return srch.order_page(store_lines(spark, tables_dir, criteria.period), criteria, number, columns).select("position", *columns)


def match_count(spark: SparkSession, tables_dir: str, criteria: srch.OrderCriteria = ORDER_SEARCH) -> DataFrame:
    matches = store_lines(spark, tables_dir, criteria.period).where(criteria.predicate())
    return srch.match_count(matches, DEFAULT.order_page_size)


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.data_freshness(store_lines(spark, tables_dir), store_members(spark, tables_dir))


def order_report(spark: SparkSession, tables_dir: str, criteria: srch.OrderCriteria = ORDER_SEARCH) -> DataFrame:
    matches = store_lines(spark, tables_dir, criteria.period).where(criteria.predicate())
    return rep.order_report(matches).select(
        "is_total", "order_id", "product", "sku", "quantity", "unit_price", "line_total", "payment_status",
        "purchase_ts", "member_id")


def full_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line and every member as CSV reports in a new folder, and the account of what the files hold."""
    return run_full_export(store_lines(spark, tables_dir), store_members(spark, tables_dir), fresh_folder(spark, "reports"))


def run_full_export(lines: DataFrame, members: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write the reports 'orders' and 'members' without search criteria; records and line totals by month and in all."""
    orders = export_whole(lines.drop("line_seq"), f"{out_dir}/orders", mode,
                          lambda report: rep.records_by_month(report, "orders", "purchase_ts", "line_total"))
    people = export_whole(members.drop("member_seq"), f"{out_dir}/members", mode,
                          lambda report: rep.records_by_month(report, "members", "join_ts"))
    return orders.unionByName(people)


def member_search(spark: SparkSession, tables_dir: str, criteria: srch.MemberCriteria = MEMBER_SEARCH) -> DataFrame:
    columns = ("member_id", "join_ts", "channel", "tier_code", "sex_code", "name")
    return srch.search_members(store_members(spark, tables_dir), criteria, columns).select("position", *columns)


def member_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.member_listing(store_members(spark, tables_dir)).select(
        "position", "member_id", "join_ts", "tier_label", "sex_label", "channel", "name")


def member_report(spark: SparkSession, tables_dir: str, criteria: srch.MemberCriteria = MEMBER_SEARCH) -> DataFrame:
    matches = store_members(spark, tables_dir).where(criteria.predicate())
    return rep.member_report(matches).select(
        "member_id", "tier_code", "tag", "name", "email", "sex_code", "phone", "line_id", "birthday", "join_ts",
        "fb_account", "channel")


def members_by_id(spark: SparkSession, tables_dir: str, ids: str = MEMBER_IDS) -> DataFrame:
    return srch.members_by_id(store_members(spark, tables_dir), srch.ids_from_text(spark, ids)).select(
        "member_id", "sex_code", "birthday", "join_ts")


def user_record(spark: SparkSession, tables_dir: str, ids: str = MEMBER_IDS, today=REPORTING_DAY) -> DataFrame:
    return rep.user_record(store_members(spark, tables_dir), store_lines(spark, tables_dir),
                           srch.ids_from_text(spark, ids), today)


def member_history(spark: SparkSession, tables_dir: str, period: Period = HISTORY_PERIOD) -> DataFrame:
    return rep.member_history(store_members(spark, tables_dir), store_lines(spark, tables_dir, period), period)


def brand_report(spark: SparkSession, tables_dir: str, brand: str = "D") -> DataFrame:
    """Brand report over the rows of the uploaded order exports."""
    return rep.brand_report(read_table(spark, tables_dir, "order_exports"), brand).select(
        "upload_id", "is_total", "order_no", "order_date", "product", "sku", "quantity", "subtotal",
        "payment_way", "note")


def messaging_tag_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.messaging_tag_list(read_table(spark, tables_dir, "member_exports"))


def purge_members(spark: SparkSession, tables_dir: str, cutoff: datetime = PURGE_CUTOFF) -> DataFrame:
    from shoplens.operators.maintenance import purge_members as purge
    return purge(store_members(spark, tables_dir), cutoff).select("member_id", "join_ts", "channel", "tier_code")


def run_order_search(lines: DataFrame, members: DataFrame, criteria: srch.OrderCriteria,
                     number: int = 1) -> dict[str, DataFrame]:
    """The order listing job: one page of matches, the match count and the data's freshness.

    Rejects a start after the end (when the period is built) and unknown
    status or payment codes (here, before anything runs).
    """
    criteria.validate()
    listing = srch.search_orders(lines, criteria)
    return {
        "page": srch.page(listing, number, DEFAULT.order_page_size),
        "match_count": srch.match_count(srch.matching_orders(lines, criteria), DEFAULT.order_page_size),
        "freshness": srch.data_freshness(lines, members),
    }


def run_order_report(lines: DataFrame, criteria: srch.OrderCriteria, path: str, mode: str = "errorifexists") -> None:
    """Write the order report for ``criteria`` as headed UTF-8 CSV files."""
    write_csv(rep.order_report(srch.matching_orders(lines, criteria)), path, mode)


def run_member_report(members: DataFrame, criteria: srch.MemberCriteria, path: str,
                      mode: str = "errorifexists") -> None:
    """Write the member report (raw codes, no load sequence) as headed CSV files."""
    write_csv(rep.member_report(members.where(criteria.predicate())), path, mode)


def run_user_record(spark: SparkSession, members: DataFrame, lines: DataFrame, ids: str, today, path: str,
                    mode: str = "errorifexists") -> None:
    """Write the user record for an id list as CSV files that continue one another, highest member id first."""
    record = rep.user_record(members, lines, srch.ids_from_text(spark, ids), today)
    write_csv(record.orderBy(F.col("member_id").desc(), F.col("purchase_ts").asc_nulls_first(),
                             F.col("line_seq").asc_nulls_first()), path, mode)


def run_brand_report(spark: SparkSession, uploads_dir: str, brand: str, out_dir: str,
                     mode: str = "errorifexists") -> None:
    """Read every uploaded order export (.csv, any case) and write one brand report CSV per upload."""
    exports = read_export_csv(spark, uploads_dir, ORDER_EXPORTS, upload_column="upload")
    write_csv_per_upload(rep.brand_report(exports.drop("upload_id"), brand, upload="upload"), out_dir, "upload", mode)


def run_messaging_tag_list(spark: SparkSession, uploads_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Read every uploaded member export and write one (userid, tag1) CSV per upload."""
    exports = read_export_csv(spark, uploads_dir, MEMBER_EXPORTS, upload_column="upload")
    write_csv_per_upload(rep.messaging_tag_list(exports, upload="upload"), out_dir, "upload", mode)


# --- Expected results as SQL (DuckDB over the raw stores) ------------------------------------------------

_MATCH = ("purchase_ts >= TIMESTAMP '2024-06-01' AND purchase_ts < TIMESTAMP '2024-07-01' "
          "AND substr(sku, 1, 1) = 'D' AND contains(lower(payment_status), lower('已付款')) "
          "AND contains(lower(product), lower('面膜'))")

ORDER_SEARCH_SQL = with_lines(f"""
SELECT CAST(row_number() OVER (ORDER BY purchase_ts DESC, line_seq DESC) AS BIGINT) AS position,
  line_seq, order_id, product, sku, quantity, line_total, payment_status, purchase_ts, member_id
FROM lines WHERE {_MATCH}""")

ORDER_PAGE_SQL = f"""SELECT position, line_seq, order_id, product, line_total, purchase_ts
FROM ({ORDER_SEARCH_SQL}) q WHERE position BETWEEN 61 AND 120"""

MATCH_COUNT_SQL = with_lines(f"""
SELECT CAST(count(*) AS BIGINT) AS matches, CAST(ceil(count(*) / 60.0) AS BIGINT) AS pages
FROM lines WHERE {_MATCH}""")

DATA_FRESHNESS_SQL = with_lines("""
SELECT (SELECT max(purchase_ts) FROM lines) AS newest_purchase_ts,
  (SELECT max(join_ts) FROM members) AS newest_join_ts""", members=True)

ORDER_REPORT_SQL = with_lines(f"""
SELECT false AS is_total, order_id, product, sku, quantity, unit_price, line_total, payment_status, purchase_ts,
  member_id FROM lines WHERE {_MATCH}
UNION ALL
SELECT true, NULL, NULL, NULL, NULL, NULL, CAST(sum(line_total) AS DECIMAL(18,2)), NULL, NULL, NULL
FROM lines WHERE {_MATCH}""")

_MEMBER_MATCH = ("join_ts >= TIMESTAMP '2024-06-01' AND join_ts < TIMESTAMP '2024-07-01' "
                 "AND contains(CAST(member_id AS VARCHAR), '12') AND contains(lower(channel), 'line')")

MEMBER_SEARCH_SQL = with_members(f"""
SELECT CAST(row_number() OVER (ORDER BY join_ts DESC, member_id DESC) AS BIGINT) AS position,
  member_id, join_ts, channel, tier_code, sex_code, name FROM members WHERE {_MEMBER_MATCH}""")

MEMBER_REPORT_SQL = with_members(f"""
SELECT member_id, tier_code, tag, name, email, sex_code, phone, line_id, birthday, join_ts, fb_account, channel
FROM members WHERE {_MEMBER_MATCH}""")

MEMBER_LISTING_SQL = with_members("""
SELECT CAST(row_number() OVER (ORDER BY join_ts DESC, member_id DESC) AS INTEGER) AS position, member_id, join_ts,
  CASE tier_code WHEN '1' THEN '一般' WHEN '5' THEN '白金' ELSE '黃金' END AS tier_label,
  CASE WHEN sex_code = '1' THEN '女' ELSE '男' END AS sex_label, channel, name
FROM members WHERE join_ts IS NOT NULL ORDER BY join_ts DESC, member_id DESC LIMIT 40""")

_IDS = "(10000, 10001, 10002, 99999999)"

MEMBERS_BY_ID_SQL = with_members(f"""
SELECT member_id, sex_code, birthday, join_ts FROM members WHERE member_id IN {_IDS}""")

USER_RECORD_SQL = with_lines(f""",
chosen AS (SELECT member_id, CASE WHEN sex_code = '1' THEN '女' ELSE '男' END AS sex,
  CAST(coalesce(2024 - year(birthday), 0) AS INTEGER) AS age, join_ts FROM members WHERE member_id IN {_IDS})
SELECT c.member_id, sex, age, join_ts, line_seq, order_id, utm_source, product, quantity, line_total,
  order_subtotal, payment_status, purchase_ts
FROM chosen c LEFT JOIN lines l ON l.member_id = c.member_id""", members=True)

MEMBER_HISTORY_SQL = with_lines("""
SELECT m.member_id, line_seq, order_id, product, line_total, purchase_ts
FROM members m LEFT JOIN (SELECT * FROM lines WHERE purchase_ts >= TIMESTAMP '2024-06-01'
  AND purchase_ts < TIMESTAMP '2024-07-01') l ON l.member_id = m.member_id""", members=True)

BRAND_REPORT_SQL = """
SELECT upload_id, false AS is_total, order_no, order_date, product, sku, quantity, subtotal, payment_way, note
FROM order_exports WHERE substr(sku, 1, 1) = 'D'
UNION ALL
SELECT upload_id, true, NULL, NULL, NULL, NULL, NULL,
  CAST(coalesce(sum(CASE WHEN substr(sku, 1, 1) = 'D' THEN subtotal END), 0) AS BIGINT), NULL, NULL
FROM order_exports GROUP BY upload_id"""

MESSAGING_TAG_LIST_SQL = """
SELECT upload_id, line_user_id AS userid,
  CASE WHEN purchase_count = 0 THEN '' ELSE '結帳頁拿回購金' END AS tag1
FROM member_exports WHERE line_user_id IS NOT NULL AND line_user_id <> ''"""

PURGE_MEMBERS_SQL = with_members("""
SELECT member_id, join_ts, channel, tier_code FROM members
WHERE join_ts IS NULL OR join_ts <= TIMESTAMP '2024-06-01 00:00:00'""")

FULL_REPORT_EXPORT_SQL = with_lines(""",
r AS (SELECT 'orders' AS report, date_trunc('month', purchase_ts)::DATE AS month, line_total FROM lines
  UNION ALL SELECT 'members', date_trunc('month', join_ts)::DATE, NULL FROM members)
SELECT report, false AS is_total, month, count(*) AS records, CAST(sum(line_total) AS DECIMAL(18,2)) AS line_total
FROM r GROUP BY report, month
UNION ALL SELECT 'orders', true, NULL, count(*), CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) FROM lines
UNION ALL SELECT 'members', true, NULL, count(*), NULL FROM members""", members=True)
