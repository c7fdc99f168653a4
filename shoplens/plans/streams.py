"""Incremental jobs run to completion over a tables folder.

Each function sets up the job's tables in a fresh folder under the
cluster's checkpoint folder (``spark.checkpoint.dir``), runs the stream with
``availableNow`` until every delivered file is applied, and returns the
resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.loading import write_order_lines
from shoplens.plans.common import fresh_folder, store_lines, store_members
from shoplens.plans.lines_sql import LINES_CTE, LISTED_FIRST, typed_lines_select
from shoplens.sources.tables import table_files
from shoplens.streaming import hourly, members, refresh

REFRESH_COLUMNS = ("line_seq", "snapshot_date", "order_id", "product", "sku", "quantity", "unit_price", "line_total",
                   "payment_status", "order_status", "purchase_ts", "purchase_day", "member_id", "buyer_name",
                   "address")
NEW_MEMBER_COLUMNS = ("member_id", "channel", "tier_code", "tag", "name", "email", "sex_code", "phone", "line_id",
                      "birthday", "fb_account", "join_ts")


def refresh_order_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded lines with every delivered nightly snapshot applied, oldest night first."""
    work = fresh_folder(spark, "refresh")
    table = os.path.join(work, "order_lines")
    write_order_lines(refresh.initial_table(store_lines(spark, tables_dir)), table)
    query = refresh.start_refresh(spark, table_files(tables_dir, "order_snapshots"), table, os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(table).select(*REFRESH_COLUMNS)


def ingest_new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members appended from saved member pages: newer than the newest stored, not stored yet."""
    work = fresh_folder(spark, "members")
    table = os.path.join(work, "members")
    stored = store_members(spark, tables_dir)
    stored.write.parquet(table)
    query = members.start_member_ingest(spark, table_files(tables_dir, "backoffice_pages"), table, os.path.join(work, "checkpoint"))
    query.awaitTermination()
    appended = spark.read.parquet(table).join(stored.select("member_id"), "member_id", "left_anti")
    return appended.select(*NEW_MEMBER_COLUMNS)


def streaming_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue, distinct orders and lines from the order-line store read as a stream."""
    work = fresh_folder(spark, "hourly")
    query = hourly.start_hourly_sales(spark, table_files(tables_dir, "shop_order_lines"), os.path.join(work, "state"),
                                      os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return hourly.read_hours(spark, os.path.join(work, "state"))


# --- Expected results as SQL (DuckDB over the raw stores) ------------------------------------------------

STREAMING_HOURLY_SALES_SQL = """WITH typed AS (
  SELECT order_id, product, line_seq,
    CASE WHEN regexp_matches(purchase_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
      AND NOT starts_with(purchase_date, '0000') THEN try_cast(purchase_date AS TIMESTAMP) END AS purchase_ts,
    CASE WHEN regexp_matches(regexp_replace(regexp_replace(line_sum, '^\\s+|\\s+$', '', 'g'), '[$,]', '', 'g'),
        '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
      THEN try_cast(regexp_replace(regexp_replace(line_sum, '^\\s+|\\s+$', '', 'g'), '[$,]', '', 'g')
        AS DECIMAL(18,2)) END AS line_total,
    nullif(product, 'nan') AS p
  FROM shop_order_lines),
firsts AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY order_id, p ORDER BY line_seq) = 1)
SELECT date_trunc('hour', purchase_ts) AS hour_start, CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
FROM firsts WHERE purchase_ts IS NOT NULL AND line_total IS NOT NULL GROUP BY 1"""

REFRESH_ORDER_WINDOW_SQL = f"""WITH {LINES_CTE},
snap_typed AS ({typed_lines_select('order_snapshots', 'snapshot_date, page_no, row_no,')}),
snap AS (SELECT *, CAST(purchase_ts AS DATE) AS purchase_day FROM snap_typed
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, order_id, product ORDER BY {LISTED_FIRST}) = 1),
nights AS (SELECT DISTINCT snapshot_date AS night FROM order_snapshots)
SELECT line_seq, CAST(NULL AS DATE) AS snapshot_date, order_id, product, sku, quantity, unit_price, line_total,
  payment_status, order_status, purchase_ts, purchase_day, member_id, buyer_name, address
FROM lines l WHERE NOT EXISTS (
  SELECT 1 FROM nights WHERE l.purchase_day BETWEEN night - INTERVAL 19 DAY AND night)
UNION ALL
SELECT NULL, snapshot_date, order_id, product, sku, quantity, unit_price, line_total,
  payment_status, order_status, purchase_ts, purchase_day, member_id, buyer_name, address
FROM snap s WHERE purchase_ts IS NOT NULL AND line_total IS NOT NULL
  AND snapshot_date = (SELECT max(night) FROM nights
                       WHERE s.purchase_day BETWEEN night - INTERVAL 19 DAY AND night)"""

