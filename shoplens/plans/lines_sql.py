"""DuckDB SQL that types the raw stores the same way the Spark loaders do.

The dashboard queries carry expected-result SQL used by the test-suite: an
independent statement of what each query returns, evaluated by DuckDB over
the raw tables registered as views under their store names.  These common
table expressions restate the loading rules (``nan`` to NULL, money and time
parsing, first-loaded-wins de-duplication) so each reference query can start
from "the lines" and "the members".
"""

from __future__ import annotations

_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$'"
_DATE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def money(col: str) -> str:
    digits = f"regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '[$,]', '', 'g')"
    return f"CASE WHEN regexp_matches({digits}, {_NUM}) THEN try_cast({digits} AS DECIMAL(18,2)) END"


def ts(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {_TS}) AND NOT starts_with({col}, '0000') "
            f"THEN try_cast({col} AS TIMESTAMP) END")


def day(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {_DATE}) AND NOT starts_with({col}, '0000') "
            f"THEN try_cast({col} AS DATE) END")


def integer(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^[+-]?[0-9]+$') THEN try_cast({col} AS INTEGER) END"


def typed_lines_select(source: str, extra: str = "") -> str:
    """SELECT list typing a raw order-line relation ``source``."""
    return f"""
    SELECT {extra}
      nullif(product, 'nan') AS product, nullif(sku, 'nan') AS sku,
      {integer('quantity')} AS quantity,
      {money('price')} AS unit_price, {money('line_sum')} AS line_total,
      {money('order_subtotal')} AS order_subtotal, order_id,
      nullif(utm_source, 'nan') AS utm_source, nullif(member_name, 'nan') AS member_name,
      nullif(member_group, 'nan') AS member_group, nullif(buyer_name, 'nan') AS buyer_name,
      nullif(phone, 'nan') AS phone, nullif(email, 'nan') AS email,
      {money('order_amount')} AS order_amount,
      nullif(money_status, 'nan') AS payment_status, nullif(order_status, 'nan') AS order_status,
      nullif(payment_way, 'nan') AS payment_method, nullif(delivery_way, 'nan') AS delivery_method,
      nullif(ip, 'nan') AS ip, nullif(browser, 'nan') AS browser,
      {ts('purchase_date')} AS purchase_ts, {ts('last_purchase_date')} AS last_purchase_ts,
      {ts('updated_date')} AS updated_ts, nullif(contact_address, 'nan') AS address,
      nullif(remarks, 'nan') AS remarks, member_id
    FROM {source}"""


# "the lines": typed, first loaded row per (order_id, product), readable only.
LINES_CTE = f"""
typed_lines AS ({typed_lines_select('shop_order_lines', 'line_seq,')}),
first_lines AS (
  SELECT * FROM typed_lines
  QUALIFY row_number() OVER (PARTITION BY order_id, product ORDER BY line_seq) = 1),
lines AS (
  SELECT *, CAST(purchase_ts AS DATE) AS purchase_day FROM first_lines
  WHERE purchase_ts IS NOT NULL AND line_total IS NOT NULL)"""

# "the members": first loaded record per member id, typed.
MEMBERS_CTE = f"""
first_members AS (
  SELECT * FROM shop_members
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY member_seq) = 1),
members AS (
  SELECT member_id, member_seq, nullif(member_group, 'nan') AS tier_code,
    nullif(tag, 'nan') AS tag, nullif(firstname, 'nan') AS name, nullif(email, 'nan') AS email,
    nullif(sex, 'nan') AS sex_code, nullif(phone, 'nan') AS phone,
    nullif(line_id, 'nan') AS line_id, {day('birthday')} AS birthday,
    {ts('join_date')} AS join_ts, nullif(fb_account, 'nan') AS fb_account,
    nullif(register, 'nan') AS channel
  FROM first_members)"""


def with_lines(body: str, members: bool = False) -> str:
    """A full statement: the common table expressions followed by ``body``.

    ``body`` may continue the WITH list by starting with a comma.
    """
    ctes = LINES_CTE + ("," + MEMBERS_CTE if members else "")
    return f"WITH {ctes}\n{body}"


def with_members(body: str) -> str:
    return f"WITH {MEMBERS_CTE}\n{body}"


def months_series(first: str, last: str, name: str = "month") -> str:
    """A VALUES-free month series from ``first`` to ``last`` inclusive (DuckDB)."""
    return (f"SELECT CAST(m AS DATE) AS {name} FROM "
            f"generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH) AS t(m)")


def ratio_sql(n: str, d: str, scale: int = 2, on_zero: str = "0") -> str:
    """n / d rounded half up (away from zero) to ``scale`` places, exactly.

    DuckDB divides decimals as doubles, which can miss an exact half, so the
    quotient is formed in integers: with N = n * 10^scale (integral for
    money) the result is sign(N) * floor((2|N| + d) / (2d)) / 10^scale.
    """
    unit = 10 ** scale
    big = f"CAST(round(CAST({n} AS DECIMAL(38,6)) * {unit}, 0) AS HUGEINT)"
    den = f"CAST({d} AS HUGEINT)"
    q = f"sign({big}) * ((2 * abs({big}) + {den}) // (2 * {den}))"
    return (f"CASE WHEN coalesce({d}, 0) = 0 THEN CAST({on_zero} AS DECIMAL(18,2)) "
            f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) / {unit} AS DECIMAL(18,2)) END")


def rational_sql(num: str, den: str, scale: int = 2) -> str:
    """num / den rounded half up (away from zero) to ``scale`` places; both are integer expressions.

    NULL when ``den`` is 0.
    """
    unit = 10 ** scale
    n, d = f"CAST(({num}) AS HUGEINT) * {unit}", f"CAST(({den}) AS HUGEINT)"
    q = f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"CASE WHEN ({den}) = 0 THEN NULL "
            f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) / {unit} AS DECIMAL(18,2)) END")


# Order of snapshot rows listed at the same position: by their columns in the table's order.
LISTED_FIRST = "page_no, row_no, " + ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "sku", "quantity", "unit_price", "line_total", "order_subtotal", "utm_source", "member_name", "member_group", "buyer_name",
    "phone", "email", "order_amount", "payment_status", "order_status", "payment_method", "delivery_method", "ip", "browser",
    "purchase_ts", "last_purchase_ts", "updated_ts", "address", "remarks", "member_id"))
