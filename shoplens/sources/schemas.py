"""Declared schemas of the raw stores and of the typed tables.

Inputs are always read with a declared schema: inference costs a pass over
the data at scale and silently changes types when a file is dirty.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Text columns of one raw order line, in stored order (between the sequence
# and the member id).  Every field is text, as the crawler stored it.
ORDER_LINE_TEXT_FIELDS = (
    "product", "sku", "quantity", "price", "line_sum", "order_subtotal",
)
ORDER_HEADER_TEXT_FIELDS = (
    "utm_source", "member_name", "member_group", "buyer_name", "phone", "email",
    "order_amount", "money_status", "order_status", "payment_way", "delivery_way", "ip",
    "browser", "purchase_date", "last_purchase_date", "updated_date", "contact_address",
    "remarks",
)

_ORDER_BODY = (
    [(n, S) for n in ORDER_LINE_TEXT_FIELDS]
    + [("order_id", L)]
    + [(n, S) for n in ORDER_HEADER_TEXT_FIELDS]
    + [("member_id", L)]
)

RAW_ORDER_LINES = _struct(("line_seq", L), *_ORDER_BODY)

RAW_ORDER_SNAPSHOTS = _struct(
    ("snapshot_date", T.DateType()), ("page_no", I), ("row_no", I), *_ORDER_BODY
)

RAW_MEMBERS = _struct(
    ("member_seq", L), ("member_id", L), ("member_group", S), ("tag", S), ("firstname", S),
    ("email", S), ("sex", S), ("phone", S), ("line_id", S), ("birthday", S), ("join_date", S),
    ("fb_account", S), ("register", S),
)

PAGES = _struct(("page_id", L), ("url", S), ("html", S), ("fetched_at", T.TimestampNTZType()))

ORDER_EXPORTS = _struct(
    ("upload_id", L), ("order_no", L), ("order_date", S), ("product", S), ("sku", S),
    ("quantity", L), ("subtotal", L), ("buyer", S), ("buyer_phone", S), ("email", S),
    ("recipient", S), ("recipient_phone", S), ("invoice_recipient", S), ("invoice_phone", S),
    ("payment_way", S), ("note", S),
)

MEMBER_EXPORTS = _struct(
    ("upload_id", L), ("member_no", L), ("name", S), ("email", S), ("phone", S),
    ("join_date", S), ("member_group", S), ("total_spent", L), ("line_user_id", S),
    ("purchase_count", L),
)

RAW_SCHEMAS = {
    "shop_order_lines": RAW_ORDER_LINES,
    "shop_members": RAW_MEMBERS,
    "order_snapshots": RAW_ORDER_SNAPSHOTS,
    "backoffice_pages": PAGES,
    "order_exports": ORDER_EXPORTS,
    "member_exports": MEMBER_EXPORTS,
}

MONEY = T.DecimalType(18, 2)
NTZ = T.TimestampNTZType()

# The typed order-line table ("the lines").
ORDER_LINES = _struct(
    ("line_seq", L), ("product", S), ("sku", S), ("quantity", I), ("unit_price", MONEY),
    ("line_total", MONEY), ("order_subtotal", MONEY), ("order_id", L), ("utm_source", S),
    ("member_name", S), ("member_group", S), ("buyer_name", S), ("phone", S), ("email", S),
    ("order_amount", MONEY), ("payment_status", S), ("order_status", S), ("payment_method", S),
    ("delivery_method", S), ("ip", S), ("browser", S), ("purchase_ts", NTZ),
    ("last_purchase_ts", NTZ), ("updated_ts", NTZ), ("address", S), ("remarks", S),
    ("member_id", L), ("purchase_day", T.DateType()),
)

# The typed member table ("the members").
MEMBERS = _struct(
    ("member_id", L), ("member_seq", L), ("tier_code", S), ("tag", S), ("name", S),
    ("email", S), ("sex_code", S), ("phone", S), ("line_id", S), ("birthday", T.DateType()),
    ("join_ts", NTZ), ("fb_account", S), ("channel", S),
)
