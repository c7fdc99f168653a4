"""Typed loading and de-duplication of the raw stores.

The crawler re-loads about 2% of lines and 3% of members.  Both stores are
cleaned with one ranking window per key ("first loaded wins"); Spark plans a
partial per-partition group limit before the shuffle, so repeats are thinned
map-side.  The keys are (order_id, product) and member_id, neither of which
is skewed by a single large reseller account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.parse import nan_to_null, parse_date, parse_int, parse_money, parse_ts
from shoplens.sources.schemas import RAW_ORDER_LINES
from shoplens.work import materialize

ORDER_RENAMES = {
    "money_status": "payment_status",
    "payment_way": "payment_method",
    "delivery_way": "delivery_method",
    "contact_address": "address",
}
MEMBER_RENAMES = {
    "member_group": "tier_code",
    "firstname": "name",
    "sex": "sex_code",
    "register": "channel",
}
MONEY_FIELDS = {"price": "unit_price", "line_sum": "line_total",
                "order_subtotal": "order_subtotal", "order_amount": "order_amount"}
TIME_FIELDS = {"purchase_date": "purchase_ts", "last_purchase_date": "last_purchase_ts",
               "updated_date": "updated_ts"}

LINE_COLUMNS = (
    "line_seq", "product", "sku", "quantity", "unit_price", "line_total", "order_subtotal",
    "order_id", "utm_source", "member_name", "member_group", "buyer_name", "phone", "email",
    "order_amount", "payment_status", "order_status", "payment_method", "delivery_method", "ip",
    "browser", "purchase_ts", "last_purchase_ts", "updated_ts", "address", "remarks",
    "member_id", "purchase_day",
)
MEMBER_COLUMNS = (
    "member_id", "member_seq", "tier_code", "tag", "name", "email", "sex_code", "phone",
    "line_id", "birthday", "join_ts", "fb_account", "channel",
)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key (NULL equal to NULL): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def type_order_lines(raw: DataFrame) -> DataFrame:
    """Typed, renamed order lines from raw text rows (store or snapshot).

    ``nan`` becomes NULL in every text column; money, quantity and times are
    parsed; ``purchase_day`` is added.  Columns that are not part of the raw
    order-line body (snapshot date, page and row) pass through unchanged.
    """
    out = []
    for name, dtype in raw.dtypes:
        c = F.col(name)
        if dtype != "string":
            out.append(c)
        elif name in MONEY_FIELDS:
            out.append(parse_money(c).alias(MONEY_FIELDS[name]))
        elif name in TIME_FIELDS:
            out.append(parse_ts(c).alias(TIME_FIELDS[name]))
        elif name == "quantity":
            out.append(parse_int(c).alias("quantity"))
        else:
            out.append(nan_to_null(c).alias(ORDER_RENAMES.get(name, name)))
    typed = raw.select(*out)
    return typed.withColumn("purchase_day", F.to_date("purchase_ts"))


def is_readable_line() -> Column:
    return F.col("purchase_ts").isNotNull() & F.col("line_total").isNotNull()


def quarantine_reason() -> Column:
    return (F.when(F.col("purchase_ts").isNull(), F.lit("unreadable purchase time"))
            .when(F.col("line_total").isNull(), F.lit("unreadable line total")))


def load_order_lines(raw: DataFrame, keys: Sequence[str] = ("order_id", "product")) -> tuple[DataFrame, DataFrame]:
    """Typed, de-duplicated order lines and the quarantined rows.

    De-duplication comes first: per (order_id, product), NULL equal to NULL,
    only the lowest ``line_seq`` survives even if other fields differ.  Then
    survivors without a readable purchase time or line total go to the
    quarantine ``(line_seq, order_id, reason)`` instead of the output.
    """
    typed = type_order_lines(first_loaded(raw, keys))
    lines = typed.where(is_readable_line()).select(*LINE_COLUMNS)
    quarantine = typed.where(~is_readable_line()).select(
        "line_seq", "order_id", quarantine_reason().alias("reason"))
    return lines, quarantine


def first_loaded(raw: DataFrame, keys: Sequence[str] = ("order_id", "product")) -> DataFrame:
    """Raw rows reduced to the lowest ``line_seq`` per key, keys compared after ``nan`` -> NULL.

    Only the key is normalised before the de-duplication shuffle; the costly
    text parsing runs after it, spread over the shuffle's partitions and
    skipping the repeats that are dropped.
    """
    text_keys = [k for k in keys if dict(raw.dtypes).get(k) == "string"]
    keyed = raw.select("*", *[nan_to_null(k).alias(f"_key_{k}") for k in text_keys])
    part = [f"_key_{k}" if k in text_keys else k for k in keys]
    return keep_first(keyed, part, [F.col("line_seq").asc()]).drop(*[f"_key_{k}" for k in text_keys])


def lines_only(raw: DataFrame) -> DataFrame:
    """The lines of :func:`load_order_lines` without the quarantine."""
    return load_order_lines(raw)[0]


def lines_in_order(raw: DataFrame, *order: str) -> DataFrame:
    """The rows of :func:`lines_only` in partitions that follow each other by raw columns, and then by ``line_seq``.

    Repeats are found by their keys alone, and a mark of each is sent to the
    line that it stands for, whose ``line_seq`` is unique.  So whole lines are shuffled once, not
    for the de-duplication and again for their order, and their text is parsed once.
    Columns of ``order`` that were added to the raw ones are kept.
    """
    place = [*order, "line_seq"]
    nth = F.row_number().over(Window.partitionBy("order_id", nan_to_null("product")).orderBy("line_seq"))
    repeats = raw.select(*place, nth.alias("_nth")).where(F.col("_nth") > 1).select(*place, F.lit(True).alias("_repeat"))
    repeats = materialize(repeats)  # finding the bounds of the ranges would look for them once more
    marked = raw.withColumn("_repeat", F.lit(False)).unionByName(repeats, allowMissingColumns=True).repartitionByRange(*place)
    kept = marked.withColumn("_repeat", F.max("_repeat").over(Window.partitionBy(*place))).where(~F.col("_repeat"))
    added = [c for c in order if c not in RAW_ORDER_LINES.names]
    return type_order_lines(kept.drop("_repeat")).where(is_readable_line()).select(*LINE_COLUMNS, *added)


def type_members(raw: DataFrame) -> DataFrame:
    """Typed, renamed member records (no de-duplication)."""
    out = []
    for name, dtype in raw.dtypes:
        c = F.col(name)
        if dtype != "string":
            out.append(c)
        elif name == "birthday":
            out.append(parse_date(c).alias("birthday"))
        elif name == "join_date":
            out.append(parse_ts(c).alias("join_ts"))
        else:
            out.append(nan_to_null(c).alias(MEMBER_RENAMES.get(name, name)))
    return raw.select(*out)


def load_members(raw: DataFrame) -> DataFrame:
    """One typed row per member id: the first loaded record wins."""
    first = keep_first(raw, ["member_id"], [F.col("member_seq").asc()])
    return type_members(first).select(*MEMBER_COLUMNS)


def dedup_order_lines(raw: DataFrame, keys: Sequence[str] = ("order_id", "product")) -> DataFrame:
    """Remove crawl repeats from the raw store: lowest ``line_seq`` per key, columns untouched.

    Text is compared exactly (case and white space count) and NULL equals
    NULL.  A genuine second line with the same product in one order is also
    removed; that is the store's rule.  Idempotent.
    """
    return keep_first(raw, keys, [F.col("line_seq").asc()])


def dedup_members(raw: DataFrame) -> DataFrame:
    """Remove repeated member records: lowest ``member_seq`` per member id.  Idempotent."""
    return keep_first(raw, ["member_id"], [F.col("member_seq").asc()])


def cluster_by_day(lines: DataFrame) -> DataFrame:
    """Cluster lines by purchase day before a day-partitioned write.

    After the de-duplication shuffle every task would hold rows of every
    day and write one small file per day.  The ``rebalance`` hint clusters
    rows by day and lets adaptive execution split a very large day over
    several tasks and merge small ones, so the table gets few, evenly sized
    files per day without a sampling pass.
    """
    return lines.hint("rebalance", "purchase_day")


def write_order_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the lines as Parquet partitioned by purchase day."""
    cluster_by_day(lines).write.mode(mode).partitionBy("purchase_day").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)
