"""Searchable listings of order lines and members.

Every criterion is optional and applies on its own (a missing start date
does not disable the others).  Text criteria match literally and
case-insensitively - ``%`` and ``_`` are ordinary characters - and coded
criteria reject values outside the shop's vocabulary instead of silently
matching everything.  Positions are global and computed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, SEX_CHAR_DEFAULT, SEX_CHARS, TIER_DEFAULT, TIER_LABELS, ShopConfig
from shoplens.functions import Period, brand_of, decode
from shoplens.operators.distributed import with_positions


def contains_text(column: str, text: str) -> Column:
    """Literal, case-insensitive substring match (no wildcards)."""
    return F.lower(F.col(column)).contains(F.lit(text.lower()))


@dataclass(frozen=True)
class OrderCriteria:
    """Order-listing search form.  Everything is optional; without any criterion every line matches."""

    period: Period | None = None
    brand: str | None = None
    order_status: str | None = None
    payment_status: str | None = None
    payment_method: str | None = None
    order_id: str | None = None
    product: str | None = None
    sku: str | None = None
    utm_source: str | None = None

    def validate(self, cfg: ShopConfig = DEFAULT) -> "OrderCriteria":
        checks = ((self.order_status, cfg.order_statuses, "order status"),
                  (self.payment_status, cfg.payment_statuses, "payment status"),
                  (self.payment_method, cfg.payment_methods, "payment method"),
                  (self.brand, cfg.brands, "brand"))
        for value, allowed, label in checks:
            if value is not None and value not in allowed:
                raise ValueError(f"unknown {label}: {value!r}")
        return self

    def predicate(self, cfg: ShopConfig = DEFAULT) -> Column:
        self.validate(cfg)
        cond = self.period.contains("purchase_ts") if self.period else F.lit(True)
        if self.brand is not None:
            cond &= brand_of("sku") == F.lit(self.brand)
        if self.order_status is not None:
            cond &= F.col("order_status") == F.lit(self.order_status)
        substrings = (("payment_status", self.payment_status), ("payment_method", self.payment_method),
                      ("product", self.product), ("sku", self.sku), ("utm_source", self.utm_source))
        for column, text in substrings:
            if text is not None:
                cond &= contains_text(column, text)
        if self.order_id is not None:
            cond &= F.col("order_id").cast("string").contains(F.lit(self.order_id))
        return F.coalesce(cond, F.lit(False))


# The listings' order, as (direction, column).
NEWEST_FIRST = ((F.desc, "purchase_ts"), (F.desc, "line_seq"))


def matching_orders(lines: DataFrame, criteria: OrderCriteria, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """The lines that fit all criteria given."""
    scoped = criteria.period.scope(lines) if criteria.period else lines
    return scoped.where(criteria.predicate(cfg))


def search_orders(lines: DataFrame, criteria: OrderCriteria, columns: Sequence[str] = ("*",),
                  cfg: ShopConfig = DEFAULT) -> DataFrame:
    """``columns`` of the matching lines, numbered newest first (purchase_ts, then line_seq, descending)."""
    return with_positions(matching_orders(lines, criteria, cfg).select(*columns), [by(c) for by, c in NEWEST_FIRST])


def order_page(lines: DataFrame, criteria: OrderCriteria, number: int, columns: Sequence[str] = ("*",),
               cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Page ``number`` of the matching lines: the newest ``number`` pages' rows are found without a full sort."""
    order, per_page = [by(c) for by, c in NEWEST_FIRST], cfg.order_page_size
    newest = matching_orders(lines, criteria, cfg).select(*columns).orderBy(*order).limit(max(number, 0) * per_page)
    return page(newest.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint")), number, per_page)


def page(listing: DataFrame, number: int, per_page: int) -> DataFrame:
    """Rows of page ``number`` (from 1) of a numbered listing."""
    if number < 1:
        raise ValueError("pages are counted from 1")
    first = (number - 1) * per_page + 1
    return listing.where(F.col("position").between(first, first + per_page - 1))


def match_count(matches: DataFrame, per_page: int) -> DataFrame:
    """(matches, pages): matching rows and the listing's page count (0 when empty)."""
    return matches.agg(F.count("*").alias("matches")).select(
        "matches", F.ceil(F.col("matches") / F.lit(per_page)).cast("bigint").alias("pages"))


def data_freshness(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Newest purchase time and newest join time; NULL when there is none."""
    return lines.agg(F.max("purchase_ts").alias("newest_purchase_ts")).crossJoin(
        members.agg(F.max("join_ts").alias("newest_join_ts")))


@dataclass(frozen=True)
class MemberCriteria:
    """Member-listing search form: join days plus optional id fragment and channel text."""

    period: Period
    member_id: str | None = None
    channel: str | None = None

    def predicate(self) -> Column:
        cond = self.period.contains("join_ts")
        if self.member_id is not None:
            cond &= F.col("member_id").cast("string").contains(F.lit(self.member_id))
        if self.channel is not None:
            cond &= contains_text("channel", self.channel)
        return F.coalesce(cond, F.lit(False))


def search_members(members: DataFrame, criteria: MemberCriteria, columns: Sequence[str] = ("*",)) -> DataFrame:
    """``columns`` of the matching members, numbered newest first (join_ts, then member_id, descending)."""
    return with_positions(members.where(criteria.predicate()).select(*columns),
                          [F.col("join_ts").desc(), F.col("member_id").desc()])


def member_labels(members: DataFrame) -> DataFrame:
    """Adds display labels for tier and sex, as the member listing shows them."""
    return members.withColumn("tier_label", decode("tier_code", TIER_LABELS, TIER_DEFAULT)).withColumn(
        "sex_label", decode("sex_code", SEX_CHARS, SEX_CHAR_DEFAULT))


def member_listing(members: DataFrame, number: int = 1, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """One page of the member listing, newest first, with tier and sex labels.

    The first page is a top-k (no full sort); deeper pages use global positions.
    """
    per_page = cfg.member_page_size
    dated = member_labels(members.where(F.col("join_ts").isNotNull()))
    order = [F.col("join_ts").desc(), F.col("member_id").desc()]
    if number == 1:
        top = dated.orderBy(*order).limit(per_page)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return page(with_positions(dated, order), number, per_page).withColumn("position", F.col("position").cast("int"))


def ids_from_text(spark, text: str) -> DataFrame:
    """Distinct member ids from white-space-separated text; non-numeric tokens are ignored."""
    ids = sorted({int(t) for t in text.split() if t.lstrip("+-").isdigit()})
    return spark.createDataFrame([(i,) for i in ids], "member_id bigint")


def members_by_id(members: DataFrame, ids: DataFrame) -> DataFrame:
    """Members named in ``ids``; unknown ids are ignored and a repeated id gives one row."""
    return members.join(ids.distinct(), "member_id", "left_semi")
