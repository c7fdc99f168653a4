"""Reports: search exports, member records and the upload tools.

Reports are DataFrames; writing them (CSV with a header and no index
column, UTF-8) is done by :mod:`shoplens.sources.exports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, SEX_CHAR_DEFAULT, SEX_CHARS, ShopConfig
from shoplens.functions import Period, age_in, brand_of, count_tag, decode
from shoplens.functions.calendar import as_date
from shoplens.work import materialize

MONEY = "decimal(18,2)"


def with_total_row(rows: DataFrame, measure: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows flagged ``is_total`` false, plus a total row (per ``keys``) summing ``measure``.

    The total row has ``is_total`` true, the keys set and every other column NULL.
    """
    flagged = rows.withColumn("is_total", F.lit(False))
    totals = rows.groupBy(*keys).agg(F.sum(measure).alias(measure)).withColumn("is_total", F.lit(True))
    return flagged.unionByName(totals, allowMissingColumns=True)


def order_report(matches: DataFrame) -> DataFrame:
    """All matching lines without their load sequence, then a grand-total row of line totals."""
    rows = matches.drop("line_seq", "position")
    report = with_total_row(rows, "line_total")
    return report.select("is_total", *[c for c in rows.columns]).withColumn(
        "line_total", F.col("line_total").cast(MONEY))


def member_report(matches: DataFrame, labelled: bool = False) -> DataFrame:
    """All matching members without the load sequence.

    The file keeps the raw codes; ``labelled`` adds the listing's tier and
    sex labels next to them.
    """
    report = matches.drop("member_seq", "position")
    if labelled:
        from shoplens.operators.search import member_labels
        report = member_labels(report)
    return report


def records_by_month(report: DataFrame, name: str, time: str, measure: str | None = None) -> DataFrame:
    """Records and summed ``measure`` of a report per month of ``time``, and one row with the whole report's figures."""
    amount = F.col(measure) if measure else F.lit(None)
    figures = [F.count("*").alias("records"), F.sum(amount.cast(MONEY)).cast(MONEY).alias("line_total")]
    months = materialize(report.groupBy(F.trunc(F.to_date(time), "month").alias("month")).agg(*figures).withColumn("is_total", F.lit(False)))
    whole = (months.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.sum("line_total").cast(MONEY).alias("line_total"))
             .withColumns({"is_total": F.lit(True), "month": F.lit(None).cast("date")}))
    if measure:
        whole = whole.withColumn("line_total", F.coalesce("line_total", F.lit(0).cast(MONEY)))
    return months.unionByName(whole).select(F.lit(name).alias("report"), "is_total", "month", "records", "line_total")


def drop_personal_columns(exports: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Remove the buyer, recipient and invoice contact columns of an order export."""
    return exports.drop(*[c for c in cfg.export_contact_columns if c in exports.columns])


def filter_brand(df: DataFrame, brand: str, sku: str = "sku") -> DataFrame:
    """Rows whose SKU starts with the brand letter (case-sensitive; NULL never matches)."""
    return df.where(F.coalesce(brand_of(sku) == F.lit(brand), F.lit(False)))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor the empty string."""
    return df.where(F.nullif(F.col(column), F.lit("")).isNotNull())


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct values of ``keys`` (e.g. order or member ids)."""
    return df.select(*keys).distinct()


def brand_report(exports: DataFrame, brand: str, cfg: ShopConfig = DEFAULT, upload: str = "upload_id") -> DataFrame:
    """One brand's export rows without contact columns, plus each upload's subtotal total.

    A row matches when its SKU's first character is exactly ``brand``
    (case-sensitive; NULL or empty SKUs never match); exact repeats stay.
    Every upload gets a total row, 0 when nothing matched.
    """
    kept = drop_personal_columns(exports, cfg)
    matched = F.coalesce(brand_of("sku") == F.lit(brand), F.lit(False))
    rows = kept.where(matched).withColumn("is_total", F.lit(False))
    totals = (kept.groupBy(upload)
              .agg(F.coalesce(F.sum(F.when(matched, F.col("subtotal"))), F.lit(0)).cast("bigint").alias("subtotal"))
              .withColumn("is_total", F.lit(True)))
    out = rows.unionByName(totals, allowMissingColumns=True)
    return out.select(upload, "is_total", *[c for c in kept.columns if c != upload])


def messaging_tag_list(exports: DataFrame, tag: str | None = None, cfg: ShopConfig = DEFAULT,
                       upload: str = "upload_id") -> DataFrame:
    """(upload, userid, tag1) for rows with a LINE user id; the tag is empty for a count of 0.

    Rows whose id is NULL or exactly empty are dropped (white-space ids stay);
    exact repeats stay.
    """
    tag = cfg.repurchase_tag if tag is None else tag
    kept = drop_blank(exports, "line_user_id")
    return kept.select(upload, F.col("line_user_id").alias("userid"), count_tag("purchase_count", tag).alias("tag1"))


def _member_facts(members: DataFrame, year: int) -> DataFrame:
    return members.select(
        "member_id", decode("sex_code", SEX_CHARS, SEX_CHAR_DEFAULT).alias("sex"),
        F.coalesce(age_in(year, "birthday"), F.lit(0)).cast("int").alias("age"), "join_ts")


RECORD_LINE_COLUMNS = ("line_seq", "order_id", "utm_source", "product", "quantity", "line_total",
                       "order_subtotal", "payment_status", "purchase_ts")


def user_record(members: DataFrame, lines: DataFrame, ids: DataFrame, today) -> DataFrame:
    """For listed members: sex, age and join time with each of their lines, or one padded row.

    Lines are keyed to members by id; Spark picks the joins by the size of the list.
    """
    chosen = _member_facts(members.join(ids.distinct(), "member_id", "left_semi"), as_date(today).year)
    with_lines = lines.select("member_id", *RECORD_LINE_COLUMNS).join(chosen, "member_id")
    buyers = with_lines.select("member_id").distinct()
    padded = chosen.join(buyers, "member_id", "left_anti")
    out = with_lines.unionByName(padded, allowMissingColumns=True)
    return out.select("member_id", "sex", "age", "join_ts", *RECORD_LINE_COLUMNS)


def member_history(members: DataFrame, lines: DataFrame, period: Period) -> DataFrame:
    """Every member with their lines in ``period``, or one padded row when they bought nothing then.

    Written as an inner join plus an anti join rather than a left join, so
    the line side (which may be skewed towards one account) is the side that
    adaptive execution can split.
    """
    scoped = period.scope(lines).where(F.col("member_id").isNotNull()).select(
        "member_id", "line_seq", "order_id", "product", "line_total", "purchase_ts")
    ids = members.select("member_id")
    matched = scoped.join(ids, "member_id", "left_semi")
    padded = ids.join(scoped.select("member_id").distinct(), "member_id", "left_anti")
    return matched.unionByName(padded, allowMissingColumns=True).select(
        "member_id", "line_seq", "order_id", "product", "line_total", "purchase_ts")
