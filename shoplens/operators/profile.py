"""Customer profile: who buys, month by month, by county, age band and sex.

Lines are reduced to distinct members before they meet the member table,
so a reseller account holding a large share of all lines costs one row per
map task in the shuffle (partial aggregation) instead of a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, SEX_WORDS, ShopConfig
from shoplens.functions import Period, age_in, band_index, band_label, county_key, spelling_key
from shoplens.functions.calendar import as_date
from shoplens.operators.consumption import month_of, paid_lines
from shoplens.operators.spine import densify, month_spine, numbered


def paying_member_lines(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    return paid_lines(lines, period, cfg).where(F.col("member_id").isNotNull())


def monthly_customers(spark: SparkSession, lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Distinct paying members per calendar month; a member counts in every month they bought in."""
    agg = (paying_member_lines(lines, period, cfg)
           .groupBy(month_of().alias("month"))
           .agg(F.count_distinct("member_id").alias("customers")))
    return densify(agg, month_spine(spark, period.months()), ["month"], {"customers": 0})


def customers_by_county(spark: SparkSession, lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Distinct paying members per listed county, from the first three characters of the address.

    Either spelling of 台/臺 matches; the output uses the list's spelling.
    Addresses matching no county (store pickup, leading space, foreign,
    missing) are dropped; a member can count in several counties.
    """
    counties = numbered(spark, cfg.counties, "county").withColumn("key", spelling_key("county"))
    per_county = (paying_member_lines(lines, period, cfg)
                  .select(county_key("address").alias("key"), "member_id")
                  .join(F.broadcast(counties.select("key")), "key", "left_semi")
                  .groupBy("key")
                  .agg(F.count_distinct("member_id").alias("customers")))
    return (densify(per_county, counties, ["key"], {"customers": 0})
            .select("county", "display_order", "customers"))


def purchasing_member_ids(lines: DataFrame, period: Period) -> DataFrame:
    """Distinct member ids with at least one line in the period, any payment status."""
    return (period.scope(lines).where(F.col("member_id").isNotNull())
            .select("member_id").distinct())


def purchasing_members(lines: DataFrame, members: DataFrame, period: Period) -> DataFrame:
    """Members with a line in the period (any status): orders and first/last purchase.

    Lines are aggregated per member before the join, which is then one row
    per member on both sides; guests and ids without a member row drop out.
    """
    per_member = (period.scope(lines).where(F.col("member_id").isNotNull())
                  .groupBy("member_id")
                  .agg(F.count_distinct("order_id").alias("orders"),
                       F.min("purchase_ts").alias("first_purchase_ts"),
                       F.max("purchase_ts").alias("last_purchase_ts")))
    return (per_member.join(members.select("member_id", "channel", "sex_code", "birthday"), "member_id")
            .select("member_id", "orders", "first_purchase_ts", "last_purchase_ts", "channel", "sex_code", "birthday"))


def _purchasers(lines: DataFrame, members: DataFrame, period: Period) -> DataFrame:
    return members.join(purchasing_member_ids(lines, period), "member_id", "left_semi")


def customers_by_age(spark: SparkSession, lines: DataFrame, members: DataFrame, period: Period, today,
                     cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Distinct purchasing members in ten right-closed age bands; unknown birthdays left out.

    Age is the reporting year minus the birth year.  Ages up to 10 (0 and
    below included) fall in '1-10', ages above 90 in '91-100'.
    """
    width, count = cfg.age_band_width, cfg.age_bands
    age = age_in(as_date(today).year, "birthday")
    agg = (_purchasers(lines, members, period)
           .where(F.col("birthday").isNotNull())
           .groupBy(band_index(age, width, count, clamp_high=True).alias("display_order"))
           .agg(F.count_distinct("member_id").alias("customers")))
    bands = spark.range(1, count + 1).select(F.col("id").cast("int").alias("display_order"))
    bands = bands.withColumn("band", band_label("display_order", width))
    return (densify(agg, bands, ["display_order"], {"customers": 0})
            .select("band", "display_order", "customers"))


def customers_by_sex(spark: SparkSession, lines: DataFrame, members: DataFrame, period: Period) -> DataFrame:
    """Distinct purchasing members with sex code '1' (female) or '2' (male); others left out."""
    codes = spark.createDataFrame([(code, word, i + 1) for i, (code, word) in enumerate(SEX_WORDS.items())],
                                  "sex_code string, sex string, display_order int")
    agg = (_purchasers(lines, members, period)
           .where(F.col("sex_code").isin(list(SEX_WORDS)))
           .groupBy("sex_code").agg(F.count_distinct("member_id").alias("customers")))
    return (densify(agg, codes, ["sex_code"], {"customers": 0})
            .select("sex", "display_order", "customers"))


def customer_profile(monthly: DataFrame, county: DataFrame, age: DataFrame, sex: DataFrame) -> DataFrame:
    """The four views as one long result: (view, bucket, display_order, customers)."""
    months = monthly.select(
        F.lit("month").alias("view"), F.date_format("month", "yyyy-MM-dd").alias("bucket"),
        F.row_number().over(_by("month")).cast("int").alias("display_order"), "customers")
    return months.unionByName(
        county.select(F.lit("county").alias("view"), F.col("county").alias("bucket"), "display_order", "customers")
    ).unionByName(
        age.select(F.lit("age").alias("view"), F.col("band").alias("bucket"), "display_order", "customers")
    ).unionByName(
        sex.select(F.lit("sex").alias("view"), F.col("sex").alias("bucket"), "display_order", "customers"))


def _by(column):
    from pyspark.sql import Window
    return Window.orderBy(column)
