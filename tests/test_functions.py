"""Column helpers on small rows built here, odd values included."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import band_index, band_label, parse_date, parse_int, parse_money, parse_ts, ratio
from shoplens.functions.metrics import (
    county_of,
    days_between,
    escape_html,
    format_change,
    format_money,
    pct_change,
    strip_label,
    time_bucket,
)
from shoplens.operators import reports as rep
from shoplens.sources.exports import conform, project
from shoplens.sources.schemas import ORDER_EXPORTS


def test_parsers(spark):
    # made-up raw values for the test, deliberately malformed ones included
    rows = [("$1,200", "3", "2024-06-01 10:05"), ("-$150", " 4", "2024-06-01 10:05:07"), (" $12.5 ", "1.5", "0000-00-00 00:00"),
            ("$1,2O0", "nan", "nan"), ("nan", None, "2024-02-30 10:00"), (None, "-2", "2024-06-01")]
    df = spark.createDataFrame(rows, "m string, q string, t string")
    got = df.select(parse_money("m").alias("m"), parse_int("q").alias("q"), parse_ts("t").alias("t")).collect()
    assert [r["m"] for r in got] == [Decimal("1200"), Decimal("-150"), Decimal("12.5"), None, None, None]
    assert [r["q"] for r in got] == [3, None, None, None, None, -2]
    assert [r["t"] for r in got] == [datetime(2024, 6, 1, 10, 5), datetime(2024, 6, 1, 10, 5, 7), None, None, None, None]
    d = spark.createDataFrame([("1990-01-01",), ("0000-00-00",), ("1990-02-30",), ("nan",)], "b string")
    assert [r[0] for r in d.select(parse_date("b")).collect()] == [date(1990, 1, 1), None, None, None]


def test_bands_and_ratios(spark):
    df = spark.createDataFrame([(v,) for v in (-3, 0, 10, 11, 90, 91, 730, 731)], "v int")
    ages = [r[0] for r in df.select(band_index("v", 10, 10, clamp_high=True)).collect()]
    assert ages == [1, 1, 1, 2, 9, 10, 10, 10]
    gaps = [r[0] for r in df.select(band_index("v", 10, 73)).collect()]
    assert gaps == [1, 1, 1, 2, 9, 10, 73, None]
    assert spark.range(1).select(band_label(F.lit(2), 10)).first()[0] == "11-20"
    r = spark.createDataFrame([(Decimal("2300"), 3, Decimal("800"))], "n decimal(18,2), d bigint, o decimal(18,2)")
    row = r.select(ratio("n", "d").alias("a"), ratio("n", F.lit(0)).alias("z"), pct_change("n", "o").alias("c"),
                   pct_change("n", F.lit(0)).alias("none"), format_money("n").alias("fm"),
                   format_change(F.lit(Decimal("-4.17"))).alias("fc"), format_change(F.lit(Decimal("12.5"))).alias("fp"),
                   format_change(F.lit(Decimal("0"))).alias("f0")).first()
    assert row["a"] == Decimal("766.67") and row["z"] == 0 and row["c"] == Decimal("187.50") and row["none"] is None
    assert (row["fm"], row["fc"], row["fp"], row["f0"]) == ("$2300.00", "-4.17%", "+12.50%", "0.00%")


def test_text_helpers(spark):
    # made-up address, label and text values for the test
    df = spark.createDataFrame([("＝＝門市", "a<b & 'c'", "會員編號：10222", "2024-06-01 10:00", "2024-05-30 23:00")],
                               "addr string, t string, label string, a string, b string")
    row = df.select(county_of("addr").alias("c"), escape_html("t").alias("e"),
                    strip_label("label", prefix="會員編號：").alias("s"),
                    strip_label(F.lit("(LINE登入)"), prefix="(", suffix="登入)").alias("ch"),
                    time_bucket(F.col("a").cast("timestamp_ntz"), "hour").alias("h"),
                    days_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("d")).first()
    assert row["c"] == "" and row["e"] == "a&lt;b &amp; &#39;c&#39;" and row["s"] == "10222"
    assert row["ch"] == "LINE" and row["h"] == 10 and row["d"] == 2


def test_table_helpers(spark):
    # made-up export rows for the test
    raw = spark.createDataFrame([("1", "D1", "x", "", "5"), ("2", "d1", "y", "U1", None)],
                                "order_no string, sku string, buyer string, line_user_id string, subtotal string")
    typed = conform(raw, ORDER_EXPORTS)
    assert typed.columns == [f.name for f in ORDER_EXPORTS.fields] and typed.first()["order_no"] == 1
    assert rep.drop_personal_columns(typed).columns.count("buyer") == 0
    assert rep.filter_brand(raw, "D").count() == 1
    assert rep.drop_blank(raw, "line_user_id").count() == 1
    assert project(raw, drop_first=1, rename={"sku": "SKU"}, keep=["SKU", "buyer"]).columns == ["SKU", "buyer"]
    assert rep.distinct_keys(raw, "sku").count() == 2


def test_member_report_labels(spark):
    from shoplens.sources.schemas import MEMBERS
    # made-up members for the test
    rows = [(1, 1, "5", None, "a", None, "1", None, None, None, None, None, "LINE"),
            (2, 2, None, None, "b", None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, MEMBERS)
    raw = rep.member_report(df)
    assert "member_seq" not in raw.columns and "tier_label" not in raw.columns
    got = {r["member_id"]: (r["tier_label"], r["sex_label"]) for r in rep.member_report(df, labelled=True).collect()}
    assert got == {1: ("白金", "女"), 2: ("黃金", "男")}


def test_csv_upload_with_byte_order_mark(spark, scratch_dir):
    import os

    from shoplens.sources.exports import read_export_csv
    # made-up upload rows for the test, written the way a spreadsheet saves them
    with open(os.path.join(scratch_dir, "export.CSV"), "w", encoding="utf-8-sig", newline="") as fh:
        fh.write('upload_id,order_no,sku,note,subtotal\n1,10,D1,"a, ""quoted""\nnote",120\n')
    df = read_export_csv(spark, scratch_dir, ORDER_EXPORTS)
    row = df.first()
    assert row["order_no"] == 10 and row["sku"] == "D1" and row["subtotal"] == 120
    assert row["note"] == 'a, "quoted"\nnote' and row["upload"] == "export.CSV"


def _money_rule(text):
    """The money rule in plain Python: strip, drop '$' and ',', then a signed decimal number."""
    import re as _re
    if text is None:
        return None
    t = text.strip().replace("$", "").replace(",", "")
    if not _re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return value if abs(value) < Decimal(10) ** 16 else None


def _ts_rule(text):
    import re as _re
    if text is None or not _re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?", text):
        return None
    try:
        value = datetime.fromisoformat(text)
    except ValueError:
        return None
    return None if value.year == 0 else value


def test_parsers_against_plain_rules(spark):
    import random
    rng = random.Random(11)
    alphabet = "$,-+0123456789. O"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    texts += ["nan", " $1,200 ", "-$150", "$-150", "1e3", "12.", ".5", "$", ",", "\t$7\n"]
    stamps = [f"{rng.choice(['2024', '0000', '1999'])}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d} "
              f"{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}" + rng.choice(["", ":05", ":99", " "])
              for _ in range(1500)]
    df = spark.createDataFrame([(t, s) for t, s in zip(texts, stamps + [None] * len(texts))], "m string, t string")
    got = df.select("m", "t", parse_money("m").alias("pm"), parse_ts("t").alias("pt"),
                    parse_int("m").alias("pi")).collect()
    for r in got:
        assert r["pm"] == _money_rule(r["m"]), r["m"]
        assert r["pt"] == _ts_rule(r["t"]), r["t"]
        want_int = int(r["m"]) if r["m"] and __import__("re").fullmatch(r"[+-]?\d+", r["m"]) else None
        if want_int is not None and not (-2**31 <= want_int < 2**31):
            want_int = None
        assert r["pi"] == want_int, r["m"]
