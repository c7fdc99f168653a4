"""A hand-checked fixture of eleven lines and five members (made up for the test)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shoplens.functions import Period, trailing_year, twelve_calendar_months
from shoplens.operators import consumption as cons
from shoplens.operators import overview as ov
from shoplens.operators import profile as prof
from shoplens.operators import retention as ret
from shoplens.operators import rfm
from shoplens.sources.schemas import MEMBERS, ORDER_LINES

TODAY = date(2021, 3, 15)
ADDRESS = {1: "台北市中山區", 2: "＝＝門市", 3: "台東縣台東市", 4: "高雄市左營區"}


@pytest.fixture(scope="module")
def lines(spark):
    def row(seq, oid, mid, ts, product, sku, qty, price, total, paid):
        t = datetime.fromisoformat(ts)
        return (seq, product, sku, qty, Decimal(price), Decimal(total), None, oid, None, None, None,
                f"buyer{mid}", None, None, None, "已付款" if paid else "未付款", None, None, None, None,
                None, t, None, None, ADDRESS[mid], None, mid, t.date())
    rows = [
        row(1, 101, 1, "2020-12-01 10:00", "tea", "D01", 2, 500, 1000, True),
        row(2, 101, 1, "2020-12-01 10:00", "cup", "Z01", 1, 0, 0, True),
        row(3, 102, 1, "2021-02-01 00:00", "tea", "D01", 1, 500, 500, True),
        row(4, 103, 1, "2021-03-14 23:59", "mask", "C01", 3, 400, 1200, True),
        row(5, 103, 1, "2021-03-14 23:59", "shipping", "L99", 20, 10, 200, True),
        row(6, 201, 2, "2021-01-10 09:30", "tea", "D01", 1, 500, 500, False),
        row(7, 202, 2, "2021-03-13 09:15", "mask", "C01", 2, 400, 800, True),
        row(8, 301, 3, "2021-03-04 12:00", "tea", "D01", 4, 500, 2000, True),
        row(9, 302, 3, "2021-03-14 12:00", "soap", "L01", 1, 300, 300, True),
        row(10, 303, 3, "2021-03-14 12:30", "soap", "L01", 2, 300, 600, False),
        row(11, 401, 4, "2021-03-15 08:00", "tea", "D01", 1, 500, 500, True),
    ]
    return spark.createDataFrame(rows, ORDER_LINES)


@pytest.fixture(scope="module")
def members(spark):
    def m(mid, sex, birthday, tier, channel, joined):
        return (mid, mid, tier, None, f"name{mid}", None, sex, None, None, birthday,
                datetime.fromisoformat(joined), None, channel)
    rows = [
        m(1, "1", date(1991, 6, 30), "1", "LINE", "2020-11-30 20:00"),
        m(2, "2", None, "5", "臉書", "2021-01-10 09:00"),
        m(3, None, date(1990, 1, 1), "3", "First party", "2021-03-04 11:00"),
        m(4, "1", date(2000, 12, 31), "1", "LINE", "2021-03-14 22:10"),
        m(5, "2", date(1980, 5, 5), "1", "First party", "2021-03-13 07:45"),
    ]
    return spark.createDataFrame(rows, MEMBERS)


def test_day_over_day(spark, lines, members):
    d = {r["metric"]: r for r in ov.day_over_day(spark, lines, members, TODAY).collect()}
    assert (d["revenue"]["day_before"], d["revenue"]["yesterday"], d["revenue"]["change_pct"]) == (
        Decimal("800.00"), Decimal("2300.00"), Decimal("187.50"))
    assert (d["orders"]["day_before"], d["orders"]["yesterday"], d["orders"]["change_pct"]) == (
        Decimal("1.00"), Decimal("3.00"), Decimal("200.00"))
    assert (d["order_value"]["day_before"], d["order_value"]["yesterday"], d["order_value"]["change_pct"]) == (
        Decimal("800.00"), Decimal("766.67"), Decimal("-4.17"))
    assert (d["signups"]["day_before"], d["signups"]["yesterday"]) == (Decimal("1.00"), Decimal("1.00"))
    heads = {h["metric"]: h for h in ov.formatted_headlines(ov.day_over_day(spark, lines, members, TODAY)).collect()}
    assert heads["revenue"]["yesterday_text"] == "$2300.00" and heads["revenue"]["change_text"] == "+187.50%"
    assert heads["order_value"]["change_text"] == "-4.17%" and heads["orders"]["yesterday_text"] == "3"
    assert heads["signups"]["change_text"] == "0.00%"


def test_new_and_returning(lines):
    period = Period.days(date(2021, 2, 1), date(2021, 3, 14))
    new = ret.new_customer_orders(lines, period).collect()
    returning = ret.returning_orders(lines, period).collect()
    assert {r["member_id"] for r in new} == {3} and len(new) == 2 and sum(r["total"] for r in new) == 2300
    assert {r["member_id"] for r in returning} == {1, 2} and len(returning) == 3
    assert sum(r["total"] for r in returning) == 2700
    rate = ret.return_rate(lines, period).collect()[0]
    assert (rate["returning_customers"], rate["repeat_buyers"], rate["return_rate_pct"]) == (2, 2, Decimal("100.00"))


def test_rfm(lines):
    base = rfm.rfm_base(lines, trailing_year(TODAY))
    got = {r["member_id"]: (r["recency_days"], r["frequency"], r["monetary"]) for r in base.collect()}
    assert got == {1: (1, 3, 2900), 2: (2, 1, 800), 3: (1, 2, 2300)}
    q = {r["dimension"]: r for r in rfm.rfm_quartiles(base).collect()}
    assert (q["monetary"]["q1"], q["monetary"]["q2"], q["monetary"]["q3"]) == (1550.0, 2300.0, 2600.0)
    scores = {r["member_id"]: (r["r_score"], r["f_score"], r["m_score"])
              for r in rfm.rfm_scores(base, rfm.rfm_quartiles(base)).collect()}
    assert scores == {1: (4, 4, 4), 2: (1, 1, 1), 3: (4, 2, 2)}


def test_profile(spark, lines, members):
    period = twelve_calendar_months(TODAY)
    county = {r["county"]: r["customers"] for r in prof.customers_by_county(spark, lines, period).collect()}
    assert county["台北市"] == 1 and county["臺東縣"] == 1 and sum(county.values()) == 2
    age = {r["band"]: r["customers"] for r in prof.customers_by_age(spark, lines, members, period, TODAY).collect()}
    assert age["21-30"] == 1 and age["31-40"] == 1 and sum(age.values()) == 2
    sex = {r["sex"]: r["customers"] for r in prof.customers_by_sex(spark, lines, members, period).collect()}
    assert sex == {"female": 1, "male": 1}


def test_rankings(lines):
    period = Period(date(2020, 4, 1), TODAY)
    orders = [(r["member_id"], r["orders"]) for r in cons.top_by_orders(lines, period).collect()]
    assert orders == [(1, 3), (3, 2), (2, 1)]
