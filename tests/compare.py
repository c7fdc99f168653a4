"""Compare a Spark result with expected-result SQL evaluated by DuckDB on the same raw tables."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb

STORES = ("shop_order_lines", "shop_members", "order_snapshots", "backoffice_pages",
          "order_exports", "member_exports")


def duck(tables_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(Decimal("0.000001"))
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(tables_dir, sql):
    con = duck(tables_dir)
    try:
        return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(df, tables_dir, sql, ordered=False):
    got = rows_of_spark(df)
    want = rows_of_sql(tables_dir, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != reference {w}"
