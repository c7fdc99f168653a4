"""Global positions, running totals and exact percentiles over many partitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.distributed import exact_percentiles, with_positions, with_running_total


@pytest.fixture()
def many_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", old)


def _values(n=5000, seed=7):
    rng = random.Random(seed)
    # one hot value holds a third of the rows; the rest spread out, with ties
    return [(i, "g%d" % (i % 3), 42.0 if i % 3 == 0 else float(rng.randint(-500, 500)), "x" * rng.randint(0, 50))
            for i in range(n)]


def test_positions_are_a_total_numbering(many_partitions):
    spark = many_partitions
    df = spark.createDataFrame(_values(), "id long, g string, v double, pad string").repartition(12)
    got = with_positions(df, [F.col("v").desc(), F.col("id").asc()]).select("id", "v", "position").collect()
    expected = sorted(_values(), key=lambda r: (-r[2], r[0]))
    by_id = {r["id"]: r["position"] for r in got}
    assert [by_id[r[0]] for r in expected] == list(range(1, len(expected) + 1))


def test_running_total(many_partitions):
    spark = many_partitions
    rows = [(i, i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(9)
    got = {r["k"]: r["cum"] for r in with_running_total(df, ["k"], "w", "cum").collect()}
    total = 0
    for k, w in rows:
        total += w
        assert got[k] == total


def test_exact_percentiles_match_numpy(many_partitions):
    spark = many_partitions
    data = _values()
    df = spark.createDataFrame(data, "id long, g string, v double, pad string").repartition(10)
    probs = (0.0, 0.25, 0.5, 0.75, 1.0, 0.1)
    got = {(r["g"], r["p"]): r["percentile"] for r in exact_percentiles(df, "v", probs, group="g").collect()}
    for g in ("g0", "g1", "g2"):
        vals = np.array([r[2] for r in data if r[1] == g])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-9)
    single = {r["p"]: r["percentile"] for r in exact_percentiles(df, "v", (0.5,)).collect()}
    assert single[0.5] == pytest.approx(float(np.percentile([r[2] for r in data], 50)))
