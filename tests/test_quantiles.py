"""Exact box statistics by bucketed selection, against a sort-based brute force."""

from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from quorum.operators.quantiles import box_summary, quantiles, values_at_ranks


def brute(values):
    v = sorted(values)
    n = len(v)

    def q(p):
        h = min(max(p * n - 0.5, 0), n - 1)
        lo = int(np.floor(h))
        hi = min(lo + 1, n - 1)
        return float(v[lo]) + (h - lo) * (float(v[hi]) - float(v[lo]))

    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [float(x) for x in v if low <= float(x) <= high]
    return n, q1, med, q3, min(inside), max(inside), sum(1 for x in v if float(x) < low or float(x) > high)


@pytest.mark.parametrize("seed,max_rows", [(1, 2_000_000), (2, 2_000_000), (3, 2_000_000), (4, 3), (5, 1)])
def test_matches_sorting(spark, seed, max_rows):
    rng = np.random.default_rng(seed)
    rows, groups = [], {}
    for g in range(6):
        n = int(rng.integers(1, 400))
        # made-up values: heavy ties, zeros, negatives and a long tail
        vals = [D(str(round(float(x), 4))) for x in rng.choice(
            np.concatenate([rng.lognormal(5, 2, 50), -rng.lognormal(2, 1, 10), [0.0, 0.0001, 1e9]]), n)]
        key = None if g == 0 else f"g{g}"
        groups[key] = vals
        rows += [(key, v) for v in vals]
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v decimal(19,4)")
    got = {r["g"]: tuple(r)[1:] for r in box_summary(df, ["g"], "v", max_rows=max_rows).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        want = brute(vals)
        assert got[key][0] == want[0]
        assert got[key][1:6] == pytest.approx(want[1:6], rel=1e-12)
        assert got[key][6] == want[6]


def test_integer_values_and_single_value(spark):
    df = spark.createDataFrame([("a", 7)] + [("b", i % 5) for i in range(101)], "g string, v int")
    got = {r["g"]: tuple(r)[1:] for r in quantiles(df, ["g"], "v").collect()}
    assert got["a"] == (1, 7.0, 7.0, 7.0)
    b = sorted(i % 5 for i in range(101))
    assert got["b"] == (101, brute(b)[1], brute(b)[2], brute(b)[3])


def test_refinement_splits_dense_buckets(spark):
    # made-up values packed into one coarse bucket: 1000.0001 .. 1000.0500, each repeated
    rows = [("a", D("1000") + D(i) / D(10000)) for i in range(1, 501) for _ in range(3)]
    df = spark.createDataFrame(rows, "g string, v decimal(19,4)")
    want = brute([v for _, v in rows])
    for limit in (2_000_000, 40, 1):
        got = quantiles(df, ["g"], "v", max_rows=limit).collect()[0]
        assert got["n"] == want[0]
        assert (got["q1"], got["median"], got["q3"]) == pytest.approx(want[1:4], rel=1e-15)


def test_only_wanted_values_leave_the_scan(spark, tmp_path):
    # made-up values, all different, over many buckets
    path = str(tmp_path / "values")
    spark.range(200_000).select(F.lit("a").alias("g"), (F.col("id") * 1.5 + 1).alias("v")).write.parquet(path)
    found = values_at_ranks(spark.read.parquet(path), ["g"], "v").collect()
    assert {(r["_rank"], r["_v"]) for r in found} == {(k, k * 1.5 + 1) for k in (49_999, 50_000, 99_999, 100_000, 149_999, 150_000)}


def test_a_row_counts_as_often_as_told(spark):
    df = spark.createDataFrame([("a", 1.0, 5), ("a", 2.0, 1), ("a", 9.0, 2)], "g string, v double, n long")
    assert tuple(box_summary(df, ["g"], "v", times="n").first())[1:] == pytest.approx(brute([1.0] * 5 + [2.0] + [9.0] * 2))
