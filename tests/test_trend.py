"""The distributed polynomial fit against NumPy least squares, series by series."""

import datetime as dt

import duckdb
import numpy as np
import pytest

from quorum.operators.trend import fit_trend
from quorum.plans import finance, observations


def numpy_fit(y, degree=3, horizon=8):
    """Least squares with intercept; (c1..c_degree) of minimum norm when underdetermined."""
    n = len(y)
    x = np.arange(n, dtype=float)
    basis = np.column_stack([x ** k for k in range(1, degree + 1)])
    mean = basis.mean(axis=0)
    coef, *_ = np.linalg.lstsq(basis - mean, np.asarray(y, float) - np.mean(y), rcond=None)
    c0 = np.mean(y) - mean @ coef
    xs = np.arange(n + horizon, dtype=float)
    return c0 + np.column_stack([xs ** k for k in range(1, degree + 1)]) @ coef


def months(n, start=dt.date(2024, 1, 1), gaps=()):
    out, d, i = [], start, 0
    while len(out) < n:
        if i not in gaps:
            out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        i += 1
    return out


@pytest.mark.parametrize("degree", [1, 2, 3])
def test_every_length_matches_numpy(spark, degree):
    rng = np.random.default_rng(7)
    rows, expected = [], {}
    for n in range(1, 13):
        # made-up series of n monthly totals, with a gap in the calendar for longer ones
        ys = list(np.round(rng.normal(1000, 300, n), 2))
        for m, y in zip(months(n, gaps=(3,) if n > 5 else ()), ys):
            rows.append((f"s{n}", m, float(y)))
        expected[f"s{n}"] = numpy_fit(ys, degree)
    df = spark.createDataFrame(rows, "key string, month date, total double")
    got = fit_trend(df, ["key"], "month", "total", degree=degree, horizon=8).collect()
    for r in got:
        want = expected[r["key"]][r["x"]]
        assert r["trend"] == pytest.approx(want, rel=1e-8, abs=1e-6), (r, want)
    assert len(got) == sum(n + 8 for n in range(1, 13))


def test_exact_cubic_and_forecast_months(spark):
    # made-up totals on months 1, 2, 4, 5, 9 following x^3 + 1
    ys = [1.0, 2.0, 9.0, 28.0, 65.0]
    ms = [dt.date(2025, m, 1) for m in (1, 2, 4, 5, 9)]
    df = spark.createDataFrame(list(zip(ms, ys)), "month date, total double")
    got = {r["x"]: r for r in fit_trend(df, [], "month", "total").collect()}
    assert [got[x]["trend"] for x in range(5)] == pytest.approx(ys)
    assert got[5]["trend"] == pytest.approx(126.0) and got[6]["trend"] == pytest.approx(217.0)
    assert got[5]["month"] == dt.date(2025, 10, 1) and got[12]["month"] == dt.date(2026, 5, 1)
    assert got[5]["is_forecast"] and got[5]["total"] is None


def test_two_points_minimum_norm(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), 10.0), (dt.date(2025, 2, 1), 40.0)], "month date, total double")
    got = {r["x"]: r["trend"] for r in fit_trend(df, [], "month", "total").collect()}
    assert got[0] == pytest.approx(10.0) and got[1] == pytest.approx(40.0)
    assert got[2] == pytest.approx(150.0) and got[3] == pytest.approx(400.0)


def test_revenue_trend_matches_numpy_on_extracts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payments AS SELECT * FROM read_parquet('{data_dir}/payments.parquet')")
    monthly = con.sql(f"""
        WITH kept AS ({finance.KEPT_PAYMENTS_SQL}),
        m AS (SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, sum(amount) AS total FROM kept GROUP BY 1)
        SELECT month, CAST(total AS DOUBLE) FROM m WHERE year(month) = (SELECT max(year(month)) FROM m) ORDER BY 1
    """).fetchall()
    want = numpy_fit([t for _, t in monthly])
    got = sorted(finance.run_revenue_trend(spark, data_dir).collect(), key=lambda r: r["x"])
    assert len(got) == len(monthly) + 8
    for r in got:
        assert r["trend"] == pytest.approx(want[r["x"]], rel=1e-9)
    assert [r["month"] for r in got[: len(monthly)]] == [m for m, _ in monthly]


def test_trend_by_year_agrees_with_latest_year_trend(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    latest = [r for r in finance.run_revenue_trend(spark, data_dir).collect() if not r["is_forecast"]]
    by_year = finance.run_revenue_trend_by_year(spark, data_dir)
    year = latest[0]["month"].year
    rows = {r["x"]: r for r in by_year.where(f"year = {year}").collect()}
    for r in latest:
        assert rows[r["x"]]["trend"] == pytest.approx(r["trend"], rel=1e-12)


def test_forecast_backtest_matches_numpy_on_extracts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payments AS SELECT * FROM read_parquet('{data_dir}/payments.parquet')")
    monthly = con.sql(f"""
        WITH kept AS ({finance.KEPT_PAYMENTS_SQL})
        SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, CAST(sum(amount) AS DOUBLE)
        FROM kept GROUP BY 1 ORDER BY 1""").fetchall()
    want = {}
    for year in sorted({m.year for m, _ in monthly}):
        series = [(m, t) for m, t in monthly if m.year == year]
        if len(series) <= 3:
            continue
        train, held = series[:-3], series[-3:]
        fitted = numpy_fit([t for _, t in train], 3, 3)
        last = train[-1][0]
        for step in range(1, 4):
            month_no = last.month - 1 + step
            month = dt.date(last.year + month_no // 12, month_no % 12 + 1, 1)
            actual = dict(held).get(month)
            if actual is not None:
                want[(year, month)] = (actual, fitted[len(train) - 1 + step])
    got = {(r["year"], r["month"]): (r["actual"], r["forecast"])
           for r in finance.run_revenue_forecast_backtest(spark, data_dir).collect()}
    assert set(got) == set(want) and got
    for key, (actual, forecast) in want.items():
        assert got[key][0] == pytest.approx(actual, rel=1e-12)
        assert got[key][1] == pytest.approx(forecast, rel=1e-8)


def next_months(last, count):
    out = []
    for step in range(1, count + 1):
        month_no = last.month - 1 + step
        out.append(dt.date(last.year + month_no // 12, month_no % 12 + 1, 1))
    return out


def check_series(got_rows, key, series, horizon):
    """Every series' fitted and forecast rows against NumPy, months included."""
    got = {}
    for r in got_rows:
        got.setdefault(r[key], []).append(r)
    assert set(got) == set(series)
    for k, points in series.items():
        rows = sorted(got[k], key=lambda r: r["x"])
        assert len(rows) == len(points) + horizon
        want = numpy_fit([t for _, t in points], 3, horizon)
        months = [m for m, _ in points] + next_months(points[-1][0], horizon)
        for r in rows:
            assert r["month"] == months[r["x"]]
            assert r["trend"] == pytest.approx(want[r["x"]], rel=1e-8, abs=1e-6)


def duck_series(data_dir, table, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    series = {}
    for key, month, total in con.sql(sql).fetchall():
        series.setdefault(key, []).append((month, total))
    return series


def test_trend_by_year_matches_numpy_for_every_year(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    series = duck_series(data_dir, "payments", f"""
        WITH kept AS ({finance.KEPT_PAYMENTS_SQL})
        SELECT CAST(year(paid_on) AS INTEGER), CAST(date_trunc('month', paid_on) AS DATE), CAST(sum(amount) AS DOUBLE)
        FROM kept GROUP BY 1, 2 ORDER BY 1, 2""")
    check_series(finance.run_revenue_trend_by_year(spark, data_dir).collect(), "year", series, 0)


def test_forecast_by_source_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    series = duck_series(data_dir, "payments", f"""
        WITH kept AS ({finance.KEPT_PAYMENTS_SQL}),
        m AS (SELECT source, CAST(date_trunc('month', paid_on) AS DATE) AS month, sum(amount) AS total
              FROM kept GROUP BY 1, 2)
        SELECT source, month, CAST(total AS DOUBLE) FROM m
        WHERE year(month) = (SELECT max(year(month)) FROM m m2 WHERE m2.source = m.source) ORDER BY 1, 2""")
    check_series(finance.run_revenue_forecast_by_source(spark, data_dir).collect(), "source", series, 8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_observation_trend_matches_numpy(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    series = duck_series(data_dir, "observations", """
        SELECT category, CAST(date_trunc('month', observed_on) AS DATE), CAST(coalesce(sum(value), 0) AS DOUBLE)
        FROM observations WHERE observed_on IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2""")
    check_series(observations.run_observation_monthly_trend(spark, data_dir).collect(), "category", series, 8)
