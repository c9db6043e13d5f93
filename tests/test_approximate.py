"""Approximate reports stay within their stated error against exact answers computed by DuckDB."""

import pytest

from compare import duck
from quorum.plans import finance, observations, receivables


def rank_window(con, sql_values, key, value, n_rank):
    """For each group, rows (value, first rank, last rank) of the ascending ranking."""
    rows = con.sql(f"""
        SELECT {key} AS g, {value} AS v, min(r) AS lo, max(r) AS hi, any_value(n) AS n FROM (
          SELECT {key}, {value}, row_number() OVER (PARTITION BY {key} ORDER BY {value}) - 1 AS r,
                 count(*) OVER (PARTITION BY {key}) AS n
          FROM ({sql_values}) WHERE {value} IS NOT NULL) GROUP BY 1, 2""").fetchall()
    out = {}
    for g, v, lo, hi, n in rows:
        out.setdefault(g, {"n": n, "ranks": {}})["ranks"][v] = (lo, hi)
    return out


def assert_rank_bound(got_rows, ranks, names, probs):
    for row in got_rows:
        info = ranks[row[0]]
        n = info["n"]
        assert row[1] == n
        tolerance = max(0.001 * n, 1)
        for name, p in zip(names, probs):
            lo, hi = info["ranks"][row[name]]
            assert lo - tolerance <= p * n <= hi + tolerance, (row, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_debt_quantiles_rank_bound(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ranks = rank_window(duck(data_dir), "SELECT * FROM debts", "ledger", "amount", None)
    got = receivables.run_approx_debt_quantiles(spark, data_dir).collect()
    assert {r["ledger"] for r in got} == set(ranks)
    assert_rank_bound(got, ranks, ["p50", "p90", "p99"], [0.5, 0.9, 0.99])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_category_quartiles_rank_bound(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ranks = rank_window(duck(data_dir), "SELECT * FROM observations", "category", "value", None)
    got = observations.run_approx_category_quartiles(spark, data_dir).collect()
    assert {r["category"] for r in got} == set(ranks)
    assert_rank_bound(got, ranks, ["q1", "median", "q3"], [0.25, 0.5, 0.75])


def test_approx_payers_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {r["month"]: r for r in finance.run_paying_registrants_by_month(spark, data_dir).collect()}
    approx = {r["month"]: r for r in finance.run_approx_paying_registrants_by_month(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for month, row in exact.items():
        assert approx[month]["payment_count"] == row["payment_count"]
        assert abs(approx[month]["payer_count"] - row["payer_count"]) <= 0.05 * row["payer_count"]
