"""Laws that tie the reports together, checked on the extracts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quorum.plans import finance, observations, receivables, registry

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_monthly_annual_and_source_totals_agree(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    annual = {r["year"]: r["total"] for r in finance.run_annual_revenue(spark, d).collect()}
    by_year = defaultdict(int)
    for r in finance.run_daily_revenue(spark, d).collect():
        by_year[r["paid_on"].year] += r["total"]
    assert dict(by_year) == annual
    months = {r["month"]: r["total"] for r in finance.run_revenue_yoy_growth(spark, d).collect()}
    by_source = defaultdict(int)
    for r in finance.run_revenue_by_source_month(spark, d).collect():
        by_source[r["month"]] += r["total"]
    assert dict(by_source) == months
    last = {}
    for r in sorted(finance.run_cumulative_revenue(spark, d).collect(), key=lambda r: r["day"]):
        last[r["day"].year] = r["running_total"]
    assert last == annual


@pytest.mark.parametrize("folder", FOLDERS)
def test_pivot_totals_equal_counted_rows(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    p = spark.read.parquet(f"{d}/professionals.parquet")
    counted = p.where("upper(rtrim(record_type)) <> 'S' AND sex_code IN (1, 2)").count()
    assert sum(r["total"] for r in registry.run_professionals_by_status(spark, d).collect()) == counted
    f = spark.read.parquet(f"{d}/firms.parquet")
    assert sum(r["total"] for r in registry.run_firms_by_status(spark, d).collect()) == \
        f.where("upper(rtrim(record_type)) <> 'S'").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_receivables_by_ledger_add_up_to_the_schedule(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    schedule = {r["month"]: r["total"] for r in receivables.run_receivables_schedule(spark, d).collect()}
    summed = defaultdict(int)
    for r in receivables.run_receivables_by_ledger(spark, d).collect():
        summed[r["month"]] += r["total"]
    assert dict(summed) == schedule
    stock = {r["due_year"]: (r["debt_count"], r["total"]) for r in receivables.run_debt_stock(spark, d).collect()}
    a01 = {r["due_year"]: (r["debt_count"], r["total"])
           for r in receivables.run_debt_stock_by_ledger(spark, d).where(F.col("ledger") == "a01").collect()}
    assert a01 == stock


@pytest.mark.parametrize("folder", FOLDERS)
def test_running_level_ends_at_the_category_net(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    totals = {r["category"]: r["net"] for r in observations.run_category_totals(spark, d).collect()}
    series = observations.run_observation_series(spark, d).collect()
    last = {}
    for r in sorted(series, key=lambda r: (r["observed_on"] is None, r["observed_on"] or 0, r["obs_id"])):
        if r["level"] is not None:
            last[r["category"]] = r["level"]
    for category, level in last.items():
        assert level == totals[category]
