"""Guarantees of the writing jobs: committed versions, schema checks, resumable merges."""

import datetime as dt
import tempfile
from dataclasses import replace
from decimal import Decimal as D

import pytest
from quorum.plans import finance, ingest, merge
from quorum.sources.schemas import PAYMENTS
from quorum.sources.tables import SchemaMismatch


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_ingest_rejects_a_changed_schema_before_writing(spark):
    src, out = fresh_dir(), fresh_dir()
    # made-up delivery in which amount arrives as text
    bad = spark.createDataFrame([("S1", "h03", dt.datetime(2024, 1, 1), "10.00", "P1", dt.datetime(2024, 1, 2))],
                                "slip_no string, source string, paid_on timestamp_ntz, amount string, reg_no string,"
                                " recorded_at timestamp_ntz")
    bad.write.parquet(f"{src}/payments.parquet")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_payments(spark, f"{src}/payments.parquet", out)
    import os
    assert not os.listdir(out)


def test_ingest_quarantines_with_first_reason(spark):
    src, out = fresh_dir(), fresh_dir()
    rows = [(" s1 ", "h03", dt.datetime(2024, 1, 1), D("1"), "p1 ", dt.datetime(2024, 1, 2)),
            ("S2", "h09", None, None, None, dt.datetime(2024, 1, 2)),
            ("S3", "h04", None, D("2"), None, dt.datetime(2024, 1, 2)),
            ("S4", "h05", dt.datetime(2024, 2, 1), None, None, dt.datetime(2024, 2, 2)),
            (" s1 ", "h03", dt.datetime(2024, 1, 1), D("1"), "p1 ", dt.datetime(2024, 1, 2))]
    spark.createDataFrame(rows, PAYMENTS).write.parquet(f"{src}/payments.parquet")
    kept = ingest.ingest_payments(spark, f"{src}/payments.parquet", out).collect()
    assert [(r["slip_no"], r["reg_no"]) for r in kept] == [(" S1", "P1"), (" S1", "P1")]
    reasons = {r["reason"]: r["count"] for r in
               spark.read.parquet(f"{out}/payments_rejected").groupBy("reason").count().collect()}
    assert reasons == {"bad_source": 1, "no_date": 1, "no_amount": 1}


def test_ingest_registry_round_trip(spark, data_root):
    data_dir, out = f"{data_root}/odd", fresh_dir()
    counts = {r["table"]: r["row_count"] for r in ingest.ingest_registry(spark, data_dir, out).collect()}
    for name in ("professionals", "firms", "students", "addresses"):
        raw = spark.read.parquet(f"{data_dir}/{name}.parquet")
        assert counts[name] == raw.count()
    written = spark.read.parquet(f"{out}/addresses")
    assert written.where("reg_no <> upper(rtrim(reg_no))").count() == 0
    assert written.where("is_active <> upper(rtrim(is_active))").count() == 0
    students = spark.read.parquet(f"{out}/students")
    assert students.where("graduated_on IS NOT NULL AND graduated_date IS NULL"
                          " AND graduated_on RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
                          " AND try_to_date(graduated_on, 'yyyy-MM-dd') IS NOT NULL").count() == 0


def test_backtest_returns_every_held_out_month_of_a_year_with_a_gap(spark):
    # made-up payments growing by 10 a month; April and October have none
    months = [1, 2, 3, 5, 6, 7, 8, 9, 11, 12]
    rows = [(f"S{m}", "h03", dt.datetime(2023, m, 1), D(100 + 10 * i), None, None) for i, m in enumerate(months)]
    found = finance.revenue_forecast_backtest(spark.createDataFrame(rows, PAYMENTS), degree=1).collect()
    assert sorted((r["month"].month, round(r["actual"]), round(r["forecast"])) for r in found) == [
        (9, 170, 170), (11, 180, 180), (12, 190, 190)]
