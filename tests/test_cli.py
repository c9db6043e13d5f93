"""The command line lists the reports and writes one."""

import tempfile

from quorum.__main__ import main, runnable


def test_every_report_is_runnable_by_name():
    names = runnable()
    assert {"monthly_revenue", "finance_refresh", "ingest_payments", "case_aging_distribution"} <= set(names)


def test_writes_a_report(spark, data_root, capsys):
    out = tempfile.mkdtemp(prefix="run-") + "/debt_stock"
    assert main(["debt_stock", f"{data_root}/sf0.001", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["due_year", "debt_count", "total", "total_millions"] and written.count() > 0
    assert main(["--list"]) == 0
    assert "debt_stock" in capsys.readouterr().out.split()
