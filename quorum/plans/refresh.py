"""Whole jobs that rebuild and publish a page's reports: finance, registry, indicators, observations.

Each job reads its inputs once with declared schemas, builds every report of the page and
publishes each one as a new committed version in a ``ReportStore``. The result lists what was
written: one row per report with the committed row count.

The finance job de-duplicates payments once: the published daily table is read back and the
monthly, annual and trend reports are derived from it, so the expensive shuffle over payment
lines runs a single time and the later reports start from a cut lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions.display import format_percent, format_thousands
from quorum.functions.exprs import month_start, sum_or_zero, to_millions
from quorum.operators.trend import fit_trend
from quorum.plans import finance, indicators, observations, receivables, registry
from quorum.plans.payments import DEFAULT_SINCE
from quorum.session import job_folder, new_run_id
from quorum.sources.publish import ReportStore, Version
from quorum.sources.tables import read_tables


# The daily revenue is stored by month, so that a merge rewrites only the months it touches.
DAILY_TABLE = "daily_revenue"

# Reports of one job are independent Spark jobs; a few run at once so small ones overlap.
PARALLEL_PUBLISHES = 4


def publish_all(store: ReportStore, run_id: str, builds: dict[str, Callable[[], DataFrame]],
                written: list[Version] | None = None) -> dict[str, Exception]:
    """Builds and publishes each report from a small thread pool; returns the failures by name.

    A failing report leaves its previous version current and does not stop the others. With
    ``written``, reports are only written and their versions added there, to be committed together.
    """
    def one(item):
        name, build = item
        if written is None:
            store.publish(name, build(), run_id)
        else:
            written.append(store.write(name, build(), run_id))

    failures = {}
    with ThreadPoolExecutor(max_workers=PARALLEL_PUBLISHES) as pool:
        futures = {pool.submit(one, item): item[0] for item in builds.items()}
        for future, name in futures.items():
            try:
                future.result()
            except Exception as exc:  # reported together below
                failures[name] = exc
    return failures


def _finish(store: ReportStore, run_id: str, failures: dict[str, Exception], job: str) -> DataFrame:
    if failures:
        raise RuntimeError(f"{job}: reports not published: {sorted(failures)}") from next(iter(failures.values()))
    return store.run_summary(run_id)


def months_from_daily(daily: DataFrame) -> DataFrame:
    """Month totals (year, month, total) from a daily revenue table."""
    return (daily.withColumns({"year": F.year("paid_on").cast("int"), "month": month_start(F.col("paid_on"))})
            .groupBy("year", "month").agg(sum_or_zero("total").alias("total")))


def revenue_tables(daily: DataFrame, degree: int = 3, horizon: int = 8) -> dict[str, Callable[[], DataFrame]]:
    """How to build the monthly, annual and trend tables from the daily revenue."""
    months = months_from_daily(daily)
    return {
        "monthly_revenue": lambda: months.select("year", "month", to_millions(F.col("total")).alias("total_millions")),
        "annual_revenue": lambda: daily.groupBy(F.year("paid_on").cast("int").alias("year")).agg(sum_or_zero("total").alias("total")),
        "revenue_trend": lambda: fit_trend(finance.latest_year(months, []).select("month", "total"), [], "month", "total", degree, horizon)
                                 .select("x", "month", "total", "trend", "is_forecast"),
    }


def finance_refresh(spark: SparkSession, tables: dict[str, DataFrame], store: ReportStore,
                    since: str | dt.date = DEFAULT_SINCE, degree: int = 3, horizon: int = 8) -> DataFrame:
    """Publishes daily, monthly and annual revenue, the trend, the receivables schedule and debt stock.

    All six become current in one step; if one fails, the previous versions of all stay current.
    """
    run = new_run_id()
    payments, debts, codes = tables["payments"], tables["debts"], tables["debit_codes"]
    daily = finance.daily_revenue(payments, since)
    written: list[Version] = []

    def write_daily() -> None:
        last = payments.agg(F.max("recorded_at")).first()[0]
        written.append(store.write(DAILY_TABLE, daily.withColumn("month", month_start(F.col("paid_on"))), run, "month", last and last.isoformat(), whole=True))

    with ThreadPoolExecutor(max_workers=1) as pool:
        first = pool.submit(write_daily)
        failures = publish_all(store, run, {
            "receivables_schedule": lambda: receivables.receivables_schedule(debts, codes),
            "debt_stock": lambda: receivables.debt_stock(debts, codes),
        }, written)
        if first.exception():
            failures[DAILY_TABLE] = first.exception()
    if not failures:
        failures = publish_all(store, run, revenue_tables(store.written(DAILY_TABLE, daily.schema, run), degree, horizon), written)
    if not failures:
        store.commit(written)
    return _finish(store, run, failures, "finance_refresh")


def registry_refresh(spark: SparkSession, tables: dict[str, DataFrame], store: ReportStore,
                     as_of: str | dt.date | None = None) -> DataFrame:
    """Publishes the five registry reports; one failing report does not stop the others."""
    run = new_run_id()
    p, f = tables["professionals"], tables["firms"]
    builds = {
        "professionals_by_status": lambda: registry.professionals_by_status(p),
        "firms_by_status": lambda: registry.firms_by_status(f),
        "students_by_graduation": lambda: registry.students_by_graduation(tables["students"]),
        "district_coverage": lambda: registry.district_coverage(tables["addresses"], p, f),
        "case_aging": lambda: registry.case_aging(tables["cases"], as_of),
    }
    return _finish(store, run, publish_all(store, run, builds), "registry_refresh")


def indicators_refresh(spark: SparkSession, tables: dict[str, DataFrame], store: ReportStore,
                       baseline_professionals: int = indicators.BASELINE_PROFESSIONALS,
                       baseline_firms: int = indicators.BASELINE_FIRMS) -> DataFrame:
    """Publishes delinquency and registry growth, and their display forms (two rows each)."""
    run = new_run_id()
    p, f, d = tables["professionals"], tables["firms"], tables["debts"]
    rate = indicators.delinquency_rate(p, f, d)
    growth = indicators.registry_growth(p, f, baseline_professionals, baseline_firms)
    failures = publish_all(store, run, {"delinquency_rate": lambda: rate, "registry_growth": lambda: growth})
    if not failures:
        rate = store.current("delinquency_rate", rate.schema)
        growth = store.current("registry_growth", growth.schema)
        failures = publish_all(store, run, {
            "delinquency_rate_formatted": lambda: rate.select(
                "category", format_thousands(F.col("active_debtors")).alias("active_debtors"),
                format_thousands(F.col("active_total")).alias("active_total"),
                format_percent(F.col("percent")).alias("percent")),
            "registry_growth_formatted": lambda: growth.select(
                "category", format_thousands(F.col("baseline")).alias("baseline"),
                format_thousands(F.col("active_total")).alias("active_total"),
                format_percent(F.col("growth_percent")).alias("growth_percent")),
        })
    return _finish(store, run, failures, "indicators_refresh")


def observations_refresh(spark: SparkSession, tables: dict[str, DataFrame], store: ReportStore) -> DataFrame:
    """Publishes the observation series, the category distribution and the category totals."""
    run = new_run_id()
    obs = tables["observations"]
    failures = publish_all(store, run, {
        "observation_series": lambda: observations.observation_series(obs),
        "category_distribution": lambda: observations.category_distribution(obs),
        "category_totals": lambda: observations.category_totals(obs),
    })
    return _finish(store, run, failures, "observations_refresh")


# ---- runs over a folder of raw extracts, publishing under the shared folder -------------------

def report_store(spark: SparkSession) -> ReportStore:
    """The store of published reports, under the folder named by spark.checkpoint.dir."""
    return ReportStore(spark, job_folder(spark, "reports"))


def run_finance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, ["payments", "debts", "debit_codes"])
    return finance_refresh(spark, tables, report_store(spark))


def run_registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, ["professionals", "firms", "students", "addresses", "cases"])
    return registry_refresh(spark, tables, report_store(spark))


def run_indicators_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, ["professionals", "firms", "debts"])
    return indicators_refresh(spark, tables, report_store(spark))


def run_observations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, ["observations"])
    return observations_refresh(spark, tables, report_store(spark))
