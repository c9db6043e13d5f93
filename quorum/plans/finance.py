"""Revenue reports: daily, monthly, annual, per source, cumulative, year-on-year and trends.

Each report is a function of DataFrames returning a typed DataFrame; ``run_*`` functions read the
raw tables from a folder of Parquet extracts and call them. Money stays decimal until it is
scaled to millions or fitted, so sums are exact whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.functions.display import format_month
from quorum.functions.exprs import month_start, percent_growth, sum_or_zero, to_millions
from quorum.operators.quantiles import box_summary
from quorum.operators.trend import fit_trend
from quorum.plans.payments import (
    DEDUP_KEY,
    DEFAULT_SINCE,
    KEPT_PAYMENTS_SQL,
    distinct_payments,
    kept_lines,
    with_periods,
)
from quorum.plans.sqltext import box_plot_sql
from quorum.session import reliable_checkpoint
from quorum.sources.tables import read_table


def daily_revenue(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Revenue per distinct paid_on value (time of day kept): paid_on, total."""
    return (distinct_payments(payments, since)
            .groupBy("paid_on").agg(sum_or_zero("amount").alias("total")))


def monthly_totals(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Unscaled revenue per calendar month: year, month, total (decimal)."""
    return (with_periods(distinct_payments(payments, since))
            .groupBy("year", "month").agg(sum_or_zero("amount").alias("total")))


def monthly_revenue(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Revenue per month for every year, in millions rounded half to even: year, month, total_millions."""
    return monthly_totals(payments, since).select("year", "month", to_millions(F.col("total")).alias("total_millions"))


def monthly_revenue_formatted(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Display form: year, month_label (MM/yyyy), total_millions."""
    return monthly_revenue(payments, since).select("year", format_month(F.col("month")).alias("month_label"),
                                                   "total_millions")


def annual_revenue(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Revenue per calendar year, each year on its own (not cumulative): year, total."""
    return (with_periods(distinct_payments(payments, since))
            .groupBy("year").agg(sum_or_zero("amount").alias("total")))


def revenue_by_source_month(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Kept payment count and revenue per (source, month)."""
    return (with_periods(distinct_payments(payments, since))
            .groupBy("source", "month")
            .agg(F.count(F.lit(1)).alias("payment_count"), sum_or_zero("amount").alias("total")))


def cumulative_revenue(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Daily revenue with a running total restarting each calendar year: day, total, running_total.

    The window runs over the per-day table (at most 366 rows per year), never over payments.
    """
    days = (distinct_payments(payments, since).withColumn("day", F.to_date("paid_on"))
            .groupBy("day").agg(sum_or_zero("amount").alias("total")))
    year = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", "total", F.sum("total").over(year).cast("decimal(38,4)").alias("running_total"))


def revenue_yoy_growth(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Month total against the same month a year earlier: month, total, prior_total, growth_percent.

    The prior month is found with a range window exactly twelve months back over the month table
    itself (a few rows per year), so payments are read once and months without payments stay gaps.
    """
    months = monthly_totals(payments, since).select("month", "total")
    index = F.year("month") * 12 + F.month("month")
    year_back = Window.orderBy(index).rangeBetween(-12, -12)
    return (months.withColumn("prior_total", F.max("total").over(year_back))
            .select("month", "total", "prior_total",
                    percent_growth(F.col("total"), F.col("prior_total")).alias("growth_percent")))


def revenue_trend(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE, degree: int = 3,
                  horizon: int = 8) -> DataFrame:
    """Polynomial trend of the latest year's monthly revenue plus ``horizon`` flagged forecasts.

    Returns x, month, total, trend, is_forecast. Months without payments are skipped, so x is the
    position among the months present.
    """
    months = latest_year(monthly_totals(payments, latest_year_start(payments, since, [])), [])
    return fit_trend(months.select("month", "total"), [], "month", "total", degree, horizon).select(
        "x", "month", "total", "trend", "is_forecast")


def latest_year_start(payments: DataFrame, since: str | dt.date, keys: list[str]) -> str | dt.date:
    """1 January of the latest year with kept payments, or of the earliest such year among the series.

    One small aggregate over two columns, so that only these years are de-duplicated.
    """
    latest = kept_lines(payments, since).groupBy(*keys).agg(F.max("paid_on").alias("latest"))
    first = latest.agg(F.year(F.min("latest"))).first()[0]
    return since if first is None else max(str(since), f"{first:04d}-01-01")


def latest_year(months: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest year of each series (keys) in a month table.

    A window over the month table itself: at most a dozen rows per year and series, so the
    latest year is found without joining the table with its own aggregate.
    """
    top = F.max("year").over(Window.partitionBy(*keys))
    return months.withColumn("_latest", top).where(F.col("year") == F.col("_latest")).drop("_latest")


def revenue_trend_by_year(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE, degree: int = 3) -> DataFrame:
    """The trend fitted separately to every year's months in one job: year, month, x, total, trend."""
    months = monthly_totals(payments, since).select("year", "month", "total")
    return fit_trend(months, ["year"], "month", "total", degree, 0).select("year", "month", "x", "total", "trend")


def revenue_forecast_by_source(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE, degree: int = 3,
                               horizon: int = 8) -> DataFrame:
    """Per source, the trend of its latest year's months plus forecasts:
    source, x, month, total, trend, is_forecast."""
    months = (with_periods(distinct_payments(payments, latest_year_start(payments, since, ["source"])))
              .groupBy("source", "year", "month").agg(sum_or_zero("amount").alias("total")))
    series = latest_year(months, ["source"]).select("source", "month", "total")
    return fit_trend(series, ["source"], "month", "total", degree, horizon).select(
        "source", "x", "month", "total", "trend", "is_forecast")


# Payer kinds by the first letter of the registration number.
PAYER_KINDS = {"P": "professional", "F": "firm", "X": "unregistered"}


def revenue_by_payer_kind(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Kept revenue per month and payer kind (professional, firm, unregistered, unknown):
    month, payer_kind, payment_count, total.

    The payer travels with the de-duplication (the largest normalised reg_no among a payment's
    copies), so the kind costs no extra shuffle.
    """
    payer = F.upper(F.rtrim(F.col("reg_no")))
    per_payment = (kept_lines(payments, since).groupBy(*DEDUP_KEY).agg(F.max(payer).alias("_payer")))
    kind = F.lit("unknown")
    for prefix, label in reversed(list(PAYER_KINDS.items())):
        kind = F.when(F.col("_payer").startswith(prefix), F.lit(label)).otherwise(kind)
    return (per_payment.withColumn("month", month_start(F.col("paid_on")))
            .groupBy("month", kind.alias("payer_kind"))
            .agg(F.count(F.lit(1)).alias("payment_count"), sum_or_zero("amount").alias("total")))


def revenue_forecast_backtest(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE, degree: int = 3,
                              holdout: int = 3) -> DataFrame:
    """Held-out accuracy of the revenue trend: for every year, the trend is fitted without the
    year's last ``holdout`` months present and its forecasts are compared with those months.

    Returns year, month, actual, forecast (doubles) and abs_pct_error = |forecast - actual| /
    |actual| * 100 (NULL when actual is 0), one row per held-out month. As in the trend, months count
    by their position among those present, so a gap shifts none. Years with no more than ``holdout`` months give no rows.
    """
    # the month table is small and read twice below (training and held-out months): written once
    months = reliable_checkpoint(monthly_totals(payments, since).select("year", "month", "total"))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.col("month").desc()))
    ranked = months.withColumn("_from_end", rank)
    training = ranked.where(F.col("_from_end") > holdout).select("year", "month", "total")
    held_out = ranked.where(F.col("_from_end") <= holdout).select(
        "year", "month", (holdout + 1 - F.col("_from_end")).alias("_step"), F.col("total").cast("double").alias("actual"))
    step = F.row_number().over(Window.partitionBy("year").orderBy("x"))
    forecast = (fit_trend(training, ["year"], "month", "total", degree, holdout)
                .where("is_forecast").select("year", step.alias("_step"), F.col("trend").alias("forecast")))
    error = F.when(F.col("actual") != 0, F.abs(F.col("forecast") - F.col("actual")) / F.abs(F.col("actual")) * 100.0)
    return held_out.join(forecast, ["year", "_step"]).select("year", "month", "actual", "forecast",
                                                             error.alias("abs_pct_error"))


def paying_registrants_by_month(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Kept payments and distinct paying registrants per month: month, payment_count, payer_count.

    Both are distinct counts over the kept lines of one scan (distinct payment keys, distinct
    normalised reg_no); Spark expands each line once per count and combines map-side, so one very
    active payer costs one row per task, not one per payment.
    """
    lines = with_periods(kept_lines(payments, since))
    return lines.groupBy("month").agg(
        F.countDistinct(F.struct(*DEDUP_KEY)).alias("payment_count"),
        F.countDistinct(F.upper(F.rtrim("reg_no"))).alias("payer_count"))


def approx_paying_registrants_by_month(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE,
                                       rsd: float = 0.01) -> DataFrame:
    """As paying_registrants_by_month, with payer_count from a HyperLogLog++ sketch (relative sd ``rsd``);
    the payment count stays exact.

    The two counts are made apart and brought together by month: in one aggregate with the distinct
    payments, each payment would carry a sketch of its own.
    """
    payments_made = (with_periods(distinct_payments(payments, since))
                     .groupBy("month").agg(F.count(F.lit(1)).alias("payment_count")))
    payers = (with_periods(kept_lines(payments, since))
              .groupBy("month").agg(F.approx_count_distinct(F.upper(F.rtrim("reg_no")), rsd).alias("payer_count")))
    return (payments_made.unionByName(payers, allowMissingColumns=True)
            .groupBy("month").agg(F.max("payment_count").alias("payment_count"), F.max("payer_count").alias("payer_count")))


def payment_amount_distribution(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Exact box-plot statistics of kept, de-duplicated payment amounts per source.

    Amounts repeat, and telling payments apart takes a shuffle: each amount's count is written once.
    """
    amounts = distinct_payments(payments, since).groupBy("source", "amount").agg(F.count(F.lit(1)).alias("payment_count"))
    return box_summary(reliable_checkpoint(amounts), ["source"], "amount", times="payment_count")


# ---- runs over a folder of raw extracts -------------------------------------------------------

def run_payment_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_amount_distribution(read_table(spark, data_dir, "payments"))


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(read_table(spark, data_dir, "payments"))


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(read_table(spark, data_dir, "payments"))


def run_monthly_revenue_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_formatted(read_table(spark, data_dir, "payments"))


def run_annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_revenue(read_table(spark, data_dir, "payments"))


def run_revenue_by_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_source_month(read_table(spark, data_dir, "payments"))


def run_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_revenue(read_table(spark, data_dir, "payments"))


def run_revenue_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_yoy_growth(read_table(spark, data_dir, "payments"))


def run_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_trend(read_table(spark, data_dir, "payments"))


def run_revenue_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_trend_by_year(read_table(spark, data_dir, "payments"))


def run_revenue_forecast_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_forecast_by_source(read_table(spark, data_dir, "payments"))


def run_revenue_by_payer_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_payer_kind(read_table(spark, data_dir, "payments"))


def run_revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_forecast_backtest(read_table(spark, data_dir, "payments"))


def run_paying_registrants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return paying_registrants_by_month(read_table(spark, data_dir, "payments"))


def run_approx_paying_registrants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_paying_registrants_by_month(read_table(spark, data_dir, "payments"))


# ---- reference SQL (DuckDB, over views named after the raw tables) -------------------------

DAILY_REVENUE_SQL = f"""
WITH kept AS ({KEPT_PAYMENTS_SQL})
SELECT paid_on, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total FROM kept GROUP BY paid_on
"""

MONTHLY_REVENUE_SQL = f"""
WITH kept AS ({KEPT_PAYMENTS_SQL}),
m AS (SELECT CAST(year(paid_on) AS INTEGER) AS year, CAST(date_trunc('month', paid_on) AS DATE) AS month,
             coalesce(sum(amount), 0) AS total FROM kept GROUP BY 1, 2)
SELECT year, month, round_even(CAST(total AS DOUBLE) / 1000000.0 * 100, 0) / 100 AS total_millions FROM m
"""

MONTHLY_REVENUE_FORMATTED_SQL = f"""
SELECT year, strftime(month, '%m/%Y') AS month_label, total_millions FROM ({MONTHLY_REVENUE_SQL})
"""

ANNUAL_REVENUE_SQL = f"""
WITH kept AS ({KEPT_PAYMENTS_SQL})
SELECT CAST(year(paid_on) AS INTEGER) AS year, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM kept GROUP BY 1
"""

REVENUE_BY_SOURCE_MONTH_SQL = f"""
WITH kept AS ({KEPT_PAYMENTS_SQL})
SELECT source, CAST(date_trunc('month', paid_on) AS DATE) AS month, count(*) AS payment_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM kept GROUP BY 1, 2
"""

CUMULATIVE_REVENUE_SQL = f"""
WITH kept AS ({KEPT_PAYMENTS_SQL}),
d AS (SELECT CAST(paid_on AS DATE) AS day, coalesce(sum(amount), 0) AS total FROM kept GROUP BY 1)
SELECT day, CAST(total AS DECIMAL(29,4)) AS total,
       CAST(sum(total) OVER (PARTITION BY year(day) ORDER BY day) AS DECIMAL(38,4)) AS running_total
FROM d
"""

REVENUE_YOY_GROWTH_SQL = f"""
WITH kept AS ({KEPT_PAYMENTS_SQL}),
m AS (SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
      FROM kept GROUP BY 1)
SELECT a.month, a.total, b.total AS prior_total,
       CASE WHEN b.total <> 0 THEN CAST(a.total - b.total AS DOUBLE) / CAST(b.total AS DOUBLE) * 100 END AS growth_percent
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""

PAYING_REGISTRANTS_BY_MONTH_SQL = f"""
WITH kept AS ({KEPT_PAYMENTS_SQL}),
c AS (SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, count(*) AS payment_count FROM kept GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, count(DISTINCT upper(rtrim(reg_no))) AS payer_count
      FROM payments
      WHERE paid_on >= TIMESTAMP '2020-01-01' AND slip_no IS NOT NULL AND trim(slip_no) <> ''
        AND (source <> 'h05' OR amount > 1)
      GROUP BY 1)
SELECT c.month, c.payment_count, coalesce(p.payer_count, 0) AS payer_count FROM c LEFT JOIN p USING (month)
"""

PAYMENT_AMOUNT_DISTRIBUTION_SQL = box_plot_sql(f"SELECT source AS g, amount AS v FROM ({KEPT_PAYMENTS_SQL})", "source")

REVENUE_BY_PAYER_KIND_SQL = """
WITH p AS (
  SELECT source, upper(rtrim(slip_no)) AS k, paid_on, amount, max(upper(rtrim(reg_no))) AS payer
  FROM payments
  WHERE paid_on >= TIMESTAMP '2020-01-01' AND slip_no IS NOT NULL AND trim(slip_no) <> ''
    AND (source <> 'h05' OR amount > 1)
  GROUP BY 1, 2, 3, 4)
SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month,
       CASE WHEN payer LIKE 'P%' THEN 'professional' WHEN payer LIKE 'F%' THEN 'firm'
            WHEN payer LIKE 'X%' THEN 'unregistered' ELSE 'unknown' END AS payer_kind,
       count(*) AS payment_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM p GROUP BY 1, 2
"""
