"""Inspection observations: running level, distribution, signed totals and monthly trend per category.

Categories are compared exactly as stored (case and blanks count) and a NULL category is a
series of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions.exprs import month_start, sum_or_zero
from quorum.operators.quantiles import approx_quantiles, box_summary
from quorum.operators.running import blocked_running_sum
from quorum.operators.trend import fit_trend
from quorum.plans.sqltext import box_plot_sql
from quorum.sources.tables import read_table

# Within a day (and among undated rows) observations are split into runs of 2^20 consecutive ids,
# so a day holding a large share of a category's rows is still spread over many tasks.
ID_RUN_BITS = 20


def observation_series(observations: DataFrame) -> DataFrame:
    """Every observation with its category's running level: obs_id, observed_on, category, value, level.

    Order within a category: observed_on (NULLs last), then obs_id. Blocks are days of a category
    and sub-blocks runs of ids within a day, so the running sum never holds a whole category, or
    a whole day, in one task.
    """
    obs = (observations.select("obs_id", "observed_on", "category", "value")
           .withColumn("_id_run", F.shiftright(F.col("obs_id"), ID_RUN_BITS)))
    out = blocked_running_sum(obs, ["category"], ["observed_on"], ["_id_run"], [F.col("obs_id").asc()],
                              "value", "level")
    return out.select("obs_id", "observed_on", "category", "value", "level")


def category_distribution(observations: DataFrame) -> DataFrame:
    """Exact box-plot statistics of values per category."""
    return box_summary(observations.select("category", "value"), ["category"], "value")


def category_totals(observations: DataFrame) -> DataFrame:
    """Positive, negative and net sums per category: category, positive, negative, net."""
    v = F.col("value")
    return (observations.groupBy("category")
            .agg(sum_or_zero(F.when(v > 0, v)).alias("positive"), sum_or_zero(F.when(v < 0, v)).alias("negative"))
            .withColumn("net", (F.col("positive") + F.col("negative")).cast("decimal(29,4)")))


def observation_monthly_trend(observations: DataFrame, degree: int = 3, horizon: int = 8) -> DataFrame:
    """Trend and forecasts of each category's monthly sums:
    category, x, month, total, trend, is_forecast."""
    months = (observations.where(F.col("observed_on").isNotNull())
              .groupBy("category", month_start(F.col("observed_on")).alias("month"))
              .agg(sum_or_zero("value").alias("total")))
    return fit_trend(months, ["category"], "month", "total", degree, horizon).select(
        "category", "x", "month", "total", "trend", "is_forecast")


def approx_category_quartiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per category from mergeable sketches: category, n, q1, median, q3."""
    return approx_quantiles(observations, ["category"], "value", (0.25, 0.5, 0.75), ("q1", "median", "q3"), accuracy)


# ---- runs over a folder of raw extracts -------------------------------------------------------

def run_observation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_series(read_table(spark, data_dir, "observations"))


def run_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_distribution(read_table(spark, data_dir, "observations"))


def run_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_totals(read_table(spark, data_dir, "observations"))


def run_observation_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_monthly_trend(read_table(spark, data_dir, "observations"))


def run_approx_category_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_category_quartiles(read_table(spark, data_dir, "observations"))


# ---- reference SQL (DuckDB, over views named after the raw tables) -------------------------

OBSERVATION_SERIES_SQL = """
SELECT obs_id, observed_on, category, value,
       CAST(sum(value) OVER (PARTITION BY category ORDER BY observed_on NULLS LAST, obs_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29,4)) AS level
FROM observations
"""

CATEGORY_DISTRIBUTION_SQL = box_plot_sql("SELECT category AS g, value AS v FROM observations", "category")

CATEGORY_TOTALS_SQL = """
SELECT category,
       CAST(coalesce(sum(value) FILTER (WHERE value > 0), 0) AS DECIMAL(29,4)) AS positive,
       CAST(coalesce(sum(value) FILTER (WHERE value < 0), 0) AS DECIMAL(29,4)) AS negative,
       CAST(coalesce(sum(value) FILTER (WHERE value > 0), 0) + coalesce(sum(value) FILTER (WHERE value < 0), 0)
            AS DECIMAL(29,4)) AS net
FROM observations GROUP BY 1
"""
