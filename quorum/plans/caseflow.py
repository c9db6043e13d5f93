"""How administrative cases move: time to resolution, the backlog month by month, and where they wait.

A case opens when it is entered. A movement to a closing state closes an open case, and any other
movement reopens a closed one. Movements without a time or before the entry are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.functions import codes
from quorum.functions.exprs import is_flag, month_start
from quorum.plans.registry import CASE_TYPE
from quorum.plans.sqltext import case_sql
from quorum.sources.tables import read_tables

# Granted, refused, archived.
CLOSING_STATES = (3010, 3040, 3999)


def entered_cases(cases: DataFrame) -> DataFrame:
    """Administrative cases with an entry date: case_id, subject, opened_at."""
    return (cases.where(is_flag(F.col("case_type"), CASE_TYPE) & F.col("opened_at").isNotNull())
            .select("case_id", codes.case_subject(F.col("subject_code")).alias("subject"), "opened_at"))


def is_closing() -> Column:
    return F.coalesce(F.col("state_code").isin(*CLOSING_STATES), F.lit(False))


def state_changes(cases: DataFrame, case_movements: DataFrame) -> DataFrame:
    """Movements that closed or reopened a case: case_id, subject, opened_at, moved_at, movement_id, closes."""
    moves = (entered_cases(cases).join(case_movements.select("case_id", "moved_at", "movement_id", is_closing().alias("closes")), "case_id")
             .where(F.col("moved_at") >= F.col("opened_at")))
    history = Window.partitionBy("case_id").orderBy("moved_at", "movement_id")
    return moves.withColumn("closed_before", F.lag("closes", 1, False).over(history)).where("closes != closed_before").drop("closed_before")


def case_resolution_time(cases: DataFrame, case_movements: DataFrame) -> DataFrame:
    """Days from entry to resolution: subject, opened_year, case_count, resolved_count, mean_days, median_days.

    A case is resolved if it was closed last; reopened cases count from entry to their last closing.
    """
    last = (state_changes(cases, case_movements).groupBy("case_id").agg(F.max(F.struct("moved_at", "movement_id", "closes")).alias("last"))
            .where("last.closes").select("case_id", F.col("last.moved_at").alias("resolved_at")))
    days = F.datediff(F.to_date("resolved_at"), F.to_date("opened_at"))
    return (entered_cases(cases).join(last, "case_id", "left").withColumn("days", days)
            .groupBy("subject", F.year("opened_at").cast("int").alias("opened_year"))
            .agg(F.count(F.lit(1)).alias("case_count"), F.count("days").alias("resolved_count"),
                 F.avg("days").alias("mean_days"), F.median("days").alias("median_days")))


def case_backlog_by_month(cases: DataFrame, case_movements: DataFrame) -> DataFrame:
    """Cases opened, closed, reopened and left open per month: subject, month, opened, closed, reopened, open_at_end."""
    entries = entered_cases(cases).select("subject", month_start(F.col("opened_at")).alias("month"), F.lit("opened").alias("change"))
    moves = state_changes(cases, case_movements).select("subject", month_start(F.col("moved_at")).alias("month"),
                                                        F.when(F.col("closes"), "closed").otherwise("reopened").alias("change"))
    months = entries.unionByName(moves).groupBy("subject", "month").agg(
        *[F.count(F.when(F.col("change") == c, 1)).alias(c) for c in ("opened", "closed", "reopened")])
    so_far = Window.partitionBy("subject").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("open_at_end", F.sum(F.expr("opened + reopened - closed")).over(so_far))


def case_waiting_times(cases: DataFrame, case_movements: DataFrame) -> DataFrame:
    """How long cases stay at each location and in each state, and how many wait there now.

    A stay lasts until the case moves to another location or state; time spent closed is none.
    Returns location_code, state_code, ended_count, mean_days, median_days, waiting_count and
    waiting_since, the day on which the longest of the stays still going on began.
    """
    moves = (entered_cases(cases).join(case_movements, "case_id").where(F.col("moved_at") >= F.col("opened_at"))
             .withColumn("place", F.struct("location_code", "state_code")))
    history = Window.partitionBy("case_id").orderBy("moved_at", "movement_id")
    stays = (moves.withColumn("place_before", F.lag("place").over(history)).where(~F.col("place").eqNullSafe(F.col("place_before")))
             .withColumn("left_at", F.lead("moved_at").over(history)).where(~is_closing()))
    days = F.datediff(F.to_date("left_at"), F.to_date("moved_at"))
    waits = F.col("left_at").isNull()
    return (stays.withColumn("days", days).groupBy("location_code", "state_code")
            .agg(F.count("days").alias("ended_count"), F.avg("days").alias("mean_days"), F.median("days").alias("median_days"),
                 F.count_if(waits).alias("waiting_count"), F.min(F.when(waits, F.to_date("moved_at"))).alias("waiting_since")))


# ---- runs over a folder of raw extracts -------------------------------------------------------

def run_case_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_resolution_time(**read_tables(spark, data_dir, ["cases", "case_movements"]))


def run_case_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_backlog_by_month(**read_tables(spark, data_dir, ["cases", "case_movements"]))


def run_case_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_waiting_times(**read_tables(spark, data_dir, ["cases", "case_movements"]))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

_MOVES = f"""
c AS (SELECT case_id, {case_sql('subject_code', codes.CASE_SUBJECT, codes.UNKNOWN_SUBJECT)} AS subject, opened_at FROM cases WHERE upper(rtrim(case_type)) = 'ADM' AND opened_at IS NOT NULL),
m AS (SELECT c.*, moved_at, movement_id, coalesce(state_code IN (3010, 3040, 3999), false) AS closing
      FROM c JOIN case_movements v ON v.case_id = c.case_id AND moved_at >= opened_at)
"""

CASE_RESOLUTION_TIME_SQL = f"""
WITH {_MOVES},
o AS (SELECT case_id, max((moved_at, movement_id)) AS last_open FROM m WHERE NOT closing GROUP BY 1),
r AS (SELECT m.case_id, min(moved_at) AS resolved_at FROM m LEFT JOIN o ON o.case_id = m.case_id
      WHERE closing AND (last_open IS NULL OR (moved_at, movement_id) > last_open) GROUP BY 1),
d AS (SELECT subject, CAST(year(opened_at) AS INTEGER) AS opened_year, date_diff('day', CAST(opened_at AS DATE), CAST(resolved_at AS DATE)) AS days
      FROM c LEFT JOIN r ON r.case_id = c.case_id)
SELECT subject, opened_year, count(*) AS case_count, count(days) AS resolved_count, avg(days) AS mean_days, CAST(median(days) AS DOUBLE) AS median_days
FROM d GROUP BY 1, 2
"""

CASE_BACKLOG_BY_MONTH_SQL = f"""
WITH {_MOVES},
s AS (SELECT *, coalesce(lag(closing) OVER (PARTITION BY case_id ORDER BY moved_at, movement_id), false) AS before FROM m),
e AS (SELECT subject, opened_at AS changed_at, 1 AS o, 0 AS c, 0 AS r FROM c
      UNION ALL SELECT subject, moved_at, 0, CAST(closing AS INTEGER), CAST(before AS INTEGER) FROM s WHERE closing <> before),
g AS (SELECT subject, CAST(date_trunc('month', changed_at) AS DATE) AS month, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed,
             CAST(sum(r) AS BIGINT) AS reopened FROM e GROUP BY 1, 2)
SELECT *, CAST(sum(opened + reopened - closed) OVER (PARTITION BY subject ORDER BY month) AS BIGINT) AS open_at_end FROM g
"""

CASE_WAITING_TIMES_SQL = """
WITH m AS (SELECT v.case_id, moved_at, movement_id, v.location_code, v.state_code,
                  row_number() OVER (PARTITION BY v.case_id ORDER BY moved_at, movement_id) AS n
           FROM cases c JOIN case_movements v ON v.case_id = c.case_id AND moved_at >= opened_at WHERE upper(rtrim(case_type)) = 'ADM'),
s AS (SELECT m.* FROM m LEFT JOIN m b ON b.case_id = m.case_id AND b.n = m.n - 1
      WHERE b.n IS NULL OR b.location_code IS DISTINCT FROM m.location_code OR b.state_code IS DISTINCT FROM m.state_code),
d AS (SELECT location_code, state_code, CAST(moved_at AS DATE) AS since,
             CAST((SELECT min_by(e.moved_at, e.n) FROM s e WHERE e.case_id = s.case_id AND e.n > s.n) AS DATE) AS until FROM s)
SELECT location_code, state_code, count(until) AS ended_count, avg(until - since) AS mean_days, CAST(median(until - since) AS DOUBLE) AS median_days,
       count(*) FILTER (WHERE until IS NULL) AS waiting_count, min(since) FILTER (WHERE until IS NULL) AS waiting_since
FROM d WHERE coalesce(state_code NOT IN (3010, 3040, 3999), true) GROUP BY 1, 2
"""
