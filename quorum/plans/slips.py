"""What payment slips bring in: the part of each billed debt that is covered, and how fast money arrives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.functions.exprs import date_lit, is_nonblank, month_start, norm_id, sum_or_zero
from quorum.operators.running import blocked_running_sum
from quorum.plans.billing import SLIP_RECONCILIATION_SQL
from quorum.plans.payments import distinct_payments
from quorum.session import reliable_checkpoint
from quorum.sources.tables import read_tables

# Lines of one slip and due date are summed in runs of this many ids.
ID_RUN = 1 << 20


def billed_debt_balances(debt_slips: DataFrame, payments: DataFrame) -> DataFrame:
    """What is still owed on every slip line: line_id, slip_no, applied, still_open.

    The money paid on a slip covers its lines by due date, then id, each up to its amount; what is
    left over stays unused. Lines without a slip number or a positive amount take nothing.
    ``still_open`` is NULL where the amount is. A slip may have any number of lines.
    """
    slip_key = F.when(is_nonblank(F.col("slip_no")), norm_id(F.col("slip_no")))
    claim = F.when(slip_key.isNotNull() & (F.col("amount") > 0), F.col("amount"))
    lines = debt_slips.select("line_id", "slip_no", "due_on", "amount", slip_key.alias("slip_key"), claim.alias("claim"),
                              F.floor(F.col("line_id") / ID_RUN).alias("id_run"))
    lines = blocked_running_sum(lines, ["slip_key"], ["due_on"], ["id_run"], [F.col("line_id").asc()], "claim", "claimed", "decimal(38,4)")
    paid = distinct_payments(payments, since=None).groupBy("slip_key").agg(sum_or_zero("amount").alias("paid"))
    left = F.col("paid") - (F.col("claimed") - F.col("claim"))  # when it is this line's turn
    applied = F.coalesce(F.greatest(F.when(F.col("claim").isNotNull() & left.isNotNull(), F.least("claim", left)), F.lit(0)), F.lit(0)).cast("decimal(19,4)")
    return (lines.join(paid, "slip_key", "left").withColumn("applied", applied)
            .select("line_id", "slip_no", "applied", (F.col("amount") - F.col("applied")).cast("decimal(19,4)").alias("still_open")))


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def slip_collection_curve(debt_slips: DataFrame, payments: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """The share of the money billed in each month that came in after 0, 1, 2, ... further months.

    Returns issued_month, months_after, billed, received, received_to_date and share, with a row
    for every month up to ``as_of``. A slip counts in the month of its earliest line; payments
    before that month count as 0 months after it. ``share`` is NULL where nothing was billed.
    """
    today = F.current_date() if as_of is None else date_lit(as_of)
    slips = (debt_slips.where(is_nonblank(F.col("slip_no"))).groupBy(norm_id(F.col("slip_no")).alias("slip_key"))
             .agg(F.min("issued_on").alias("issued_on"), sum_or_zero("amount").alias("billed")).where(F.col("issued_on") <= today))
    slips = reliable_checkpoint(slips.select("slip_key", month_start(F.col("issued_on")).alias("issued_month"), "billed"))
    known = payments.where(F.col("paid_on") < F.date_add(today, 1).cast("timestamp_ntz"))
    monthly = distinct_payments(known, since=None).groupBy("slip_key", month_start(F.col("paid_on")).alias("paid_month")).agg(F.sum("amount").alias("received"))
    after = F.greatest(month_number(F.col("paid_month")) - month_number(F.col("issued_month")), F.lit(0))
    received = monthly.join(slips, "slip_key").groupBy("issued_month", after.alias("months_after")).agg(F.sum("received").alias("received"))

    months = slips.groupBy("issued_month").agg(F.sum("billed").cast("decimal(38,4)").alias("billed"))
    grid = months.withColumn("months_after", F.explode(F.sequence(F.lit(0), month_number(today) - month_number(F.col("issued_month")))))
    so_far = Window.partitionBy("issued_month").orderBy("months_after").rowsBetween(Window.unboundedPreceding, 0)
    rows = (grid.join(received, ["issued_month", "months_after"], "left")
            .withColumn("received", F.coalesce("received", F.lit(0)).cast("decimal(29,4)"))
            .withColumn("received_to_date", F.sum("received").over(so_far).cast("decimal(38,4)")))
    share = F.when(F.col("billed") != 0, F.col("received_to_date").cast("double") / F.col("billed").cast("double"))
    return rows.select("issued_month", "months_after", "billed", "received", "received_to_date", share.alias("share"))


# ---- runs over a folder of raw extracts -------------------------------------------------------

def run_billed_debt_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return billed_debt_balances(**read_tables(spark, data_dir, ["debt_slips", "payments"]))


def run_slip_collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return slip_collection_curve(**read_tables(spark, data_dir, ["debt_slips", "payments"]))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

BILLED_DEBT_BALANCES_SQL = f"""
WITH l AS (SELECT line_id, l.slip_no, l.amount, greatest(coalesce(paid, 0), 0) AS paid, CASE WHEN trim(l.slip_no) <> '' AND amount > 0 THEN amount ELSE 0 END AS claim,
                  sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) OVER (PARTITION BY upper(rtrim(l.slip_no)) ORDER BY due_on NULLS LAST, line_id) AS claimed
           FROM debt_slips l LEFT JOIN ({SLIP_RECONCILIATION_SQL}) s ON s.slip_no = upper(rtrim(l.slip_no)))
SELECT line_id, slip_no, CAST(greatest(least(claim, paid - claimed + claim), 0) AS DECIMAL(19,4)) AS applied, CAST(amount - applied AS DECIMAL(19,4)) AS still_open
FROM l
"""

SLIP_COLLECTION_CURVE_SQL = """
WITH s AS (SELECT upper(rtrim(slip_no)) AS slip_no, CAST(date_trunc('month', min(issued_on)) AS DATE) AS issued_month, coalesce(sum(amount), 0) AS billed
           FROM debt_slips WHERE trim(slip_no) <> '' GROUP BY 1 HAVING min(issued_on) <= current_date),
p AS (SELECT DISTINCT source, upper(rtrim(slip_no)) AS slip_no, paid_on, amount FROM payments
      WHERE trim(slip_no) <> '' AND (source <> 'h05' OR amount > 1) AND CAST(paid_on AS DATE) <= current_date),
r AS (SELECT issued_month, greatest(date_diff('month', issued_month, CAST(paid_on AS DATE)), 0) AS months_after, sum(amount) AS received
      FROM s JOIN p ON p.slip_no = s.slip_no GROUP BY 1, 2),
g AS (SELECT issued_month, CAST(unnest(range(0, date_diff('month', issued_month, current_date) + 1)) AS INTEGER) AS months_after, billed
      FROM (SELECT issued_month, sum(billed) AS billed FROM s GROUP BY 1))
SELECT g.issued_month, g.months_after, CAST(billed AS DECIMAL(38,4)) AS billed, CAST(coalesce(received, 0) AS DECIMAL(29,4)) AS received,
       CAST(sum(coalesce(received, 0)) OVER (PARTITION BY g.issued_month ORDER BY g.months_after) AS DECIMAL(38,4)) AS received_to_date,
       CASE WHEN billed <> 0 THEN CAST(received_to_date AS DOUBLE) / CAST(billed AS DOUBLE) END AS share
FROM g LEFT JOIN r ON r.issued_month = g.issued_month AND r.months_after = g.months_after
"""
