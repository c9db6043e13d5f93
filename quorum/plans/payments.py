"""The kept payments behind every revenue report.

A payment line counts when it is dated on or after ``since``, carries a slip number that is not
blank, and, for bank notices (source h05), has an amount above 1. Within one source, lines equal
in (source, slip number with trailing blanks removed and upper-cased, paid_on, amount) are one
payment, NULL equal to NULL; the same payment under two sources counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.functions.exprs import is_nonblank, month_start, norm_id, since_filter

DEFAULT_SINCE = "2020-01-01"
NOTICE_SOURCE = "h05"
NOTICE_FLOOR = 1
DEDUP_KEY = ["source", "slip_key", "paid_on", "amount"]


def is_kept(since: str | dt.date | None = DEFAULT_SINCE) -> Column:
    """The date, slip and notice-amount filters; without ``since``, payments of any date pass.

    The date and amount predicates stay on bare columns so they reach the Parquet scan.
    """
    keep = (is_nonblank(F.col("slip_no"))
            & ((F.col("source") != F.lit(NOTICE_SOURCE)) | (F.col("amount") > F.lit(NOTICE_FLOOR))))
    return keep if since is None else since_filter(F.col("paid_on"), since) & keep


def kept_lines(payments: DataFrame, since: str | dt.date | None = DEFAULT_SINCE) -> DataFrame:
    """Payment lines passing the filters (repeats still present)."""
    return payments.where(is_kept(since)).select("source", norm_id(F.col("slip_no")).alias("slip_key"),
                                                 "paid_on", "amount", "reg_no")


def distinct_payments(payments: DataFrame, since: str | dt.date | None = DEFAULT_SINCE) -> DataFrame:
    """One row per payment within a source: (source, slip_key, paid_on, amount).

    One shuffle on the four-column key; keys are high-cardinality, so it spreads evenly.
    """
    return kept_lines(payments, since).select(*DEDUP_KEY).distinct()


def with_periods(df: DataFrame, ts: str = "paid_on") -> DataFrame:
    """Adds year (int) and month (first day, date) of a timestamp column."""
    return df.withColumns({"year": F.year(ts).cast("int"), "month": month_start(F.col(ts))})


# DuckDB text of the same rows, used as a shared CTE by the reference SQL of the revenue reports.
KEPT_PAYMENTS_SQL = """
SELECT DISTINCT source, upper(rtrim(slip_no)) AS slip_key, paid_on, amount
FROM payments
WHERE paid_on >= TIMESTAMP '2020-01-01'
  AND slip_no IS NOT NULL AND trim(slip_no) <> ''
  AND (source <> 'h05' OR amount > 1)
"""
