"""Keeping the published daily revenue current as payment lines arrive.

Each run takes the lines recorded after the previous run's mark up to its own bound. For every
paid_on value among them the total is worked out anew over all lines so far, as late copies of a
payment must not count again; all other days stay as published. The daily table is versioned per
month, so untouched months are neither read nor rewritten.

The table is the one that the finance refresh publishes: a merge continues it from the refresh's
mark, and brings the monthly, annual and trend tables of the same store up to date in the same
commit. A run that stops before its commit leaves everything as it was, and the next run takes its
lines again. A run without new payments commits only its mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.functions.exprs import month_start
from quorum.plans.finance import daily_revenue
from quorum.plans.payments import DEFAULT_SINCE, kept_lines
from quorum.plans.refresh import DAILY_TABLE, revenue_tables
from quorum.session import new_run_id, reliable_checkpoint
from quorum.sources.publish import ReportStore, Snapshot, Version

DAILY_SCHEMA = T.StructType([
    T.StructField("paid_on", T.TimestampNTZType()),
    T.StructField("total", T.DecimalType(29, 4)),
])

# As stored: one partition per month of paid_on.
DAILY_STORED_SCHEMA = T.StructType(DAILY_SCHEMA.fields + [T.StructField("month", T.DateType())])


def _ntz(value: dt.datetime):
    """A zone-less timestamp literal, compared with recorded_at without any time zone shift."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def touched_parts(batch: DataFrame, partition_by: str) -> list[str | None]:
    """The partition values in a batch, as the store names them: a few months."""
    return [r[0] for r in batch.select(F.col(partition_by).cast("string")).distinct().collect()]


def merged_days(store: ReportStore, payments: DataFrame, days: DataFrame, since: str | dt.date, snapshot: Snapshot) -> tuple[DataFrame, list[str]]:
    """The months that hold one of the ``days``, with these days' totals over all ``payments``."""
    months = touched_parts(days, "month")
    first, last = dt.date.fromisoformat(min(months)), dt.date.fromisoformat(max(months))
    near = payments.where((F.col("paid_on") >= F.lit(first).cast("timestamp_ntz")) & (F.col("paid_on") < F.add_months(F.lit(last), 1).cast("timestamp_ntz")))
    totals = daily_revenue(near.join(days.select("paid_on"), "paid_on", "left_semi"), since)
    published = store.current(DAILY_TABLE, DAILY_STORED_SCHEMA, "month", months, snapshot)
    others = published.join(days.select("paid_on"), "paid_on", "left_anti")
    return others.unionByName(totals.withColumn("month", month_start(F.col("paid_on")))), months


def merge_payments(store: ReportStore, payments: DataFrame, bound: dt.datetime,
                   since: str | dt.date = DEFAULT_SINCE) -> None:
    """One run: merges the lines with previous mark < recorded_at <= bound."""
    snapshot, run_id, mark = store.snapshot(), new_run_id(), bound.isoformat()
    known = payments.where(F.col("recorded_at") <= _ntz(bound))
    previous = snapshot.marks.get(DAILY_TABLE)
    if previous is not None and dt.datetime.fromisoformat(previous) >= bound:
        return
    new = known if previous is None else known.where(F.col("recorded_at") > _ntz(dt.datetime.fromisoformat(previous)))
    days = reliable_checkpoint(kept_lines(new, since).select("paid_on", month_start(F.col("paid_on")).alias("month")).distinct())
    if days.isEmpty():
        return store.commit([Version(DAILY_TABLE, run_id, [], False, mark)], snapshot)
    merged, months = merged_days(store, known, days, since, snapshot)
    versions = [store.write(DAILY_TABLE, merged, run_id, "month", mark)]
    held = {e.table for e in snapshot.entries}
    untouched = [e.part for e in snapshot.of(DAILY_TABLE) if e.part not in months]
    daily = store.current(DAILY_TABLE, DAILY_SCHEMA, parts=untouched, snapshot=snapshot).unionByName(store.written(DAILY_TABLE, DAILY_SCHEMA, run_id))
    versions += [store.write(name, build(), run_id) for name, build in revenue_tables(daily).items() if name in held]
    store.commit(versions, snapshot)


def published_daily(store: ReportStore) -> DataFrame:
    """The published daily revenue table: paid_on, total."""
    return store.current(DAILY_TABLE, DAILY_SCHEMA)


def merge_runs(spark: SparkSession, payments: DataFrame, store_root: str, bounds: list[dt.datetime],
               since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Runs the merge once per bound, in order, and returns the published table."""
    store = ReportStore(spark, store_root)
    for bound in bounds:
        merge_payments(store, payments, bound, since)
    return published_daily(store)
