"""Exactly-once table sinks for ``foreachBatch``.

A micro-batch may be replayed after a failure (Spark re-runs the last batch whose commit it did
not record). Every sink here commits its table in a ``ReportStore`` with a mark that names the query and
the batch, and skips a batch that is not above the last committed one, so a replay changes nothing.
A query with a new checkpoint starts at batch 0 again, so it may not write to an existing table.
A batch must be written before that check: only its evaluation commits the operator state.
Tables are versioned per partition (month), so a batch rewrites only the months it touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.functions.exprs import month_start
from quorum.plans.merge import DAILY_STORED_SCHEMA, touched_parts
from quorum.session import new_run_id
from quorum.sources.publish import ReportStore, Version


def batch_mark(spark: SparkSession, batch_id: int) -> str:
    """The running query's id, which its checkpoint keeps over restarts, and the batch id."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}:{batch_id}"


def already_committed(store: ReportStore, table: str, mark: str) -> bool:
    last = store.snapshot().marks.get(table)
    if last is None:
        return False
    (last_query, last_batch), (query, batch) = (m.rpartition(":")[::2] for m in (last, mark))
    if last_query != query:
        raise RuntimeError(f"{table} in {store.root} was written with another checkpoint; continue with that one or take a new store")
    return int(last_batch) >= int(batch)


def upsert_rows(store: ReportStore, table: str, batch: DataFrame, keys: list[str], schema: T.StructType,
                partition_by: str, mark: str, along: Sequence[Version] = ()) -> None:
    """Replaces the rows of ``keys`` present in ``batch`` (NULL key values match each other).

    ``batch`` has the columns of ``schema`` plus ``partition_by``; only touched partitions are
    read and republished. The written versions in ``along`` are committed in the same step.
    """
    stored_schema, snapshot = T.StructType(schema.fields + [T.StructField(partition_by, T.DateType())]), store.snapshot()
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])
    current = store.current(table, stored_schema, partition_by, touched_parts(batch, partition_by), snapshot)
    kept = current.alias("old").join(batch.alias("new"), cond, "left_anti")
    merged = kept.unionByName(batch.select(*[f.name for f in stored_schema.fields]))
    store.commit([store.write(table, merged, new_run_id(), partition_by, mark), *along], snapshot)


def add_totals(store: ReportStore, table: str, delta: DataFrame, mark: str) -> None:
    """Adds increments (paid_on, delta) to a table of daily totals, rewriting only the months they fall in."""
    delta, snapshot = delta.withColumn("month", month_start(F.col("paid_on"))), store.snapshot()
    current = store.current(table, DAILY_STORED_SCHEMA, "month", touched_parts(delta, "month"), snapshot)
    total = F.coalesce("total", F.lit(0)) + F.coalesce("delta", F.lit(0))
    merged = current.join(delta, ["month", "paid_on"], "full").select("paid_on", total.cast("decimal(29,4)").alias("total"), "month")
    store.publish(table, merged, new_run_id(), partition_by="month", mark=mark, based_on=snapshot)
