"""Streaming versions of the revenue reports, fed by payment lines as they are recorded.

The source is a folder of Parquet files of payment lines (new files are new lines); progress and
operator state are kept in a checkpoint folder, so a stopped query resumes where it stopped.

* ``daily_revenue_stream``: lines kept by the daily-revenue rules are de-duplicated with
  ``dropDuplicates`` on the payment key (no watermark: a copy arriving a year late is still
  recognised, which the revenue rules require), and each batch's new payments are added to the
  published daily totals of the months they touch.
* ``payment_dedup_stream``: one row per payment key with its first recorded_at and number of
  copies, maintained by a streaming aggregation in update mode and upserted per batch into a
  table versioned per paid month, so a batch rewrites only the months its lines fall on (months
  rather than days: a batch of late lines spans many days, and each version is a folder).

The state of both grows with the number of distinct payments, so the RocksDB state store is used
(state on local disk of executors, snapshotted to the checkpoint), not JVM heap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quorum.functions.exprs import is_nonblank, month_start, norm_id, sum_or_zero
from quorum.plans.merge import DAILY_SCHEMA
from quorum.plans.payments import DEDUP_KEY, DEFAULT_SINCE, kept_lines
from quorum.session import reliable_checkpoint
from quorum.sources.publish import ReportStore
from quorum.sources.schemas import PAYMENTS
from quorum.streaming.sinks import add_totals, already_committed, batch_mark, upsert_rows

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEDUP_TABLE = "payment_dedup"
# Not the table of the finance refresh, which a stream without its history can't continue.
DAILY_TABLE = "daily_revenue_streamed"
DEDUP_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("slip_no", T.StringType()),
    T.StructField("paid_on", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(19, 4)),
    T.StructField("first_recorded_at", T.TimestampNTZType()),
    T.StructField("copies", T.LongType()),
])


def read_payment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment lines as a stream of new Parquet files, with the declared schema."""
    reader = spark.readStream.schema(PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def start_daily_revenue_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str,
                               since: str | dt.date = DEFAULT_SINCE, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Starts the daily revenue stream; with ``available_now`` it stops once the folder is consumed."""
    _use_rocksdb(spark)
    store = ReportStore(spark, store_root)
    payments = (kept_lines(read_payment_stream(spark, source_dir, max_files_per_trigger), since)
                .select(*DEDUP_KEY).dropDuplicates(DEDUP_KEY))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = reliable_checkpoint(batch)
        mark = batch_mark(spark, batch_id)
        if already_committed(store, DAILY_TABLE, mark):
            return
        delta = batch.groupBy("paid_on").agg(sum_or_zero("amount").alias("delta"))
        add_totals(store, DAILY_TABLE, delta, mark)

    writer = payments.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_revenue_table(spark: SparkSession, store_root: str) -> DataFrame:
    """The daily totals published by the stream: paid_on, total."""
    return ReportStore(spark, store_root).current(DAILY_TABLE, DAILY_SCHEMA)


def start_payment_dedup_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Starts the distinct-payments stream (all dates, non-blank slips)."""
    _use_rocksdb(spark)
    store = ReportStore(spark, store_root)
    lines = read_payment_stream(spark, source_dir, max_files_per_trigger)
    payments = (lines.where(is_nonblank(F.col("slip_no")))
                .select("source", norm_id(F.col("slip_no")).alias("slip_no"), "paid_on", "amount", "recorded_at")
                .groupBy("source", "slip_no", "paid_on", "amount")
                .agg(F.min("recorded_at").alias("first_recorded_at"), F.count(F.lit(1)).alias("copies")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = reliable_checkpoint(batch)
        mark = batch_mark(spark, batch_id)
        if already_committed(store, DEDUP_TABLE, mark):
            return
        upsert_rows(store, DEDUP_TABLE, batch.withColumn("paid_month", month_start(F.col("paid_on"))),
                    ["source", "slip_no", "paid_on", "amount"], DEDUP_SCHEMA, "paid_month", mark)

    writer = (payments.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def payment_dedup_table(spark: SparkSession, store_root: str) -> DataFrame:
    stored = T.StructType(DEDUP_SCHEMA.fields + [T.StructField("paid_month", T.DateType())])
    return (ReportStore(spark, store_root).current(DEDUP_TABLE, stored, "paid_month")
            .select(*[f.name for f in DEDUP_SCHEMA.fields]))
