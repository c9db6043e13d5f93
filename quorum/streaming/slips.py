"""Announces payment slips as soon as arriving payments cover them.

The payments of slips that are not covered yet are kept as a table beside the announcements. Each
batch adds its lines to them; a slip whose payments known at some moment reach the billed amount is
announced, and its payments leave the table; a later reversal does not take it back. Both tables are
committed in one step, so a batch that is repeated after a failure counts once. Payment lines must
arrive in the order of ``recorded_at``, with all lines of one moment in the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quorum.functions.exprs import is_nonblank, month_start, norm_id
from quorum.plans.payments import is_kept
from quorum.session import new_run_id, reliable_checkpoint
from quorum.sources.publish import ReportStore
from quorum.streaming.payments import read_payment_stream
from quorum.streaming.sinks import already_committed, batch_mark, upsert_rows

PAID_TABLE = "slips_paid"
PAID_SCHEMA = T.StructType([
    T.StructField("slip_no", T.StringType()),
    T.StructField("billed", T.DecimalType(29, 4)),
    T.StructField("covered_at", T.TimestampNTZType()),
])
OPEN_TABLE = "open_slip_payments"
PAYMENT = ["slip_no", "source", "paid_on", "amount"]
OPEN_SCHEMA = T.StructType([
    T.StructField("slip_no", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("paid_on", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(19, 4)),
    T.StructField("recorded_at", T.TimestampNTZType()),
])


def with_coverage(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """The distinct payments of billed slips, each with its slip's billed amount and covered_at.

    A payment is known from its earliest line; covered_at is the first moment at which the payments
    known by then reach the billed amount, or NULL.
    """
    payments = lines.join(bills, "slip_no").groupBy(*PAYMENT, "billed").agg(F.min("recorded_at").alias("recorded_at"))
    slip = Window.partitionBy("slip_no")
    received = F.sum("amount").over(slip.orderBy("recorded_at"))  # payments of one moment count together
    reached = F.when(received >= F.col("billed"), F.col("recorded_at"))
    return payments.withColumn("_reached", reached).withColumn("covered_at", F.min("_reached").over(slip)).drop("_reached")


def start_slip_paid_stream(spark: SparkSession, debt_slips: DataFrame, source_dir: str, store_root: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the announcements; with ``available_now`` the query stops once the folder is consumed."""
    store = ReportStore(spark, store_root)
    bills = reliable_checkpoint(
        debt_slips.where(is_nonblank(F.col("slip_no"))).groupBy(norm_id(F.col("slip_no")).alias("slip_no"))
        .agg(F.sum("amount").cast("decimal(29,4)").alias("billed")).where("billed > 0"))
    lines = (read_payment_stream(spark, source_dir, max_files_per_trigger).where(is_kept(since=None))
             .withColumn("slip_no", norm_id(F.col("slip_no"))).select(*OPEN_SCHEMA.names))

    def publish(batch: DataFrame, batch_id: int) -> None:
        mark = batch_mark(spark, batch_id)
        if already_committed(store, PAID_TABLE, mark):
            return
        announced = slips_paid_table(spark, store_root).select("slip_no")
        known = store.current(OPEN_TABLE, OPEN_SCHEMA).unionByName(batch).join(announced, "slip_no", "left_anti")
        payments = reliable_checkpoint(with_coverage(known, bills))
        still_open = payments.where("covered_at IS NULL").select(*OPEN_SCHEMA.names)
        covered = payments.where("covered_at IS NOT NULL").select(*PAID_SCHEMA.names).distinct()
        upsert_rows(store, PAID_TABLE, covered.withColumn("covered_month", month_start(F.col("covered_at"))), ["slip_no"], PAID_SCHEMA,
                    "covered_month", mark, [store.write(OPEN_TABLE, still_open, new_run_id(), mark=mark)])

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def slips_paid_table(spark: SparkSession, store_root: str) -> DataFrame:
    """The slips announced so far: slip_no, billed, covered_at."""
    stored = T.StructType([*PAID_SCHEMA.fields, T.StructField("covered_month", T.DateType())])
    return ReportStore(spark, store_root).current(PAID_TABLE, stored, "covered_month").select(*PAID_SCHEMA.names)
