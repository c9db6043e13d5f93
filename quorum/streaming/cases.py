"""Daily intake of administrative cases per subject, maintained from cases read as a stream.

A streaming aggregation in update mode keeps one count per (opened day, subject) in checkpointed
state; each batch upserts the changed counts, so cases opened on days already published still
update those days. No watermark: the intake of any day may still change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quorum.functions import codes
from quorum.functions.exprs import month_start
from quorum.session import reliable_checkpoint
from quorum.sources.publish import ReportStore
from quorum.sources.schemas import CASES
from quorum.streaming.payments import ROCKSDB
from quorum.streaming.sinks import already_committed, batch_mark, upsert_rows

INTAKE_TABLE = "case_intake"
INTAKE_SCHEMA = T.StructType([
    T.StructField("opened_day", T.DateType()),
    T.StructField("subject", T.StringType()),
    T.StructField("opened_count", T.LongType()),
])


def start_case_intake_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    store = ReportStore(spark, store_root)
    reader = spark.readStream.schema(CASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    intake = (reader.parquet(source_dir).where(F.col("opened_at").isNotNull())
              .select(F.to_date("opened_at").alias("opened_day"),
                      codes.case_subject(F.col("subject_code")).alias("subject"))
              .groupBy("opened_day", "subject").agg(F.count(F.lit(1)).alias("opened_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = reliable_checkpoint(batch)
        mark = batch_mark(spark, batch_id)
        if already_committed(store, INTAKE_TABLE, mark):
            return
        upsert_rows(store, INTAKE_TABLE, batch.withColumn("month", month_start(F.col("opened_day"))),
                    ["opened_day", "subject"], INTAKE_SCHEMA, "month", mark)

    writer = (intake.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def case_intake_table(spark: SparkSession, store_root: str) -> DataFrame:
    stored = T.StructType(INTAKE_SCHEMA.fields + [T.StructField("month", T.DateType())])
    return (ReportStore(spark, store_root).current(INTAKE_TABLE, stored, "month")
            .select(*[f.name for f in INTAKE_SCHEMA.fields]))
