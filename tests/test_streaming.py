"""Streaming jobs: replayed micro-batches change nothing; a restarted query resumes from its checkpoint."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T
from quorum.sources.schemas import CASES, PAYMENTS
from quorum.streaming import cases as case_streams
from quorum.streaming import payments as payment_streams
from quorum.streaming.payments import DEDUP_SCHEMA

STORED = T.StructType(DEDUP_SCHEMA.fields + [T.StructField("paid_month", T.DateType())])


def _write_piece(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/piece_{i:03d}")


def test_daily_revenue_stream_resumes_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="run-")
    source, store_root, checkpoint = f"{work}/source", f"{work}/store", f"{work}/checkpoint"
    day = dt.datetime(2024, 3, 1)
    # made-up payment lines; the second piece repeats a payment of the first, late and re-typed
    first = [("A1", "h03", day, D("10"), None, dt.datetime(2024, 3, 2)),
             ("A2", "h04", day, D("5"), None, dt.datetime(2024, 3, 2))]
    second = [("a1 ", "h03", day, D("10"), None, dt.datetime(2025, 1, 2)),
              ("A1", "h04", day, D("10"), None, dt.datetime(2025, 1, 2)),
              ("AV9", "h05", day, D("0.50"), None, dt.datetime(2025, 1, 2))]
    _write_piece(spark, first, PAYMENTS, source, 0)
    payment_streams.start_daily_revenue_stream(spark, f"{source}/*", store_root, checkpoint,
                                               max_files_per_trigger=1).awaitTermination()
    assert [r["total"] for r in payment_streams.daily_revenue_table(spark, store_root).collect()] == [D("15")]
    _write_piece(spark, second, PAYMENTS, source, 1)
    payment_streams.start_daily_revenue_stream(spark, f"{source}/*", store_root, checkpoint,
                                               max_files_per_trigger=1).awaitTermination()
    assert [r["total"] for r in payment_streams.daily_revenue_table(spark, store_root).collect()] == [D("25")]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        payment_streams.start_daily_revenue_stream(spark, f"{source}/*", store_root, f"{work}/other").awaitTermination()


def test_case_intake_updates_days_already_published(spark):
    work = tempfile.mkdtemp(prefix="run-")
    source, store_root, checkpoint = f"{work}/source", f"{work}/store", f"{work}/checkpoint"
    opened = dt.datetime(2024, 5, 2, 9, 0)
    # made-up cases arriving out of order in two pieces
    _write_piece(spark, [(1, 3001, opened, "ADM", 7, 3001, None), (2, 4444, None, "ADM", 7, 3001, None)],
                 CASES, source, 0)
    _write_piece(spark, [(3, 3001, opened, "FIS", 1, 9, None), (4, None, opened, None, None, None, None)],
                 CASES, source, 1)
    case_streams.start_case_intake_stream(spark, f"{source}/*", store_root, checkpoint,
                                          max_files_per_trigger=1).awaitTermination()
    got = {(r["opened_day"], r["subject"]): r["opened_count"]
           for r in case_streams.case_intake_table(spark, store_root).collect()}
    assert got == {(dt.date(2024, 5, 2), "REGISTRO DEFINITIVO ORIGINÁRIO - PF"): 2,
                   (dt.date(2024, 5, 2), "Assunto Desconhecido"): 1}
