"""Ingest: validate delivered extracts, quarantine unusable rows, write conformed tables.

A delivery is checked against its declared schema before anything is written; a missing column
or a different type fails the whole job. Each row then gets the first rejection reason that
applies, or none: rejected rows go to a quarantine table with their reason, the others are
conformed (ids trimmed of trailing blanks and upper-cased) and published as new versions in a
``ReportStore``, rejects and accepted rows together. Payments arrive in many deliveries, each kept
apart; debts and registry tables arrive whole and replace the previous ones. Returned plus rejected rows always equal the delivered rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.functions.exprs import month_start, norm_id, parse_iso_or_day_first
from quorum.session import job_folder, new_run_id
from quorum.sources.publish import ReportStore
from quorum.sources.schemas import ADDRESSES, DEBTS, FIRMS, PAYMENTS, PROFESSIONALS, STUDENTS
from quorum.sources.tables import check_schema, table_path

PAYMENT_SOURCES = ("h03", "h04", "h05")
DEBT_LEDGERS = ("a01", "a02", "a04", "a05")


def read_delivery(spark: SparkSession, path: str, schema, name: str) -> DataFrame:
    """Checks the delivered files' schema (a footer read) and selects the declared columns from
    that same scan, so the files are listed once."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, name)
    return df.select(*[F.col(f.name) for f in schema.fields])


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def payment_reason() -> Column:
    bad_source = F.coalesce(~F.col("source").isin(*PAYMENT_SOURCES), F.lit(True))
    return _first_reason([(bad_source, "bad_source"), (F.col("paid_on").isNull(), "no_date"),
                          (F.col("amount").isNull(), "no_amount")])


def debt_reason() -> Column:
    bad_ledger = F.coalesce(~F.col("ledger").isin(*DEBT_LEDGERS), F.lit(True))
    return _first_reason([(bad_ledger, "bad_ledger"),
                          (F.col("installment_no").isNull() | F.col("installment_count").isNull(), "no_installment")])


CONFORMED_PAYMENTS = T.StructType(PAYMENTS.fields + [T.StructField("paid_month", T.DateType())])


def delivery_id(path: str) -> str:
    """Names a delivery by its path, so that taking the same files again replaces them."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]


def ingest_payments(spark: SparkSession, delivery_path: str, out_root: str) -> DataFrame:
    """Adds one delivery to the tables ``payments`` (by paid month) and ``payments_rejected`` of ``out_root``.

    Other deliveries stay, also for the same months; taking a delivery again replaces its own rows.
    Returns the conformed rows of this delivery, read back from the written table.
    """
    raw = read_delivery(spark, delivery_path, PAYMENTS, "payments").withColumn("reason", payment_reason())
    store, run, delivery = ReportStore(spark, out_root), new_run_id(), delivery_id(delivery_path)
    conformed = (raw.where(F.col("reason").isNull())
                 .select(norm_id(F.col("slip_no")).alias("slip_no"), "source", "paid_on", "amount",
                         norm_id(F.col("reg_no")).alias("reg_no"), "recorded_at",
                         month_start(F.col("paid_on")).alias("paid_month")))
    store.commit([
        store.write("payments_rejected", raw.where(F.col("reason").isNotNull()), run, "delivery", part=delivery),
        store.write("payments", conformed, run, "delivery", part=delivery, layout="paid_month")])
    return all_payments(store, [delivery])


def all_payments(store: ReportStore, deliveries: list[str] | None = None) -> DataFrame:
    """Conformed payments of all deliveries, or of the given ones."""
    stored = T.StructType(CONFORMED_PAYMENTS.fields + [T.StructField("delivery", T.StringType())])
    return store.current("payments", stored, "delivery", deliveries).select(*PAYMENTS.names)


def ingest_debts(spark: SparkSession, delivery_path: str, out_root: str) -> DataFrame:
    """Replaces the tables ``debts`` (by ledger) and ``debts_rejected`` of ``out_root`` by this delivery.

    Returns the conformed rows, read back from the written table.
    """
    raw = read_delivery(spark, delivery_path, DEBTS, "debts").withColumn("reason", debt_reason())
    store, run = ReportStore(spark, out_root), new_run_id()
    conformed = raw.where(F.col("reason").isNull()).select(
        *[norm_id(F.col(f.name)).alias(f.name) if f.name == "reg_no" else F.col(f.name) for f in DEBTS.fields])
    store.commit([store.write("debts_rejected", raw.where(F.col("reason").isNotNull()), run),
                           store.write("debts", conformed, run, layout="ledger")])
    return store.current("debts", DEBTS)


def conform_registry(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Registry tables with normalised ids and flags and the graduation text parsed to a date."""
    p, f, s, a = tables["professionals"], tables["firms"], tables["students"], tables["addresses"]
    return {
        "professionals": p.withColumns({"reg_no": norm_id(F.col("reg_no")), "record_type": norm_id(F.col("record_type")),
                                        "full_name": F.trim(F.col("full_name"))}),
        "firms": f.withColumns({"reg_no": norm_id(F.col("reg_no")), "record_type": norm_id(F.col("record_type")),
                                "firm_name": F.trim(F.col("firm_name"))}),
        "students": s.withColumns({"student_no": norm_id(F.col("student_no")),
                                   "record_type": norm_id(F.col("record_type")),
                                   "graduated_date": parse_iso_or_day_first(F.col("graduated_on"))}),
        "addresses": a.withColumns({"reg_no": norm_id(F.col("reg_no")), "is_active": norm_id(F.col("is_active")),
                                    "is_mailing": norm_id(F.col("is_mailing")),
                                    "district_code": F.trim(F.col("district_code"))}),
    }


REGISTRY_PARTITIONS = {"professionals": "status_code", "firms": "status_code", "students": "class_code",
                       "addresses": "kind"}


def ingest_registry(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Replaces the four registry tables together by this delivery; returns table, row_count of each."""
    schemas = {"professionals": PROFESSIONALS, "firms": FIRMS, "students": STUDENTS, "addresses": ADDRESSES}
    raw = {name: read_delivery(spark, table_path(data_dir, name), schema, name) for name, schema in schemas.items()}
    store, run = ReportStore(spark, out_root), new_run_id()
    store.commit([store.write(name, df, run, layout=REGISTRY_PARTITIONS[name])
                           for name, df in conform_registry(raw).items()])
    return store.run_summary(run).withColumnRenamed("report", "table")


# ---- runs over a folder of raw extracts, writing under the shared folder ----------------------

def run_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_payments(spark, table_path(data_dir, "payments"), job_folder(spark, "conformed"))


def run_ingest_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_debts(spark, table_path(data_dir, "debts"), job_folder(spark, "conformed"))


def run_ingest_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_registry(spark, data_dir, job_folder(spark, "conformed"))
