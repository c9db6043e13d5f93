"""Validation reports: rows the other reports drop, decode to unknown labels, or count twice.

They explain differences between the published reports and the raw extracts, so a data team
can fix sources instead of reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import codes
from quorum.functions.exprs import is_nonblank, month_start, norm_id, since_filter, sum_or_zero
from quorum.plans.payments import DEFAULT_SINCE, NOTICE_FLOOR, NOTICE_SOURCE
from quorum.sources.tables import read_table

LATE_DAYS = 14


def _unknown(dictionary: str, code: Column, known: list[int], number: Column | None = None) -> Column:
    """(dictionary, raw code text, is_unknown) for one code column."""
    tested = code if number is None else number
    unknown = F.coalesce(~tested.isin(known), F.lit(True))
    return F.struct(F.lit(dictionary).alias("dictionary"), code.cast("string").alias("code"), unknown.alias("unknown"))


def unknown_code_counts(professionals: DataFrame, firms: DataFrame, cases: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rows whose code is outside its dictionary (NULL included): dictionary, code (raw text), row_count.

    Each table is scanned once: every row yields one (dictionary, code) entry per coded column.
    """
    status = codes.known_codes(codes.PROFESSIONAL_STATUS)
    entries = [
        professionals.select(F.inline(F.array(
            _unknown("professional_status", F.col("status_code"), status),
            _unknown("professional_sex", F.col("sex_code"), codes.known_codes(codes.SEX)),
            _unknown("professional_category", F.col("category_code"), codes.known_codes(codes.PROFESSIONAL_CATEGORY)),
        ))),
        firms.select(F.inline(F.array(
            _unknown("firm_status", F.col("status_code"), codes.known_codes(codes.FIRM_STATUS)),
            _unknown("firm_type", F.col("firm_type_code"), codes.known_codes(codes.FIRM_TYPE)),
        ))),
        cases.select(F.inline(F.array(
            _unknown("case_subject", F.col("subject_code"), codes.known_codes(codes.CASE_SUBJECT)),
        ))),
        addresses.select(F.inline(F.array(
            _unknown("district", F.col("district_code"), codes.known_codes(codes.DISTRICT),
                     codes.district_number(F.col("district_code"))),
        ))),
    ]
    union = entries[0]
    for e in entries[1:]:
        union = union.unionByName(e)
    return (union.where("unknown").groupBy("dictionary", "code").agg(F.count(F.lit(1)).alias("row_count")))


def orphan_addresses(addresses: DataFrame, professionals: DataFrame, firms: DataFrame) -> DataFrame:
    """Addresses whose owner matches no registrant record of its kind: kind, reg_no (normalised), row_count."""
    owners = (professionals.select(F.lit("professional").alias("kind"), norm_id(F.col("reg_no")).alias("reg_key"))
              .unionByName(firms.select(F.lit("firm").alias("kind"), norm_id(F.col("reg_no")).alias("reg_key")))
              .distinct())
    # combined per owner first, so an owner with very many address rows (or all the rows without
    # an owner) is one row in the anti join; rows without an owner never match and are kept
    keyed = (addresses.groupBy("kind", norm_id(F.col("reg_no")).alias("reg_key"))
             .agg(F.count(F.lit(1)).alias("row_count")))
    candidates = keyed.where(F.col("reg_key").isNull() | F.col("kind").isin("professional", "firm"))
    return (candidates.join(owners, ["kind", "reg_key"], "left_anti")
            .select("kind", F.col("reg_key").alias("reg_no"), "row_count"))


def cross_source_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payments found under two or more sources, all dates:
    slip_no, paid_on, amount, sources (sorted, comma-joined), row_count."""
    lines = payments.where(is_nonblank(F.col("slip_no"))).select(norm_id(F.col("slip_no")).alias("slip_no"),
                                                                  "paid_on", "amount", "source")
    return (lines.groupBy("slip_no", "paid_on", "amount")
            .agg(F.array_sort(F.collect_set("source")).alias("_sources"), F.count(F.lit(1)).alias("row_count"))
            .where(F.size("_sources") >= 2)
            .select("slip_no", "paid_on", "amount", F.array_join("_sources", ",").alias("sources"), "row_count"))


def payment_filter_summary(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Rows and money each revenue filter removes, per source: source, reason, row_count, total.

    Reasons in order: no_date, before_since, blank_slip, small_notice, repeat, kept. Repeats are
    counted from per-payment group sizes, so no window over the payments is needed, and the
    payments are scanned once.
    """
    reason = (F.when(F.col("paid_on").isNull(), F.lit("no_date"))
              .when(~since_filter(F.col("paid_on"), since), F.lit("before_since"))
              .when(~is_nonblank(F.col("slip_no")), F.lit("blank_slip"))
              .when((F.col("source") == NOTICE_SOURCE) & F.coalesce(F.col("amount") <= NOTICE_FLOOR, F.lit(True)),
                    F.lit("small_notice")))
    tagged = payments.select("source", norm_id(F.col("slip_no")).alias("slip_key"), "paid_on", "amount",
                             F.col("amount").alias("_money"), reason.alias("reason"))
    # one scan: dropped rows group per (source, reason) with the payment key blanked out, kept
    # rows group per payment key; the copies of each payment then split into kept and repeats
    dropped = F.col("reason").isNotNull()
    blank = {c: F.when(~dropped, F.col(c)) for c in ("slip_key", "paid_on", "amount")}
    groups = (tagged.withColumns(blank)
              .groupBy("source", "reason", "slip_key", "paid_on", "amount")
              .agg(F.count(F.lit(1)).alias("_rows"), F.sum("_money").alias("_sum")))
    outcome = groups.withColumn("_r", F.explode(
        F.when(F.col("reason").isNotNull(),
               F.array(F.struct(F.col("reason").alias("reason"), F.col("_rows").alias("rows"),
                                F.col("_sum").alias("money"))))
        .otherwise(F.array(
            F.struct(F.lit("kept").alias("reason"), F.lit(1).cast("bigint").alias("rows"),
                     F.col("amount").cast("decimal(38,4)").alias("money")),
            F.struct(F.lit("repeat").alias("reason"), (F.col("_rows") - 1).alias("rows"),
                     (F.col("amount") * (F.col("_rows") - 1)).cast("decimal(38,4)").alias("money"))))))
    return (outcome.where(F.col("_r.rows") > 0)
            .groupBy("source", F.col("_r.reason").alias("reason"))
            .agg(F.sum("_r.rows").cast("bigint").alias("row_count"), sum_or_zero(F.col("_r.money")).alias("total")))


def late_payment_arrivals(payments: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Arrival lag per (source, payment month): source, month, row_count, late_count, max_lag_days."""
    lag = F.datediff(F.to_date("recorded_at"), F.to_date("paid_on"))
    return (payments.where(F.col("paid_on").isNotNull())
            .select("source", month_start(F.col("paid_on")).alias("month"), lag.alias("lag"))
            .groupBy("source", "month")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col("lag") > late_days, F.lit(1)))
                 .alias("late_count"), F.max("lag").cast("int").alias("max_lag_days")))


# ---- runs over a folder of raw extracts -------------------------------------------------------

def run_unknown_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_code_counts(*(read_table(spark, data_dir, t) for t in ("professionals", "firms", "cases",
                                                                           "addresses")))


def run_orphan_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_addresses(*(read_table(spark, data_dir, t) for t in ("addresses", "professionals", "firms")))


def run_cross_source_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_source_duplicate_payments(read_table(spark, data_dir, "payments"))


def run_payment_filter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_filter_summary(read_table(spark, data_dir, "payments"))


def run_late_payment_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_payment_arrivals(read_table(spark, data_dir, "payments"))


# ---- reference SQL (DuckDB, over views named after the raw tables) -------------------------

def _codes(mapping) -> str:
    return ", ".join(str(c) for c in codes.known_codes(mapping))


UNKNOWN_CODE_COUNTS_SQL = f"""
SELECT dictionary, code, count(*) AS row_count FROM (
  SELECT 'professional_status' AS dictionary, CAST(status_code AS VARCHAR) AS code FROM professionals
   WHERE status_code IS NULL OR status_code NOT IN ({_codes(codes.PROFESSIONAL_STATUS)})
  UNION ALL SELECT 'professional_sex', CAST(sex_code AS VARCHAR) FROM professionals
   WHERE sex_code IS NULL OR sex_code NOT IN (1, 2)
  UNION ALL SELECT 'professional_category', CAST(category_code AS VARCHAR) FROM professionals
   WHERE category_code IS NULL OR category_code NOT IN (1, 2)
  UNION ALL SELECT 'firm_status', CAST(status_code AS VARCHAR) FROM firms
   WHERE status_code IS NULL OR status_code NOT IN ({_codes(codes.FIRM_STATUS)})
  UNION ALL SELECT 'firm_type', CAST(firm_type_code AS VARCHAR) FROM firms
   WHERE firm_type_code IS NULL OR firm_type_code NOT IN ({_codes(codes.FIRM_TYPE)})
  UNION ALL SELECT 'case_subject', CAST(subject_code AS VARCHAR) FROM cases
   WHERE subject_code IS NULL OR subject_code NOT IN ({_codes(codes.CASE_SUBJECT)})
  UNION ALL SELECT 'district', district_code FROM addresses
   WHERE TRY_CAST(trim(district_code) AS INTEGER) IS NULL
      OR TRY_CAST(trim(district_code) AS INTEGER) NOT IN ({_codes(codes.DISTRICT)})
) GROUP BY 1, 2
"""

ORPHAN_ADDRESSES_SQL = """
SELECT kind, upper(rtrim(reg_no)) AS reg_no, count(*) AS row_count FROM addresses a
WHERE a.reg_no IS NULL
   OR (a.kind = 'professional' AND NOT EXISTS (SELECT 1 FROM professionals p
                                               WHERE upper(rtrim(p.reg_no)) = upper(rtrim(a.reg_no))))
   OR (a.kind = 'firm' AND NOT EXISTS (SELECT 1 FROM firms f WHERE upper(rtrim(f.reg_no)) = upper(rtrim(a.reg_no))))
GROUP BY 1, 2
"""

CROSS_SOURCE_DUPLICATE_PAYMENTS_SQL = """
SELECT upper(rtrim(slip_no)) AS slip_no, paid_on, amount,
       string_agg(DISTINCT source, ',' ORDER BY source) AS sources, count(*) AS row_count
FROM payments WHERE slip_no IS NOT NULL AND trim(slip_no) <> ''
GROUP BY 1, 2, 3 HAVING count(DISTINCT source) >= 2
"""

PAYMENT_FILTER_SUMMARY_SQL = """
WITH t AS (
  SELECT source, upper(rtrim(slip_no)) AS k, paid_on, amount,
         CASE WHEN paid_on IS NULL THEN 'no_date'
              WHEN paid_on < TIMESTAMP '2020-01-01' THEN 'before_since'
              WHEN slip_no IS NULL OR trim(slip_no) = '' THEN 'blank_slip'
              WHEN source = 'h05' AND (amount IS NULL OR amount <= 1) THEN 'small_notice' END AS reason
  FROM payments),
r AS (SELECT source, amount,
             CASE WHEN row_number() OVER (PARTITION BY source, k, paid_on, amount) = 1 THEN 'kept' ELSE 'repeat' END
               AS reason
      FROM t WHERE reason IS NULL
      UNION ALL SELECT source, amount, reason FROM t WHERE reason IS NOT NULL)
SELECT source, reason, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM r GROUP BY 1, 2
"""

LATE_PAYMENT_ARRIVALS_SQL = """
SELECT source, CAST(date_trunc('month', paid_on) AS DATE) AS month, count(*) AS row_count,
       count(*) FILTER (WHERE datediff('day', CAST(paid_on AS DATE), CAST(recorded_at AS DATE)) > 14) AS late_count,
       CAST(max(datediff('day', CAST(paid_on AS DATE), CAST(recorded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM payments WHERE paid_on IS NOT NULL GROUP BY 1, 2
"""
