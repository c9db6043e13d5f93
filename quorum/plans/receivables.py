"""Receivables and debt reports over the four debt ledgers.

Three definitions of debt are in use and must not be mixed:
* instalments: installment_no <> 0 and installment_count <> 0 (receivables schedule);
* unsplit debts: both 0 (debt stock);
* instalment-zero: installment_no = 0 only (delinquency; see ``quorum.plans.indicators``).
Mixed rows such as (0, n) or (k, 0) fall in neither of the first two. The debit-code join is an
inner join with multiplicity: a code listed twice counts its debts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.functions.display import format_thousands
from quorum.functions.exprs import date_lit, month_start, norm_id, sum_or_zero, to_millions
from quorum.operators.joins import broadcast_if_small, join_lookup
from quorum.operators.quantiles import approx_quantiles, box_summary
from quorum.plans.sqltext import box_plot_sql
from quorum.sources.tables import read_table

PROFESSIONAL_LEDGER = "a01"
FIRM_LEDGER = "a02"


def is_instalment() -> Column:
    return (F.col("installment_no") != 0) & (F.col("installment_count") != 0)


def is_unsplit() -> Column:
    return (F.col("installment_no") == 0) & (F.col("installment_count") == 0)


def instalment_rows(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """Instalment rows of every ledger with a listed debit code and a due date, with multiplicity."""
    rows = debts.where(is_instalment() & F.col("due_on").isNotNull())
    return join_lookup(rows, debit_codes.select("debit_code"), "debit_code")


def unsplit_rows(debts: DataFrame, debit_codes: DataFrame, ledgers: list[str] | None = None) -> DataFrame:
    """Unsplit debts with a listed debit code and a due date, with multiplicity."""
    cond = is_unsplit() & F.col("due_on").isNotNull()
    if ledgers is not None:
        cond = cond & F.col("ledger").isin(ledgers)
    return join_lookup(debts.where(cond), debit_codes.select("debit_code"), "debit_code")


def receivables_schedule(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """Instalment amounts due per month, past and future: month, total."""
    return (instalment_rows(debts, debit_codes).withColumn("month", month_start(F.col("due_on")))
            .groupBy("month").agg(sum_or_zero("amount").alias("total")))


def receivables_by_ledger(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """Instalment amounts due per (ledger, month): ledger, month, total, row_count."""
    return (instalment_rows(debts, debit_codes).withColumn("month", month_start(F.col("due_on")))
            .groupBy("ledger", "month")
            .agg(sum_or_zero("amount").alias("total"), F.count(F.lit(1)).alias("row_count")))


def receivables_by_debit_code(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """Instalment receivables per (debit_code, due year): debit_code, due_year, row_count, total."""
    return (instalment_rows(debts, debit_codes).withColumn("due_year", F.year("due_on").cast("int"))
            .groupBy("debit_code", "due_year")
            .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero("amount").alias("total")))


def receivables_overdue_split(debts: DataFrame, debit_codes: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Instalment receivables per ledger split at ``as_of`` (default today):
    ledger, overdue_count, overdue_total, upcoming_count, upcoming_total."""
    cut = F.current_date() if as_of is None else date_lit(as_of)
    overdue = F.col("due_on") < cut
    return (instalment_rows(debts, debit_codes).groupBy("ledger")
            .agg(F.count(F.when(overdue, F.lit(1))).alias("overdue_count"),
                 sum_or_zero(F.when(overdue, F.col("amount"))).alias("overdue_total"),
                 F.count(F.when(~overdue, F.lit(1))).alias("upcoming_count"),
                 sum_or_zero(F.when(~overdue, F.col("amount"))).alias("upcoming_total")))


# Days-overdue classes of the aging report, as (label, first day, last day); NULL last day = open-ended.
AGING_BUCKETS = [("1-30", 1, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("over_365", 366, None)]


def receivables_aging_buckets(debts: DataFrame, debit_codes: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Instalment receivables per ledger by days overdue at ``as_of`` (default today):
    ledger, bucket (upcoming, 1-30, 31-90, 91-365, over_365), row_count, total."""
    cut = F.current_date() if as_of is None else date_lit(as_of)
    overdue = F.datediff(cut, F.col("due_on"))
    bucket = F.when(overdue <= 0, F.lit("upcoming"))
    for label, first, last in AGING_BUCKETS:
        cond = overdue >= first if last is None else overdue.between(first, last)
        bucket = bucket.when(cond, F.lit(label))
    return (instalment_rows(debts, debit_codes).groupBy("ledger", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero("amount").alias("total")))


def top_debtors(debts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` registrants owing the most per ledger (all rows of the ledger, NULL ids left out):
    ledger, rank, reg_no (normalised), debt_rows, total. Ties go to the smaller reg_no.

    Totals are aggregated per (ledger, registrant) with map-side combining; the ranking window is
    limited per partition before its shuffle, so only ``top`` rows per ledger and task move.
    """
    owed = (debts.where(F.col("reg_no").isNotNull())
            .groupBy("ledger", norm_id(F.col("reg_no")).alias("reg_no"))
            .agg(F.count(F.lit(1)).alias("debt_rows"), sum_or_zero("amount").alias("total")))
    order = Window.partitionBy("ledger").orderBy(F.col("total").desc(), F.col("reg_no").asc())
    ranked = owed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("ledger", F.col("rank").cast("int").alias("rank"), "reg_no", "debt_rows", "total")


def debt_stock(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """Unsplit professional debts (ledger a01) by due year: due_year, debt_count, total, total_millions."""
    return (unsplit_rows(debts, debit_codes, [PROFESSIONAL_LEDGER])
            .groupBy(F.year("due_on").cast("int").alias("due_year"))
            .agg(F.count(F.lit(1)).alias("debt_count"), sum_or_zero("amount").alias("total"))
            .withColumn("total_millions", to_millions(F.col("total"))))


def debt_stock_enforcement(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """How much of the professional debt stock is under court collection, per due year:
    due_year, debt_count, enforced_count, total, enforced_total, enforced_percent (of the total).

    Same rows as the debt stock (ledger a01, unsplit, listed debit code with multiplicity, dated).
    """
    enforced = F.col("enforced_on").isNotNull()
    return (unsplit_rows(debts, debit_codes, [PROFESSIONAL_LEDGER])
            .groupBy(F.year("due_on").cast("int").alias("due_year"))
            .agg(F.count(F.lit(1)).alias("debt_count"), F.count(F.when(enforced, F.lit(1))).alias("enforced_count"),
                 sum_or_zero("amount").alias("total"), sum_or_zero(F.when(enforced, F.col("amount")))
                 .alias("enforced_total"))
            .withColumn("enforced_percent",
                        F.when(F.col("total") != 0, F.col("enforced_total").cast("double")
                               / F.col("total").cast("double") * 100.0)))


def debt_stock_formatted(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """Display form of the debt stock: due_year text, debt_count with dot separators, total_millions."""
    return debt_stock(debts, debit_codes).select(
        F.lpad(F.col("due_year").cast("string"), 4, "0").alias("due_year"),
        format_thousands(F.col("debt_count")).alias("debt_count"), "total_millions")


def debt_stock_by_ledger(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """Unsplit debts of every ledger by due year: ledger, due_year, debt_count, total."""
    return (unsplit_rows(debts, debit_codes)
            .groupBy("ledger", F.year("due_on").cast("int").alias("due_year"))
            .agg(F.count(F.lit(1)).alias("debt_count"), sum_or_zero("amount").alias("total")))


def debt_enforcement_summary(debts: DataFrame) -> DataFrame:
    """Professional debts sent to court collection per year:
    enforced_year, debt_count, total, principal_total."""
    return (debts.where((F.col("ledger") == PROFESSIONAL_LEDGER) & F.col("enforced_on").isNotNull())
            .groupBy(F.year("enforced_on").cast("int").alias("enforced_year"))
            .agg(F.count(F.lit(1)).alias("debt_count"), sum_or_zero("amount").alias("total"),
                 sum_or_zero("principal").alias("principal_total")))


def debtor_counts(debts: DataFrame) -> DataFrame:
    """Instalment-zero debt rows per (ledger, normalised reg_no) for ledgers a01 and a02."""
    return (debts.where(F.col("ledger").isin(PROFESSIONAL_LEDGER, FIRM_LEDGER) & (F.col("installment_no") == 0))
            .groupBy("ledger", norm_id(F.col("reg_no")).alias("reg_no"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def debt_signed_totals(debts: DataFrame) -> DataFrame:
    """Charges, credits and net per ledger: ledger, positive, negative, net."""
    a = F.col("amount")
    return (debts.groupBy("ledger")
            .agg(sum_or_zero(F.when(a > 0, a)).alias("positive"), sum_or_zero(F.when(a < 0, a)).alias("negative"))
            .withColumn("net", (F.col("positive") + F.col("negative")).cast("decimal(29,4)")))


def debt_plan_anomalies(debts: DataFrame) -> DataFrame:
    """Debt rows per (ledger, instalment class): missing, unsplit, instalment or mixed."""
    no, count = F.col("installment_no"), F.col("installment_count")
    klass = (F.when(no.isNull() | count.isNull(), F.lit("missing"))
             .when((no == 0) & (count == 0), F.lit("unsplit"))
             .when((no != 0) & (count != 0), F.lit("instalment"))
             .otherwise(F.lit("mixed")))
    return (debts.groupBy("ledger", klass.alias("class"))
            .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero("amount").alias("total")))


def debts_outside_debit_codes(debts: DataFrame, debit_codes: DataFrame) -> DataFrame:
    """Debt rows whose code is NULL or not listed: ledger, debit_code, row_count, total."""
    listed = debit_codes.select("debit_code").distinct()
    return (debts.join(broadcast_if_small(listed), "debit_code", "left_anti")
            .groupBy("ledger", "debit_code")
            .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero("amount").alias("total")))


def debit_code_duplicates(debit_codes: DataFrame, debts: DataFrame) -> DataFrame:
    """Debit codes listed more than once: debit_code, listings, affected_rows (debts carrying it)."""
    dups = (debit_codes.groupBy("debit_code").agg(F.count(F.lit(1)).alias("listings"))
            .where(F.col("listings") >= 2))
    carried = (debts.where(F.col("debit_code").isNotNull())
               .groupBy("debit_code").agg(F.count(F.lit(1)).alias("affected_rows")))
    return (dups.join(carried, "debit_code", "left")
            .select("debit_code", "listings", F.coalesce("affected_rows", F.lit(0)).cast("bigint").alias("affected_rows")))


def debt_amount_distribution(debts: DataFrame) -> DataFrame:
    """Box-plot statistics of debt amounts per ledger (exact)."""
    return box_summary(debts.select("ledger", "amount"), ["ledger"], "amount")


def approx_debt_quantiles(debts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of debt amounts per ledger."""
    return approx_quantiles(debts, ["ledger"], "amount", (0.5, 0.9, 0.99), ("p50", "p90", "p99"), accuracy)


# ---- runs over a folder of raw extracts -------------------------------------------------------

def _debts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "debts"), read_table(spark, data_dir, "debit_codes")


def run_receivables_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_schedule(*_debts(spark, data_dir))


def run_receivables_by_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_by_ledger(*_debts(spark, data_dir))


def run_receivables_by_debit_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_by_debit_code(*_debts(spark, data_dir))


def run_receivables_overdue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_overdue_split(*_debts(spark, data_dir))


def run_receivables_aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_aging_buckets(*_debts(spark, data_dir))


def run_top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_debtors(read_table(spark, data_dir, "debts"))


def run_debt_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return debt_stock(*_debts(spark, data_dir))


def run_debt_stock_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    return debt_stock_enforcement(*_debts(spark, data_dir))


def run_debt_stock_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return debt_stock_formatted(*_debts(spark, data_dir))


def run_debt_stock_by_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return debt_stock_by_ledger(*_debts(spark, data_dir))


def run_debt_enforcement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return debt_enforcement_summary(read_table(spark, data_dir, "debts"))


def run_debtor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return debtor_counts(read_table(spark, data_dir, "debts"))


def run_debt_signed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return debt_signed_totals(read_table(spark, data_dir, "debts"))


def run_debt_plan_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return debt_plan_anomalies(read_table(spark, data_dir, "debts"))


def run_debts_outside_debit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return debts_outside_debit_codes(*_debts(spark, data_dir))


def run_debit_code_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    debts, codes = _debts(spark, data_dir)
    return debit_code_duplicates(codes, debts)


def run_debt_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return debt_amount_distribution(read_table(spark, data_dir, "debts"))


def run_approx_debt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_debt_quantiles(read_table(spark, data_dir, "debts"))


# ---- reference SQL (DuckDB, over views named after the raw tables) -------------------------

_INSTALMENTS = """
SELECT d.* FROM debts d JOIN debit_codes c ON d.debit_code = c.debit_code
WHERE d.installment_no <> 0 AND d.installment_count <> 0 AND d.due_on IS NOT NULL
"""

_UNSPLIT = """
SELECT d.* FROM debts d JOIN debit_codes c ON d.debit_code = c.debit_code
WHERE d.installment_no = 0 AND d.installment_count = 0 AND d.due_on IS NOT NULL
"""

RECEIVABLES_SCHEDULE_SQL = f"""
SELECT CAST(date_trunc('month', due_on) AS DATE) AS month, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM ({_INSTALMENTS}) GROUP BY 1
"""

RECEIVABLES_BY_LEDGER_SQL = f"""
SELECT ledger, CAST(date_trunc('month', due_on) AS DATE) AS month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total, count(*) AS row_count
FROM ({_INSTALMENTS}) GROUP BY 1, 2
"""

RECEIVABLES_BY_DEBIT_CODE_SQL = f"""
SELECT debit_code, CAST(year(due_on) AS INTEGER) AS due_year, count(*) AS row_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM ({_INSTALMENTS}) GROUP BY 1, 2
"""

RECEIVABLES_OVERDUE_SPLIT_SQL = f"""
SELECT ledger,
       count(*) FILTER (WHERE due_on < current_date) AS overdue_count,
       CAST(coalesce(sum(amount) FILTER (WHERE due_on < current_date), 0) AS DECIMAL(29,4)) AS overdue_total,
       count(*) FILTER (WHERE due_on >= current_date) AS upcoming_count,
       CAST(coalesce(sum(amount) FILTER (WHERE due_on >= current_date), 0) AS DECIMAL(29,4)) AS upcoming_total
FROM ({_INSTALMENTS}) GROUP BY 1
"""

RECEIVABLES_AGING_BUCKETS_SQL = f"""
SELECT ledger,
       CASE WHEN datediff('day', due_on, current_date) <= 0 THEN 'upcoming'
            WHEN datediff('day', due_on, current_date) <= 30 THEN '1-30'
            WHEN datediff('day', due_on, current_date) <= 90 THEN '31-90'
            WHEN datediff('day', due_on, current_date) <= 365 THEN '91-365'
            ELSE 'over_365' END AS bucket,
       count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM ({_INSTALMENTS}) GROUP BY 1, 2
"""

TOP_DEBTORS_SQL = """
SELECT ledger, CAST(rank AS INTEGER) AS rank, reg_no, debt_rows, total FROM (
  SELECT ledger, reg_no, debt_rows, total,
         row_number() OVER (PARTITION BY ledger ORDER BY total DESC, reg_no ASC) AS rank
  FROM (SELECT ledger, upper(rtrim(reg_no)) AS reg_no, count(*) AS debt_rows,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
        FROM debts WHERE reg_no IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

DEBT_STOCK_SQL = f"""
SELECT CAST(year(due_on) AS INTEGER) AS due_year, count(*) AS debt_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total,
       round_even(CAST(coalesce(sum(amount), 0) AS DOUBLE) / 1000000.0 * 100, 0) / 100 AS total_millions
FROM ({_UNSPLIT}) WHERE ledger = 'a01' GROUP BY 1
"""

DEBT_STOCK_ENFORCEMENT_SQL = f"""
SELECT CAST(year(due_on) AS INTEGER) AS due_year, count(*) AS debt_count,
       count(*) FILTER (WHERE enforced_on IS NOT NULL) AS enforced_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total,
       CAST(coalesce(sum(amount) FILTER (WHERE enforced_on IS NOT NULL), 0) AS DECIMAL(29,4)) AS enforced_total,
       CASE WHEN coalesce(sum(amount), 0) <> 0
            THEN CAST(coalesce(sum(amount) FILTER (WHERE enforced_on IS NOT NULL), 0) AS DOUBLE)
                 / CAST(sum(amount) AS DOUBLE) * 100 END AS enforced_percent
FROM ({_UNSPLIT}) WHERE ledger = 'a01' GROUP BY 1
"""

DEBT_STOCK_FORMATTED_SQL = f"""
SELECT CAST(due_year AS VARCHAR) AS due_year, replace(format('{{:,}}', debt_count), ',', '.') AS debt_count, total_millions
FROM ({DEBT_STOCK_SQL})
"""

DEBT_STOCK_BY_LEDGER_SQL = f"""
SELECT ledger, CAST(year(due_on) AS INTEGER) AS due_year, count(*) AS debt_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM ({_UNSPLIT}) GROUP BY 1, 2
"""

DEBT_ENFORCEMENT_SUMMARY_SQL = """
SELECT CAST(year(enforced_on) AS INTEGER) AS enforced_year, count(*) AS debt_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total,
       CAST(coalesce(sum(principal), 0) AS DECIMAL(29,4)) AS principal_total
FROM debts WHERE ledger = 'a01' AND enforced_on IS NOT NULL GROUP BY 1
"""

DEBTOR_COUNTS_SQL = """
SELECT ledger, upper(rtrim(reg_no)) AS reg_no, count(*) AS row_count
FROM debts WHERE ledger IN ('a01', 'a02') AND installment_no = 0 GROUP BY 1, 2
"""

DEBT_SIGNED_TOTALS_SQL = """
SELECT ledger,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(29,4)) AS positive,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(29,4)) AS negative,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0)
            AS DECIMAL(29,4)) AS net
FROM debts GROUP BY 1
"""

DEBT_PLAN_ANOMALIES_SQL = """
SELECT ledger,
       CASE WHEN installment_no IS NULL OR installment_count IS NULL THEN 'missing'
            WHEN installment_no = 0 AND installment_count = 0 THEN 'unsplit'
            WHEN installment_no <> 0 AND installment_count <> 0 THEN 'instalment'
            ELSE 'mixed' END AS class,
       count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM debts GROUP BY 1, 2
"""

DEBTS_OUTSIDE_DEBIT_CODES_SQL = """
SELECT ledger, debit_code, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM debts d
WHERE d.debit_code IS NULL OR NOT EXISTS (SELECT 1 FROM debit_codes c WHERE c.debit_code = d.debit_code)
GROUP BY 1, 2
"""

DEBIT_CODE_DUPLICATES_SQL = """
WITH dup AS (SELECT debit_code, count(*) AS listings FROM debit_codes GROUP BY 1 HAVING count(*) >= 2)
SELECT dup.debit_code, dup.listings,
       (SELECT count(*) FROM debts d WHERE d.debit_code = dup.debit_code) AS affected_rows
FROM dup
"""

DEBT_AMOUNT_DISTRIBUTION_SQL = box_plot_sql("SELECT ledger AS g, amount AS v FROM debts", "ledger")
