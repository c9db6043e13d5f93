"""Money billed on payment slips against money received: slips, debts, registrants and forecasts.

Debts, slip lines and payments are stacked and grouped by their common key instead of joined, so
repeated debts and slips with very many lines are combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.functions.exprs import date_lit, is_nonblank, month_start, norm_id, sum_or_zero
from quorum.operators.joins import join_lookup
from quorum.plans.payments import DEDUP_KEY, DEFAULT_SINCE, KEPT_PAYMENTS_SQL, distinct_payments, is_kept, kept_lines
from quorum.plans.receivables import is_instalment
from quorum.plans.registry import is_active
from quorum.sources.tables import read_table, read_tables

BILLED_DEBT = ["ledger", "reg_key", "debit_code", "installment_no", "installment_count", "due_on"]
# Best news about a debt first; a debt takes the best status of its slips.
DEBT_STATUS = {3: "paid", 2: "part_paid", 1: "unpaid"}


def _day(as_of: str | dt.date | None) -> Column:
    return F.current_date() if as_of is None else date_lit(as_of)


def slip_reconciliation(debt_slips: DataFrame, payments: DataFrame) -> DataFrame:
    """Billed and paid amount of every slip: slip_no, billed, paid, status.

    A side without rows for a slip is NULL. Slips are ``settled``, ``short`` or ``over`` by
    comparing both amounts, ``open`` without a payment and ``unbilled`` without a bill.
    """
    none, amount = F.lit(None).cast("decimal(19,4)"), F.coalesce("amount", F.lit(0).cast("decimal(19,4)"))
    bills = debt_slips.where(is_nonblank(F.col("slip_no"))).select(norm_id(F.col("slip_no")).alias("slip_no"), amount.alias("billed"), none.alias("paid"))
    received = distinct_payments(payments, since=None).select(F.col("slip_key").alias("slip_no"), none.alias("billed"), amount.alias("paid"))
    slips = bills.unionByName(received).groupBy("slip_no").agg(*[F.sum(c).cast("decimal(29,4)").alias(c) for c in ("billed", "paid")])
    status = (F.when(F.col("billed").isNull(), "unbilled").when(F.col("paid").isNull(), "open")
              .when(F.col("paid") < F.col("billed"), "short").when(F.col("paid") > F.col("billed"), "over").otherwise("settled"))
    return slips.withColumn("status", status)


def debt_key() -> list[Column | str]:
    """What a debt and the slip lines that bill it have in common, as ``BILLED_DEBT``."""
    return ["ledger", norm_id(F.col("reg_no")).alias("reg_key"), *BILLED_DEBT[2:]]


def billed_debts(debt_slips: DataFrame, payments: DataFrame) -> DataFrame:
    """The debt of every slip line and how far its slip is paid, as a ``DEBT_STATUS``: the debt's key, rank."""
    rank = F.when(F.col("status").isin("settled", "over"), 3).when(F.col("status") == "short", 2).otherwise(1)
    slips = slip_reconciliation(debt_slips, payments).select(F.col("slip_no").alias("slip_key"), "status")
    slip_key = F.when(is_nonblank(F.col("slip_no")), norm_id(F.col("slip_no")))
    return debt_slips.withColumn("slip_key", slip_key).join(slips, "slip_key", "left").select(*debt_key(), rank.alias("rank"))


def debt_statuses(debts: DataFrame, debt_slips: DataFrame, payments: DataFrame) -> DataFrame:
    """How far each debt is paid, equal debts in one row: the debt's key, debt_count, total, status.

    A debt is ``paid`` if a slip that bills it is settled or over, ``part_paid`` if one is short,
    ``unpaid`` if it was billed at all, and else ``unbilled``. ``total`` is NULL without amounts.
    """
    owed = debts.select(*debt_key(), F.lit(1).alias("row"), "amount")
    lines = billed_debts(debt_slips, payments)
    return (owed.unionByName(lines, allowMissingColumns=True).groupBy(*BILLED_DEBT)
            .agg(F.count("row").alias("debt_count"), F.sum("amount").cast("decimal(29,4)").alias("total"), F.max("rank").alias("rank"))
            .where("debt_count > 0")
            .withColumn("status", F.coalesce(*[F.when(F.col("rank") == r, s) for r, s in DEBT_STATUS.items()], F.lit("unbilled"))).drop("rank"))


def receivables_reconciliation(debts: DataFrame, debt_slips: DataFrame, payments: DataFrame) -> DataFrame:
    """Debts per ledger, due year and payment status: ledger, due_year, status, debt_count, total."""
    return (debt_statuses(debts, debt_slips, payments).groupBy("ledger", F.year("due_on").cast("int").alias("due_year"), "status")
            .agg(F.sum("debt_count").alias("debt_count"), sum_or_zero("total").alias("total")))


def receipts_forecast(debts: DataFrame, debit_codes: DataFrame, debt_slips: DataFrame, payments: DataFrame,
                      since: str | dt.date = DEFAULT_SINCE, as_of: str | dt.date | None = None) -> DataFrame:
    """Instalments due from ``as_of`` on, and what will probably come in: ledger, month, scheduled, paid_share, expected.

    ``paid_share`` is the share of a ledger's instalments due from ``since`` to ``as_of`` that was
    paid before ``as_of``; NULL where nothing was due.
    """
    today = _day(as_of)
    known = payments.where(F.col("paid_on") < today.cast("timestamp_ntz"))
    rows = debt_statuses(debts.where(is_instalment() & (F.col("due_on") >= F.least(date_lit(since), today))), debt_slips, known)
    future = F.when(F.col("due_on") >= today, month_start(F.col("due_on")))
    months = (join_lookup(rows, debit_codes.select("debit_code"), "debit_code").groupBy("ledger", future.alias("month"))
              .agg(sum_or_zero("total").alias("scheduled"), sum_or_zero(F.when(F.col("status") == "paid", F.col("total"))).alias("paid")))
    # The row without a month holds the past of its ledger.
    past = lambda c: F.max(F.when(F.col("month").isNull(), F.col(c))).over(Window.partitionBy("ledger")).cast("double")
    share = F.when(past("scheduled") != 0, past("paid") / past("scheduled"))
    return (months.withColumn("paid_share", share).where(F.col("month").isNotNull())
            .select("ledger", "month", "scheduled", "paid_share", (F.col("scheduled").cast("double") * F.col("paid_share")).alias("expected")))


def registrant_accounts(professionals: DataFrame, firms: DataFrame, debts: DataFrame, payments: DataFrame,
                        since: str | dt.date = DEFAULT_SINCE, as_of: str | dt.date | None = None) -> DataFrame:
    """One account per registered professional or firm: registry state, debts and kept payments.

    Returns kind, reg_no (normalised), is_active, debt_count, debt_total, overdue_total,
    payment_count, paid_total, last_paid_on.
    """
    reg_no = norm_id(F.col("reg_no")).alias("reg_no")
    members = professionals.select(F.lit("professional").alias("kind"), reg_no, is_active().alias("active")).unionByName(
        firms.select(F.lit("firm").alias("kind"), reg_no, is_active().alias("active")))
    members = members.groupBy("kind", "reg_no").agg(F.coalesce(F.bool_or("active"), F.lit(False)).alias("is_active"))
    owed = debts.where(F.col("reg_no").isNotNull()).select(reg_no, F.lit(1).alias("debt"), F.col("amount").alias("owed"),
                                                         F.when(F.col("due_on") < _day(as_of), F.col("amount")).alias("overdue"))
    paid = (kept_lines(payments, since).where(F.col("reg_no").isNotNull()).select(reg_no, *DEDUP_KEY).distinct()
            .select("reg_no", F.lit(1).alias("payment"), F.col("amount").alias("paid"), F.to_date("paid_on").alias("paid_day")))
    totals = owed.unionByName(paid, allowMissingColumns=True).groupBy("reg_no").agg(
        F.count("debt").alias("debt_count"), sum_or_zero("owed").alias("debt_total"), sum_or_zero("overdue").alias("overdue_total"),
        F.count("payment").alias("payment_count"), sum_or_zero("paid").alias("paid_total"), F.max("paid_day").alias("last_paid_on"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast(totals.schema[c].dataType)).alias(c)
    return members.join(totals, "reg_no", "left").select(
        "kind", "reg_no", "is_active", *map(zero, ["debt_count", "debt_total", "overdue_total", "payment_count", "paid_total"]), "last_paid_on")


def revenue_restatements(payments: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """How each month's revenue grew as payments became known: month, recorded_month, added_count, added_total, known_total."""
    first = (payments.where(is_kept(since)).groupBy("source", norm_id(F.col("slip_no")).alias("slip_key"), "paid_on", "amount")
             .agg(F.min("recorded_at").alias("known_at")))
    added = (first.groupBy(month_start(F.col("paid_on")).alias("month"), month_start(F.col("known_at")).alias("recorded_month"))
             .agg(F.count(F.lit(1)).alias("added_count"), sum_or_zero("amount").alias("added_total")))
    so_far = Window.partitionBy("month").orderBy("recorded_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("known_total", F.sum("added_total").over(so_far).cast("decimal(38,4)"))


# ---- runs over a folder of raw extracts -------------------------------------------------------

def run_slip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return slip_reconciliation(read_table(spark, data_dir, "debt_slips"), read_table(spark, data_dir, "payments"))


def run_receivables_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_reconciliation(**read_tables(spark, data_dir, ["debts", "debt_slips", "payments"]))


def run_receipts_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipts_forecast(**read_tables(spark, data_dir, ["debts", "debit_codes", "debt_slips", "payments"]))


def run_registrant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrant_accounts(**read_tables(spark, data_dir, ["professionals", "firms", "debts", "payments"]))


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_restatements(read_table(spark, data_dir, "payments"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

SLIP_RECONCILIATION_SQL = """
WITH b AS (SELECT upper(rtrim(slip_no)) AS slip_no, coalesce(sum(amount), 0) AS billed FROM debt_slips
           WHERE trim(slip_no) <> '' GROUP BY 1),
p AS (SELECT slip_no, coalesce(sum(amount), 0) AS paid
      FROM (SELECT DISTINCT source, upper(rtrim(slip_no)) AS slip_no, paid_on, amount FROM payments
            WHERE trim(slip_no) <> '' AND (source <> 'h05' OR amount > 1)) GROUP BY 1)
SELECT coalesce(b.slip_no, p.slip_no) AS slip_no, CAST(billed AS DECIMAL(29,4)) AS billed, CAST(paid AS DECIMAL(29,4)) AS paid,
       CASE WHEN billed IS NULL THEN 'unbilled' WHEN paid IS NULL THEN 'open' WHEN paid < billed THEN 'short'
            WHEN paid = billed THEN 'settled' ELSE 'over' END AS status
FROM b FULL JOIN p ON b.slip_no = p.slip_no
"""


def _debt_status_sql(slips: str) -> str:
    """Every debts row with its status, given the SQL of the slips' statuses."""
    return f"""
SELECT d.*, CASE (SELECT max(CASE WHEN s.status IN ('settled', 'over') THEN 3 WHEN s.status = 'short' THEN 2 ELSE 1 END)
                  FROM debt_slips l LEFT JOIN ({slips}) s ON s.slip_no = upper(rtrim(l.slip_no))
                  WHERE l.ledger = d.ledger AND upper(rtrim(l.reg_no)) IS NOT DISTINCT FROM upper(rtrim(d.reg_no))
                    AND l.debit_code IS NOT DISTINCT FROM d.debit_code AND l.installment_no IS NOT DISTINCT FROM d.installment_no
                    AND l.installment_count IS NOT DISTINCT FROM d.installment_count AND l.due_on IS NOT DISTINCT FROM d.due_on)
            WHEN 3 THEN 'paid' WHEN 2 THEN 'part_paid' WHEN 1 THEN 'unpaid' ELSE 'unbilled' END AS status
FROM debts d"""


# Every debts row with its status.
RECEIVABLES_STATUS_SQL = _debt_status_sql(SLIP_RECONCILIATION_SQL)

RECEIVABLES_RECONCILIATION_SQL = f"""
SELECT ledger, CAST(year(due_on) AS INTEGER) AS due_year, status, count(*) AS debt_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS total
FROM ({RECEIVABLES_STATUS_SQL}) GROUP BY 1, 2, 3
"""

RECEIPTS_FORECAST_SQL = f"""
WITH r AS (SELECT d.* FROM ({_debt_status_sql(SLIP_RECONCILIATION_SQL.replace("(source <> 'h05' OR amount > 1)", "(source <> 'h05' OR amount > 1) AND paid_on < current_date"))}) d
           JOIN debit_codes c ON c.debit_code = d.debit_code WHERE installment_no <> 0 AND installment_count <> 0),
s AS (SELECT ledger, CAST(sum(amount) FILTER (WHERE status = 'paid') AS DOUBLE) AS paid, CAST(sum(amount) AS DOUBLE) AS due
      FROM r WHERE due_on >= DATE '2020-01-01' AND due_on < current_date GROUP BY 1),
m AS (SELECT ledger, CAST(date_trunc('month', due_on) AS DATE) AS month, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS scheduled
      FROM r WHERE due_on >= current_date GROUP BY 1, 2)
SELECT m.*, CASE WHEN due <> 0 THEN coalesce(paid, 0) / due END AS paid_share, CAST(scheduled AS DOUBLE) * paid_share AS expected
FROM m LEFT JOIN s USING (ledger)
"""

REGISTRANT_ACCOUNTS_SQL = """
WITH r AS (SELECT kind, upper(rtrim(reg_no)) AS reg_no, coalesce(bool_or(status_code = 1 AND upper(rtrim(record_type)) <> 'S'), false) AS is_active
           FROM (SELECT 'professional' AS kind, reg_no, status_code, record_type FROM professionals
                 UNION ALL SELECT 'firm', reg_no, status_code, record_type FROM firms) GROUP BY 1, 2),
d AS (SELECT upper(rtrim(reg_no)) AS reg_no, count(*) AS n, sum(amount) AS total, sum(amount) FILTER (WHERE due_on < current_date) AS overdue
      FROM debts GROUP BY 1),
p AS (SELECT reg_no, count(*) AS n, sum(amount) AS total, max(CAST(paid_on AS DATE)) AS last_paid_on
      FROM (SELECT DISTINCT upper(rtrim(reg_no)) AS reg_no, source, upper(rtrim(slip_no)) AS slip_no, paid_on, amount FROM payments
            WHERE paid_on >= TIMESTAMP '2020-01-01' AND trim(slip_no) <> '' AND (source <> 'h05' OR amount > 1)) GROUP BY 1)
SELECT kind, r.reg_no, is_active, coalesce(d.n, 0) AS debt_count, CAST(coalesce(d.total, 0) AS DECIMAL(29,4)) AS debt_total,
       CAST(coalesce(overdue, 0) AS DECIMAL(29,4)) AS overdue_total, coalesce(p.n, 0) AS payment_count,
       CAST(coalesce(p.total, 0) AS DECIMAL(29,4)) AS paid_total, last_paid_on
FROM r LEFT JOIN d ON d.reg_no = r.reg_no LEFT JOIN p ON p.reg_no = r.reg_no
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH k AS ({KEPT_PAYMENTS_SQL.replace("SELECT DISTINCT", "SELECT").replace("paid_on, amount\n", "paid_on, amount, min(recorded_at) AS known_at\n")} GROUP BY 1, 2, 3, 4),
a AS (SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, CAST(date_trunc('month', known_at) AS DATE) AS recorded_month,
             count(*) AS added_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,4)) AS added_total FROM k GROUP BY 1, 2)
SELECT *, CAST(sum(added_total) OVER (PARTITION BY month ORDER BY recorded_month) AS DECIMAL(38,4)) AS known_total FROM a
"""
