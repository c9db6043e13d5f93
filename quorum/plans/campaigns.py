"""Collection runs: the next round of payment slips, and the next debts to take to court.

Both take the debts that no payment has reached yet and publish, for the day they are run for, the
totals per registrant together with the debts behind them. A rerun for the same day replaces what
the first run published for it; the tables of other days stay.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.functions.exprs import date_lit, is_flag, norm_id, sum_or_zero
from quorum.plans.billing import BILLED_DEBT, RECEIVABLES_STATUS_SQL, billed_debts
from quorum.plans.receivables import PROFESSIONAL_LEDGER, is_unsplit
from quorum.plans.refresh import report_store
from quorum.session import new_run_id, reliable_checkpoint
from quorum.sources.publish import ReportStore
from quorum.sources.tables import read_tables

YES = "SIM"
# The day a run is made for; each table keeps one version per day.
RUN_DAY = "as_of"
LIMIT_YEARS = 5


def run_day(spark: SparkSession, as_of: str | dt.date | None) -> dt.date:
    if as_of is None:
        return spark.range(1).select(F.current_date()).first()[0]
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def unpaid_debts(debts: DataFrame, debt_slips: DataFrame, payments: DataFrame) -> DataFrame:
    """Debts with an amount that are not in court and on which nothing was paid, equal rows once; ``reg_no`` is normalised."""
    owed = debts.where((F.col("amount") > 0) & F.col("enforced_on").isNull()).withColumn("reg_no", norm_id(F.col("reg_no"))).distinct()
    reached = billed_debts(debt_slips, payments).where("rank > 1").select(*[F.col(c).alias(f"paid_{c}") for c in BILLED_DEBT]).distinct()
    same = [F.col("reg_no" if c == "reg_key" else c).eqNullSafe(F.col(f"paid_{c}")) for c in BILLED_DEBT]
    return owed.join(reached, reduce(Column.__and__, same), "left_anti")


def published(store: ReportStore, name: str, schema: T.StructType, day: dt.date) -> DataFrame:
    """One day's rows of a table that a run has published."""
    return store.current(name, T.StructType([*schema.fields, T.StructField(RUN_DAY, T.StringType())]), RUN_DAY, [day.isoformat()]).drop(RUN_DAY)


def free_prefix(day: dt.date, *numbered: DataFrame) -> str:
    """A prefix that no ``slip_no`` of the given tables begins with: the day and the next free series."""
    start = f"C{day:%Y%m%d}-"
    series = F.try_to_number(F.regexp_extract(norm_id(F.col("slip_no")), f"^{start}([0-9]{{1,9}})-", 1), F.lit("999999999"))
    used = reduce(DataFrame.unionAll, [table.select("slip_no") for table in numbered]).agg(F.max(series)).first()[0]
    return f"{start}{int(used or 0) + 1}-"


def billing_run(debts: DataFrame, debt_slips: DataFrame, payments: DataFrame, professionals: DataFrame, firms: DataFrame,
                addresses: DataFrame, store: ReportStore, as_of: str | dt.date | None = None) -> DataFrame:
    """One payment slip per registrant for all its overdue debts: reg_no, slip_no, debt_count, total, street, postal_code.

    Slip numbers are new and the same in a rerun on the same tables. The address is an active mailing
    address, NULL without one. Publishes ``billing_slips``, ``billing_lines`` (the debts on
    each slip) and ``billing_set_aside`` (debts whose ``reason`` is ``no_reg_no`` or
    ``not_registered``) in one step; every debt to bill is in one of the last two.
    """
    day, run = run_day(debts.sparkSession, as_of), new_run_id()
    registered = professionals.select("reg_no").unionAll(firms.select("reg_no")).select(norm_id(F.col("reg_no")).alias("member")).distinct()
    due = unpaid_debts(debts.where(F.col("due_on") < date_lit(day)), debt_slips, payments)
    due = reliable_checkpoint(due.join(registered, F.col("reg_no") == F.col("member"), "left"))

    slip_no = F.concat(F.lit(free_prefix(day, debt_slips, payments)), "reg_no").alias("slip_no")
    lines = due.where("member IS NOT NULL").select(slip_no, *debts.columns)
    reason = F.when(F.col("reg_no").isNull(), "no_reg_no").otherwise("not_registered").alias("reason")
    aside = due.where("member IS NULL").select(*debts.columns, reason)
    mailing = (addresses.where(is_flag(F.col("is_active"), YES) & is_flag(F.col("is_mailing"), YES) & F.col("reg_no").isNotNull())
               .groupBy(norm_id(F.col("reg_no")).alias("reg_no")).agg(F.max(F.struct("street", "postal_code")).alias("address")))
    slips = (lines.groupBy("reg_no", "slip_no").agg(F.count(F.lit(1)).alias("debt_count"), sum_or_zero("amount").alias("total"))
             .join(mailing, "reg_no", "left").select("reg_no", "slip_no", "debt_count", "total", "address.street", "address.postal_code"))

    tables = {"billing_slips": slips, "billing_lines": lines, "billing_set_aside": aside}
    store.commit([store.write(name, df, run, RUN_DAY, part=day.isoformat()) for name, df in tables.items()])
    return published(store, "billing_slips", slips.schema, day)


def court_filing_run(debts: DataFrame, debt_slips: DataFrame, payments: DataFrame, store: ReportStore,
                     as_of: str | dt.date | None = None, limit_years: int = LIMIT_YEARS) -> DataFrame:
    """Debts to sue for before they lapse, per professional: reg_no, debt_count, total, principal_total, first_lapse_on.

    A professional's unsplit debt lapses ``limit_years`` after its due date; on 28 February if it was
    due on the 29th and that year has none. Publishes ``court_filings`` and
    ``court_filing_debts`` (each debt with its ``lapse_on``) in one step.
    """
    day, run = run_day(debts.sparkSession, as_of), new_run_id()
    today, lapse_on = date_lit(day), F.add_months("due_on", 12 * limit_years)
    # The lower bound on the bare column, which lets the scan skip old debts, is implied by the exact one.
    suable = (F.col("ledger") == PROFESSIONAL_LEDGER) & is_unsplit() & (F.col("due_on") < today) & (F.col("due_on") >= F.add_months(today, -12 * limit_years)) & (lapse_on > today)
    filed = unpaid_debts(debts.where(suable & (norm_id(F.col("reg_no")) != "")), debt_slips, payments).withColumn("lapse_on", lapse_on)
    behind = store.write("court_filing_debts", filed, run, RUN_DAY, part=day.isoformat())
    filings = (store.written("court_filing_debts", filed.schema, run).groupBy("reg_no")
               .agg(F.count(F.lit(1)).alias("debt_count"), sum_or_zero("amount").alias("total"),
                    sum_or_zero("principal").alias("principal_total"), F.min("lapse_on").alias("first_lapse_on")))
    store.commit([behind, store.write("court_filings", filings, run, RUN_DAY, part=day.isoformat())])
    return published(store, "court_filings", filings.schema, day)


# ---- runs over a folder of raw extracts, publishing under the shared folder -------------------

def run_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, ["debts", "debt_slips", "payments", "professionals", "firms", "addresses"])
    return billing_run(**tables, store=report_store(spark))


def run_court_filing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return court_filing_run(**read_tables(spark, data_dir, ["debts", "debt_slips", "payments"]), store=report_store(spark))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

_UNPAID_SQL = f"""
SELECT DISTINCT * REPLACE (upper(rtrim(reg_no)) AS reg_no) FROM ({RECEIVABLES_STATUS_SQL})
WHERE status IN ('unpaid', 'unbilled') AND amount > 0 AND enforced_on IS NULL AND due_on < current_date
"""

# What each registrant is billed, without the new slip number and the choice of address.
BILLED_TOTALS_SQL = f"""
SELECT reg_no, count(*) AS debt_count, CAST(sum(amount) AS DECIMAL(29,4)) AS total FROM ({_UNPAID_SQL})
WHERE reg_no IN (SELECT upper(rtrim(reg_no)) FROM professionals UNION SELECT upper(rtrim(reg_no)) FROM firms) GROUP BY 1
"""

COURT_FILING_RUN_SQL = f"""
SELECT reg_no, count(*) AS debt_count, CAST(sum(amount) AS DECIMAL(29,4)) AS total,
       CAST(coalesce(sum(principal), 0) AS DECIMAL(29,4)) AS principal_total, CAST(min(due_on + INTERVAL 5 YEAR) AS DATE) AS first_lapse_on
FROM ({_UNPAID_SQL})
WHERE ledger = 'a01' AND installment_no = 0 AND installment_count = 0 AND reg_no <> '' AND due_on + INTERVAL 5 YEAR > current_date GROUP BY 1
"""
