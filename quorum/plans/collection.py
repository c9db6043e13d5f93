"""How likely open payment slips are to be paid, to order collection work.

The model is a monthly chance of payment: for each month that a slip stays open, the chance that its
payment is recorded then, by the slip's age and by what was known when it was issued. A slip that is
still open counts with the months it has been open so far, so recent slips are not mistaken for
unpaid ones. All characteristics are steps of a few levels. Slips are therefore summed to one row
per combination before the model is fitted, and the fit costs the same at every size.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.functions.exprs import date_lit, is_nonblank, norm_id, sum_or_zero
from quorum.plans.payments import is_kept
from quorum.plans.registry import is_active
from quorum.session import reliable_checkpoint
from quorum.sources.tables import read_tables

DAYS_A_MONTH = 30
# Ages in months at which the chance of payment may change.
AGES = (0, 1, 2, 3, 6, 9, 12, 15, 18)
LEDGERS = ("a01", "a02", "a04", "a05")
# Characteristics known when a slip is issued, and their number of levels.
LEVELS = {"debts_billed": 4, "ledger_level": len(LEDGERS) + 1, "membership": 3, "notice": 5, "history": 6}


class PaymentModel(NamedTuple):
    """Log-odds of payment in a month: a constant and the part of each level."""

    constant: float
    parts: dict[str, list[float]]


def extract_end(debt_slips: DataFrame) -> dt.date:
    """The day after the last slip was issued."""
    last = debt_slips.agg(F.max("issued_on")).first()[0]
    return (last or dt.date.today()) + dt.timedelta(days=1)


def age_level(months: Column) -> Column:
    return sum((F.when(months >= age, 1).otherwise(0) for age in AGES[1:]), F.lit(0))


def age_group(level: Column) -> Column:
    """Slips that bill several debts are paid at other ages than those with one."""
    return level + F.when(F.col("debts_billed") > 0, len(AGES)).otherwise(0)


def members(professionals: DataFrame, firms: DataFrame) -> DataFrame:
    """Each registered number once: reg_no, membership (1, or 2 for active ones)."""
    both = [table.select(norm_id(F.col("reg_no")).alias("reg_no"), F.when(is_active(), 2).otherwise(1).alias("membership")) for table in (professionals, firms)]
    return both[0].unionByName(both[1]).groupBy("reg_no").agg(F.max("membership").alias("membership"))


def issued_slips(debt_slips: DataFrame, payments: DataFrame, professionals: DataFrame, firms: DataFrame, as_of: dt.date) -> DataFrame:
    """Slips issued before ``as_of`` with ``LEVELS`` and the day their first payment was recorded, as known then.

    Returns slip_no, reg_no, ledger, issued_on, amount, paid_known and a column per characteristic.
    A debtor's history are slips of earlier quarters and those of them known as paid before the
    slip's own quarter, so it takes a row per debtor and quarter and no list of all their slips.
    """
    today = date_lit(as_of)
    received = (payments.where(is_kept(since=None) & (F.col("recorded_at") < today.cast("timestamp_ntz")))
                .select(norm_id(F.col("slip_no")).alias("slip_no"), F.to_date("recorded_at").alias("paid_known")))
    bills = (debt_slips.where(is_nonblank(F.col("slip_no")) & F.coalesce(F.col("issued_on") < today, F.lit(True)))
             .select(norm_id(F.col("slip_no")).alias("slip_no"), norm_id(F.col("reg_no")).alias("reg_no"), "ledger", "issued_on", "due_on", "amount", F.lit(1).alias("line")))
    slips = (bills.unionByName(received, allowMissingColumns=True).groupBy("slip_no")
             .agg(*[F.min(c).alias(c) for c in ("reg_no", "ledger", "issued_on", "due_on", "paid_known")], sum_or_zero("amount").alias("amount"), F.count("line").alias("lines"))
             .where("lines > 0").withColumn("quarter", F.trunc("issued_on", "quarter")))
    slips = reliable_checkpoint(slips)

    one, none = F.lit(1), F.lit(0)
    issued = slips.select("reg_no", "quarter", one.alias("issued"), none.alias("paid"))
    paid = slips.select("reg_no", F.trunc("paid_known", "quarter").alias("quarter"), none.alias("issued"), one.alias("paid"))
    quarters = issued.unionByName(paid).where("reg_no IS NOT NULL AND quarter IS NOT NULL").groupBy("reg_no", "quarter").agg(F.sum("issued").alias("issued"), F.sum("paid").alias("paid"))
    before = Window.partitionBy("reg_no").orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    quarters = quarters.select("reg_no", "quarter", *[F.coalesce(F.sum(c).over(before), none).alias(c) for c in ("issued", "paid")])
    # As if a third of three more slips had been paid: a short history says little.
    share = F.least((F.col("paid") + 1) / (F.col("issued") + 3), F.lit(0.99))
    debtors = (quarters.join(members(professionals, firms), "reg_no", "left")
               .select("reg_no", "quarter", "membership", F.when(F.col("issued") > 0, 1 + F.floor(share * 5)).cast("int").alias("history")))

    notice = F.datediff("due_on", "issued_on")
    levels = {"debts_billed": F.least("lines", F.lit(4)).cast("int") - 1,
              "ledger_level": F.coalesce(F.array_position(F.array(*map(F.lit, LEDGERS)), F.col("ledger")), none).cast("int"),
              "notice": F.when(notice < 0, 1).when(notice <= 30, 2).when(notice <= 60, 3).when(notice > 60, 4).otherwise(0)}
    return slips.join(debtors, ["reg_no", "quarter"], "left").select(
        "slip_no", "reg_no", "ledger", "issued_on", "amount", "paid_known", *[column.alias(name) for name, column in levels.items()],
        *[F.coalesce(name, none).alias(name) for name in ("membership", "history")])


def months_at_risk(slips: DataFrame, as_of: dt.date) -> DataFrame:
    """Months that slips were open and payments in them, per combination of levels: age, ``LEVELS``, open_months, paid_months."""
    end = F.greatest(F.coalesce("paid_known", date_lit(as_of)), F.col("issued_on"))
    is_paid = F.col("paid_known").isNotNull()
    # The month of the payment counts as a whole one, an unfinished month not at all.
    months = F.floor(F.datediff(end, "issued_on") / DAYS_A_MONTH) + is_paid.cast("int")
    until = (*AGES[1:], None)
    spent = [F.greatest((months if stop is None else F.least(months, F.lit(stop))) - start, F.lit(0)) for start, stop in zip(AGES, until)]
    last = age_level(months - 1)
    steps = F.array(*[F.struct(age_group(F.lit(i)).alias("age"), time.cast("long").alias("months"), (is_paid & (last == i)).cast("long").alias("paid")) for i, time in enumerate(spent)])
    rows = slips.where(F.col("issued_on").isNotNull()).select(*LEVELS, F.explode(F.filter(steps, lambda step: step["months"] > 0)).alias("step"))
    return rows.groupBy("step.age", *LEVELS).agg(F.sum("step.months").alias("open_months"), F.sum("step.paid").alias("paid_months"))


def fit_model(slips: DataFrame, as_of: dt.date) -> PaymentModel:
    """Fits the chance of payment in a month to ``issued_slips``."""
    sizes = {"age": 2 * len(AGES), **LEVELS}
    cells = months_at_risk(slips, as_of)
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("paid_months").alias("weight")),
                                 F.struct(F.lit(0.0).alias("label"), (F.col("open_months") - F.col("paid_months")).alias("weight"))))
    marks = F.array(*[(F.col(name) == level).cast("double") for name, size in sizes.items() for level in range(size)])
    seen = cells.select(marks.alias("marks"), outcomes.alias("outcome")).select("marks", "outcome.label", F.col("outcome.weight").cast("double").alias("weight")).where("weight > 0")
    # One month with and one without payment, of no level: without any payments the chance is small, not undefined.
    prior = slips.sparkSession.createDataFrame([([0.0] * sum(sizes.values()), label, 0.5) for label in (0.0, 1.0)], seen.schema)
    rows = reliable_checkpoint(seen.unionByName(prior).coalesce(1))  # a few thousand combinations at most
    fitted = LogisticRegression(weightCol="weight", regParam=1e-6, standardization=False, maxIter=100).fit(rows.withColumn("features", array_to_vector("marks")))
    left = iter(fitted.coefficients.toArray().tolist())
    return PaymentModel(fitted.intercept, {name: [next(left) for _ in range(size)] for name, size in sizes.items()})


def open_slips(slips: DataFrame, model: PaymentModel, as_of: dt.date, months: int) -> DataFrame:
    """Unpaid ones of ``issued_slips`` with ``probability``, the chance that they are paid in the next ``months``."""
    part = lambda name, level: F.get(F.array(*map(F.lit, model.parts[name])), level)
    fixed = sum((part(name, F.col(name)) for name in LEVELS), F.lit(model.constant))
    age = F.coalesce(F.floor(F.datediff(date_lit(as_of), "issued_on") / DAYS_A_MONTH), F.lit(AGES[-1]))
    unpaid = slips.where(F.col("paid_known").isNull()).withColumns({"fixed": fixed, "age": age})
    stays = F.lit(1.0)
    for month in range(months):
        stays = stays / (1 + F.exp(F.col("fixed") + part("age", age_group(age_level(F.col("age") + month)))))
    return unpaid.withColumn("probability", 1 - stays)


def slip_payment_risk(debt_slips: DataFrame, payments: DataFrame, professionals: DataFrame, firms: DataFrame,
                      as_of: str | dt.date | None = None, months: int = 6) -> DataFrame:
    """Every slip without a payment and its chance to be paid within ``months`` of 30 days.

    Returns slip_no, reg_no, ledger, issued_on, amount, probability and expected (amount times
    probability), one row per slip number as compared. Only slips issued and payments recorded
    before ``as_of`` count, by default the day after the last slip was issued. Payments follow the
    rules of the revenue reports. Slips without an issue date are scored as old ones.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of or extract_end(debt_slips)
    slips = reliable_checkpoint(issued_slips(debt_slips, payments, professionals, firms, day))
    return open_slips(slips, fit_model(slips, day), day, months).select(
        "slip_no", "reg_no", "ledger", "issued_on", "amount", "probability", (F.col("amount").cast("double") * F.col("probability")).alias("expected"))


def slip_payment_backtest(debt_slips: DataFrame, payments: DataFrame, professionals: DataFrame, firms: DataFrame,
                          as_of: str | dt.date | None = None, months: int = 6) -> DataFrame:
    """Chances given ``months`` before ``as_of`` against what was paid since: risk_band, slips, predicted, paid.

    The model is fitted and the slips are scored with what was known at the earlier day. Bands are
    twentieths of the predicted chance, from 0; ``predicted`` is its mean and ``paid`` the share of
    the band's slips with a payment recorded by ``as_of``.
    """
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of or extract_end(debt_slips)
    scored = slip_payment_risk(debt_slips, payments, professionals, firms, end - dt.timedelta(days=months * DAYS_A_MONTH), months)
    later = (payments.where(is_kept(since=None) & (F.col("recorded_at") < date_lit(end).cast("timestamp_ntz")))
             .select(norm_id(F.col("slip_no")).alias("slip_no"), F.lit(1).alias("payment")))
    slips = (scored.select("slip_no", "probability").unionByName(later, allowMissingColumns=True).groupBy("slip_no")
             .agg(F.max("probability").alias("probability"), F.count("payment").alias("payments")).where("probability IS NOT NULL"))
    return (slips.groupBy(F.floor(F.col("probability") * 20).cast("int").alias("risk_band"))
            .agg(F.count(F.lit(1)).alias("slips"), F.avg("probability").alias("predicted"), F.avg((F.col("payments") > 0).cast("double")).alias("paid")))


# ---- runs over a folder of raw extracts -------------------------------------------------------

TABLES = ["debt_slips", "payments", "professionals", "firms"]


def run_slip_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return slip_payment_risk(**read_tables(spark, data_dir, TABLES))


def run_slip_payment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return slip_payment_backtest(**read_tables(spark, data_dir, TABLES))
