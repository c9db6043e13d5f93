"""Indicators: delinquency, registry growth and paying registrants.

Delinquency counts distinct debtors (registrants with an instalment-zero debt in their own
ledger) among active registrants, and divides by the number of active rows, repeats included.
Both indicator tables always have their two rows, even on empty input: the category list is a
literal, and the aggregates are joined to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import codes
from quorum.functions.display import format_percent, format_thousands
from quorum.functions.exprs import is_flag, norm_id, percent_growth, percent_of
from quorum.plans.payments import DEFAULT_SINCE, kept_lines
from quorum.plans.receivables import FIRM_LEDGER, PROFESSIONAL_LEDGER
from quorum.plans.registry import active_ids, is_active
from quorum.plans.sqltext import district_sql
from quorum.session import reliable_checkpoint
from quorum.sources.tables import literal_table, read_table

DELINQUENCY_CATEGORIES = [("professional", "Profissionais", PROFESSIONAL_LEDGER), ("firm", "Sociedades", FIRM_LEDGER)]
GROWTH_CATEGORIES = [("professional", "Profissional"), ("firm", "Sociedade")]
# Registry sizes the growth indicator compares with (counts published for 2023).
BASELINE_PROFESSIONALS = 54408
BASELINE_FIRMS = 7006


def _kind_of_ledger():
    expr = None
    for kind, _, ledger in DELINQUENCY_CATEGORIES:
        cond = F.col("ledger") == F.lit(ledger)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def debtor_rows(debts: DataFrame) -> DataFrame:
    """(kind, reg_key) of every instalment-zero debt in the professional and firm ledgers."""
    ledgers = [ledger for _, _, ledger in DELINQUENCY_CATEGORIES]
    return (debts.where(F.col("ledger").isin(ledgers) & (F.col("installment_no") == 0))
            .select(_kind_of_ledger().alias("kind"), norm_id(F.col("reg_no")).alias("reg_key")))


def debtor_ids(debts: DataFrame) -> DataFrame:
    """Distinct (kind, reg_key) of instalment-zero debtors."""
    return debtor_rows(debts).distinct()


def delinquency_rate(professionals: DataFrame, firms: DataFrame, debts: DataFrame) -> DataFrame:
    """category, active_debtors, active_total, percent; rows Profissionais and Sociedades.

    Active rows and debtor ids are stacked and grouped once by (kind, id): each register and the
    debts are scanned once, and no join is needed to tell which debtors are active.
    """
    spark = professionals.sparkSession
    active = active_ids(professionals, firms).select("kind", "reg_key", F.lit(1).alias("_rows"),
                                                     F.lit(False).alias("_debtor"))
    owing = debtor_rows(debts).select("kind", "reg_key", F.lit(0).alias("_rows"), F.lit(True).alias("_debtor"))
    per_id = (active.unionByName(owing).groupBy("kind", "reg_key")
              .agg(F.sum("_rows").alias("_rows"), F.max("_debtor").alias("_debtor")))
    counts = per_id.groupBy("kind").agg(
        F.sum("_rows").alias("active_total"),
        F.count(F.when((F.col("_rows") > 0) & F.col("_debtor"), F.lit(1))).alias("active_debtors"))
    labels = literal_table(spark, [(k, c) for k, c, _ in DELINQUENCY_CATEGORIES], "kind string, category string")
    out = labels.join(counts, "kind", "left")
    debt = F.coalesce("active_debtors", F.lit(0)).cast("bigint")
    total = F.coalesce("active_total", F.lit(0)).cast("bigint")
    return out.select("category", debt.alias("active_debtors"), total.alias("active_total"),
                      percent_of(debt, total).alias("percent"))


def delinquency_rate_formatted(professionals: DataFrame, firms: DataFrame, debts: DataFrame) -> DataFrame:
    rate = delinquency_rate(professionals, firms, debts)
    return rate.select("category", format_thousands(F.col("active_debtors")).alias("active_debtors"),
                       format_thousands(F.col("active_total")).alias("active_total"),
                       format_percent(F.col("percent")).alias("percent"))


def registry_growth(professionals: DataFrame, firms: DataFrame, baseline_professionals: int = BASELINE_PROFESSIONALS,
                    baseline_firms: int = BASELINE_FIRMS) -> DataFrame:
    """category, baseline, active_total, growth_percent; rows Profissional and Sociedade."""
    spark = professionals.sparkSession
    totals = active_ids(professionals, firms).groupBy("kind").agg(F.count(F.lit(1)).alias("active_total"))
    baselines = {"professional": baseline_professionals, "firm": baseline_firms}
    labels = literal_table(spark, [(k, c, int(baselines[k])) for k, c in GROWTH_CATEGORIES],
                           "kind string, category string, baseline bigint")
    total = F.coalesce("active_total", F.lit(0)).cast("bigint")
    return (labels.join(totals, "kind", "left")
            .select("category", "baseline", total.alias("active_total"),
                    percent_growth(total, F.col("baseline")).alias("growth_percent")))


def registry_growth_formatted(professionals: DataFrame, firms: DataFrame,
                              baseline_professionals: int = BASELINE_PROFESSIONALS,
                              baseline_firms: int = BASELINE_FIRMS) -> DataFrame:
    growth = registry_growth(professionals, firms, baseline_professionals, baseline_firms)
    return growth.select("category", format_thousands(F.col("baseline")).alias("baseline"),
                         format_thousands(F.col("active_total")).alias("active_total"),
                         format_percent(F.col("growth_percent")).alias("growth_percent"))


def delinquency_by_district(professionals: DataFrame, addresses: DataFrame, debts: DataFrame) -> DataFrame:
    """Active professionals with an active mailing address, and how many are debtors, per district.

    Rows: district, professionals, debtors, percent. Both sides are reduced to distinct ids before
    the joins, so a registrant with many debts or addresses is never a hot key.
    """
    active = (professionals.where(is_active()).select(norm_id(F.col("reg_no")).alias("reg_key")).distinct())
    located = (addresses.where((F.col("kind") == "professional") & is_flag(F.col("is_active"), "SIM")
                               & is_flag(F.col("is_mailing"), "SIM"))
               .select(norm_id(F.col("reg_no")).alias("reg_key"),
                       codes.decode_district(F.col("district_code")).alias("district"))
               .distinct()
               .join(active, "reg_key", "left_semi"))
    debtors = (debtor_ids(debts).where(F.col("kind") == "professional").select("reg_key")
               .withColumn("_debtor", F.lit(1)))
    flagged = located.join(debtors, "reg_key", "left")
    return (flagged.groupBy("district")
            .agg(F.count(F.lit(1)).alias("professionals"), F.count("_debtor").alias("debtors"))
            .withColumn("percent", percent_of(F.col("debtors"), F.col("professionals"))))


def active_payer_rate_by_year(payments: DataFrame, professionals: DataFrame, firms: DataFrame,
                              since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Per (year of kept payments, kind): active_count, payers, percent of active ids that paid.

    Kept lines are first reduced to distinct (year, payer), which removes the weight of very active
    payers before the join with the active ids.
    """
    active = active_ids(professionals, firms).distinct()
    counts = active.groupBy("kind").agg(F.count(F.lit(1)).alias("active_count"))
    # distinct (year, payer) is far smaller than the payment lines and is read twice (payers and
    # the year grid): written once, so the payments are scanned once
    paid = reliable_checkpoint(kept_lines(payments, since)
                               .select(F.year("paid_on").cast("int").alias("year"),
                                       norm_id(F.col("reg_no")).alias("reg_key"))
                               .distinct())
    payers = (paid.join(active, "reg_key").groupBy("year", "kind").agg(F.count(F.lit(1)).alias("payers")))
    grid = (paid.select("year").distinct()
            .withColumn("kind", F.explode(F.array(*[F.lit(k) for k, _ in GROWTH_CATEGORIES]))))
    active_count = F.coalesce("active_count", F.lit(0)).cast("bigint")
    n_payers = F.coalesce("payers", F.lit(0)).cast("bigint")
    return (grid.join(counts, "kind", "left").join(payers, ["year", "kind"], "left")
            .select("year", "kind", active_count.alias("active_count"), n_payers.alias("payers"),
                    percent_of(n_payers, active_count).alias("percent")))


# ---- runs over a folder of raw extracts -------------------------------------------------------

def _registers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "professionals"), read_table(spark, data_dir, "firms")


def run_delinquency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return delinquency_rate(*_registers(spark, data_dir), read_table(spark, data_dir, "debts"))


def run_delinquency_rate_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return delinquency_rate_formatted(*_registers(spark, data_dir), read_table(spark, data_dir, "debts"))


def run_registry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_growth(*_registers(spark, data_dir))


def run_registry_growth_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_growth_formatted(*_registers(spark, data_dir))


def run_delinquency_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return delinquency_by_district(read_table(spark, data_dir, "professionals"),
                                   read_table(spark, data_dir, "addresses"), read_table(spark, data_dir, "debts"))


def run_active_payer_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_payer_rate_by_year(read_table(spark, data_dir, "payments"), *_registers(spark, data_dir))


# ---- reference SQL (DuckDB, over views named after the raw tables) -------------------------

_ACTIVE = "status_code = 1 AND upper(rtrim(record_type)) <> 'S'"

DELINQUENCY_RATE_SQL = f"""
WITH a AS (SELECT 'professional' AS kind, upper(rtrim(reg_no)) AS r FROM professionals WHERE {_ACTIVE}
           UNION ALL SELECT 'firm', upper(rtrim(reg_no)) FROM firms WHERE {_ACTIVE}),
d AS (SELECT DISTINCT CASE ledger WHEN 'a01' THEN 'professional' ELSE 'firm' END AS kind, upper(rtrim(reg_no)) AS r
      FROM debts WHERE ledger IN ('a01', 'a02') AND installment_no = 0),
labels(kind, category) AS (VALUES ('professional', 'Profissionais'), ('firm', 'Sociedades')),
t AS (SELECT kind, count(*) AS n FROM a GROUP BY 1),
x AS (SELECT kind, count(*) AS n FROM d WHERE EXISTS (SELECT 1 FROM a WHERE a.kind = d.kind AND a.r = d.r) GROUP BY 1)
SELECT l.category, coalesce(x.n, 0) AS active_debtors, coalesce(t.n, 0) AS active_total,
       CASE WHEN coalesce(t.n, 0) > 0 THEN CAST(coalesce(x.n, 0) AS DOUBLE) / t.n * 100 ELSE 0.0 END AS percent
FROM labels l LEFT JOIN t USING (kind) LEFT JOIN x USING (kind)
"""

DELINQUENCY_RATE_FORMATTED_SQL = f"""
SELECT category, replace(format('{{:,}}', active_debtors), ',', '.') AS active_debtors,
       replace(format('{{:,}}', active_total), ',', '.') AS active_total, printf('%.2f', percent) || '%' AS percent
FROM ({DELINQUENCY_RATE_SQL})
"""

REGISTRY_GROWTH_SQL = f"""
WITH a AS (SELECT 'professional' AS kind FROM professionals WHERE {_ACTIVE}
           UNION ALL SELECT 'firm' FROM firms WHERE {_ACTIVE}),
labels(kind, category, baseline) AS (VALUES ('professional', 'Profissional', 54408), ('firm', 'Sociedade', 7006)),
t AS (SELECT kind, count(*) AS n FROM a GROUP BY 1)
SELECT l.category, CAST(l.baseline AS BIGINT) AS baseline, coalesce(t.n, 0) AS active_total,
       CASE WHEN l.baseline <> 0 THEN CAST(coalesce(t.n, 0) - l.baseline AS DOUBLE) / l.baseline * 100 END
         AS growth_percent
FROM labels l LEFT JOIN t USING (kind)
"""

REGISTRY_GROWTH_FORMATTED_SQL = f"""
SELECT category, replace(format('{{:,}}', baseline), ',', '.') AS baseline,
       replace(format('{{:,}}', active_total), ',', '.') AS active_total, printf('%.2f', growth_percent) || '%' AS growth_percent
FROM ({REGISTRY_GROWTH_SQL})
"""

DELINQUENCY_BY_DISTRICT_SQL = f"""
WITH ap AS (SELECT DISTINCT upper(rtrim(reg_no)) AS r FROM professionals WHERE {_ACTIVE}),
loc AS (SELECT DISTINCT upper(rtrim(reg_no)) AS r, {district_sql('district_code')} AS district FROM addresses
        WHERE kind = 'professional' AND upper(rtrim(is_active)) = 'SIM' AND upper(rtrim(is_mailing)) = 'SIM'
          AND upper(rtrim(reg_no)) IN (SELECT r FROM ap)),
d AS (SELECT DISTINCT upper(rtrim(reg_no)) AS r FROM debts WHERE ledger = 'a01' AND installment_no = 0)
SELECT district, count(*) AS professionals, count(d.r) AS debtors,
       CASE WHEN count(*) > 0 THEN CAST(count(d.r) AS DOUBLE) / count(*) * 100 ELSE 0.0 END AS percent
FROM loc LEFT JOIN d ON loc.r = d.r GROUP BY district
"""

ACTIVE_PAYER_RATE_BY_YEAR_SQL = f"""
WITH a AS (SELECT DISTINCT 'professional' AS kind, upper(rtrim(reg_no)) AS r FROM professionals WHERE {_ACTIVE}
           UNION SELECT DISTINCT 'firm', upper(rtrim(reg_no)) FROM firms WHERE {_ACTIVE}),
p AS (SELECT DISTINCT CAST(year(paid_on) AS INTEGER) AS year, upper(rtrim(reg_no)) AS r FROM payments
      WHERE paid_on >= TIMESTAMP '2020-01-01' AND slip_no IS NOT NULL AND trim(slip_no) <> ''
        AND (source <> 'h05' OR amount > 1)),
grid AS (SELECT DISTINCT p.year, k.kind FROM p, (VALUES ('professional'), ('firm')) k(kind)),
c AS (SELECT kind, count(*) AS n FROM a GROUP BY 1),
y AS (SELECT p.year, a.kind, count(*) AS n FROM p JOIN a ON p.r = a.r GROUP BY 1, 2)
SELECT g.year, g.kind, coalesce(c.n, 0) AS active_count, coalesce(y.n, 0) AS payers,
       CASE WHEN coalesce(c.n, 0) > 0 THEN CAST(coalesce(y.n, 0) AS DOUBLE) / c.n * 100 ELSE 0.0 END AS percent
FROM grid g LEFT JOIN c ON c.kind = g.kind LEFT JOIN y ON y.year = g.year AND y.kind = g.kind
"""
