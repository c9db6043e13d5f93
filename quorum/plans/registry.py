"""Registry reports: status cross-tabs, students, district coverage and case aging.

Registration numbers and flags are compared with trailing blanks removed and upper-cased. A
registrant is active when status_code = 1 and its record type is not S (NULL fails both tests).
Cross-tabs are conditional aggregates over declared label lists, so their columns never depend
on the data and one aggregation pass builds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import codes
from quorum.functions.display import format_thousands, map_columns
from quorum.functions.exprs import (
    age_in_days,
    is_flag,
    is_not_flag,
    norm_id,
    parse_iso_date,
    parse_iso_or_day_first,
    round_to_long,
)
from quorum.operators.quantiles import quantiles
from quorum.plans.sqltext import case_sql, district_sql
from quorum.sources.tables import read_table

EXCLUDED_RECORD = "S"
ACTIVE_STATUS = 1
STUDENT_RECORD = "E"
GRADUATING_CLASS = 3
CASE_TYPE = "ADM"
REGISTRY_DESK = 7
OPEN_STATES = (3001, 3035)


def registered(df: DataFrame) -> DataFrame:
    """Rows whose record type is not S."""
    return df.where(is_not_flag(F.col("record_type"), EXCLUDED_RECORD))


def is_active() -> Column:
    return (F.col("status_code") == ACTIVE_STATUS) & is_not_flag(F.col("record_type"), EXCLUDED_RECORD)


def active_ids(professionals: DataFrame, firms: DataFrame) -> DataFrame:
    """Active rows of both registers as (kind, reg_key), repeats kept."""
    return (professionals.where(is_active()).select(F.lit("professional").alias("kind"),
                                                    norm_id(F.col("reg_no")).alias("reg_key"))
            .unionByName(firms.where(is_active()).select(F.lit("firm").alias("kind"),
                                                         norm_id(F.col("reg_no")).alias("reg_key"))))


def active_registrants(professionals: DataFrame, firms: DataFrame) -> DataFrame:
    """Active registration numbers per kind: kind, reg_no (normalised), row_count."""
    return (active_ids(professionals, firms).groupBy("kind", F.col("reg_key").alias("reg_no"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def registrations_by_year(professionals: DataFrame, firms: DataFrame) -> DataFrame:
    """Registrations per kind and year of registered_on, with how many of them are active today:
    kind, year (NULL for undated), registered, active_now. Rows with record type S are left out."""
    def per_kind(df: DataFrame, kind: str) -> DataFrame:
        return registered(df).select(F.lit(kind).alias("kind"), F.year("registered_on").cast("int").alias("year"),
                                     is_active().alias("_active"))

    rows = per_kind(professionals, "professional").unionByName(per_kind(firms, "firm"))
    return rows.groupBy("kind", "year").agg(F.count(F.lit(1)).alias("registered"),
                                            F.count(F.when(F.col("_active"), F.lit(1))).alias("active_now"))


def professionals_by_status(professionals: DataFrame) -> DataFrame:
    """Professionals by decoded status and sex: status, female, male, total.

    Only sex codes 1 and 2 are counted; other rows are left out of the total as well.
    """
    sex = F.col("sex_code")
    counted = registered(professionals).where(sex.isin(1, 2))
    return (counted.groupBy(codes.professional_status(F.col("status_code")).alias("status"))
            .agg(F.count(F.when(sex == 2, F.lit(1))).alias("female"), F.count(F.when(sex == 1, F.lit(1))).alias("male"))
            .withColumn("total", F.col("female") + F.col("male")))


def professionals_by_status_formatted(professionals: DataFrame) -> DataFrame:
    return map_columns(professionals_by_status(professionals), format_thousands, ["status"])


def firms_by_status(firms: DataFrame) -> DataFrame:
    """Firms by decoded status and firm type: status, the eleven type columns, total."""
    kind = codes.firm_type(F.col("firm_type_code"))
    counts = [F.count(F.when(kind == F.lit(c), F.lit(1))).alias(c) for c in codes.FIRM_TYPE_COLUMNS]
    total = sum((F.col(c) for c in codes.FIRM_TYPE_COLUMNS[1:]), F.col(codes.FIRM_TYPE_COLUMNS[0]))
    return (registered(firms).groupBy(codes.firm_status(F.col("status_code")).alias("status")).agg(*counts)
            .withColumn("total", total))


def firms_by_status_formatted(firms: DataFrame) -> DataFrame:
    return map_columns(firms_by_status(firms), format_thousands, ["status"])


def professionals_by_status_category(professionals: DataFrame) -> DataFrame:
    """Professionals by decoded status and category (NULL category kept): status, category, registrant_count."""
    return (registered(professionals)
            .groupBy(codes.professional_status(F.col("status_code")).alias("status"),
                     codes.professional_category(F.col("category_code")).alias("category"))
            .agg(F.count(F.lit(1)).alias("registrant_count")))


def _graduating(students: DataFrame) -> DataFrame:
    return students.where(is_flag(F.col("record_type"), STUDENT_RECORD) & (F.col("status_code") == ACTIVE_STATUS)
                          & (F.col("class_code") == GRADUATING_CLASS))


def students_by_graduation(students: DataFrame) -> DataFrame:
    """Active class-3 students per graduation text: graduated_text, graduated_on (strict ISO), student_count."""
    text = F.rtrim(F.col("graduated_on"))
    return (_graduating(students).withColumn("graduated_text", text).groupBy("graduated_text")
            .agg(F.count("graduated_text").alias("student_count"))
            .select("graduated_text", parse_iso_date(F.col("graduated_text")).alias("graduated_on"), "student_count"))


def students_by_graduation_year(students: DataFrame) -> DataFrame:
    """Active class-3 students per graduation year read from ISO or day-first text: grad_year, student_count."""
    return (_graduating(students)
            .groupBy(F.year(parse_iso_or_day_first(F.col("graduated_on"))).cast("int").alias("grad_year"))
            .agg(F.count(F.lit(1)).alias("student_count")))


def mailing_addresses_of_active(addresses: DataFrame, professionals: DataFrame, firms: DataFrame) -> DataFrame:
    """Active mailing addresses of active registrants of the address's kind, counted per owner and label.

    Returns kind, reg_key, district (label) and address_rows. Addresses are first combined per
    (kind, owner, label) on the map side, so an owner with very many address rows reaches the
    semi join as one row; the planner broadcasts the id side when small and shuffles otherwise.
    """
    ids = active_ids(professionals, firms).distinct()
    mailing = (addresses.where(is_flag(F.col("is_active"), "SIM") & is_flag(F.col("is_mailing"), "SIM"))
               .groupBy("kind", norm_id(F.col("reg_no")).alias("reg_key"),
                        codes.decode_district(F.col("district_code")).alias("district"))
               .agg(F.count(F.lit(1)).alias("address_rows")))
    return mailing.join(ids, ["kind", "reg_key"], "left_semi")


def _per_district(rows: DataFrame, weight) -> DataFrame:
    kind = F.col("kind")
    return rows.groupBy("district").agg(
        F.sum(F.when(kind == "professional", weight)).cast("bigint").alias("professionals"),
        F.sum(F.when(kind == "firm", weight)).cast("bigint").alias("firms"))


def district_coverage(addresses: DataFrame, professionals: DataFrame, firms: DataFrame) -> DataFrame:
    """Qualifying address rows per district label: district, professionals, firms (NULL for an empty side)."""
    return _per_district(mailing_addresses_of_active(addresses, professionals, firms), F.col("address_rows"))


def district_distinct_registrants(addresses: DataFrame, professionals: DataFrame, firms: DataFrame) -> DataFrame:
    """Distinct qualifying registrants per district label: district, professionals, firms."""
    return _per_district(mailing_addresses_of_active(addresses, professionals, firms), F.lit(1))


def open_desk_cases(cases: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Administrative cases at the registry desk in an open state: subject label and age in days."""
    keep = (is_flag(F.col("case_type"), CASE_TYPE) & (F.col("location_code") == REGISTRY_DESK)
            & F.col("state_code").isin(*OPEN_STATES))
    return cases.where(keep).select(codes.case_subject(F.col("subject_code")).alias("subject"), "opened_at",
                                    age_in_days(F.col("opened_at"), as_of).alias("age"))


def case_aging(cases: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Open desk cases per subject: subject, case_count (dated rows), mean_days_open (half-even whole days)."""
    return (open_desk_cases(cases, as_of).groupBy("subject")
            .agg(F.count("opened_at").alias("case_count"), round_to_long(F.avg("age")).alias("mean_days_open")))


def case_aging_formatted(cases: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    return case_aging(cases, as_of).select("subject", format_thousands(F.col("case_count")).alias("case_count"),
                                           "mean_days_open")


def case_aging_distribution(cases: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Spread of open-case ages per subject: subject, n, min_days, q1, median, q3, max_days."""
    ages = open_desk_cases(cases, as_of).where(F.col("age").isNotNull())
    q = quantiles(ages, ["subject"], "age")
    extremes = ages.groupBy("subject").agg(F.min("age").alias("min_days"), F.max("age").alias("max_days"))
    return q.join(extremes, "subject").select("subject", "n", F.col("min_days").cast("int"), "q1", "median", "q3",
                                              F.col("max_days").cast("int"))


# ---- runs over a folder of raw extracts -------------------------------------------------------

def run_active_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_registrants(read_table(spark, data_dir, "professionals"), read_table(spark, data_dir, "firms"))


def run_registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations_by_year(read_table(spark, data_dir, "professionals"), read_table(spark, data_dir, "firms"))


def run_professionals_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return professionals_by_status(read_table(spark, data_dir, "professionals"))


def run_professionals_by_status_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return professionals_by_status_formatted(read_table(spark, data_dir, "professionals"))


def run_professionals_by_status_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return professionals_by_status_category(read_table(spark, data_dir, "professionals"))


def run_firms_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return firms_by_status(read_table(spark, data_dir, "firms"))


def run_firms_by_status_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return firms_by_status_formatted(read_table(spark, data_dir, "firms"))


def run_students_by_graduation(spark: SparkSession, data_dir: str) -> DataFrame:
    return students_by_graduation(read_table(spark, data_dir, "students"))


def run_students_by_graduation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return students_by_graduation_year(read_table(spark, data_dir, "students"))


def _registry(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "addresses"), read_table(spark, data_dir, "professionals"),
            read_table(spark, data_dir, "firms"))


def run_district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_coverage(*_registry(spark, data_dir))


def run_district_distinct_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_distinct_registrants(*_registry(spark, data_dir))


def run_case_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_aging(read_table(spark, data_dir, "cases"))


def run_case_aging_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_aging_formatted(read_table(spark, data_dir, "cases"))


def run_case_aging_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_aging_distribution(read_table(spark, data_dir, "cases"))


# ---- reference SQL (DuckDB, over views named after the raw tables) -------------------------

_ACTIVE = "status_code = 1 AND upper(rtrim(record_type)) <> 'S'"

ACTIVE_REGISTRANTS_SQL = f"""
SELECT kind, reg_no, count(*) AS row_count FROM (
  SELECT 'professional' AS kind, upper(rtrim(reg_no)) AS reg_no FROM professionals WHERE {_ACTIVE}
  UNION ALL
  SELECT 'firm', upper(rtrim(reg_no)) FROM firms WHERE {_ACTIVE}) GROUP BY 1, 2
"""

REGISTRATIONS_BY_YEAR_SQL = f"""
SELECT kind, year, count(*) AS registered, count(*) FILTER (WHERE active) AS active_now FROM (
  SELECT 'professional' AS kind, CAST(year(registered_on) AS INTEGER) AS year, coalesce({_ACTIVE}, false) AS active
  FROM professionals WHERE upper(rtrim(record_type)) <> 'S'
  UNION ALL
  SELECT 'firm', CAST(year(registered_on) AS INTEGER), coalesce({_ACTIVE}, false)
  FROM firms WHERE upper(rtrim(record_type)) <> 'S') GROUP BY 1, 2
"""

PROFESSIONALS_BY_STATUS_SQL = f"""
SELECT {case_sql('status_code', codes.PROFESSIONAL_STATUS, codes.UNKNOWN_STATUS)} AS status,
       count(*) FILTER (WHERE sex_code = 2) AS female, count(*) FILTER (WHERE sex_code = 1) AS male,
       count(*) AS total
FROM professionals WHERE upper(rtrim(record_type)) <> 'S' AND sex_code IN (1, 2) GROUP BY 1
"""

PROFESSIONALS_BY_STATUS_FORMATTED_SQL = f"""
SELECT status, replace(format('{{:,}}', female), ',', '.') AS female, replace(format('{{:,}}', male), ',', '.') AS male,
       replace(format('{{:,}}', total), ',', '.') AS total
FROM ({PROFESSIONALS_BY_STATUS_SQL})
"""

_FIRM_TYPE_CASE = case_sql("firm_type_code", codes.FIRM_TYPE, codes.UNKNOWN_FIRM_TYPE)
FIRMS_BY_STATUS_SQL = (
    f"SELECT {case_sql('status_code', codes.FIRM_STATUS, codes.UNKNOWN_STATUS)} AS status, "
    + ", ".join(f"count(*) FILTER (WHERE {_FIRM_TYPE_CASE} = '{c}') AS {c}" for c in codes.FIRM_TYPE_COLUMNS)
    + ", count(*) AS total FROM firms WHERE upper(rtrim(record_type)) <> 'S' GROUP BY 1"
)

FIRMS_BY_STATUS_FORMATTED_SQL = (
    "SELECT status, "
    + ", ".join(f"replace(format('{{:,}}', {c}), ',', '.') AS {c}" for c in codes.FIRM_TYPE_COLUMNS + ["total"])
    + f" FROM ({FIRMS_BY_STATUS_SQL})"
)

PROFESSIONALS_BY_STATUS_CATEGORY_SQL = f"""
SELECT {case_sql('status_code', codes.PROFESSIONAL_STATUS, codes.UNKNOWN_STATUS)} AS status,
       {case_sql('category_code', codes.PROFESSIONAL_CATEGORY, None)} AS category, count(*) AS registrant_count
FROM professionals WHERE upper(rtrim(record_type)) <> 'S' GROUP BY 1, 2
"""

_GRADUATING = "upper(rtrim(record_type)) = 'E' AND status_code = 1 AND class_code = 3"

STUDENTS_BY_GRADUATION_SQL = f"""
SELECT rtrim(graduated_on) AS graduated_text,
       CASE WHEN regexp_full_match(rtrim(graduated_on), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(rtrim(graduated_on), '%Y-%m-%d') AS DATE) END AS graduated_on,
       count(graduated_on) AS student_count
FROM students WHERE {_GRADUATING} GROUP BY 1
"""

STUDENTS_BY_GRADUATION_YEAR_SQL = f"""
WITH s AS (SELECT trim(graduated_on) AS t FROM students WHERE {_GRADUATING}),
d AS (SELECT CASE
  WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE)
  END AS g FROM s)
SELECT CAST(year(g) AS INTEGER) AS grad_year, count(*) AS student_count FROM d GROUP BY 1
"""

_QUALIFYING_ADDRESSES = f"""
SELECT a.kind, upper(rtrim(a.reg_no)) AS reg_key, {district_sql('a.district_code')} AS district
FROM addresses a
WHERE upper(rtrim(a.is_active)) = 'SIM' AND upper(rtrim(a.is_mailing)) = 'SIM'
  AND ((a.kind = 'professional' AND upper(rtrim(a.reg_no)) IN
          (SELECT upper(rtrim(reg_no)) FROM professionals WHERE {_ACTIVE}))
    OR (a.kind = 'firm' AND upper(rtrim(a.reg_no)) IN (SELECT upper(rtrim(reg_no)) FROM firms WHERE {_ACTIVE})))
"""

DISTRICT_COVERAGE_SQL = f"""
SELECT district, CAST(sum(CASE WHEN kind = 'professional' THEN 1 END) AS BIGINT) AS professionals,
       CAST(sum(CASE WHEN kind = 'firm' THEN 1 END) AS BIGINT) AS firms
FROM ({_QUALIFYING_ADDRESSES}) GROUP BY 1
"""

DISTRICT_DISTINCT_REGISTRANTS_SQL = f"""
SELECT district, CAST(sum(CASE WHEN kind = 'professional' THEN 1 END) AS BIGINT) AS professionals,
       CAST(sum(CASE WHEN kind = 'firm' THEN 1 END) AS BIGINT) AS firms
FROM (SELECT DISTINCT * FROM ({_QUALIFYING_ADDRESSES})) GROUP BY 1
"""

_OPEN_CASES = f"""
SELECT {case_sql('subject_code', codes.CASE_SUBJECT, codes.UNKNOWN_SUBJECT)} AS subject, opened_at,
       datediff('day', CAST(opened_at AS DATE), current_date) AS age
FROM cases
WHERE upper(rtrim(case_type)) = 'ADM' AND location_code = 7 AND state_code IN (3001, 3035)
"""

CASE_AGING_SQL = f"""
SELECT subject, count(opened_at) AS case_count, CAST(round_even(avg(age), 0) AS BIGINT) AS mean_days_open
FROM ({_OPEN_CASES}) GROUP BY 1
"""

CASE_AGING_FORMATTED_SQL = f"""
SELECT subject, replace(format('{{:,}}', case_count), ',', '.') AS case_count, mean_days_open FROM ({CASE_AGING_SQL})
"""

CASE_AGING_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT subject AS g, age AS a, CAST(age AS DOUBLE) AS x,
                  row_number() OVER (PARTITION BY subject ORDER BY age) - 1 AS r,
                  count(*) OVER (PARTITION BY subject) AS n
           FROM ({_OPEN_CASES}) WHERE age IS NOT NULL),
h AS (SELECT g, any_value(n) AS n, CAST(min(a) AS INTEGER) AS min_days, CAST(max(a) AS INTEGER) AS max_days,
             least(greatest(0.25 * any_value(n) - 0.5, 0), any_value(n) - 1) AS h1,
             least(greatest(0.5 * any_value(n) - 0.5, 0), any_value(n) - 1) AS h2,
             least(greatest(0.75 * any_value(n) - 0.5, 0), any_value(n) - 1) AS h3 FROM v GROUP BY g)
SELECT h.g AS subject, h.n, h.min_days,
  max(x) FILTER (WHERE r = floor(h1)) + (h1 - floor(h1))
    * (max(x) FILTER (WHERE r = least(floor(h1) + 1, h.n - 1)) - max(x) FILTER (WHERE r = floor(h1))) AS q1,
  max(x) FILTER (WHERE r = floor(h2)) + (h2 - floor(h2))
    * (max(x) FILTER (WHERE r = least(floor(h2) + 1, h.n - 1)) - max(x) FILTER (WHERE r = floor(h2))) AS median,
  max(x) FILTER (WHERE r = floor(h3)) + (h3 - floor(h3))
    * (max(x) FILTER (WHERE r = least(floor(h3) + 1, h.n - 1)) - max(x) FILTER (WHERE r = floor(h3))) AS q3,
  h.max_days
FROM h JOIN v ON v.g = h.g GROUP BY h.g, h.n, h.min_days, h.max_days, h1, h2, h3
"""
