"""Reports stay exact when one key holds about a third of all rows.

The hot tables are made up for the test from the odd-rows extract: one payer, one payment's
copies, one address owner and one observation day each get as many extra rows as the table has.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import compare, duck
from quorum.plans import finance, indicators, observations, registry, validation

CASES = [
    (finance, "daily_revenue"), (finance, "monthly_revenue"), (finance, "paying_registrants_by_month"),
    (finance, "payment_amount_distribution"), (validation, "cross_source_duplicate_payments"),
    (validation, "payment_filter_summary"), (registry, "district_coverage"),
    (registry, "district_distinct_registrants"), (validation, "orphan_addresses"),
    (indicators, "delinquency_by_district"), (indicators, "active_payer_rate_by_year"),
    (observations, "observation_series"), (observations, "category_distribution"),
]


@pytest.fixture(scope="module")
def hot_dir(spark, data_root):
    src, out = f"{data_root}/odd", tempfile.mkdtemp(prefix="run-")
    tables = ["payments", "debts", "debit_codes", "professionals", "firms", "students", "addresses", "cases",
              "observations"]
    frames = {t: spark.read.parquet(f"{src}/{t}.parquet") for t in tables}
    pay = frames["payments"]
    n = pay.count()
    one_payer = pay.limit(n).withColumn("reg_no", F.lit("F000000001"))
    one_payment = pay.where("slip_no IS NOT NULL AND trim(slip_no) <> '' AND paid_on >= '2020-01-01' "
                            "AND source <> 'h05'").limit(1)
    copies = (one_payment.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2))))
              .select(*pay.columns))
    frames["payments"] = pay.unionByName(one_payer).unionByName(copies)
    addr = frames["addresses"]
    owner = frames["professionals"].where("status_code = 1 AND record_type = 'O'").first()["reg_no"]
    hot_owner = (addr.withColumns({"reg_no": F.lit(owner), "kind": F.lit("professional"),
                                   "is_active": F.lit("SIM"), "is_mailing": F.lit("SIM")})
                 .select(*addr.columns))
    frames["addresses"] = addr.unionByName(hot_owner)
    obs = frames["observations"]
    top = obs.agg(F.max("obs_id")).collect()[0][0]
    hot_day = obs.select((F.col("obs_id") + top).alias("obs_id"), F.lit("2024-02-29").cast("date").alias("observed_on"),
                         "value", F.lit("ROTINA").alias("category"))
    frames["observations"] = obs.unionByName(hot_day)
    for t, df in frames.items():
        df.write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_hot_keys_keep_results_exact(spark, hot_dir, module, name):
    df = getattr(module, "run_" + name)(spark, hot_dir)
    ok, message = compare(df, duck(hot_dir), getattr(module, name.upper() + "_SQL"))
    assert ok, message
