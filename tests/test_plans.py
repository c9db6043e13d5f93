"""Physical plans: JVM-side expressions only, filters at the scan, the fixed lookup broadcast."""

import re

import pytest

from quorum.plans import billing, caseflow, finance, indicators, observations, receivables, registry, validation

MODULES = [finance, receivables, billing, registry, caseflow, indicators, validation, observations]
REPORTS = [(m, name) for m in MODULES for name in dir(m) if name.startswith("run_")]


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_no_python_evaluation(spark, data_root, module, name):
    plan = executed(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_payment_filters_reach_the_scan(spark, data_root):
    df = finance.run_monthly_revenue(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(paid_on" in plan
    assert "reg_no" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_payer_sketches_are_kept_per_month(spark, data_root):
    plan = executed(finance.run_approx_paying_registrants_by_month(spark, f"{data_root}/sf0.001"))
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\], functions=\[[^\n]*approx_count_distinct", plan)
    assert keys and all(re.fullmatch(r"month#\d+", k) for k in keys)


def test_debit_codes_are_broadcast(spark, data_root):
    plan = executed(receivables.run_receivables_schedule(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_lookup_is_not_forced_to_broadcast(spark):
    from pyspark.sql import functions as F

    from quorum.operators.joins import broadcast_if_small

    lookup = spark.range(50).withColumnRenamed("id", "k")
    fact = spark.range(1000).select((F.col("id") % 50).alias("k"))
    small = fact.join(broadcast_if_small(lookup, max_rows=100), "k")
    big = fact.join(broadcast_if_small(lookup, max_rows=10), "k")
    assert "broadcast" in small._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "broadcast" not in big._jdf.queryExecution().optimizedPlan().toString().lower()
