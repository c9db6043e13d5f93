"""Polynomial trend of many short monthly series in one job.

Positions are always x = 0..n-1, so least squares with an intercept can use discrete orthogonal
(Gram) polynomials in t = x - (n-1)/2:

    P0 = 1, P1 = t, P2 = t^2 - (n^2-1)/12, P3 = t^3 - t(3n^2-7)/20,
    c_k = sum(y P_k) / sum(P_k^2),  fit(x) = sum_k c_k P_k(t).

Every coefficient is a plain sum over the series, so one window pass over the (already
aggregated) monthly table fits every series at once: no collect, no per-series model object.

With n <= degree the system is underdetermined; the fit then passes through every point and
(c1..c_degree) has the smallest Euclidean norm. With d_i = y_i - y_0 the solutions are
    n = 1: fit = y0
    n = 2: fit = y0 + d1 * u(x) / degree,            u(x) = x + x^2 + ... + x^degree
    n = 3: fit = y0 + a * u(x) + b * v(x),           v(x) = 2x + 4x^2 + ... + (2x)^degree
where (a, b) solve [[g11, g12], [g12, g22]] (a, b) = (d1, d2) with g11 = degree,
g12 = 2 + 4 + ... + 2^degree and g22 = 4 + 16 + ... + 4^degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DEGREE = 3


def _gram(t: Column, n: Column, k: int) -> Column:
    if k == 0:
        return F.lit(1.0)
    if k == 1:
        return t
    if k == 2:
        return t * t - (n * n - 1) / 12.0
    return t * t * t - t * (3.0 * n * n - 7.0) / 20.0


def _powers_sum(x: Column, degree: int, base: float = 1.0) -> Column:
    total = F.lit(0.0)
    for k in range(1, degree + 1):
        total = total + F.pow(F.lit(base) * x, F.lit(float(k)))
    return total


def _predict(x: Column, m: dict[str, Column], degree: int) -> Column:
    """Fitted polynomial at position x, from the per-series sums carried in ``m``."""
    n = m["n"]
    t = x - (n - 1) / 2.0
    gram = m["c0"]
    for k in range(1, degree + 1):
        gram = gram + m[f"c{k}"] * _gram(t, n, k)
    d1 = m["y1"] - m["y0"]
    d2 = m["y2"] - m["y0"]
    g11 = float(degree)
    g12 = float(sum(2 ** k for k in range(1, degree + 1)))
    g22 = float(sum(4 ** k for k in range(1, degree + 1)))
    det = g11 * g22 - g12 * g12
    expr = F.when(n == 1, m["y0"])
    if degree >= 2:
        expr = expr.when(n == 2, m["y0"] + d1 * _powers_sum(x, degree) / g11)
    if degree >= 3:
        a = (g22 * d1 - g12 * d2) / det
        b = (g11 * d2 - g12 * d1) / det
        expr = expr.when(n == 3, m["y0"] + a * _powers_sum(x, degree) + b * _powers_sum(x, degree, 2.0))
    return expr.otherwise(gram)


def fit_trend(series: DataFrame, keys: list[str], order: str, value: str, degree: int = 3, horizon: int = 8,
              step_months: int = 1) -> DataFrame:
    """Fits ``value`` against its position in each series and adds ``horizon`` forecast rows.

    ``series`` has one row per (keys, order) with ``order`` a month date; gaps are skipped, so x is
    the position among the months present. Returns keys, x (int), the order column, total
    (double, NULL on forecasts), trend (double) and is_forecast. Forecast months follow the last
    observed month by ``step_months`` each.
    """
    if not 1 <= degree <= MAX_DEGREE:
        raise ValueError(f"degree must be between 1 and {MAX_DEGREE}")
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(order)
    s = (series.select(*keys, order, F.col(value).cast("double").alias("_y"))
         .withColumn("x", (F.row_number().over(ordered) - 1).cast("int"))
         .withColumn("_n", F.count(F.lit(1)).over(by_key).cast("double")))
    t = F.col("x") - (F.col("_n") - 1) / 2.0
    sums = {"_sy0": F.sum("_y").over(by_key)}
    for k in range(1, degree + 1):
        p = _gram(t, F.col("_n"), k)
        sums[f"_sy{k}"] = F.sum(F.col("_y") * p).over(by_key)
        sums[f"_pp{k}"] = F.sum(p * p).over(by_key)
    for i in range(3):
        sums[f"_y{i}"] = F.max(F.when(F.col("x") == i, F.col("_y"))).over(by_key)
    sums["_last"] = F.max(order).over(by_key)
    s = s.withColumns(sums)
    model = {"n": F.col("_n"), "c0": F.col("_sy0") / F.col("_n")}
    for k in range(1, degree + 1):
        model[f"c{k}"] = F.when(F.col(f"_pp{k}") > 0, F.col(f"_sy{k}") / F.col(f"_pp{k}")).otherwise(F.lit(0.0))
    for i in range(3):
        model[f"y{i}"] = F.col(f"_y{i}")

    # One pass: every observed row yields itself (step 0); the last one also yields the forecasts.
    last = F.col("x") == F.col("_n").cast("int") - 1
    steps = F.when(last, F.sequence(F.lit(0), F.lit(max(horizon, 0)))).otherwise(F.array(F.lit(0)))
    s = s.withColumn("_step", F.explode(steps))
    ahead = F.col("_step") > 0
    x = (F.col("x") + F.col("_step")).cast("int")
    return s.select(*keys, x.alias("x"),
                    F.when(ahead, F.add_months(F.col("_last"), F.col("_step") * step_months))
                    .otherwise(F.col(order)).alias(order),
                    F.when(~ahead, F.col("_y")).alias("total"),
                    _predict(x.cast("double"), model, degree).alias("trend"),
                    ahead.alias("is_forecast"))
