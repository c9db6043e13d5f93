"""Box-plot statistics per group: exact quantiles by distributed selection, and approximate ones.

A box plot needs the values at a few ranks of each group (quartiles interpolated at index
p*n - 0.5, clamped to [0, n-1]). Ranking every row with a window partitioned by the group puts a
whole group in one task, which does not survive a group holding a third of a 100 TB table.
``values_at_ranks`` finds the values at the wanted ranks by narrowing order-preserving buckets
(sign, binary exponent, then 12, 24, 36 or 48 mantissa bits):

1. rows are counted per group and bucket; these counts are all that is shuffled, and they form a
   small table;
2. a running count over it tells which bucket holds each wanted rank (at most six buckets per
   group);
3. a wanted bucket with several values and more than ``max_rows`` rows is split by 12 more mantissa
   bits, until it is small enough or 48 bits are used;
4. the values inside the wanted buckets are counted, and a running count over them, offset by the
   bucket's start, gives the value at each wanted rank.

Every step is a grouped sum with map-side combining and a join against at most six rows per
group. The small bucket tables are written once to the shared folder, so the planner knows
their real size (a broadcast when small, a shuffle join for very many groups) and nothing passes
through the driver. No task holds more than one final bucket's distinct values, and values outside
the wanted buckets stay where they were read. Whiskers and outliers then come from one more
conditional aggregate. The input is read once per step: write it first where it is costly to make.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.operators.keys import restore_keys, split_keys
from quorum.session import reliable_checkpoint

QUARTILES = (0.25, 0.5, 0.75)
LEVEL_BITS = 12
MAX_LEVEL = 4
MAX_ROWS = 2_000_000
MAX_BROADCAST_GROUPS = 100_000
_SCALE = ["_k_sign", "_k_exp"]


def _bucket(level: int) -> Column:
    """Bucket within (sign, exponent) at ``level``: the top 12*level mantissa bits, order-preserving."""
    steps = float(1 << (LEVEL_BITS * level))
    return (F.col("_k_sign") * F.floor((F.col("_k_m") - 1.0) * steps)).cast("long")


def _prepare(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    d = F.col("_v").cast("double")
    a = F.abs(d)
    e = F.when(a > 0, F.floor(F.log2(a))).otherwise(F.lit(0)).cast("int")
    sign = F.signum(d).cast("int")
    return df.select(*keys, F.col(value).alias("_v"), "_w").withColumns({
        "_k_sign": sign,
        "_k_exp": (sign * e).cast("int"),
        "_k_m": F.when(a > 0, a / F.pow(F.lit(2.0), e)).otherwise(F.lit(1.0)),
    })


def _spread() -> Column:
    """An upper bound on a bucket's distinct values: its rows, or one where all are equal."""
    return F.when(F.min("_v") == F.max("_v"), 1).otherwise(F.count(F.lit(1))).alias("_spread")


def _wanted_ranks(n: Column, probs: tuple[float, ...]) -> Column:
    """Array of the ranks needed to interpolate each quantile: floor(h) and floor(h)+1."""
    ranks = []
    for p in probs:
        h = F.least(F.greatest(F.lit(p) * n - 0.5, F.lit(0.0)), n - 1)
        lo = F.floor(h).cast("long")
        ranks += [lo, F.least(lo + 1, (n - 1).cast("long"))]
    return F.array_distinct(F.array(*ranks))


def _hits(stats: DataFrame, keys: list[str], parent: list[str], level: int) -> DataFrame:
    """Running counts over one level's bucket stats (offset by the parent's start) and the wanted
    ranks each bucket holds, with a bound on the number of its distinct values."""
    within = Window.partitionBy(*keys, *parent).orderBy(f"_b{level}").rowsBetween(Window.unboundedPreceding, 0)
    stats = (stats.withColumn("_end", F.col("_base") + F.sum("_c").over(within))
             .withColumn("_start", F.col("_end") - F.col("_c")))
    return (stats.withColumn("_rank", F.explode(F.filter(
        F.col("_ranks"), lambda r: (r >= F.col("_start")) & (r < F.col("_end")))))
        .select(*keys, *parent, f"_b{level}", "_n", "_start", "_rank", "_ranks", "_spread"))


def values_at_ranks(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...] = QUARTILES,
                    max_rows: int = MAX_ROWS) -> DataFrame:
    """Exact values at the interpolation ranks of ``probs`` within each group.

    ``df`` holds the non-NULL values to summarise and non-NULL keys. Returns (keys, _n, _rank,
    _v): one row per wanted rank with the value found at that zero-based ascending rank.
    """
    return _select(df.withColumn("_w", F.lit(1)), keys, value, probs, max_rows)[0]


def _select(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...],
            max_rows: int) -> tuple[DataFrame, int]:
    """``values_at_ranks`` of values that count ``_w`` times, plus an upper bound on the number of groups (the first bucket table's rows)."""
    base = _prepare(df, keys, value)

    by_key = Window.partitionBy(*keys)
    first = (base.withColumn("_b1", _bucket(1)).groupBy(*keys, *_SCALE, "_b1")
             .agg(F.sum("_w").alias("_c"), _spread())
             .withColumn("_n", F.sum("_c").over(by_key)))
    first = first.withColumn("_ranks", _wanted_ranks(F.col("_n").cast("double"), probs))
    # a running count in (sign, exponent, bucket) order across the whole group
    ordered = by_key.orderBy(*_SCALE, "_b1").rowsBetween(Window.unboundedPreceding, 0)
    first = (first.withColumn("_end", F.sum("_c").over(ordered)).withColumn("_start", F.col("_end") - F.col("_c")))
    hits = (first.withColumn("_rank", F.explode(F.filter(
        F.col("_ranks"), lambda r: (r >= F.col("_start")) & (r < F.col("_end")))))
        .select(*keys, *_SCALE, "_b1", "_n", "_start", "_rank", "_ranks", "_spread"))

    resolved: list[tuple[int, DataFrame]] = []
    level = 1
    group_bound = None
    while True:
        # the bucket table of this level is small; writing it once gives the planner its real size
        hits = reliable_checkpoint(hits)
        final = F.lit(level == MAX_LEVEL) | (F.col("_spread") <= max_rows)
        sizes = hits.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(~final, F.lit(1))).alias("todo")).first()
        if group_bound is None:
            group_bound = sizes["rows"]
        resolved.append((level, hits.where(final)))
        todo = hits.where(~final)
        if sizes["todo"] == 0:
            break
        parent = [*_SCALE, f"_b{level}"]
        bounds = (todo.select(*keys, *parent, F.col("_start").alias("_base"), "_n", "_ranks")
                  .dropDuplicates([*keys, *parent]))
        level += 1
        stats = (base.withColumns({f"_b{i}": _bucket(i) for i in range(1, level + 1)})
                 .join(bounds, [*keys, *parent])
                 .groupBy(*keys, *parent, f"_b{level}", "_base", "_n", "_ranks")
                 .agg(F.sum("_w").alias("_c"), _spread()))
        hits = _hits(stats, keys, parent, level)

    found = []
    for lvl, targets in resolved:
        bucket = [*_SCALE, f"_b{lvl}"]
        wanted = targets.select(*keys, *bucket, "_n", "_start", "_rank")
        exact = (base.withColumn(f"_b{lvl}", _bucket(lvl))
                 .join(wanted.select(*keys, *bucket).distinct(), [*keys, *bucket], "left_semi")
                 .groupBy(*keys, *bucket, "_v").agg(F.sum("_w").alias("_c")).join(wanted, [*keys, *bucket]))
        inside = (Window.partitionBy(*keys, *bucket, "_rank").orderBy("_v")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        exact = (exact.withColumn("_end", F.col("_start") + F.sum("_c").over(inside))
                 .withColumn("_start", F.col("_end") - F.col("_c")))
        found.append(exact.where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
                     .select(*keys, "_n", "_rank", "_v"))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out, group_bound


def _quantiles_on(values: DataFrame, keys: list[str], value: str, probs: tuple[float, ...],
                  names: tuple[str, ...], max_rows: int = MAX_ROWS) -> tuple[DataFrame, int]:
    found, group_bound = _select(values, keys, value, probs, max_rows)
    at = found.groupBy(*keys).agg(F.max("_n").alias("n"),
                                  F.map_from_entries(F.collect_list(F.struct("_rank", F.col("_v").cast("double"))))
                                  .alias("_at"))
    n = F.col("n").cast("double")
    cols = []
    for p, name in zip(probs, names):
        h = F.least(F.greatest(F.lit(p) * n - 0.5, F.lit(0.0)), n - 1)
        lo = F.floor(h).cast("long")
        hi = F.least(lo + 1, F.col("n") - 1)
        v_lo = F.element_at("_at", lo)
        v_hi = F.element_at("_at", hi)
        cols.append((v_lo + (h - lo) * (v_hi - v_lo)).alias(name))
    return at.select(*keys, F.col("n").cast("bigint").alias("n"), *cols), group_bound


def quantiles(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...] = QUARTILES,
              names: tuple[str, ...] = ("q1", "median", "q3"), max_rows: int = MAX_ROWS) -> DataFrame:
    """Exact quantiles per group, linear interpolation at index p*n - 0.5 clamped to [0, n-1].

    NULL values are skipped; a NULL key is a group of its own. Returns keys, n (bigint) and one
    double column per name of ``probs``.
    """
    values, sk = split_keys(df.where(F.col(value).isNotNull()).select(*keys, value, F.lit(1).alias("_w")), keys)
    q, _ = _quantiles_on(values, sk, value, probs, names, max_rows)
    return q.select(*restore_keys(keys), "n", *names)


def box_summary(df: DataFrame, keys: list[str], value: str, whisker: float = 1.5,
                max_rows: int = MAX_ROWS, times: str | None = None) -> DataFrame:
    """Quartiles, whiskers and outlier count per group, over the non-NULL values of ``value``.

    whisker_low is the smallest value >= q1 - whisker*iqr, whisker_high the largest value
    <= q3 + whisker*iqr; outliers are the values outside the whiskers. All statistics are doubles.
    A NULL key is a group of its own. Each row counts once, or as often as its column ``times`` says.
    The per-group fence table (one row per group) is broadcast
    to the values when the number of groups, bounded by the first bucket table, is small.
    """
    weight = (F.lit(1) if times is None else F.col(times)).alias("_w")
    values, sk = split_keys(df.where(F.col(value).isNotNull()).select(*keys, value, weight), keys)
    q, group_bound = _quantiles_on(values, sk, value, QUARTILES, ("q1", "median", "q3"), max_rows)
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns({"_low": F.col("q1") - whisker * iqr, "_high": F.col("q3") + whisker * iqr})
    # one row per group: broadcast when the checked group bound is small, a shuffle join otherwise
    if group_bound <= MAX_BROADCAST_GROUPS:
        fences = F.broadcast(fences)
    d = F.col(value).cast("double")
    stats = (values.join(fences, sk)
             .groupBy(*sk)
             .agg(*[F.max(c).alias(c) for c in ("n", "q1", "median", "q3")],
                  F.min(F.when(d >= F.col("_low"), d)).alias("whisker_low"),
                  F.max(F.when(d <= F.col("_high"), d)).alias("whisker_high"),
                  F.coalesce(F.sum(F.when((d < F.col("_low")) | (d > F.col("_high")), F.col("_w"))), F.lit(0)).alias("outliers")))
    return stats.select(*restore_keys(keys), "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                        F.col("outliers").cast("bigint").alias("outliers"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...],
                     names: tuple[str, ...], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (rank error about n/accuracy).

    Each returned value is an actual value of the group, in the input type; n is exact.
    """
    values = df.where(F.col(value).isNotNull())
    agg = values.groupBy(*keys).agg(F.count(value).alias("n"),
                                    F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
