"""Builders of reference SQL (DuckDB) shared by several reports."""

from __future__ import annotations


def box_plot_sql(values_sql: str, key: str) -> str:
    """Box-plot statistics of ``values_sql`` (columns g, v) per group g, output key named ``key``.

    Ranks are zero-based in ascending order of v; quantiles interpolate at p*n - 0.5 clamped to
    [0, n-1]; whiskers are the extreme values within 1.5 IQR of the quartiles.
    """
    return f"""
WITH v AS (SELECT g, CAST(v AS DOUBLE) AS x,
                  row_number() OVER (PARTITION BY g ORDER BY v) - 1 AS r,
                  count(*) OVER (PARTITION BY g) AS n
           FROM ({values_sql}) WHERE v IS NOT NULL),
h AS (SELECT DISTINCT g, n,
             least(greatest(0.25 * n - 0.5, 0), n - 1) AS h1,
             least(greatest(0.5 * n - 0.5, 0), n - 1) AS h2,
             least(greatest(0.75 * n - 0.5, 0), n - 1) AS h3 FROM v),
p AS (SELECT h.*, v.r, v.x FROM h JOIN v ON v.g IS NOT DISTINCT FROM h.g
      WHERE v.r IN (floor(h.h1), least(floor(h.h1) + 1, h.n - 1), floor(h.h2), least(floor(h.h2) + 1, h.n - 1),
                    floor(h.h3), least(floor(h.h3) + 1, h.n - 1))),
q AS (SELECT g, any_value(n) AS n,
             max(x) FILTER (WHERE r = floor(h1)) + (any_value(h1) - floor(any_value(h1)))
               * (max(x) FILTER (WHERE r = least(floor(h1) + 1, n - 1)) - max(x) FILTER (WHERE r = floor(h1))) AS q1,
             max(x) FILTER (WHERE r = floor(h2)) + (any_value(h2) - floor(any_value(h2)))
               * (max(x) FILTER (WHERE r = least(floor(h2) + 1, n - 1)) - max(x) FILTER (WHERE r = floor(h2))) AS median,
             max(x) FILTER (WHERE r = floor(h3)) + (any_value(h3) - floor(any_value(h3)))
               * (max(x) FILTER (WHERE r = least(floor(h3) + 1, n - 1)) - max(x) FILTER (WHERE r = floor(h3))) AS q3
      FROM p GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS {key}, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo) AS whisker_low,
       max(v.x) FILTER (WHERE v.x <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS outliers
FROM f JOIN v ON v.g IS NOT DISTINCT FROM f.g
GROUP BY f.g, f.n, f.q1, f.median, f.q3
"""


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def case_sql(column: str, mapping: dict[str, tuple[int, ...]], default: str | None) -> str:
    """A CASE expression decoding integer codes to labels, ``default`` (or NULL) otherwise."""
    arms = " ".join(f"WHEN {column} IN ({', '.join(str(c) for c in codes)}) THEN {_quote(label)}"
                    for label, codes in mapping.items())
    tail = f" ELSE {_quote(default)}" if default is not None else ""
    return f"(CASE {arms}{tail} END)"


def district_sql(column: str) -> str:
    """District label: numeric text decoded through the district dictionary, other text unchanged."""
    from quorum.functions.codes import DISTRICT

    number = f"TRY_CAST(trim({column}) AS INTEGER)"
    arms = " ".join(f"WHEN {number} IN ({', '.join(str(c) for c in codes)}) THEN {_quote(label)}"
                    for label, codes in DISTRICT.items())
    return f"(CASE {arms} ELSE {column} END)"
