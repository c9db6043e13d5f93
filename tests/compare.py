"""Comparing a Spark result with the rows of reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["payments", "debts", "debit_codes", "professionals", "firms", "students", "addresses", "cases",
          "observations", "debt_slips", "case_movements"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, rel):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if rel is None else v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def rows_match(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    """Compares two bags of rows, floats with a relative tolerance; returns (ok, message)."""
    a = sorted([tuple(_norm(v, rel) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v, rel) for v in r) for r in duck_rows], key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, "ok"


def compare(df, con, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in df.collect()]
    cols = df.columns
    duck_rel = con.sql(sql)
    dcols = duck_rel.columns
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} vs sql {dcols}"
    return rows_match(spark_rows, duck_rel.fetchall(), rel)
