"""Display text for published tables: Brazilian-style counts and plain percentages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_thousands(n: Column) -> Column:
    """Whole number with a dot between groups of three digits: 1234567 -> 1.234.567; NULL stays NULL."""
    return F.translate(F.format_number(n, 0), ",", ".")


def format_percent(x: Column) -> Column:
    """Two decimals, dot as decimal mark, no grouping, trailing %: 33.333 -> 33.33%, half to even."""
    return F.concat(F.call_function("format_number", x.cast("double"), F.lit("0.00")), F.lit("%"))


def format_month(month: Column, pattern: str = "MM/yyyy") -> Column:
    return F.date_format(month, pattern)


def map_columns(df: DataFrame, fn: Callable[[Column], Column], exclude: list[str]) -> DataFrame:
    """Applies one scalar function to every column not in ``exclude``, in a single projection."""
    return df.select(*[F.col(c) if c in exclude else fn(F.col(c)).alias(c) for c in df.columns])
