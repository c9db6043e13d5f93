"""Grouping keys that may be NULL, made safe for equi-joins.

A NULL group (an unlabelled category, a missing date) is a group of its own in ``groupBy``, but
never matches in an equi-join. Operators that aggregate and join back split each key into a
non-NULL flag and a non-NULL value, join on those, and restore the key at the end. Plain column
equality keeps the join a hash-partitioned equi-join that can reuse an existing partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _filler(data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(data_type, T.TimestampNTZType):
        return F.lit(dt.datetime(1970, 1, 1))
    if isinstance(data_type, T.TimestampType):
        return F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    return F.lit(0).cast(data_type)


def split_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Adds (flag, value) surrogate columns for each key; returns the frame and the surrogate names."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = {}
    names = []
    for i, key in enumerate(keys):
        cols[f"_kn{i}"] = F.col(key).isNull()
        cols[f"_kv{i}"] = F.coalesce(F.col(key), _filler(types[key]).cast(types[key]))
        names += [f"_kn{i}", f"_kv{i}"]
    return df.withColumns(cols), names


def restore_keys(keys: list[str]) -> list[Column]:
    """The original key columns, rebuilt from their surrogates."""
    return [F.when(~F.col(f"_kn{i}"), F.col(f"_kv{i}")).alias(key) for i, key in enumerate(keys)]
