"""Joins whose physical strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup up to this many rows is copied to every executor; beyond it the join shuffles.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Marks ``lookup`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the lookup, never the fact side. A larger
    lookup is left to the planner: a sort-merge or shuffled hash join, which adaptive execution
    may still turn into a broadcast once the real size is known.
    """
    rows = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if rows <= max_rows else lookup


def join_lookup(fact: DataFrame, lookup: DataFrame, on: list[str] | str, max_rows: int = DEFAULT_BROADCAST_ROWS,
                how: str = "inner") -> DataFrame:
    """Equi-join of a large fact table with a lookup table; a key listed k times matches k times."""
    return fact.join(broadcast_if_small(lookup, max_rows), on, how)
