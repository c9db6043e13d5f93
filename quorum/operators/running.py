"""Running totals over long ordered series, computed in nested blocks.

A window ``partitionBy(series).orderBy(...)`` puts a whole series in one task. Here the sort order
is cut into contiguous blocks (for example one day of a category) and each block into contiguous
sub-blocks (for example a range of ids within that day):

* each sub-block is summed with its own window, so a task holds at most one sub-block;
* sub-block totals give offsets within their block (a window per block over its sub-blocks);
* block totals give offsets within the series (a window per series over its blocks);
* both offsets are joined back to the rows and added.

The two offset tables are aggregates far smaller than the rows, and no window ever spans a whole
series or a whole block of rows, so one hot category or one hot day does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.operators.keys import split_keys
from quorum.session import reliable_checkpoint


def _sum_keeping_null(*cols: Column) -> Column:
    """Sum of the columns, NULL only when all of them are NULL."""
    any_value = None
    total = F.lit(0)
    for c in cols:
        any_value = c.isNotNull() if any_value is None else (any_value | c.isNotNull())
        total = total + F.coalesce(c, F.lit(0))
    return F.when(any_value, total)


def blocked_running_sum(df: DataFrame, series: list[str], blocks: list[str], sub_blocks: list[str],
                        within: list[Column], value: str, out: str, sum_type: str = "decimal(29,4)") -> DataFrame:
    """Adds ``out`` = sum of non-NULL ``value`` over the rows of the same series up to this row.

    The series order is ``blocks`` then ``sub_blocks`` (ascending, NULLs last) then ``within``;
    blocks and sub-blocks must be prefixes of that order so each is a contiguous run. ``out`` is
    NULL until the series has a non-NULL value. NULL keys form groups of their own.
    """
    cols = df.columns
    keyed, keys = split_keys(df, series + blocks + sub_blocks)
    s_keys = keys[: 2 * len(series)]
    b_keys = keys[2 * len(series): 2 * (len(series) + len(blocks))]
    c_keys = keys[2 * (len(series) + len(blocks)):]

    # the sub-block table feeds both offset levels; written once, the rows are scanned only twice
    fine = reliable_checkpoint(keyed.groupBy(*s_keys, *b_keys, *c_keys).agg(F.sum(value).alias("_fine_sum")))
    before_in_block = (Window.partitionBy(*s_keys, *b_keys).orderBy(*c_keys)
                       .rowsBetween(Window.unboundedPreceding, -1))
    fine = fine.withColumn("_fine_offset", F.sum("_fine_sum").over(before_in_block))

    coarse = fine.groupBy(*s_keys, *b_keys).agg(F.sum("_fine_sum").alias("_block_sum"))
    before_block = Window.partitionBy(*s_keys).orderBy(*b_keys).rowsBetween(Window.unboundedPreceding, -1)
    coarse = coarse.withColumn("_block_offset", F.sum("_block_sum").over(before_block)).drop("_block_sum")
    offsets = (fine.join(coarse, s_keys + b_keys)
               .select(*s_keys, *b_keys, *c_keys, "_block_offset", "_fine_offset"))

    inside = (Window.partitionBy(*s_keys, *b_keys, *c_keys).orderBy(*within)
              .rowsBetween(Window.unboundedPreceding, 0))
    rows = keyed.withColumn("_local", F.sum(value).over(inside))
    joined = rows.join(offsets, s_keys + b_keys + c_keys, "left")
    level = _sum_keeping_null(F.col("_block_offset"), F.col("_fine_offset"), F.col("_local"))
    return joined.select(*cols, level.cast(sum_type).alias(out))
