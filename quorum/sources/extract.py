"""Copying the council's source relations over JDBC into the canonical raw tables.

The source systems keep one relation per ledger or source with their own column names (three
payment histories, four debt views, two address tables, a case table in a second database). A
``Relation`` names a source relation, how its columns map onto a canonical table, and the
discriminator value it contributes (``source``, ``ledger`` or ``kind``). Relations of the same
canonical table are read in parallel range partitions, renamed, stacked and written once as
Parquet with the declared schema, replacing the previous extract of that table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.sources.schemas import SCHEMAS
from quorum.sources.tables import read_jdbc_table


@dataclass(frozen=True)
class Relation:
    """One source relation and how it maps onto a canonical table."""

    table: str                      # canonical table, a key of SCHEMAS
    dbtable: str                    # source relation, may be qualified with another database
    columns: dict[str, str]         # canonical column -> source column
    constants: dict[str, str] = field(default_factory=dict)   # canonical column -> fixed value
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def conform(df: DataFrame, relation: Relation) -> DataFrame:
    """Selects and renames a source relation's columns into the canonical schema (missing ones NULL)."""
    schema = SCHEMAS[relation.table]
    cols = []
    for f in schema.fields:
        if f.name in relation.columns:
            cols.append(F.col(f"`{relation.columns[f.name]}`").cast(f.dataType).alias(f.name))
        elif f.name in relation.constants:
            cols.append(F.lit(relation.constants[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_relation(spark: SparkSession, url: str, relation: Relation, properties: dict | None = None) -> DataFrame:
    raw = read_jdbc_table(spark, url, relation.dbtable, properties, relation.partition_column,
                          relation.lower_bound, relation.upper_bound, relation.num_partitions)
    return conform(raw, relation)


def extract_sources(spark: SparkSession, url: str, relations: list[Relation], out_dir: str,
                    properties: dict | None = None) -> dict[str, str]:
    """Copies every relation and writes one Parquet table per canonical table under ``out_dir``.

    Returns the written path of each canonical table.
    """
    by_table: dict[str, list[DataFrame]] = {}
    for relation in relations:
        by_table.setdefault(relation.table, []).append(read_relation(spark, url, relation, properties))
    written = {}
    for table, frames in by_table.items():
        path = f"{out_dir.rstrip('/')}/{table}.parquet"
        reduce(DataFrame.unionByName, frames).write.mode("overwrite").parquet(path)
        written[table] = path
    return written
