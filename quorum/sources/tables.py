"""Reading the raw extracts: Parquet files, JDBC tables and queries, and small literal tables.

Every read uses the declared schema of ``quorum.sources.schemas``, so a report never depends
on schema inference, and a delivery whose columns or types differ fails before any work starts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A delivered table lacks a declared column or carries it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raises ``SchemaMismatch`` unless every declared column is present with its declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Scans one raw table with its declared schema.

    With ``validate`` the file schema (from a Parquet footer, no data read) is compared with the
    declared one and the declared columns are selected from that same scan, so the files are
    listed once. Column pruning and filter pushdown reach the scan as usual.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if not validate:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Scans several raw tables once, so every report of a job sees the same file listing."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Reads a table or view over JDBC, optionally split into parallel range reads.

    ``table`` may be qualified with another database (``OTHERDB..CASES`` style names are passed
    through unchanged). With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries, one per task, instead of a single-connection read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned JDBC reads need lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Loads the result of one SQL statement run by the source database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small labelled table of parameters (baselines, categories) with an explicit schema."""
    return spark.createDataFrame(rows, schema)
