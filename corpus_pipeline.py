"""Prepares the documents of a folder for training, stage by stage.

Low-quality documents go first, then lines that many documents share, near-duplicates, and
documents that hold benchmark items. What is left is encoded. Each stage's result is written
to the shared folder, so a later failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm import bpe, decontaminate, lines, quality, simhash
from quorum.llm.jobs import table, tokenizer_file
from quorum.session import reliable_checkpoint, run_steps


def text_id() -> Column:
    """A repeated or NULL id names one text together with the text's hash."""
    return F.struct("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"))


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", text_id())


def listed(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents with (``left_semi``) or without (``left_anti``) one of the ``keyed`` ids."""
    rows = docs.select(F.struct("*").alias("row"), text_id().alias("own_id"))
    return rows.join(ids.select(F.col("doc_id").alias("listed_id")), F.col("own_id") == F.col("listed_id"), how).select("row.*")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents without the ``keyed`` ids, by a sorted join at every size: the list grows with the corpus."""
    return listed(docs, ids.hint("merge"), "left_anti")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that break the quality rules or come from a host that mostly does."""
    return quality.drop_poor_texts(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that ten or more documents share, all but the first of each."""
    return lines.drop_shared_lines(docs, min_documents=10, keep_first=True, whole_rows=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, that with the smallest id."""
    groups = reliable_checkpoint(simhash.near_duplicates(keyed(docs), words_in_shingle=4, distance=4).select("doc_id", "component_id"))
    first = F.col("doc_id") == F.col("component_id")
    repeated = reliable_checkpoint(groups.where(first).groupBy("doc_id").count().where("count > 1"))
    others = groups.where(~first).select("doc_id").unionByName(repeated.select("doc_id")).distinct()
    return without(docs, others).unionByName(listed(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without(docs, decontaminate.find_leaks(keyed(docs), table(spark, data_dir, "benchmark")).select("doc_id").distinct())


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    return run_steps(table(spark, data_dir, "documents"), [lambda docs, stage=stage: stage(spark, docs, data_dir) for _, stage in STAGES])
