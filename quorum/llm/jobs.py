"""Jobs over the tables of a folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm import bpe, clusters, decontaminate, licenses, lines, passages, quality, secrets, simhash, suffixes, warc, wordpiece
from quorum.session import job_folder, new_run_id


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash over four-word shingles, linked at four or fewer bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), words_in_shingle=4, distance=4)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of each document, for sizing a training run."""
    return wordpiece.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.encode_texts(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), digests=True)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of each document and whether it stays."""
    return quality.judge_quality(table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what is left without lines that ten documents share."""
    left = lines.drop_shared_lines(table(spark, data_dir, "documents"), min_documents=10, min_length=1)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely credentials per document, as ``kind:start:end`` joined by commas."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    written = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("forms", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.FORMS), F.sha2(written(F.col("forms")), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps without 100-byte strings that start earlier."""
    left = suffixes.remove_repeated_bytes(table(spark, data_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps without 50-word passages of earlier documents."""
    left = passages.remove_repeated_passages(table(spark, data_dir, "documents"), length=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages in the shared folder and lists the records read back from there."""
    path = f"{job_folder(spark, 'archives')}/{new_run_id()}"
    warc.write_archive(table(spark, data_dir, "pages"), path, min_bytes=0)
    return warc.read_archive(spark, path)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings, with the digest of each centroid."""
    found = clusters.cluster_vectors(table(spark, data_dir, "embeddings"), clusters=8, rounds=10, dimensions=64)
    return found.select(*found.columns[:-1], F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names; the score is the share of the best notice that is in place."""
    found = licenses.find_licenses(table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts, named = F.col("phrases.start"), F.col("phrases.label")
    phrase_score = F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
                        joined(named).alias("base_labels"), joined(F.concat(named, "notices.label")).alias("labels"), F.greatest(phrase_score, F.array_max("notices.share")).alias("score"))
