"""Quality rules over texts, with a verdict on each host.

A host whose pages mostly break the rules is rejected as a whole. Its failure rate is shrunk
towards that of all hosts with a beta prior fitted to the hosts' rates, so a host with few pages
needs more evidence than one with many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.session import reliable_checkpoint

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
# A host goes when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.8


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    code = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    _, pairs = np.unique(code[:-1] * len(codes) + code[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * len(codes) + code[2:], return_inverse=True, return_counts=True)
    found = np.flatnonzero(times[window] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[found + i] = True
    return int(covered.sum())


def text_figures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    data = text.encode()
    words = data.split()  # of bytes, split() takes the six ASCII spaces alone
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def measure_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, source`` and the figures of each whole text; a NULL text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = np.array([text_figures(t or "") for t in batch.column(2).to_pylist()], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(x) for x in figures.T)], names=names)

    source = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    names = ["doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, source string, " + ", ".join(f"{n} bigint" for n in names[2:])
    return source.mapInArrow(measure, schema)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """``source, n_documents, n_failed, failure_rate, host_kept``, a row per host.

    The prior's mean and spread are those of the hosts' own rates (method of moments). Where all
    hosts agree, or there is only one, the rates stand as they are.
    """
    hosts = measured.groupBy("source").agg(F.count("*").alias("n_documents"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"))
    weight = F.when(F.col("spread") > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(0.0))).otherwise(0.0)
    shrunk = (F.col("n_failed") + F.col("mean") * weight) / (F.col("n_documents") + weight)
    return (hosts.join(F.broadcast(prior))  # one row
            .select("source", "n_documents", "n_failed", shrunk.alias("failure_rate"), (shrunk <= MAX_HOST_FAILURES).alias("host_kept")))


def breaks_rules(n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray) -> Column | np.ndarray:
    return (n_words < MIN_WORDS) | (n_repeat_words > MAX_REPEATED * n_words)


def judge_quality(documents: DataFrame) -> DataFrame:
    """Figures and verdict of each document: it stays if it keeps the rules and its host does.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, failure_rate``, one row per input row. Documents without a source share one host. An
    empty or NULL text fails.
    """
    measured = reliable_checkpoint(measure_texts(documents).withColumn("base_failed", breaks_rules(F.col("n_words"), F.col("n_repeat_words"))))
    hosts = reliable_checkpoint(host_verdicts(measured)).withColumnRenamed("source", "host")
    return measured.join(hosts, F.col("source").eqNullSafe(F.col("host"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "failure_rate")


def drop_poor_texts(documents: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Hosts are judged first. Then the texts are measured once more and leave their task only if they
    keep the rules, so texts are never shuffled to meet their verdicts; only the list of rejected
    hosts is joined.
    """
    judged = measure_texts(documents).select("source", breaks_rules(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed"))
    rejected = reliable_checkpoint(host_verdicts(judged).where("NOT host_kept").select(F.struct("source").alias("host")))
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = np.array([text_figures(text or "") for text in batch.column(at).to_pylist()], np.int64).reshape(-1, 5)
            yield batch.filter(pa.array(~breaks_rules(figures[:, 0], figures[:, 4])))

    rows = documents.mapInArrow(keep, documents.schema).select(F.struct("*").alias("row"))
    return rows.join(rejected, F.struct(F.col("row.source").cast("string").alias("source")) == F.col("host"), "left_anti").select("row.*")
