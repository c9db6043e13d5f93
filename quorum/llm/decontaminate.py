"""Search for benchmark items inside training documents.

An item counts as leaked when a document holds most of its word shingles, however long the
document is. Comparing whole documents would hide a short item in a long text, so the search is
for containment: of an item's smallest shingle hashes, more than the share that may be missing
are kept as its sketch, and a document that holds enough of the item must hold one of them.
Documents therefore publish only hashes below a bound, which depends on their size: an item is
searched for in those large enough to hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.session import reliable_checkpoint

SPACES = "[ \\t-\\r]+"
SHINGLE = 5
MIN_CONTAINED = 0.8


def with_words(texts: DataFrame) -> DataFrame:
    """Replaces ``text`` by its lower-case words between ASCII white space."""
    return texts.withColumn("words", F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), SPACES), lambda w: w != "")).drop("text")


def with_hashes(texts: DataFrame) -> DataFrame:
    """Adds ``hashes``: distinct hashes of the shingles in ``words``, made from hashes of words."""
    starts = F.when(F.size("word_hashes") >= SHINGLE, F.sequence(F.lit(0), F.size("word_hashes") - SHINGLE)).otherwise(F.array().cast("array<int>"))
    hashed = texts.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("hashes", F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get("word_hashes", i + k) for k in range(SHINGLE)])))).drop("word_hashes")


def with_shingles(texts: DataFrame, name: str) -> DataFrame:
    """Adds the distinct shingles of ``words`` themselves."""
    starts = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(1), F.size("words") - SHINGLE + 1)).otherwise(F.array().cast("array<int>"))
    return texts.withColumn(name, F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice("words", i, SHINGLE), " "))))


def find_leaks(documents: DataFrame, items: DataFrame, *, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """Items that documents contain: ``doc_id, item_id, n_shingles, n_shared, containment``.

    ``items`` has ``item_id`` and ``text``. One row per document and item whose distinct five-word
    shingles lie in the document to the share ``min_contained`` or more. Items under five words,
    empty and NULL texts have no shingles and never match. Repeated rows are reported once.
    """
    size = F.size("item_shingles")
    known = with_shingles(with_hashes(with_words(items.select("item_id", F.col("text").cast("string").alias("text")))), "item_shingles").drop("words").withColumn("hashes", F.array_sort("hashes"))
    known = reliable_checkpoint(known.where(F.size("hashes") > 0).withColumn("sketch", F.slice("hashes", F.lit(1), F.least(F.size("hashes"), F.floor((1 - min_contained) * size + 1e-9).cast("int") + 1)))
                                .withColumn("size_class", F.floor(F.log2(size)).cast("int")).drop("hashes").distinct())
    # At most 31 classes: the smallest item of each and the largest hash in its sketches.
    bounds = known.groupBy("size_class").agg(F.min(size).alias("least"), F.max(F.element_at("sketch", -1)).alias("bound")).collect()
    none = F.lit(-(2**63)).cast("long")
    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    hashed = with_hashes(with_words(source))
    bound = F.greatest(none, none, *[F.when(F.size("hashes") >= min_contained * b["least"] - 1e-9, F.lit(b["bound"])).otherwise(none) for b in bounds])
    published = hashed.withColumn("bound", bound).select("doc_id", F.explode(F.filter("hashes", lambda h: h <= F.col("bound"))).alias("hash"))
    sketches = known.select("item_id", F.explode("sketch").alias("hash"))
    candidates = reliable_checkpoint(published.join(sketches, "hash").select("doc_id", "item_id").distinct())
    pairs = candidates.join(known.select("item_id", "item_shingles"), candidates["item_id"].eqNullSafe(known["item_id"])).select(candidates["doc_id"].alias("candidate_id"), candidates["item_id"], "item_shingles")
    found = candidates.select(F.col("doc_id").alias("candidate_id")).distinct()
    searched = with_shingles(with_words(source.join(found, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left_semi")), "own")
    shared = F.size(F.array_intersect("item_shingles", "own"))
    return (searched.join(pairs, F.col("doc_id").eqNullSafe(F.col("candidate_id")))
            .select("doc_id", "item_id", F.size("item_shingles").cast("long").alias("n_shingles"), shared.cast("long").alias("n_shared"))
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("containment") >= min_contained - 1e-9).distinct())
