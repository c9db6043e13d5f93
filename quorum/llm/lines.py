"""Removal of lines that many documents share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.session import reliable_checkpoint

SPACES = " \t\n\v\f\r"
# Slices of one line's documents, so that a line of very many documents is spread over tasks.
SLICES = 64
WORD = 64


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z alone; where the text is ASCII, the faster lower() does the same."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def row_key(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` and a key that tells rows with one id and different texts apart."""
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_bitmaps(documents: DataFrame, *, min_documents: int, min_length: int, keep_first: bool) -> DataFrame:
    """Which lines stay, for the documents that lose any: ``doc_id, row_key, keep array<bigint>``.

    Bit ``i % 64`` of element ``i / 64`` is 1 where line ``i`` stays; all lines beyond the array
    stay. A line's key is the line without ASCII white space at its ends, in lower case. Keys of
    ``min_length`` code points or more that ``min_documents`` documents hold are dropped, all but
    the first occurrence by document and position with ``keep_first``.

    Key hashes are dealt out by range and sorted by document and position within each task. The
    stream of a key then shows the first line of every document, which is what is counted.
    """
    keys = F.transform(split_lines(F.col("text")), lambda line: line_key(line))
    lines = (row_key(documents).select("doc_id", "row_key", F.posexplode(keys).alias("position", "line")).where(F.char_length("line") >= min_length)
             .select("doc_id", "row_key", "position", F.xxhash64("line").alias("key"), F.hash("line").alias("more"), F.pmod(F.xxhash64("row_key"), F.lit(SLICES)).alias("slice")))
    by_key = Window.partitionBy("key", "more", "slice").orderBy("doc_id", "row_key", "position")
    dealt = lines.repartitionByRange("key", "more", "slice").sortWithinPartitions("key", "more", "slice", "doc_id", "row_key", "position")
    firsts = dealt.withColumn("in_document", F.row_number().over(by_key)).withColumn("before", F.lag("row_key").over(by_key)).where("in_document = 1 OR before != row_key")
    frequent = (firsts.groupBy("key", "more").agg(F.count("*").alias("n_documents"), F.min(F.struct("doc_id", "row_key", "position")).alias("first"))
                .where(F.col("n_documents") >= min_documents).select("key", "more", "first"))
    dropped = lines.join(reliable_checkpoint(frequent), ["key", "more"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "row_key", "position").eqNullSafe(F.col("first")))
    words = (dropped.groupBy("doc_id", "row_key", F.expr(f"position div {WORD}").cast("int").alias("word"))
             .agg(F.bitwise_not(F.bit_or(F.expr(f"shiftleft(1L, position % {WORD})"))).alias("bits")))
    packed = words.groupBy("doc_id", "row_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    return packed.select("doc_id", "row_key", F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys("words"))), lambda i: F.coalesce(F.try_element_at("words", i), F.lit(-1).cast("long"))).alias("keep"))


def drop_shared_lines(documents: DataFrame, *, min_documents: int, min_length: int = 1, keep_first: bool = False, whole_rows: bool = False) -> DataFrame:
    """Texts without the lines that many documents share: ``doc_id, n_lines, n_dropped, text``.

    The rules are those of ``keep_bitmaps``. Lines are split at newlines and joined by them again.
    A NULL or empty text is one empty line and comes back empty. Each input row gives one result
    row; rows with the same id and text count as one document. Texts and bitmaps meet in a sorted
    join at every size, so the work grows evenly. With ``whole_rows``, the result has
    the columns of ``documents`` instead, all but the text unchanged.
    """
    keep = reliable_checkpoint(keep_bitmaps(documents, min_documents=min_documents, min_length=min_length, keep_first=keep_first))
    keep = keep.select(F.col("doc_id").alias("keep_id"), F.col("row_key").alias("keep_key"), "keep")
    text = F.col("text").cast("string")
    source = documents.select(F.struct("*" if whole_rows else "doc_id").alias("row"), text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"))
    joined = source.join(keep.hint("merge"), (F.col("row_key") == F.col("keep_key")) & F.col("row.doc_id").eqNullSafe(F.col("keep_id")), "left")
    lines = split_lines(F.col("text"))
    kept = F.expr(f"filter(split(coalesce(text, ''), '\\n', -1), (line, i) -> getbit(coalesce(get(keep, i div {WORD}), -1L), i % {WORD}) = 1)")
    split = joined.select("row", F.when(F.col("keep").isNull(), lines).otherwise(kept).alias("kept"), lines.alias("lines"))
    left = F.array_join("kept", "\n")
    if whole_rows:
        return split.select(F.col("row").withField("text", left).alias("row")).select("row.*")
    return split.select("row.doc_id", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), left.alias("text"))
