"""Web archives: writing WARC files in which equal payloads are stored once, and reading them back.

A record can only be found from the one before it, since a payload may hold what looks like the
start of a record. To read one file in many tasks, every place that looks like a start is a
candidate that names its successor by its declared length. Pointer jumping from the start of each
file, which doubles the distance in every round, then keeps the candidates that are records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorum.session import reliable_checkpoint

MAGIC, END = "WARC/1.0\r\n", "\r\n\r\n"
# The profile that the format names for records which repeat an earlier payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEADERS = re.compile(rb"([^\r\n:]+):[ \t]*([^\r\n]*)\r\n")
CANDIDATE = ("file string, split bigint, place bigint, size bigint, next bigint, page_id bigint, record_type string, refers_to bigint, "
             "payload_bytes bigint, stated_digest string, payload_digest string, payload_from bigint, payload_until bigint")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32: every five hexadecimal digits are four of base 32."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archive(pages: DataFrame, path: str, *, min_bytes: int = 0) -> None:
    """Writes a record per row of ``page_id, url, html`` as WARC files in the new folder ``path``.

    Of equal payloads of ``min_bytes`` or more, the one with the largest id is a response and the
    others revisit it: they state its digest and length and hold no payload. A NULL payload is
    empty. Rows that repeat the response's id are responses too, and rows without an id refer to
    the response like any other. Records are dated by the time of writing. Page text is shuffled only if the list of revisits is large.
    """
    source = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]+", " ").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    digests = source.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 AND refers_to IS NOT NULL").drop("n")
    revisits = reliable_checkpoint(digests.join(latest, "digest").where("page_id IS DISTINCT FROM refers_to").select(F.col("page_id").alias("revisit_id"), "digest", "refers_to").distinct())
    joined = source.join(revisits, F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.sha1("html") == F.col("digest")), "left")
    again, size = F.col("refers_to").isNotNull(), F.octet_length("html").cast("string")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))), line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("html")))), line("Payload-Length", size),
        F.when(again, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))))).otherwise(""),
        line("Content-Length", F.when(again, "0").otherwise(size)), F.lit("\r\n"))
    joined.select(F.concat(header, F.when(again, "").otherwise(F.col("html"))).alias("value")).write.option("lineSep", END).option("compression", "none").text(path)


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every magic: ``value, file, split``, in order within a split."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")))


def urn(value: bytes) -> int | None:
    number = value.removeprefix(b"<urn:page:").removesuffix(b">")
    return int(number) if re.fullmatch(rb"-?\d+", number) else None


def parse(value: bytes) -> tuple:
    """What a candidate declares; its length is NULL if it has no proper header."""
    end = value.find(END.encode())
    fields = {k.lower(): v for k, v in HEADERS.findall(value[: end + 2])} if end >= 0 else {}
    length = fields.get(b"content-length", b"")
    if not length.isdigit():
        return (None,) * 9
    start, stop = end + len(END), end + len(END) + int(length)
    digest = base64.b32encode(hashlib.sha1(value[start:stop]).digest()).decode() if stop <= len(value) else None
    kind, stated = fields.get(b"warc-type", b"").decode("utf-8", "replace"), fields.get(b"warc-payload-digest", b"").decode("utf-8", "replace").removeprefix("sha1:")
    size = fields.get(b"payload-length", length)
    return (stop + len(END), urn(fields.get(b"warc-record-id", b"")), kind, urn(fields.get(b"warc-refers-to", b"")), int(size) if size.isdigit() else None, stated, stated if kind == "revisit" else digest, start, stop)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place that looks like a record, with its successor, both as byte offsets in the file."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = None, 0
        for batch in batches:
            rows = []
            for value, file, split in zip(*(c.to_pylist() for c in batch.columns)):
                leading = part != (file, split) and split == 0  # what stands before a file's first magic
                if part != (file, split):
                    part, at = (file, split), 0
                size = len(value) + (0 if leading else len(MAGIC))
                length, *fields = (None,) * 9 if leading else parse(value)
                rows.append((file, split, at, size, None if length is None else at + len(MAGIC) + length, *fields))
                at += size
            columns = list(zip(*rows)) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    kinds = {n: pa.string() if k == "string" else pa.int64() for n, k in (c.split() for c in CANDIDATE.split(", "))}
    found = reliable_checkpoint(pieces(spark, path).mapInArrow(scan, CANDIDATE))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = found.groupBy("file", "split").agg(F.sum("size").alias("bytes")).select("file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    return found.join(bases, ["file", "split"]).withColumn("at", F.col("base") + F.col("place")).withColumn("next", F.col("base") + F.col("next"))


def reachable(found: DataFrame) -> DataFrame:
    """``file, at`` of the candidates on the chain from the start of each file."""
    chain = reliable_checkpoint(found.where("next IS NOT NULL").select("file", "at", "next", (F.col("at") == 0).alias("reached")))
    known = -1
    while (now := chain.where("reached").count()) > known:
        known = now
        further = chain.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        told = chain.where("reached AND next IS NOT NULL").select("file", F.col("next").alias("at"), F.lit(True).alias("told")).distinct()
        chain = reliable_checkpoint(chain.join(further, ["file", "next"], "left").join(told, ["file", "at"], "left")
                                    .select("file", "at", F.col("after").alias("next"), (F.col("reached") | F.col("told").isNotNull()).alias("reached")))
    return chain.where("reached").select("file", "at")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files below ``path``.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, intact``. Size and
    digest are those of the full payload, for revisits as the record states them. ``intact`` tells
    whether the payload read has the stated digest. Payloads that hold record starts are put
    together again from their pieces.
    """
    found = candidates(spark, path)
    records = reliable_checkpoint(found.join(reachable(found), ["file", "at"]))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "stated_digest"]
    whole, cut = records.where("payload_digest IS NOT NULL").select(columns), records.where("payload_digest IS NULL")
    if not cut.isEmpty():
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, at = None, 0
            for batch in batches:
                places = []
                for value, file, split in zip(*(c.to_pylist() for c in batch.columns)):
                    leading = part != (file, split) and split == 0
                    if part != (file, split):
                        part, at = (file, split), 0
                    places.append(at)
                    at += len(value) + (0 if leading else len(MAGIC))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=["value", "file", "split", "place"])

        owners = cut.select("file", F.col("at").alias("owner"), F.col("next").alias("until"))
        inside = reliable_checkpoint(found.select("file", "split", "place", "at").join(owners, "file").where("at >= owner AND at < until").drop("until"))
        parts = pieces(spark, path).mapInArrow(place, "value binary, file string, split bigint, place bigint").join(inside, ["file", "split", "place"])
        joined = parts.groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts")).select(
            "file", F.col("owner").alias("at"), F.aggregate("parts", F.lit(b""), lambda s, p: F.concat(s, F.when(F.octet_length(s) > 0, F.lit(MAGIC.encode())).otherwise(F.lit(b"")), p["value"])).alias("value"))
        payload = F.expr("substring(value, cast(payload_from + 1 AS int), cast(payload_until - payload_from AS int))")
        whole = whole.unionByName(cut.drop("payload_digest").join(joined, ["file", "at"]).withColumn("payload_digest", payload_digest(payload)).select(columns))
    return whole.select(*columns[:5], (F.col("payload_digest") == F.col("stated_digest")).alias("intact"))
