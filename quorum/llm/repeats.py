"""Search for windows that repeat anywhere in a corpus, block by block.

Documents are dealt into blocks of a few megabytes in the order of their ids; rows with one id
fill several blocks if they must. A block sends its
distinct window hashes, sorted and packed, to buckets by hash range; a bucket is sorted on its own
and answers each block with one bit per hash. Three such exchanges find the repeats: one over few
seeds per window, which tells where repeats can be, one over groups of neighbouring windows found
there, and one over the single windows of groups that no earlier block holds. Nothing is paired up, so groups of many copies cost no more than other text. Blocks are worked out anew
from their texts in each step, so a lost executor's part is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.session import reliable_checkpoint

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
# What a row takes in a block besides its text.
ROW_BYTES = 64
# A block's number is that of its range of ids, then these bits: the task that dealt it out, and its place in there.
PART_BITS, PLACE_BITS = 36, 20
# Rows with one id are dealt to tasks by so many leading bytes of text.
LEADING_BYTES = 1000
BASE = 0x9E3779B97F4A7C15
SMALLEST = -(2**63)
# Bits of a seed's hash beyond those that number all positions.
SEED_BITS = 8
# Neighbouring windows in a group, on average.
GROUP_WINDOWS = 64


class Block(Protocol):
    """The windows of one block's texts; made from the texts and ids, sorted by id."""

    starts: np.ndarray  # of the windows last returned

    def seeds(self) -> np.ndarray: ...

    def windows(self, shared: np.ndarray) -> np.ndarray:
        """Hashes of the windows that can repeat, given which seeds occur twice or more."""

    def earlier(self, first: np.ndarray) -> np.ndarray:
        """Whether each window counts as a repeat of the block's window ``first``."""

    def result(self, repeated: np.ndarray) -> pd.DataFrame: ...


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    found = np.full(size, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``range_hashes`` takes the hash of any range, and the factors for it."""
    size = 1 << max(22, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, size)[: len(values)], out=sums[1:])
    return sums, powers(pow(BASE, -1, 1 << 64), size)


def range_hashes(sums: np.ndarray, factors: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each range, whatever stands before it."""
    found = (sums[ends] - sums[starts]) * factors[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, byte plane by byte plane: the high planes are nearly all zero."""
    return zstandard.compress(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def in_groups(windows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and sizes of groups of neighbouring windows.

    The windows' own hashes decide where a group begins, so equal texts have equal groups.
    """
    cuts = (windows[1:] % np.uint64(GROUP_WINDOWS) == 0) | (np.diff(starts) != 1)
    edges = np.append(0, np.flatnonzero(cuts) + 1)[: len(windows)]
    ends = np.append(edges[1:], len(windows))[: len(edges)]
    return range_hashes(*prefix_sums(windows), edges, ends), ends - edges


def to_buckets(block: int, keys: np.ndarray, buckets: int) -> pd.DataFrame:
    """A row per bucket that the sorted distinct ``keys`` fall into."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    return pd.DataFrame({"block": block, "bucket": bucket[starts], "keys": [pack(keys[i:j]) for i, j in zip(starts, [*starts[1:], len(keys)])]})


def answer(kind: str, ids_apart: bool = False) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each key of a bucket: does another block hold it (seed), or an earlier one (group, window)?

    With ``ids_apart``, blocks with the same range of ids are not earlier than each other.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        parts = [unpack(x) for x in group["keys"]]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        found = np.zeros(len(keys), bool)
        found[order[1:]] = same
        id_range = group["block"].to_numpy() >> PART_BITS
        if kind == "seed":
            found[order[:-1]] |= same
        elif ids_apart and (np.diff(id_range) == 0).any():
            own = np.repeat(id_range, [len(p) for p in parts])[order]
            first = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(keys)), 0))
            found[order] = own[first] < own
        bits = np.split(found, np.cumsum([len(p) for p in parts])[:-1])
        return pd.DataFrame({"block": group["block"].to_numpy(), "kind": kind, "bucket": group["bucket"].to_numpy(), "n": [len(b) for b in bits], "bits": [np.packbits(b).tobytes() for b in bits]})

    return compare


def answers(rows: pd.DataFrame, kind: str) -> np.ndarray:
    """One block's answers in the order of its sorted keys."""
    own = rows[rows["kind"] == kind].sort_values("bucket")
    parts = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(own["bits"], own["n"])]
    return np.concatenate(parts) if parts else np.zeros(0, bool)


def ranges(sizes: Iterable[tuple[int, int, int]], limit: int) -> Iterator[tuple[int, int, int]]:
    """Joins neighbours of ``first id, bytes, rows`` up to ``limit`` bytes."""
    held = None
    for first, size, rows in sizes:
        if held and held[1] + size <= limit:
            held = held[0], held[1] + size, held[2] + rows
        else:
            if held:
                yield held
            held = first, size, rows
    if held:
        yield held


def in_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """``order_id, text, block``, a NULL id as the smallest and the text in UTF-8, and the number of buckets for it.

    A block holds up to ``BLOCK_BYTES`` and one text. Blocks follow the order of ids, and those of
    one id the order of texts.
    """
    source = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(SMALLEST).cast("long")).alias("order_id"), F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("text"))
    limit, tasks = BLOCK_BYTES, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    taken = (F.octet_length("text") + ROW_BYTES).cast("long")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame(ranges((row for batch in batches for row in zip(*(batch[c].tolist() for c in batch))), limit), columns=["first", "bytes", "rows"])

    by_id = source.groupBy("order_id").agg(F.sum(taken).alias("bytes"), F.count("*").alias("rows"))
    found = by_id.repartitionByRange(tasks, "order_id").sortWithinPartitions("order_id").mapInPandas(cut, "first bigint, bytes bigint, rows bigint").toPandas().sort_values("first")
    found = pd.DataFrame(ranges(zip(*(found[c].tolist() for c in found)), limit), columns=["first", "bytes", "rows"])
    size, firsts = int(found["bytes"].sum()), found["first"].to_numpy(np.int64)
    large = ((found["bytes"] > limit) & (found["rows"] > 1)).to_numpy(bool)  # each of these is a single id

    @F.pandas_udf("bigint")
    def block_of(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(firsts, ids.to_numpy(), side="right") - 1
        return pd.Series(np.where(large[at], -1 - at, at << PART_BITS))

    blocks = source.withColumn("block", block_of("order_id"))
    if large.any():
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task, held = TaskContext.get().partitionId(), 0
            for batch in batches:
                sums = held + np.cumsum(batch.column(3).to_numpy())
                places = np.append(held, sums)[:-1] // limit
                held = int(sums[-1]) if len(sums) else held
                block = (-1 - batch.column(2).to_numpy() << PART_BITS) + (task << PLACE_BITS) + places
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(block, pa.int64())], names=["order_id", "text", "block"])

        dealt = blocks.where("block < 0").withColumn("taken", taken).repartitionByRange(min(tasks, 1 << PART_BITS - PLACE_BITS), "order_id", F.substring("text", 1, LEADING_BYTES))
        blocks = blocks.where("block >= 0").unionByName(reliable_checkpoint(dealt.sortWithinPartitions("order_id", "text").mapInArrow(deal, "order_id bigint, text binary, block bigint")))
    return blocks, max(1, size // BUCKET_BYTES)


def find_repeats(documents: DataFrame, make: Callable[[list[bytes], np.ndarray], Block], schema: str, *, ids_apart: bool = False) -> DataFrame:
    """Runs the three exchanges over all documents; ``make`` gives a block its windows and result.

    With ``ids_apart``, rows with one id do not repeat each other.
    """
    source, buckets = in_blocks(documents)
    # Few enough bits for small messages; a chance match of seeds only adds windows to compare.
    dropped = np.uint64(max(16, 64 - SEED_BITS - (buckets * BUCKET_BYTES).bit_length()))

    def seeds(block: Block) -> np.ndarray:
        return block.seeds() >> dropped << dropped

    def prepare(group: pd.DataFrame) -> Block:
        group = group.sort_values(["order_id", "text"])
        return make(group["text"].tolist(), group["order_id"].to_numpy())

    def possible(block: Block, replies: pd.DataFrame) -> np.ndarray:
        _, at, times = np.unique(seeds(block), return_inverse=True, return_counts=True)
        return block.windows((answers(replies, "seed") | (times > 1))[at])

    def send_seeds(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return to_buckets(key[0], np.unique(seeds(prepare(group))), buckets)

    def send_groups(key: tuple, group: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = prepare(group)
        windows = possible(block, replies)
        return to_buckets(key[0], np.unique(in_groups(windows, block.starts)[0]), buckets)

    def known(block: Block, windows: np.ndarray, replies: pd.DataFrame) -> np.ndarray:
        """Windows in groups that an earlier block holds; the first group of its kind asks for each window."""
        groups, sizes = in_groups(windows, block.starts)
        return np.repeat(answers(replies, "group")[np.unique(groups, return_inverse=True)[1]], sizes)

    def send_windows(key: tuple, group: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = prepare(group)
        windows = possible(block, replies)
        return to_buckets(key[0], np.unique(windows[~known(block, windows, replies)]), buckets)

    def finish(key: tuple, group: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = prepare(group)
        windows = possible(block, replies)
        repeated = known(block, windows, replies)
        asked = ~repeated
        repeated[asked] = answers(replies, "window")[np.unique(windows[asked], return_inverse=True)[1]]
        _, first, at = np.unique(windows, return_index=True, return_inverse=True)
        found = block.result(repeated | block.earlier(first[at]))
        return found.assign(doc_id=found["doc_id"].astype("Int64").mask(found["doc_id"] == SMALLEST))

    sent, replied = "block bigint, bucket bigint, keys binary", "block bigint, kind string, bucket bigint, n bigint, bits binary"
    texts = source.groupBy("block")
    replies = texts.applyInPandas(send_seeds, sent).groupBy("bucket").applyInPandas(answer("seed"), replied)
    for kind, send in (("group", send_groups), ("window", send_windows)):
        asked = texts.cogroup(replies.groupBy("block")).applyInPandas(send, sent)
        replies = replies.unionByName(asked.groupBy("bucket").applyInPandas(answer(kind, ids_apart), replied))
    return texts.cogroup(replies.groupBy("block")).applyInPandas(finish, schema)
