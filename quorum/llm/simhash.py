"""Near-duplicates by SimHash: fingerprints joined by walking a binary trie against itself."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.components import connected_components
from quorum.session import reliable_checkpoint

BITS = 64
SEED = 42
# Fingerprints that one task joins at a time; and node pairs that it walks at a time.
GROUP = 200_000
PAIRS = 1_000_000


def fingerprint(text: str, words_in_shingle: int) -> int:
    """Bits that are set in over half of the shingles' hashes; no shingles give zero."""
    words = text.encode().lower().split()  # of bytes: A-Z and the six ASCII spaces alone
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    width = min(words_in_shingle, len(words))
    starts = [0, *ends[: len(words) - width].tolist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts, (ends[width - 1:] - 1).tolist())), np.uint64, len(starts))
    ones = sum(np.unpackbits(hashes[i : i + PAIRS].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), PAIRS))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words_in_shingle: int) -> DataFrame:
    """``doc_id, fingerprint``; the 64 bits are kept in a signed long."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", words_in_shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return source.mapInArrow(measure, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after tying a to b, element by element; every node points to its root."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def trie_join(values: np.ndarray, distance: int, exact_bits: int) -> np.ndarray:
    """The smallest index that each of the sorted distinct ``values`` reaches over close pairs.

    A trie node is a range of values that share their leading bits. Pairs of nodes are walked down
    together and their differing bits counted; a pair beyond ``distance`` is dropped, and so is one
    that differs within the first ``exact_bits``, or whose values are all tied together already.
    """
    parent = np.arange(len(values))
    todo = [(0, np.array([[0, len(values), 0, len(values), 0]]))]
    while todo:
        depth, pairs = todo.pop()
        if len(pairs) > PAIRS:
            todo += [(depth, pairs[PAIRS:]), (depth, pairs[:PAIRS])]
            continue
        changes = np.append(0, np.cumsum(parent[1:] != parent[:-1]))
        a, b, c, d, _ = pairs.T
        tied = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (parent[a] == parent[c])
        pairs = pairs[~tied]
        if depth == BITS:
            parent = unite(parent, pairs[:, 0], pairs[:, 2])
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        if depth >= exact_bits and single.any():
            a, c = pairs[single, 0], pairs[single, 2]
            close = np.bitwise_count(values[a] ^ values[c]) <= distance
            parent = unite(parent, a[close], c[close])
            pairs = pairs[~single]
        if not len(pairs):
            continue
        ones = np.append(0, np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)).astype(np.int64))
        a, b, c, d, errors = pairs.T
        cut, other = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        children = [(a, cut, c, other, errors), (cut, b, other, d, errors)]
        if depth >= exact_bits:
            crossed = a != c  # of a node with itself, one crossing is enough
            children += [(a, cut, other, d, errors + 1), (cut[crossed], b[crossed], c[crossed], other[crossed], errors[crossed] + 1)]
        below = np.concatenate([np.stack(x, axis=1) for x in children])
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= distance)]
        if len(below):
            todo.append((depth + 1, below))
    return parent


def leading_blocks(rows: DataFrame, agreed: int, blocks: int) -> tuple[DataFrame, int]:
    """Each row once per block of its bits after the first ``agreed``, turned so that the block follows these.

    Takes and returns ``fingerprint, path, bits``; ``path`` tells which blocks lead. Also returns
    the number of bits that lead now.
    """
    left = BITS - agreed
    mask = (1 << left) - 1 if agreed else -1
    cuts = [left * i // blocks for i in range(blocks)]
    rest = F.col("bits").bitwiseAND(F.lit(mask))
    turned = lambda cut: F.shiftleft(rest, cut).bitwiseOR(F.shiftrightunsigned(rest, left - cut)).bitwiseAND(F.lit(mask)) if cut else rest
    ways = F.explode(F.array(*[F.struct((F.col("path") * blocks + i).alias("path"), F.col("bits").bitwiseAND(F.lit(~mask)).bitwiseOR(turned(cut)).alias("bits")) for i, cut in enumerate(cuts)]))
    return rows.select("fingerprint", ways.alias("way")).select("fingerprint", "way.*"), agreed + left // blocks


def crowds(distinct: DataFrame, distance: int, limit: int) -> list[tuple[DataFrame, int]]:
    """Groups of fingerprints that hold all pairs within ``distance`` bits: ``fingerprint, bits, path, part``.

    Two such fingerprints agree in one of ``distance + 1`` blocks of bits, so those with equal
    blocks are a crowd. Where a crowd exceeds half of ``limit``, the same holds for its other bits: its
    members are dealt out once more by blocks of these. Each item has the number of leading bits
    that a crowd's ``bits`` share. Small crowds are put together in parts of a quarter of ``limit``, on average.
    """
    blocks, agreed, found = distance + 1, 0, []
    rows = distinct.select("fingerprint", F.lit(0).cast("long").alias("path"), F.col("fingerprint").alias("bits"))
    while True:
        rows, agreed = leading_blocks(rows, agreed, blocks)
        rows = rows.withColumn("shared", F.shiftrightunsigned("bits", BITS - agreed))
        sizes = reliable_checkpoint(rows.groupBy("path", "shared").count())
        is_large = F.col("count") > limit // 2
        large = sizes.where(is_large).select("path", "shared")
        total, left = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(is_large)).first()
        last = left == 0 or BITS - agreed < 2 * blocks  # few bits are left, and so few different fingerprints
        part = F.pmod(F.xxhash64("shared"), F.lit(4 * total // (limit * blocks) + 1))
        found.append(((rows if last else rows.join(large, ["path", "shared"], "left_anti")).select("fingerprint", "bits", "path", part.alias("part")), agreed))
        if last:
            return found
        rows = rows.join(large, ["path", "shared"], "left_semi").select("fingerprint", "path", "bits")


def fingerprint_links(distinct: DataFrame, distance: int, limit: int = GROUP) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits, directly or in steps.

    Each group of ``crowds`` is joined in a trie whose first levels must agree. Links within a
    task are reduced to one per fingerprint.
    """

    def joined(rows: DataFrame, agreed: int) -> DataFrame:
        def join(group: pd.DataFrame) -> pd.DataFrame:
            bits = group["bits"].to_numpy().view(np.uint64)
            order = np.argsort(bits)
            root, own = trie_join(bits[order], distance, agreed), group["fingerprint"].to_numpy()[order]
            tied = root != np.arange(len(own))
            return pd.DataFrame({"a": own[tied], "b": own[root[tied]]})

        return rows.groupBy("path", "part").applyInPandas(join, "a bigint, b bigint")

    return reduce(DataFrame.unionByName, [joined(*found) for found in crowds(distinct, distance, limit)])


def near_duplicates(documents: DataFrame, *, words_in_shingle: int, distance: int) -> DataFrame:
    """Groups documents whose fingerprints link at ``distance`` or fewer differing bits.

    Returns ``doc_id, fingerprint, component_id``, one row per input row: the fingerprint as 16
    hexadecimal digits and the smallest id reachable over links. Texts without words have the
    fingerprint zero and link like any other. A text with fewer words than a shingle is one
    shingle. NULL ids are never a component's id unless it has no other.
    """
    marked = reliable_checkpoint(fingerprints(documents, words_in_shingle))
    distinct = reliable_checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(fingerprint_links(distinct, distance))
    rooted = distinct.join(reached, distinct["fingerprint"] == reached["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = reliable_checkpoint(rooted.join(ids, "root").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
