"""Removal of long byte strings that a corpus holds earlier, by hashes of windows.

Suffixes are compared by a hash of their first ``length`` bytes. Sampled positions form a
difference cover: for any two suffixes, some distance below the period takes both to sampled
positions, so equal strings hold equal shorter windows there. Those are compared first. A suffix
whose samples are all unique repeats nothing and is left out; only the others are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quorum.llm.repeats import find_repeats, prefix_sums, range_hashes

# Every difference modulo 57 is one of two elements.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
BYTE_VALUES = np.random.default_rng(57).integers(1, 2**63, 256, dtype=np.uint64)


class Suffixes:
    """The suffixes of a block's texts, of which the first ``length`` bytes count."""

    def __init__(self, texts: list[bytes], ids: np.ndarray, length: int):
        self.ids, self.length = ids, length
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum(self.sizes)
        self.sums, self.factors = prefix_sums(BYTE_VALUES[self.data])
        self.until = np.repeat(self.ends, self.sizes) - np.arange(len(self.data))  # bytes to the text's end

    def seeds(self) -> np.ndarray:
        """Hashes at the samples."""
        covered = np.zeros(PERIOD, bool)
        covered[list(COVER)] = True
        place = np.arange(len(self.data)) - np.repeat(self.ends - self.sizes, self.sizes)
        width = self.length - PERIOD + 1
        self.samples = np.flatnonzero(covered[place % PERIOD] & (self.until >= width))
        return range_hashes(self.sums, self.factors, self.samples, self.samples + width)

    def windows(self, shared: np.ndarray) -> np.ndarray:
        marks = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        marks[self.samples[shared] + 1] = 1
        before = np.cumsum(marks, dtype=np.int32)
        self.starts = np.flatnonzero((before[PERIOD : PERIOD + len(self.data)] > before[: len(self.data)]) & (self.until >= self.length))
        return range_hashes(self.sums, self.factors, self.starts, self.starts + self.length)

    def earlier(self, first: np.ndarray) -> np.ndarray:
        return first < np.arange(len(first))

    def result(self, repeated: np.ndarray) -> pd.DataFrame:
        found = self.starts[repeated]
        change = np.zeros(len(self.data) + 1, np.int32)
        change[found] += 1
        change[found + self.length] -= 1
        removed = np.cumsum(change[:-1]) > 0
        rows = []
        for doc_id, end, size in zip(self.ids, self.ends, self.sizes):
            own = removed[end - size : end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
            spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
            rows.append((doc_id, size, int(own.sum()), spans, self.data[end - size : end][~own].tobytes()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeated_bytes(documents: DataFrame, *, length: int = 100) -> DataFrame:
    """Texts without the byte strings that start earlier in the corpus.

    Removes each byte that lies in a string of ``length`` bytes which also starts in a document
    with a smaller id or earlier in the same one. Returns ``doc_id, n_bytes, n_removed, spans,
    kept``: the removed runs as ``array<struct<start, end>>`` in bytes, and the bytes left, joined.
    Matches never cross documents and overlaps count. Texts shorter than ``length``, empty and
    NULL texts lose nothing. Rows with one id are ordered by text; a NULL id comes first.
    Strings are compared by 64-bit hashes. ``length`` must be 64 or more. A task holds a block of
    texts, or the longest text.
    """
    if length < PERIOD + 7:
        raise ValueError(f"length must be {PERIOD + 7} or more")
    return find_repeats(documents, lambda texts, ids: Suffixes(texts, ids, length),
                        "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
