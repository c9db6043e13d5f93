"""Removal of passages that documents repeat from earlier ones, by hashes of windows.

Of all short word sequences in a window, the one with the smallest hash is its anchor, so equal
passages have equal anchors wherever they stand. Only windows whose anchor occurs elsewhere too are
compared, each by one hash, and overlapping matches join to the longest repeat. Documents are never
paired, so many copies of a text cost no more than other text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quorum.llm.repeats import find_repeats, prefix_sums, range_hashes
from quorum.llm.suffixes import BYTE_VALUES

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ANCHOR = 16


class Passages:
    """The windows of ``length`` words in a block's texts."""

    def __init__(self, texts: list[bytes], ids: np.ndarray, length: int):
        self.texts, self.ids, self.length = texts, ids, length
        data = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[data], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        self.sums, self.factors = prefix_sums(range_hashes(*prefix_sums(BYTE_VALUES[data]), starts, ends))
        at = np.arange(max(0, len(starts) - length + 1))
        self.at = at[self.text[at] == self.text[at + length - 1]] if len(at) else at

    def seeds(self) -> np.ndarray:
        """The anchors of the windows, once for neighbouring windows of a text that share one."""
        n = len(self.text) - ANCHOR + 1
        if not len(self.at):
            self.runs = np.zeros(0, np.int64)
            return np.zeros(0, np.uint64)
        starts = np.arange(n)
        least, width, reach = range_hashes(self.sums, self.factors, starts, starts + ANCHOR), 1, self.length - ANCHOR + 1
        while width < reach:
            step = min(width, reach - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        anchors, text = least[self.at], self.text[self.at]
        first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])))
        self.runs = np.diff(first, append=len(anchors))
        return anchors[first]

    def windows(self, shared: np.ndarray) -> np.ndarray:
        self.starts = self.at[np.repeat(shared, self.runs)]
        return range_hashes(self.sums, self.factors, self.starts, self.starts + self.length)

    def earlier(self, first: np.ndarray) -> np.ndarray:
        ids = self.ids[self.text[self.starts]]
        return ids[first] < ids

    def result(self, repeated: np.ndarray) -> pd.DataFrame:
        found = self.starts[repeated]
        change = np.zeros(len(self.text) + 1, np.int32)
        change[found] += 1
        np.subtract.at(change, found + self.length, 1)
        kept = np.cumsum(change[:-1]) <= 0
        sizes = np.bincount(self.text, minlength=len(self.texts))
        rows = []
        for doc_id, text, end, size in zip(self.ids, self.texts, np.cumsum(sizes), sizes):
            stays = kept[end - size : end]
            words = text.split()
            left = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
            rows.append((doc_id, size, size - len(left), b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame, *, length: int = 50) -> DataFrame:
    """Texts without the passages of ``length`` or more words that earlier documents hold.

    Words lie between ASCII white space and are compared as they are. A word goes if any window of
    ``length`` words around it also starts in a document with a smaller id. Returns ``doc_id,
    n_words, n_removed, text``, the words left joined by one space. Repeats within a document
    stay. Shorter, empty and NULL texts lose nothing; rows with one id do not repeat each other; a
    NULL id counts as the smallest. Sequences are compared by 64-bit hashes. ``length`` must be
    over 16. A task holds a block of texts, or the longest text.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    return find_repeats(documents, lambda texts, ids: Passages(texts, ids, length), "doc_id bigint, n_words bigint, n_removed bigint, text string", ids_apart=True)
