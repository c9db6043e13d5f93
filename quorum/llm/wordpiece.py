"""Token counts: greedy word-piece lengths of texts without building the pieces.

The vocabulary is a trie with failure links. Where a word's next character leaves the trie, the
link names the state after the longest pieces seen so far are taken off, and how many those were,
so each character is read once and only counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

WORD_START = "▁"
# Words whose counts a worker remembers; beyond it, the memory starts anew.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the pieces of words under greedy longest match from the left."""

    def __init__(self, initial: Iterable[str], inner: Iterable[str], *, spell_bytes: bool = False):
        """``initial``: pieces that begin a word; ``inner``: pieces that continue one.

        An empty initial piece is a mark that stands alone before inner pieces. With
        ``spell_bytes``, a character that no piece fits counts as a piece for each of its bytes.
        """
        initial, inner, self.spell_bytes = set(initial), set(inner), spell_bytes
        self.next: list[dict[str, int]] = [{}, {}]  # state 0 begins a word, state 1 continues it
        ends = [0, 0]  # how many pieces a state stands for, if a match may end there
        for root, pieces in enumerate((initial, inner)):
            for piece in pieces:
                state = root
                for c in piece:
                    state = self.next[state].setdefault(c, len(self.next))
                    if state == len(self.next):
                        self.next.append({})
                        ends.append(0)
                ends[state] = int(state > 1)
        if spell_bytes:
            for c in set("".join(initial | inner)) - inner:
                state = self.next[1].setdefault(c, len(self.next))
                if state == len(self.next):
                    self.next.append({})
                    ends.append(0)
                ends[state] = len(c.encode())
        self.link: list[int] = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        if "" in initial:
            self.link[0], self.popped[0] = 1, 1
        queue = [0, 1]
        for state in queue:  # breadth first, so shorter states have their links
            for c, child in self.next[state].items():
                queue.append(child)
                if ends[child]:
                    self.link[child], self.popped[child] = 1, ends[child]
                    continue
                back, popped = self.link[state], self.popped[state]
                while back >= 0 and c not in self.next[back]:
                    popped += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[child], self.popped[child] = self.next[back][c], popped
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Number of pieces; a word that they cannot spell, not even by bytes, counts as one unknown piece."""
        if not word:
            return 0
        state = total = 0
        for c in word:
            while c not in self.next[state]:
                if state == 1 and self.spell_bytes:
                    total += len(c.encode())
                    break
                total += self.popped[state]
                state = self.link[state]
                if state < 0:
                    return 1
            else:
                state = self.next[state][c]
        while state != 1:
            total += self.popped[state]
            state = self.link[state]
            if state < 0:
                return 1
        return total

    def total(self, words: list[str]) -> int:
        if len(self.known) > REMEMBERED:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = self.count(word)
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """A counter over all pieces of a SentencePiece model, for words with its word mark before them.

    Pieces with the mark also continue words, since a text may hold that character itself.
    """
    library = SentencePieceProcessor(model_proto=model)
    ids = range(library.get_piece_size())
    pieces = [library.id_to_piece(i) for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    return PieceCounter([p[1:] for p in pieces if p.startswith(WORD_START)], pieces, spell_bytes=any(map(library.is_byte, ids)))


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Counts words and word pieces of each whole text: ``doc_id, n_words, n_tokens``.

    Words are separated by white space. NULL and empty texts have neither; NULL and repeated ids
    are passed through, one result row per input row.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model.value)
        for batch in batches:
            sizes, totals = [], []
            for text in batch.column(1).to_pylist():
                words = text.split() if text else []
                sizes.append(len(words))
                totals.append(counter.total(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return source.mapInArrow(count, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_tokens bigint")
