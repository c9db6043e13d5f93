"""Byte-pair encoding and decoding of whole texts with a ``tokenizers`` vocabulary file.

The merges run on many words at once: the symbols of all new words of a batch lie in one flat
array, every round looks up all neighbouring pairs in the sorted merge table by binary search,
and each word merges its lowest-ranked pair. Splitting a text at white space never cuts a token,
so each distinct chunk between white space is encoded once per worker and then looked up.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Unicode White_Space. str.split() also splits at the four separators 1C to 1F, which are tokens.
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
PLAIN = re.compile("([A-Za-z]+)([.,;:!?]?)")
# Encoded chunks that a worker remembers; beyond it, the memory starts anew.
REMEMBERED = 200_000
# Characters of text that are encoded together, or one longer text.
CHARACTERS = 2_000_000
NO_MERGE = np.iinfo(np.int64).max


class Encoder:
    """Encodes and decodes with the vocabulary, normaliser and word pattern of a tokenizer file."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a ``tokenizers`` BPE file with an end-of-word suffix."""
        self.library = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        model, added = parsed["model"], parsed["added_tokens"]
        if model["type"] != "BPE" or parsed["decoder"] or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only BPE files without a decoder and with plain special tokens are supported")
        vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in added}
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([vocabulary[x] for x in side], np.int64) for side in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.width = max(self.tokens) + 1
        first_made = np.zeros(self.width, np.int64)
        first_made[made[::-1]] = np.arange(len(pairs))[::-1]
        ranks = np.arange(len(pairs))
        if (np.maximum(first_made[left], first_made[right]) > ranks).any():
            raise ValueError("a merge uses a symbol that only a later merge makes")
        order = np.argsort(left * self.width + right)
        self.keys, self.ranks, self.made = (left * self.width + right)[order], ranks[order], made[order]
        self.keys, self.ranks = np.append(self.keys, NO_MERGE), np.append(self.ranks, NO_MERGE)  # for searches beyond the last key
        letters = [t for t in vocabulary if len(t) == 1]
        self.first, self.last = {c: vocabulary[c] for c in letters}, {c: vocabulary[c + self.suffix] for c in letters}
        self.decimal = {i: str(i) for i in self.tokens}
        self.known: dict[str, tuple[int, str, str]] = {}

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word ends in it.

        A word is a non-empty string over the byte alphabet.
        """
        last = np.cumsum([len(w) for w in words]) - 1
        symbols = np.array([self.first[c] for c in "".join(words)], np.int64)
        symbols[last] = [self.last[w[-1]] for w in words]
        word = np.repeat(np.arange(len(words)), np.diff(last, prepend=-1))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols[:-1] * self.width + symbols[1:]
            at = np.searchsorted(self.keys, key)
            rank = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.ranks[at], NO_MERGE)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(np.append(rank, NO_MERGE), starts), sizes)
            ended = lowest == NO_MERGE
            hit = np.flatnonzero((rank == lowest[:-1]) & (rank != NO_MERGE))
            if len(hit):  # of overlapping equal pairs, as in "aaa", every second one merges
                first = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
                hit = hit[(np.arange(len(hit)) - np.repeat(first, np.diff(first, append=len(hit)))) % 2 == 0]
                symbols[hit] = self.made[at[hit]]
            done.append((word[ended], symbols[ended]))
            left = ~ended
            left[hit + 1] = False
            symbols, word = symbols[left], word[left]
        which, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(which, kind="stable")], np.cumsum(np.bincount(which, minlength=len(words)))

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by one space, special ones included."""
        return " ".join([self.tokens[i] for i in ids])

    def words(self, chunks: list[str]) -> list[list[str]]:
        """The words of each chunk in the byte alphabet.

        Chunks of ASCII letters, with or without one closing mark, are most of any text and need
        no normaliser; the library splits the others.
        """
        found = []
        for chunk in chunks:
            word, mark = PLAIN.fullmatch(chunk).groups() if PLAIN.fullmatch(chunk) else ("", "")
            if word:
                found.append([word.lower(), mark] if mark else [word.lower()])
            else:
                found.append([w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))])
        return found

    def learn(self, chunks: list[str]) -> None:
        """Encodes chunks without white space that are not known yet."""
        split = self.words(chunks)
        distinct = list({w for words in split for w in words})
        if not distinct:
            return
        flat, ends = self.merge(distinct)
        flat, ends = flat.tolist(), ends.tolist()
        ids = {w: flat[i:j] for w, i, j in zip(distinct, [0, *ends], ends)}
        for chunk, words in zip(chunks, split):
            own = ids[words[0]] if len(words) == 1 else [i for w in words for i in ids[w]]
            self.known[chunk] = (len(own), " ".join([self.decimal[i] for i in own]), self.decode(own))

    def parts(self, text: str) -> list[str]:
        """The text's chunks between white space, and its special tokens, in order."""
        if self.specials and (found := self.specials.split(text))[1:]:
            return [c for i, x in enumerate(found) for c in ([x] if i % 2 else self.parts(x))]
        return [c for c in WHITE_SPACE.split(text) if c] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text its number of tokens, their decimal ids joined by a space, and the decoded text."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        if not self.known:
            self.known = {t: (1, str(i), self.decode([i])) for t, i in self.special.items()}
        split = [self.parts(text) for text in texts]
        if new := set().union(*split).difference(self.known):
            self.learn(list(new))
        for chunks in split:
            counts, ids, decoded = zip(*map(self.known.__getitem__, chunks)) if chunks else ((), (), ())
            yield sum(counts), " ".join(ids), " ".join(decoded)


def slices(batch: pa.RecordBatch, characters: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that the texts in its second column stay within ``characters``, or are one."""
    start = total = 0
    for i, size in enumerate(pc.utf8_length(batch.column(1)).to_pylist()):
        if i > start and total + size > characters:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker and file, with the chunks it remembers."""
    return Encoder(definition)


def encode_texts(documents: DataFrame, tokenizer_path: str, *, digests: bool = False) -> DataFrame:
    """Encodes each text and decodes it again: ``doc_id, n_tokens, ids, decoded``.

    ``ids`` is ``array<int>``. With ``digests``, the two long columns are replaced by the SHA-256
    of the decimal ids joined by a space and of the decoded text. A NULL text counts as empty and
    has no tokens; NULL and repeated ids are passed through, one result row per input row.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition.value)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        shorten = (lambda row: (row[0], sha(row[1]), sha(row[2]))) if digests else lambda row: row
        for batch in batches:
            for part in slices(batch, CHARACTERS):
                counts, ids, decoded = zip(*map(shorten, own.encode(part.column(1).to_pylist())))
                ends = np.cumsum([0, *counts])
                second = pa.array(ids) if digests else pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.fromstring(" ".join(ids), np.int32, sep=" "))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), second, pa.array(decoded)], names=names)

    source = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kinds = ["bigint", *(("string", "string") if digests else ("array<int>", "string"))]
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} {k}" for n, k in zip(names[1:], kinds))
    return source.mapInArrow(encode, schema)
