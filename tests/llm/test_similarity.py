"""Near-duplicate groups and benchmark leaks, against comparing all pairs."""

import random

import numpy as np
import xxhash

from quorum.llm import decontaminate, simhash
from quorum.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(values, distance):
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {v: low if r == high else r for v, r in root.items()}
    return root


def test_near_duplicate_groups(documents, rows, sorted_rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    root = plain_roots(set(prints), 4)
    smallest = {}
    for (doc_id, _), p in zip(rows, prints):
        if doc_id is not None:
            smallest[root[p]] = min(doc_id, smallest.get(root[p], doc_id))
    expected = [(i, f"{p:016x}", smallest.get(root[p])) for (i, _), p in zip(rows, prints)]
    assert sorted_rows(simhash.near_duplicates(documents, words_in_shingle=4, distance=4).collect()) == sorted_rows(expected)


def test_trie_join_finds_every_close_pair():
    deal = random.Random(3)
    values = {deal.getrandbits(64) for _ in range(60)}
    for value in list(values):  # chains of values a few bits apart
        for _ in range(4):
            value ^= sum(1 << b for b in deal.sample(range(64), deal.randint(1, 6)))
            values.add(value)
    ordered = sorted(values)
    found = simhash.trie_join(np.array(ordered, np.uint64), 4, 0)
    assert {v: ordered[found[i]] for i, v in enumerate(ordered)} == plain_roots(ordered, 4)


def test_crowded_fingerprints_are_split_without_losing_links(spark):
    deal = random.Random(4)
    values = {0x5A5A5A5A << 32 | deal.getrandbits(32) for _ in range(300)} | {deal.getrandbits(64) for _ in range(100)}
    for value in list(values)[:150]:
        values.add(value ^ sum(1 << b for b in deal.sample(range(64), deal.randint(1, 5))))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in sorted(values)]
    distinct = spark.createDataFrame(signed, "fingerprint long")
    for rows, _ in simhash.crowds(distinct, 4, 100):
        assert max((r["count"] for r in rows.groupBy("path", "part").count().collect()), default=0) <= 100
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.fingerprint_links(distinct, 4, 100).collect()]
    assert all(a in values and b in values for a, b in links)
    root = {v: v for v in values}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {v: low if r == high else r for v, r in root.items()}
    assert root == plain_roots(values, 4)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}


def test_leaks_in_long_documents(spark, documents, rows, sorted_rows):
    long_words = dict(rows[:-2])[70].split()
    items = [(1, " ".join(long_words[3000:3040])), (2, " ".join([*long_words[100:130], "changed", *long_words[131:140]])), (3, " ".join(long_words[5:8])),
             (4, " ".join(w + "x" for w in long_words[:40])), (5, None), (6, ""), (7, "ab ab ab ab ab ab"), (1, " ".join(long_words[3000:3040]))]
    shingles = lambda text: {tuple((text or "").lower().split()[i : i + 5]) for i in range(len((text or "").split()) - 4)}
    expected = {(d, i) for d, text in rows for i, item in items if (own := shingles(item)) and len(own & shingles(text)) >= 0.8 * len(own)}
    found = decontaminate.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted_rows((r.doc_id, r.item_id) for r in found.collect()) == sorted_rows(expected)
    assert {(70, 1), (70, 2), (71, 7)} <= expected
