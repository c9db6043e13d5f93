"""Licence phrases and notices against a search at every word."""

import random
import re
from collections import Counter

from quorum.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain_search(rows):
    """Places of all phrases and of the notices that hold their phrase and two of their rarest words."""
    texts = [WORD.findall(lower(text)) for _, text in rows]
    counts = Counter(word for words in texts for word in set(words))
    found = []
    for (doc_id, _), words in zip(rows, texts):
        at = lambda own, start: start >= 0 and words[start : start + len(own)] == own
        phrases = [(label, i) for label, text in licenses.PHRASES.items() for i in range(len(words)) if at(text.split(), i)]
        notices = []
        for label, text, phrase in licenses.NOTICES:
            own, phrase = WORD.findall(lower(text)), phrase.split()
            rarest = sorted(set(own), key=lambda word: (counts[word], word))[: licenses.RAREST]
            first = next(i for i in range(len(own)) if own[i : i + len(phrase)] == phrase)
            for start in range(-len(own), len(words)):
                same = {j for j, word in enumerate(own) if 0 <= start + j < len(words) and words[start + j] == word}
                if at(phrase, start + first) and len(same) / len(own) >= licenses.MIN_SHARE and len({own[j] for j in same} & set(rarest)) > 1:
                    notices.append((label, start, round(len(same) / len(own), 6)))
        found.append((doc_id, len(words), sorted(phrases), sorted(notices)))
    return found


def test_phrases_and_notices(spark, sorted_rows):
    deal = random.Random(2)
    filler = ["under", "license", "Version", "2", "the", "MIT", "apache", "cc", "by", "nc", "é", "public", "software"]
    noise = lambda n: " ".join(deal.choice(filler) for _ in range(n))
    notices = [text for _, text, _ in licenses.NOTICES]
    changed = [text.replace("This work is", "Those works are").replace("free of charge", "gratis") for text in notices]
    rows = [(i, f"{noise(deal.randrange(9))} {text} {noise(9)}\n{text.upper()}") for i, text in enumerate(notices + changed)]
    rows += [(100 + i, noise(60)) for i in range(60)] + [(200, "cc-by/nc CC BY NC cc by nc"), (201, "License, Version 2.0"), (202, None), (203, ""), (204, "...")]
    rows += [rows[3], (None, "under the MIT license"), (3, "under the MİT license"), (300, " ".join(notices) * 300)]
    table = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], "doc_id long, text string, words string, places int, label string").repartition(3)
    found = [(r.doc_id, r.n_words, sorted((p.label, p.start) for p in r.phrases), sorted((n.label, n.start, round(n.share, 6)) for n in r.notices)) for r in licenses.find_licenses(table).collect()]
    assert sorted_rows(found) == sorted_rows(plain_search(rows))
    assert {label for row in found for label, *_ in row[3]} == {label for label, *_ in licenses.NOTICES}
    assert licenses.find_licenses(table.limit(0)).count() == 0
