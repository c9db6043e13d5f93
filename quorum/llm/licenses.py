"""Search for licence notices in texts, by the places of their rarest words.

Each notice is found through a few of its words that documents hold least often. A text's own places
of these words, less the words' places in the notice, say where the notice would begin; only where
two words agree is the text compared with the notice. Most texts hold none of the words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.lines import ascii_lower

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence by themselves.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

# Notices as they are usually printed, and the phrase that each must hold word by word.
NOTICES = [
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
     "distribute this software for any purpose with or without fee"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("apache-2", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2", "gnu general public license version 2"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", "gnu general public license version 3"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license as published by the free software foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2 0"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution 4 0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "creative commons attribution sharealike 4 0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
]
# Words by which a notice is looked up, and the share of its words that must be in place.
RAREST = 3
MIN_SHARE = 0.8


def words_of(text: Column) -> Column:
    """Words in lower case: digits, letters and all characters beyond ASCII."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda word: word != "")


def plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def document_counts(words: DataFrame, known: list[str]) -> dict[str, int]:
    """In how many documents each of the ``known`` words stands: at most one row per word is collected."""
    found = words.select(F.explode(F.array_distinct(F.filter("words", lambda word: word.isin(known)))).alias("word")).groupBy("word").count()
    return {row["word"]: row["count"] for row in found.collect()}


def find_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices in each text: ``doc_id, n_words, phrases, notices``.

    ``phrases`` are the places of ``PHRASES``, word by word, as ``array<struct<label, start>>``;
    ``notices`` are those of ``NOTICES`` as ``array<struct<label, start, share>>``, where ``share``
    of the notice's words are in place, ``MIN_SHARE`` or more, and its mandatory phrase is whole.
    Places are counted in words from 0. A notice at the edge of a text must be whole on that side
    up to its second rare word. NULL and empty texts have no words; each input row gives one result
    row. The work grows with a text's length, whatever it holds.
    """
    source = documents.select("doc_id", words_of(F.col("text").cast("string")).alias("words"))
    notices = [(label, plain_words(text), plain_words(phrase)) for label, text, phrase in NOTICES]
    phrases = {label: plain_words(text) for label, text in PHRASES.items()}
    known = sorted({word for _, words, _ in notices for word in words} | {word for words in phrases.values() for word in words})
    counts = document_counts(source, known)
    by_rarity = lambda words: sorted(set(words), key=lambda word: (counts.get(word, 0), word))
    looked_up = sorted({word for _, words, _ in notices for word in by_rarity(words)[:RAREST]} | {by_rarity(words)[0] for words in phrases.values()})

    def begins(word: str, words: list[str]) -> Column:
        """Where ``words`` would begin, for each place of one of them."""
        places = F.filter("places", lambda place: place["word"] == word)
        earlier = lambda words_before: F.transform(places, lambda place: place["at"] - words_before)
        return F.concat(*[earlier(i) for i, own in enumerate(words) if own == word])

    def stands(words: list[str], start: Column) -> Column:
        return F.when(start >= 0, F.slice("words", F.greatest(start, F.lit(0)) + 1, F.lit(len(words))) == literal(words)).otherwise(False)

    def phrase_places(label: str, words: list[str]) -> Column:
        starts = F.filter(begins(by_rarity(words)[0], words), lambda start: stands(words, start))
        return F.transform(starts, lambda start: F.struct(F.lit(label).alias("label"), start.alias("start")))

    def notice_places(label: str, words: list[str], phrase: list[str]) -> Column:
        rarest = [begins(word, words) for word in by_rarity(words)[:RAREST]]
        agreed = F.array_distinct(F.concat(*[F.array_intersect(a, b) for i, a in enumerate(rarest) for b in rarest[:i]]))
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        share = lambda start: reduce(Column.__add__, [F.coalesce(F.get("words", start + i) == word, F.lit(False)).cast("int") for i, word in enumerate(words)]) / len(words)
        found = F.transform(F.filter(agreed, lambda start: stands(phrase, start + at)), lambda start: F.struct(F.lit(label).alias("label"), start.alias("start"), share(start).alias("share")))
        return F.filter(found, lambda notice: notice["share"] >= MIN_SHARE)

    places = F.filter(F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at"))), lambda place: place["word"].isin(looked_up))
    placed = source.withColumn("places", F.when(F.exists("words", lambda word: word.isin(looked_up)), places))
    some = lambda found, kind: F.when(F.col("places").isNotNull(), found).otherwise(F.array().cast(kind))
    return placed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        some(F.concat(*[phrase_places(*item) for item in phrases.items()]), "array<struct<label:string,start:int>>").alias("phrases"),
        some(F.concat(*[notice_places(*notice) for notice in notices]), "array<struct<label:string,start:int,share:double>>").alias("notices"))
