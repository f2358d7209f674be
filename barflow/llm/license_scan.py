"""Finding licence wording with a positional index of rare words.

Each template is looked up by its rarest words only, rare over all the texts
scanned.  Where a text has one, the template is laid over the text at the
position that follows from the word's place in it, and the words that stand
at the same relative positions are counted.  A base phrase must agree in
every word; other templates may differ in a few but must hold a key phrase.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    label: str
    wording: str
    key: str = ""  # a phrase that must be there; none: the whole wording must

    @property
    def base(self) -> bool:
        return not self.key


TEMPLATES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "free of charge to any person"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("apache-2", "licensed under the apache license version 2 0", "the apache license"),
    Template("gpl", "under the terms of the gnu general public license", "gnu general public license"),
    Template("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)

#: ASCII characters that part words; A-Z become a-z.
PARTING = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    plain = F.trim(F.translate(F.coalesce(text, F.lit("")), PARTING + UPPER, " " * len(PARTING) + LOWER))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " +"))


def word_rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over all rows of ``words``."""
    known = F.array(*map(F.lit, vocabulary))
    rows = words.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect(known, "words"))).alias("word"))
    counts = {r["word"]: r["count"] for r in rows.groupBy("word").count().collect()}  # as many as the vocabulary
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, rare_words: int = 2,
                  least_agreement: float = 0.8) -> DataFrame:
    """Every place in every text where a template's wording stands.

    ``rare_words``: by how many of its rarest words a template is looked up.

    Returns doc_id, n_words, matches: an array of struct(start, label, base,
    agreement), with start counted in words from 0.  A null or empty text
    has no words and no matches; repeated rows are scanned alike; further
    columns of ``docs`` are not read.
    """
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    rarity = word_rarity(words, sorted({w for t in templates for w in t.wording.split()}))

    postings, anchors = [], set()
    for t in templates:
        wording = t.wording.split()
        rarest = sorted(set(wording), key=lambda w: (-rarity[w], w))[:1 if t.base else rare_words]
        anchors.update(rarest)
        postings += [F.struct(
            F.lit(word).alias("word"), F.lit(offset).alias("offset"), F.lit(t.label).alias("label"),
            F.lit(t.base).alias("base"), F.lit(f" {t.key or t.wording} ").alias("key"),
            F.array(*map(F.lit, wording)).alias("wording")) for offset, word in enumerate(wording) if word in rarest]
    index, rare = F.array(*postings), F.array(*map(F.lit, sorted(anchors)))

    numbered = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hits = F.when(F.arrays_overlap("words", rare), F.filter(numbered, lambda h: F.array_contains(rare, h["word"])))

    def laid_over(hit: Column, posting: Column) -> Column:
        start = hit["at"] - posting["offset"]
        there = F.slice("words", start + 1, F.size(posting["wording"]))
        agreeing = F.size(F.filter(F.zip_with(there, posting["wording"], lambda a, b: a == b), lambda same: same))
        has_key = F.concat(F.lit(" "), F.array_join(there, " "), F.lit(" ")).contains(posting["key"])
        return F.struct(start.alias("start"), posting["label"].alias("label"), posting["base"].alias("base"),
                        F.when(has_key, agreeing / F.size(posting["wording"])).otherwise(0.0).alias("agreement"))

    places = F.flatten(F.transform("hits", lambda h: F.transform(
        F.filter(index, lambda p: (p["word"] == h["word"]) & (p["offset"] <= h["at"])), lambda p: laid_over(h, p))))
    matches = F.array_distinct(F.filter(places, lambda m: m["agreement"] >= least_agreement))
    return (words.withColumn("hits", hits)
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.coalesce(F.when(F.size("hits") > 0, matches), F.array()).alias("matches")))
