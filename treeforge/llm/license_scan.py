"""Find licence notices with a positional index of rare licence words.

The licence templates are short and fixed, so their postings (word, template,
position) are a small table.  Document frequencies over the whole corpus say
which template words are rare; the rarest ones of each template are its
anchors.  An anchor found in a document proposes where the template would
start.  Anchors that propose the same start agree, and a notice is reported
when enough agree and the template's mandatory phrases stand there.  Fixed
phrases are found the same way, from their rarest word, and must match whole.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case.  Defined results: a null or empty text has no words,
no labels and score 0; repeated rows are reported once each.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that are a notice by themselves, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Label, opening words of the notice, phrases that must stand in it.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0", ["apache license"]),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license", ["apache license", "in compliance with the license"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", ["free of charge", "associated documentation files"]),
    ("gnu", "this work is licensed under the gnu general public license version 3", ["gnu general public license"]),
    ("gnu", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation",
     ["free software", "gnu general public license"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["gnu lesser general public license"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", ["source and binary forms", "following conditions are met"]),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", ["with or without fee", "hereby granted"]),
    ("public-domain", "this is free and unencumbered software released into the public domain", ["public domain"]),
]


def words(text: Column) -> Column:
    """Words of a text; the Kelvin sign is kept from turning into the letter k."""
    lowered = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(lowered, BETWEEN), "")


def _vocabulary() -> list[str]:
    return sorted({w for text in [*PHRASES, *(t for _, t, _ in TEMPLATES)] for w in re.findall(r"\w+", text)})


def document_frequencies(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """In how many documents each licence word occurs (one number per word of the templates)."""
    known = F.array(*[F.lit(w) for w in _vocabulary()])
    found = docs.select(F.explode(F.array_intersect(known, words(F.col(text_col)))).alias("word"))
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}


def postings(frequency: dict[str, int], anchors: int) -> list[tuple]:
    """(word, template, position, label, words, mandatory phrases, anchors, whole) of each template's rarest words."""
    rows = []
    notices = [(label, text, [text], 1, True) for text, label in PHRASES.items()]
    notices += [(label, text, keys, anchors, False) for label, text, keys in TEMPLATES]
    for template, (label, text, keys, count, whole) in enumerate(notices):
        listed = text.split()
        rare = sorted(set(listed), key=lambda w: (frequency.get(w, 0), w))[:count]
        rows += [(w, template, listed.index(w), label, listed, keys, len(rare), whole) for w in rare]
    return rows


def scan_licenses(docs: DataFrame, anchors: int = 3, agreement: float = 0.6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document with its word count, fixed phrases and licence labels.

    ``anchors`` rare words index each template; at least the share
    ``agreement`` of them must propose the same start.  ``score`` is the
    highest share reached by a reported notice, 1 for a fixed phrase.
    """
    index = docs.sparkSession.createDataFrame(
        postings(document_frequencies(docs, text_col), anchors),
        "word string, template int, offset int, label string, listed array<string>, keys array<string>, "
        "anchors int, whole boolean")
    rare = F.array(*[F.lit(r["word"]) for r in index.select("word").distinct().orderBy("word").collect()])

    # Only documents with a rare word go on with their words.
    read = docs.select(F.col(id_col).alias("doc_id"), words(F.coalesce(text_col, F.lit(""))).alias("words"))
    read = stored(docs.sparkSession, read.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", rare), F.col("words")).alias("words")), "license_words")
    placed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda x: F.array_contains(rare, x["word"]))
    hits = (read.where("words IS NOT NULL").select("*", F.explode(placed).alias("hit"))
            .join(F.broadcast(index), F.col("hit.word") == F.col("word"))
            .withColumn("start", F.col("hit.at") - F.col("offset")).where("start >= 0"))
    there = F.slice("words", F.col("start") + 1, F.size("listed"))
    spoken = F.concat(F.lit(" "), F.array_join(there, " "), F.lit(" "))
    checked = F.when(F.col("whole"), there == F.col("listed")).otherwise(
        F.forall("keys", lambda key: F.contains(spoken, F.concat(F.lit(" "), key, F.lit(" ")))))
    notices = (hits.where(checked).groupBy("row", "template", "start")
               .agg(F.first("label").alias("label"), F.first("whole").alias("whole"),
                    (F.count("*") / F.first("anchors")).alias("share"))
               .where(F.col("whole") | (F.col("share") >= agreement)))
    fixed = F.when(F.col("whole"), F.col("start"))
    found = notices.groupBy("row").agg(
        F.count(fixed).alias("n_base"), F.min(fixed).cast("long").alias("first_word"),
        F.max(fixed).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").cast("double").alias("score"))
    return (read.select("row", "doc_id", "n_words")
            .join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
