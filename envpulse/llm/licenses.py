"""Licence notices in documents, by an exact set-similarity join.

Texts are cut into overlapping blocks of words, long enough that each holds a
whole notice.  A block matches a template when it contains a given share of its
distinct words.  Words are ordered by how many documents have them, rarest
first; a match must share one of a template's first few words (prefix filter),
the block must have enough template words (length filter), and enough of them
must follow the shared one (positional filter).
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a licence; their words must stand together.
PHRASES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")]
#: Usual notices; their words may stand in any order.
NOTICES = [
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc-4.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
]
#: Share of a notice's distinct words that a block must have.
CONTAINMENT = 0.9


def words_column(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _list(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def find_licenses(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of ``phrases``, of which ``first_word`` and
    ``last_word`` are the outer ones (null without any).  ``labels`` also has
    those of the ``notices`` that a block contains; ``score`` is the largest
    share contained.  Null and empty texts have no words, labels "" and score
    0.  Repeated rows each keep their own result; other columns are ignored.
    """
    templates = []
    for exact, entries in ((True, phrases), (False, notices)):
        for body, label in entries:
            words = re.findall(WORD, body.lower())
            size = len(set(words))
            templates.append((label, words, exact, size if exact else math.ceil(containment * size - 1e-9)))
    span = max(len(t[1]) for t in templates)
    vocabulary = sorted({w for t in templates for w in t[1]})
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    # At most one row for each template word reaches the driver.
    shared = rows.select(F.explode(F.array_intersect(_list(vocabulary), words_column(F.col("text")))).alias("word"))
    frequency = {r["word"]: r["count"] for r in shared.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    entries, prefix_words = [], set()
    for label, words, exact, need in templates:
        ordered = [w for w in order if w in words]
        for place, word in enumerate(ordered[:len(ordered) - need + 1]):
            prefix_words.add(word)
            entries.append(F.struct(F.lit(word).alias("word"), F.lit(place).alias("place"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                                    F.lit(need).alias("need"), _list(ordered).alias("ordered"), _list(words).alias("phrase")))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))

    def block(words: Column, at: Column) -> Column:
        held = lambda b: F.struct(at.cast("long").alias("at"), b.alias("block"), F.array_intersect(_list(order), b).alias("tokens"))
        return F.transform(F.array(F.slice(words, at + 1, 2 * span)), held)[0]

    def blocks(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(span))
        return F.filter(F.transform(starts, lambda at: block(words, at)), lambda b: F.arrays_overlap(b.tokens, _list(sorted(prefix_words))))

    key = [F.col("doc_id"), F.xxhash64("text").alias("text_key")]
    found = rows.select(*key, F.explode(F.flatten(F.transform(F.array(words_column(F.col("text"))), blocks))).alias("b")).select("doc_id", "text_key", "b.*")
    found = found.select("*", F.posexplode("tokens").alias("token_place", "word"))
    common = F.array_intersect("ordered", "tokens")
    room = F.least(F.size("ordered") - F.col("place"), F.size("tokens") - F.col("token_place"))
    # A pair that shares several prefix words is kept at the first of them only.
    matched = (found.join(F.broadcast(index), "word").where((F.size("tokens") >= F.col("need")) & (room >= F.col("need")))
               .where((F.size(common) >= F.col("need")) & (common[0] == F.col("word"))))
    starts = F.filter(F.sequence(F.lit(0), F.lit(span - 1)), lambda k: F.slice("block", k + 1, F.size("phrase")) == F.col("phrase"))
    places = F.when(F.col("exact"), F.transform(starts, lambda k: F.struct((F.col("at") + k).alias("word"), F.col("label").alias("label")))).otherwise(
        F.array().cast("array<struct<word: bigint, label: string>>"))
    matched = matched.select("doc_id", "text_key", "label", "exact", places.alias("places"), (F.size(common) / F.size("ordered")).alias("share"))
    matched = matched.where(~F.col("exact") | (F.size("places") > 0))
    grouped = matched.groupBy("doc_id", "text_key").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.collect_set("label").alias("all_labels"), F.max("share").alias("share"))

    each = rows.select(*key, F.regexp_count(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD)).cast("long").alias("n_words"))
    joined = each.alias("d").join(grouped.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.col("d.text_key") == F.col("g.text_key")), "left")
    text_of = lambda labels: F.coalesce(F.concat_ws(",", F.array_sort(F.array_distinct(labels))), F.lit(""))
    return joined.select(
        "d.doc_id", "n_words", F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        text_of(F.col("places.label")).alias("base_labels"), text_of(F.col("all_labels")).alias("labels"), F.coalesce("share", F.lit(0.0)).alias("score"))
