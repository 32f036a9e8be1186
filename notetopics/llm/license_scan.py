"""License scans by diagonal voting.

Every run of four words of a text is looked up among the runs of known license
notices. A hit votes for a diagonal, the offset between its place in the text and in
the notice; a notice that stands in a text puts most of its votes on one diagonal,
and on neighbouring ones where words were added or left out. Neighbouring diagonals
are merged, and the words along them are compared with the notice.

Everything is SQL expressions, joins and aggregations. Only hits are shuffled.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetopics.llm.components import sized_broadcast
from notetopics.session import stored
from notetopics.sources.tables import read_table

#: What separates words: all ASCII characters but lower-case letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 4
#: Diagonals of one notice at most this many words apart belong to one place.
SHIFT = 8
#: Share of a notice's words that must stand in a text.
FOUND = 0.7

#: Documents whose places are sent to every task at most, about 100 bytes each; more are
#: joined by a shuffle.
BROADCAST_DOCS = 300_000

#: Phrases that name a license wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}

#: License notices as projects and works carry them.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "This project is licensed under the terms of the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of "
               "the License at"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation, either version "
            "3 of the License, or (at your option) any later version"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software "
             "Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
]


def license_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase,
                        string.ascii_lowercase)
    return F.array_remove(F.split(lower, GAP), "")


def _grams(words: Column) -> Column:
    """Hashes of all runs of ``GRAM`` words, by their first word."""
    return F.when(F.size(words) >= GRAM, F.transform(
        F.sequence(F.lit(0), F.size(words) - GRAM),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(GRAM)])))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``notice, label, notice_words`` of (label, text) pairs."""
    rows = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"),
                              F.lit(text).alias("text")) for i, (label, text) in enumerate(notices)])
    return spark.range(1).select(F.inline(rows)).select(
        "notice", "label", license_words(F.col("text")).alias("notice_words"))


def candidate_places(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``doc_id, places``: where each text may hold a notice.

    A place has the number of its ``notice`` and its merged ``diagonals``, each with
    the stretch of the notice that got votes on it. Copies of a document vote for the
    same diagonals and so add nothing.
    """
    known = notices.select("notice", F.posexplode(_grams(F.col("notice_words"))).alias("at", "gram"))
    grams = docs.select("doc_id", license_words(F.col("text")).alias("w")).select(
        "doc_id", F.posexplode(_grams(F.col("w"))).alias("pos", "gram"))
    votes = grams.join(F.broadcast(known), "gram").groupBy(
        "doc_id", "notice", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.min("at").alias("first"), (F.max("at") + GRAM - 1).alias("last"))
    in_order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > SHIFT, F.lit(False))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(in_order))
    places = merged.groupBy("doc_id", "notice", "place").agg(
        F.collect_list(F.struct("diagonal", "first", "last")).alias("diagonals"))
    return places.groupBy("doc_id").agg(F.collect_list(F.struct("notice", "diagonals")).alias("places"))


def _share(words: Column, diagonals: Column, notice_words: Column) -> Column:
    """Share of a notice's words that stand in the text along the diagonals."""
    same = F.flatten(F.transform(diagonals, lambda d: F.filter(
        F.sequence(d["first"], d["last"]),
        lambda at: F.get(words, at + d["diagonal"]) == F.get(notice_words, at))))
    return F.size(F.array_distinct(same)) / F.size(notice_words)


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Array of ``at, label``: every place where the words of a phrase stand in a row."""
    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        here = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: reduce(
            Column.__and__, [F.get(words, i + j) == part for j, part in enumerate(parts)]))
        held = reduce(Column.__and__, [F.array_contains(words, part) for part in parts])
        return F.when(held, F.transform(here, lambda i: F.struct(
            i.cast("long").alias("at"), F.lit(label).alias("label")))).otherwise(
            F.array().cast("array<struct<at:bigint,label:string>>"))

    return F.concat(*[places(*p) for p in phrases.items()])


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` for every row of ``docs``.

    ``phrases`` lists ``at, label`` of each phrase, ``notices`` ``label, first_word,
    share`` of each notice of which at least ``FOUND`` of the words stand in the
    text. Null and empty texts have neither; rows with equal or null ids are judged by
    their own text. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    table = notice_table(docs.sparkSession, notices)
    labels = F.array(*[F.lit(label) for label, _ in notices])
    notice_words = F.array(*[F.array(*map(F.lit, r.notice_words)) for r in table.orderBy("notice").collect()])
    places = stored(candidate_places(rows, table), "license-places")
    found = places.withColumnRenamed("doc_id", "of")
    joined = rows.join(sized_broadcast(found, BROADCAST_DOCS), F.col("doc_id").eqNullSafe(F.col("of")), "left")
    judged = joined.select("doc_id", "places", license_words(F.col("text")).alias("w"))
    shares = F.transform("places", lambda p: F.struct(
        F.get(labels, p["notice"]).alias("label"),
        F.array_min(F.transform(p["diagonals"], lambda d: d["first"] + d["diagonal"])).alias("first_word"),
        _share(F.col("w"), p["diagonals"], F.get(notice_words, p["notice"])).alias("share")))
    kept = F.coalesce(F.filter(shares, lambda s: s["share"] >= FOUND),
                      F.array().cast("array<struct<label:string,first_word:int,share:double>>"))
    return judged.select("doc_id", F.size("w").cast("long").alias("n_words"),
                         phrase_places(F.col("w"), phrases).alias("phrases"), kept.alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or carries.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``: the
    base columns tell where license phrases stand; ``labels`` adds the notices found
    by their words. The score is 1 with a phrase, else the largest share of a notice.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    at, named, carried = F.col("phrases.at"), F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, carried)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0))).alias("score"))
