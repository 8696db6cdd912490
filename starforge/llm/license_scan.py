"""License mentions: exact phrases, and notices found by a set-similarity join.

A notice (template) is found where a run of words holds at least the threshold's share of the notice's
distinct words, among them every word that names a license, such as "mit" or "apache", and no
restriction that the notice doesn't name, such as "noncommercial". Line breaks
don't matter, since notices are mostly wrapped. A run is as long as the notice, and longer by as many
foreign words as the threshold lets words be missing.

Texts are cut into overlapping blocks, so that each run lies in one block as a whole. The words of the
notices are ordered by how many documents hold them, rarest first. A block with a notice must hold one
of the notice's few rarest words (prefix filter), enough words altogether (length filter), and its
first common word must come early enough to leave room for the rest (position filter). Only in what
passes these are the runs compared one by one.

Nulls and odd rows: a null or empty text has no words and no labels; repeated rows and ids each keep a
row of their own; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import run_folder, stage

# Phrases whose words stand consecutively, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Public license notices as authors put them into their files.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0."),
]

# Words that tell one license from another: a notice with such words is found only where they all stand.
NAMING_WORDS = {"mit", "apache", "gnu", "mozilla", "bsd", "creative", "commons", "cc"}

# Words that restrict a license: they must stand in the notice and in the text, or in neither.
TERMS_OF_USE = {"noncommercial", "noderivatives", "noderivs", "sharealike", "nc", "nd", "sa"}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a lower-cased text with one space between them."""
    return F.trim(F.regexp_replace(text, BETWEEN_WORDS, " "))


def notice_words(notice: str) -> list[str]:
    return sorted(set(re.split(BETWEEN_WORDS, notice.lower())) - {""})


def _texts(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")


def phrase_places(words: Column, spaced: Column, phrases: dict[str, str]) -> Column:
    """``(start, label)`` of every place where a phrase stands."""

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        here = lambda i: F.slice(words, i + 1, len(parts)) == _texts(parts)
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), here)
        stands = F.contains(F.concat(F.lit(" "), spaced, F.lit(" ")), F.lit(f" {phrase} "))
        named = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
        return F.when(stands, named).otherwise(F.array().cast("array<struct<start:bigint,label:string>>"))

    return F.concat(*[places(p, label) for p, label in phrases.items()])


def scan_licenses(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Per document its phrase places, the labels found, and the greatest share of a notice found in one place."""
    spark = documents.sparkSession
    templates = [(label, notice_words(text)) for label, text in notices]
    needed = [math.ceil(threshold * len(words) - 1e-9) for _, words in templates]
    runs = [math.ceil(len([w for w in re.split(BETWEEN_WORDS, text.lower()) if w]) / threshold) for _, text in notices]
    vocabulary = {w for _, words in templates for w in words}

    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER)
    texts = (
        documents.select(F.col("doc_id").cast("long"), spaced_words(lower).alias("_spaced"))
        .withColumn("_words", F.when(F.col("_spaced") == "", F.array().cast("array<string>")).otherwise(F.split("_spaced", " ")))
    )

    # Documents per word of the notices: as many rows as the notices have words.
    held = texts.select(F.explode(F.array_intersect("_words", _texts(sorted(vocabulary)))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequency = {r["word"]: r["n"] for r in held.collect()}
    rarest_first = lambda words: sorted(words, key=lambda w: (frequency.get(w, 0), w))
    ranked = _texts(rarest_first(vocabulary))
    entries, leading = [], set()
    for (label, words), least, run in zip(templates, needed, runs):
        ordered = rarest_first(words)
        for position, word in enumerate(ordered[: len(words) - least + 1]):
            leading.add(word)
            names = _texts([w for w in ordered if w in NAMING_WORDS | TERMS_OF_USE])
            foreign = _texts(sorted(TERMS_OF_USE - set(words)))
            fields = {"word": F.lit(word), "position": F.lit(position), "label": F.lit(label), "least": F.lit(least), "run": F.lit(run), "notice": _texts(ordered), "names": names, "foreign": foreign}
            entries.append(F.struct(*[v.alias(k) for k, v in fields.items()]))
    prefixes = spark.range(1).select(F.inline(F.array(*entries)))

    # Blocks of twice the longest run, a new one beginning after each longest run.
    longest, led = max(runs), _texts(sorted(leading))
    cut = F.transform(F.sequence(F.lit(0), F.size("_words"), F.lit(longest)), lambda i: F.slice("_words", i + 1, 2 * longest))
    blocks = F.when(F.arrays_overlap("_words", led), F.filter(cut, lambda words: F.arrays_overlap(words, led)))
    scanned = stage(
        texts.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.size("_words").cast("long").alias("n_words"),
            phrase_places(F.col("_words"), F.col("_spaced"), phrases).alias("places"),
            blocks.alias("blocks"),
        ),
        f"{run_folder(spark, 'licenses')}/scanned",
    )

    # A block's words from the rarest on. Behind its first common word, block and notice must both
    # still hold enough words.
    placed = scanned.select("row", F.explode("blocks").alias("text")).withColumn("block", F.array_intersect(ranked, F.col("text")))
    met = placed.select("row", "text", "block", F.posexplode("block").alias("place", "word")).join(F.broadcast(prefixes), "word")
    met = met.where(F.least(F.size("block") - F.col("place"), F.size("notice") - F.col("position")) >= F.col("least"))
    met = met.where((F.size(F.array_intersect("block", "notice")) >= F.col("least")) & (F.size(F.array_except("names", "block")) == 0))

    def common(start: Column) -> Column:
        words = F.slice("text", start, F.col("run"))
        fits = (F.size(F.array_except("names", words)) == 0) & ~F.arrays_overlap("foreign", words)
        return F.when(fits, F.size(F.array_intersect("notice", words))).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("text") - F.col("run") + 1))
    similar = met.withColumn("_common", F.array_max(F.transform(starts, common))).where("_common >= least")
    found = similar.groupBy("row").agg(F.collect_set("label").alias("_labels"), F.max(F.col("_common") / F.size("notice")).alias("_score"))

    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    starts = F.transform("places", lambda p: p["start"])
    none = F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return scanned.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, F.coalesce("_labels", none))).alias("labels"),
        F.greatest(F.coalesce("_score", F.lit(0.0)), F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("score"),
    )
