"""Find licence texts in documents: an exact containment join of text blocks with templates.

Notices are often wrapped, so a block is a line of a document with the words that
follow it, as many as the longest template has.  It holds a template if it has at
least the given share of the template's distinct words.  Words are ordered by the
number of documents that have them, rarest first.  A block that reaches the share has
one of the template's first words in this order (its prefix), so prefix words alone
fetch templates.  Blocks with too few known words, and matches that come too late in
either order, are passed over before the words are counted.

Known phrases are also looked up literally, with the places where they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.common import table

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Opening sentences of common licence notices, as words.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache-2",
    "this work is licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
}
CONTAINMENT = 0.8
#: A notice stands in a span of so many times its template's words.
SPAN = 1.5
#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The one character whose lower case would turn into an ASCII letter of its own.
KELVIN, OTHER = "K", "µ"


def _literal(words: Sequence[str]) -> F.Column:
    return F.array(*map(F.lit, words))


def _stands(phrase: Sequence[str]) -> Callable[[F.Column], F.Column]:
    """Whether the phrase's words stand in ``words`` from a place on."""
    return lambda at: reduce(and_, (F.get("words", at + k) == word for k, word in enumerate(phrase)))


def _closest(template: Sequence[str]) -> F.Column:
    """The largest share of the template's different words that stands in one span of ``words``."""
    own, span = _literal(sorted(set(template))), int(SPAN * len(template))
    starts = F.filter(F.sequence(F.lit(1), F.size("words")), lambda at: F.array_contains(own, F.get("words", at - 1)))
    return F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect(F.slice("words", at, span), own)))) / F.size(own)


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every row of ``documents(doc_id, text)``.

    ``n_base`` counts the places of phrases, the next two are the smallest and
    largest of their first words, counted from 0.  ``labels`` adds those of
    templates.  ``score`` is 1 with a phrase, else the largest containment found.
    A null or empty text has no words, empty labels and score 0.
    """
    known = sorted({word for text in templates for word in text.split()})
    text = F.lower(F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(KELVIN), F.lit(OTHER)))
    base = documents.select("doc_id", text.alias("text"))
    # How many documents have each word of a template: one row for each reaches the driver.
    seen = (base.select(F.explode(F.array_intersect(F.split("text", SEPARATORS), _literal(known))).alias("word"))
            .groupBy("word").count().collect()) if known else []
    count = {r["word"]: r["count"] for r in seen}
    order = sorted(known, key=lambda word: (count.get(word, 0), word))
    filed: dict[str, list[F.Column]] = {}
    for source, label in templates.items():
        own = [word for word in order if word in set(source.split())]
        need = next(n for n in range(1, len(own) + 1) if n >= containment * len(own) - 1e-9)
        for place, word in enumerate(own[:len(own) - need + 1]):
            filed.setdefault(word, []).append(F.struct(F.lit(label).alias("label"), _literal(own).alias("words"), F.lit(need).alias("need"), F.lit(len(own) - place).alias("rest")))
    prefix = [word for word in order if word in filed]

    words = F.filter(F.split("text", SEPARATORS), lambda word: word != "")
    rows = base.withColumn("words", words).withColumn("n_words", F.size("words").cast("long"))
    places = []
    for phrase in phrases:
        own = phrase.split()
        possible = F.size(F.array_intersect("words", _literal(own))) == len(set(own))
        places.append(F.when(possible, F.filter(F.sequence(F.lit(0), F.size("words") - 1), _stands(own))).otherwise(F.array().cast("array<int>")))
    rows = rows.withColumn("places", F.array(*places)).withColumn("all_places", F.flatten("places"))
    labels = F.array_compact(F.array(*[F.when(F.size(F.col("places")[k]) > 0, F.lit(label)) for k, label in enumerate(phrases.values())]))
    rows = rows.withColumn("base", F.array_sort(F.array_distinct(labels)))

    none = F.array().cast("array<struct<label:string,score:double>>")
    if prefix:
        index = F.create_map(*[x for word, own in filed.items() for x in (F.lit(word), F.array(*own))])

        def in_block(hits: F.Column) -> F.Column:
            # The words of a block are in the common order, as the template's are.
            tried = F.flatten(F.transform(hits, lambda word, at: F.filter(
                F.coalesce(F.element_at(index, word), F.array().cast("array<struct<label:string,words:array<string>,need:int,rest:int>>")),
                lambda own: F.least(own["rest"], F.size(hits) - at) >= own["need"])))
            shared = F.transform(tried, lambda own: F.struct(own["label"].alias("label"), own["need"].alias("need"), F.size(own["words"]).alias("size"),
                                                             F.size(F.array_intersect(own["words"], hits)).alias("both")))
            return F.transform(F.filter(shared, lambda own: own["both"] >= own["need"]), lambda own: F.struct(own["label"].alias("label"), (own["both"] / own["size"]).alias("score")))

        # The match is empty, so that the next one can start on the following line.
        longest = max(len(source.split()) for source in templates)
        block = rf"(?dm)^(?=([^\n]++(?:{SEPARATORS}+[^{SEPARATORS[1:-2]}]++){{0,{longest}}}+))"
        blocks = F.transform(F.regexp_extract_all("text", F.lit(block)), lambda own: F.array_intersect(_literal(order), F.split(own, SEPARATORS)))
        found = F.when(F.arrays_overlap("words", _literal(prefix)), F.flatten(F.transform(blocks, in_block))).otherwise(none)
    else:
        found = none
    # A line may be a whole text.  So the words must stand close together, which few texts need to be asked.
    near = [F.when(F.array_contains("blocks.label", label), F.struct(F.lit(label).alias("label"), _closest(source.split()).alias("score"))) for source, label in templates.items()]
    rows = rows.withColumn("blocks", found)
    rows = rows.withColumn("found", F.when(F.size("blocks") > 0, F.filter(F.array_compact(F.array(*near)), lambda own: own["score"] >= containment - 1e-9)).otherwise(none) if near else none)
    every = F.array_sort(F.array_distinct(F.concat("base", F.col("found.label"))))
    return rows.select(
        "doc_id", "n_words", F.size("all_places").cast("long").alias("n_base"), F.array_min("all_places").cast("long").alias("first_word"),
        F.array_max("all_places").cast("long").alias("last_word"), F.array_join("base", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("all_places") > 0, 1.0).otherwise(F.coalesce(F.array_max("found.score"), F.lit(0.0))).alias("score"))


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document of the folder."""
    return scan_licenses(table(spark, folder, "documents"))
