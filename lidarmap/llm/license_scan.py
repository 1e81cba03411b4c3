"""License texts in documents, found by diagonal voting.

All pairs of neighbouring words of a document are joined to the places where the
same pair stands in a template. Each match votes for a diagonal: the offset between
document and template. An unbroken copy puts all its votes on one diagonal; an
insertion or deletion moves the rest to a neighbouring one, so near diagonals are
merged. A span is then verified: each word pair of the template counts once, however
often the document repeats it, and most of them must be there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.llm.common import text_or_empty

#: Label and text of short phrases, which count only word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Label and notice text of common licenses, which may differ in some words.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0 the license you may not use this file except in"
    " compliance with the license you may obtain a copy of the license at",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files the software to deal in the software without restriction",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-text": "this work is licensed under a creative commons attribution 4 0 international license",
}
#: What separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals at most this far apart belong to one copy of a notice.
DRIFT = 3
#: Share of a notice's word pairs that must match.
LEAST_SHARE = 0.6


def _words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATOR), "")


def _template_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of every template: a fixed table of a few hundred rows."""
    rows = []
    templates = [*((text, label, True) for text, label in PHRASES.items()), *((text, label, False) for label, text in NOTICES.items())]
    for template, (text, label, exact) in enumerate(templates):
        words = text.split()
        rows += [(template, label, exact, len(words), at, *words[at : at + 2]) for at in range(len(words) - 1)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, length int, at int, one string, two string")
    return table.select("template", "label", "exact", "length", "at", F.xxhash64("one", "two").alias("pair"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Spans of license texts: one row for each place found.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``label``, ``exact`` (a phrase,
    word for word), ``start`` and ``end`` (words from 0, end exclusive) and ``share``
    (of the template's word pairs). Documents without any, null and empty texts have no
    rows. Repeated rows count once for each row.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("row"))
    words = docs.select(row.alias("doc"), _words(text_or_empty()).alias("words"))
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    votes = (
        words.select("doc", F.posexplode(pairs).alias("place", "pair"))
        .join(F.broadcast(_template_pairs(docs.sparkSession)), "pair")
        .withColumn("diagonal", F.col("place") - F.col("at"))
    )
    copy = ["doc", "template", "label", "exact", "length"]
    diagonals = votes.groupBy(*copy, "diagonal").agg(
        F.collect_set("at").alias("votes"), F.min("place").alias("start"), (F.max("place") + 2).alias("end")
    )
    phrases = diagonals.where(F.col("exact") & (F.size("votes") == F.col("length") - 1)).select(
        *copy, "start", "end", F.lit(1.0).alias("share")
    )
    # Neighbouring diagonals are gathered in order; a wider step begins another copy.
    sites = (
        diagonals.where(~F.col("exact") & (F.size("votes") > 1))
        .groupBy(*copy)
        .agg(F.sort_array(F.collect_list(F.struct("diagonal", "votes", "start", "end"))).alias("found"))
    )

    def merge(copies: Column, line: Column) -> Column:
        last = F.get(copies, F.size(copies) - 1)
        joined = F.struct(
            line["diagonal"].alias("diagonal"),
            F.array_union(last["votes"], line["votes"]).alias("votes"),
            F.least(last["start"], line["start"]).alias("start"),
            F.greatest(last["end"], line["end"]).alias("end"),
        )
        near = (F.size(copies) > 0) & (line["diagonal"] - last["diagonal"] <= DRIFT)
        return F.when(near, F.array_append(F.slice(copies, F.lit(1), F.size(copies) - 1), joined)).otherwise(
            F.array_append(copies, line)
        )

    none = F.expr("cast(array() as array<struct<diagonal:int,votes:array<int>,start:int,end:int>>)")
    notices = (
        sites.select(*copy, F.explode(F.aggregate("found", none, merge)).alias("site"))
        .withColumn("share", F.size("site.votes") / (F.col("length") - 1))
        .where((F.col("share") >= LEAST_SHARE) & (F.col("site.end") - F.col("site.start") <= 2 * F.col("length")))
        .select(*copy, "site.start", "site.end", "share")
    )
    return phrases.unionByName(notices).select("doc.doc_id", "doc.text_key", "doc.row", "label", "exact", "start", "end", "share")


def summarise_licenses(docs: DataFrame) -> DataFrame:
    """One row for each document: its words, the exact phrases in it and all license labels.

    Returns ``doc_id``, ``n_words``, ``n_base``, ``first_word`` and ``last_word`` (the
    smallest and largest start of a phrase, else null), ``base_labels``, ``labels`` and
    ``score`` (the best share, 0 without any). Null and empty texts have no words.
    """
    base = F.col("exact")
    found = (
        find_licenses(docs)
        .groupBy("doc_id", "text_key", "row")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("share").alias("score"),
        )
        .drop("row")
        .dropDuplicates(["doc_id", "text_key"])
        .withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    )
    all_docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(_words(text_or_empty())).cast("long").alias("n_words"))
    same = all_docs["doc_id"].eqNullSafe(found["_id"]) & (all_docs["text_key"] == found["_key"])
    return all_docs.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
