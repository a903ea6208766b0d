"""Find license notices in documents, by MinHash over short windows of text and exact containment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.session import read_table

#: Notices by which works state their license, and the license's short name.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]
SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
#: Shingles of a window, and hash functions. These come in pairs of opposite orders: of two shingles, each
#: is the smallest in one order of every pair, so that no shingle of a notice is missed.
WINDOW_SHINGLES = 2
BANDS = 8


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, count: Column) -> Column:
    """Hash of each run of five words; none for shorter texts."""
    at = F.when(count >= SHINGLE_WORDS, F.sequence(F.lit(0), count - SHINGLE_WORDS)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))


def _once(value: Column, name: str) -> Column:
    """``value`` by way of a generator, so that Spark computes it once for a text and not for each window."""
    return F.inline(F.array(F.struct(value.alias(name))))


def _windows(df: DataFrame) -> DataFrame:
    """A row for each window of ``hashes``: its place and the smallest hash under each of the bands.

    Each band orders hashes by their exclusive or with its own constant; the constant's complement turns the
    order round. Windows overlap in all but one shingle; a text of one shingle has a window of one.
    """
    last = F.greatest(F.size("hashes") - WINDOW_SHINGLES, F.lit(0))
    placed = df.where(F.size("hashes") > 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    inside = [F.get("hashes", F.col("at") + k) for k in range(WINDOW_SHINGLES)]
    orders = [(0x9E3779B97F4A7C15 * (pair + 1)) % (1 << 64) - (1 << 63) for pair in range(BANDS // 2)]
    constants = [constant for order in orders for constant in (order, ~order)]
    return placed.withColumns(
        {f"band{i}": F.least(*[x.bitwiseXOR(F.lit(c)) for x in inside]).bitwiseXOR(F.lit(c)) for i, c in enumerate(constants)}
    )


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """License notices that each text contains: a row for each document and license.

    Every window of two shingles (runs of five words) is reduced to its smallest hash under eight
    orders. A window that agrees with a window of a notice in one of them retrieves that notice. Then the
    notice's shingles are looked up around the window, word for word: 0.8 of them must be there.

    Returns ``doc_id``, ``license``, ``containment`` of the best match, its ``first_word`` (from 0, the
    earliest of equals) and ``notice``. Null, empty and short texts have none. Rows that repeat a
    ``doc_id`` count as one document. ``notices`` are broadcast, so they must be a list of your own.
    """
    spark = docs.sparkSession
    templates = (
        spark.createDataFrame(notices, "license string, notice string")
        .withColumn("notice_words", _words(F.col("notice")))
        .withColumn("hashes", _shingles(F.col("notice_words"), F.size("notice_words")))
        .withColumn("notice_shingles", F.array_distinct(_texts_of(F.col("notice_words"))))
    )
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.col(f"band{i}").alias("value")) for i in range(BANDS)])
    keys = _windows(templates).select("license", "notice", "notice_shingles", F.inline(bands)).distinct().collect()
    values = [sorted({row.value for row in keys if row.band == i}) for i in range(BANDS)]

    words = docs.select("doc_id", _once(_words(F.col("text").cast("string")), "words"))
    hashed = words.select("doc_id", "words", _once(_shingles(F.col("words"), F.size("words")), "hashes"))
    hit = reduce(Column.__or__, [F.col(f"band{i}").isin(v) for i, v in enumerate(values)])
    hits = _windows(hashed).where(hit).select("doc_id", "words", "at", F.inline(bands))
    known = F.broadcast(spark.createDataFrame(keys, "license string, notice string, notice_shingles array<string>, band int, value long"))
    size = F.size("notice_shingles")
    start = F.greatest(F.col("at") - size, F.lit(0))
    around = F.slice("words", start + 1, 2 * size + WINDOW_SHINGLES + SHINGLE_WORDS)
    found = hits.join(known, ["band", "value"]).select("doc_id", "license", "notice", "notice_shingles", start.alias("start"), _texts_of(around).alias("around"))
    shared = F.size(F.array_intersect("notice_shingles", "around")) / F.size("notice_shingles")
    first = F.col("start") + F.array_position(F.transform("around", lambda s: F.array_contains("notice_shingles", s)), True) - 1
    matches = found.select("doc_id", "license", shared.alias("containment"), first.alias("first_word"), "notice")
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("place"), "notice")).alias("best")
    return (
        matches.where(F.col("containment") >= LEAST_CONTAINMENT).groupBy("doc_id", "license").agg(best)
        .select("doc_id", "license", "best.containment", (-F.col("best.place")).alias("first_word"), "best.notice")
    )


def _texts_of(words: Column) -> Column:
    """The five-word shingles of an array of words, as text."""
    at = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1))
    return F.coalesce(F.transform(at, lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " ")), F.array().cast("array<string>"))


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that documents state, to keep works out of training that forbid it."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
