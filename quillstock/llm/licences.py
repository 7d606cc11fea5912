"""Find the licence of every file: from its own text, or from the nearest directory above that has one.

Texts are compared with licence templates by the cosine of their TF-IDF vectors:
lines with short statements, and passages of a template's length with short
statements, the headers of source files and whole licences. Only lines that hold
one of a template's telling words can be close to it, so all others are left out
before that. Passages are cut where several of a template's word triples stand
in its order, however the text is wrapped or commented out.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstock.session import materialize

MIN_COSINE = 0.7
#: Short statements by which texts name their licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
]
TEXTS = Path(__file__).parent / "licence_texts"
"""Whole licences and the headers by which source files refer to them, named by licence."""
SAMPLED_WORDS = 400
"""Of longer templates only one in eight word triples is looked for."""
MIN_TRIPLES = 0.2
"""The share of a template's triples that a passage must hold to be compared with it."""
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
NOT_WORD = r"[^\p{L}\p{N}.]+|\.(?=\P{N}|$)"


def _words(text: Column | str) -> Column:
    return F.filter(F.split(F.lower(text), NOT_WORD, -1), lambda word: word != "")


def whole_texts() -> list[tuple[str, str]]:
    """``licence, template`` of every stored licence text and header."""
    return [(path.name.removesuffix(".txt").removesuffix(".header"), path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def _triple(words: str, i: Column) -> Column:
    return F.xxhash64(*[F.get(F.col(words), i + n) for n in range(3)])


def _starts(words: str) -> Column:
    """The places of all word triples."""
    last = F.size(words) - 3
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _passages(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``path, words, of``: passages that may be the template with the number ``of``, cut to its length."""
    known = templates.select("number", _words("template").alias("words")).withColumn("length", F.size("words"))
    places = F.transform(_starts("words"), lambda i: F.struct(i.alias("place"), _triple("words", i).alias("triple")))
    known = known.select("number", "length", F.explode(places).alias("t")).select("number", "length", "t.*")
    known = known.where((F.col("length") <= SAMPLED_WORDS) | (F.col("triple") % 8 == 0))
    # Triples that a template repeats don't tell the place.
    known = known.groupBy("number", "length", "triple").agg(F.min("place").alias("place"), F.count("*").alias("n")).where("n = 1")
    known = known.drop("n").collect()  # as many as the templates have
    totals = Counter(row.number for row in known)
    spark = files.sparkSession
    sought = sorted({row.triple for row in known})
    known = spark.createDataFrame([(*row, totals[row.number]) for row in known], "number int, length int, triple long, place int, total long")

    texts = files.select("path", _words("text").alias("words"))
    texts = texts.select("path", "words", F.filter(_starts("words"), lambda i: _triple("words", i).isin(sought)).alias("at"))
    texts = texts.select("path", F.explode_outer(F.when(F.size("at") > 0, F.array(F.struct("words", "at")))).alias("t")).where("t is not null")
    texts = materialize(texts.select("path", "t.*", F.xxhash64("t.words").alias("key")), "licence-texts")
    hits = texts.select("key", F.explode(F.transform("at", lambda i: F.struct(i.alias("at"), _triple("words", i).alias("triple")))).alias("t"))
    hits = hits.select("key", "t.*").distinct().join(F.broadcast(known), "triple").withColumn("start", F.col("at") - F.col("place"))
    starts = hits.groupBy("key", "number", "length", "total", "start").agg(F.count("*").alias("n"))
    about = F.floor(F.col("start") / F.greatest(F.lit(8), F.col("length") / 2)).alias("about")
    starts = starts.groupBy("key", "number", "length", "total", about).agg(F.max_by("start", F.struct("n", "start")).alias("start"), F.sum("n").alias("n"))
    starts = starts.where(F.col("n") >= MIN_TRIPLES * F.col("total")).select("key", "number", "length", "start")
    passage = F.slice("words", F.greatest(F.lit(0), "start") + 1, F.col("length"))
    return texts.select("key", "path", "words").join(starts, "key").select("path", passage.alias("words"), F.col("number").alias("of"))


def _term_weights(files: DataFrame, templates: DataFrame) -> dict[str, float]:
    """The inverse document frequency of every word of the templates, counted over all files."""
    terms = templates.select(F.explode(_words("template")).alias("term")).distinct()
    vocabulary = sorted(row.term for row in terms.collect())  # as many as the templates have
    found = files.select(F.explode(F.array_intersect(_words("text"), F.lit(vocabulary))).alias("term"))
    counts = {row.term: row["count"] for row in found.groupBy("term").count().collect()}
    total = files.count()
    return {term: 1 + math.log((total + 1) / (counts.get(term, 0) + 1)) for term in vocabulary}


def _telling(vectors: dict[int, dict[str, float]], least: float) -> list[str]:
    """Words one of which every text must hold to have a cosine of ``least`` with any template.

    For each template these are its heaviest words, until the rest are too light
    to reach the cosine alone.
    """
    telling = set()
    for vector in vectors.values():
        rest = sum(weight**2 for weight in vector.values())
        limit = least**2 * rest
        for term, weight in sorted(vector.items(), key=lambda item: (-item[1], item[0])):
            if rest < limit:
                break
            telling.add(term)
            rest -= weight**2
    return sorted(telling)


def scan(files: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = MIN_COSINE) -> DataFrame:
    """``files`` (``path, text``) with ``licence, cosine`` and ``licence_from``.

    A file's own licence is that of the template closest to one of its lines or
    passages, with a cosine of at least ``least``; ``licence_from`` is then its
    own path. Whole licences and headers count before short statements, and
    reserved rights, which many licences mention, only without any other. If
    ``templates`` (``licence, statement``) are given, only they are compared.
    Other files inherit the licence of the nearest directory on their path that
    holds a licence file (named LICENSE, COPYING or NOTICE); if it holds several,
    the best match counts, then the first by path. Words that no template has
    count with weight 1. Files without either, and those with a null path and no
    licence of their own, have nulls. Rows with the same path share the best
    match among them. Columns already called so are replaced.
    """
    spark = files.sparkSession
    files = files.drop("licence", "cosine", "licence_from")
    statements = templates or TEMPLATES
    short = len(statements)  # templates from this number on are whole texts
    known = spark.createDataFrame(list(enumerate([*statements, *([] if templates else whole_texts())])), "number int, t struct<licence string, template string>").select("number", "t.*")
    weights = _term_weights(files, known)
    vectors: dict[int, dict[str, float]] = {}
    for row in known.select("number", F.explode(_words("template")).alias("term")).collect():
        vector = vectors.setdefault(row.number, {})
        vector[row.term] = vector.get(row.term, 0.0) + weights[row.term]
    vectors_of_lines = {number: vector for number, vector in vectors.items() if number < short}
    telling = F.lit(_telling(vectors_of_lines, least))
    template_terms = spark.createDataFrame(
        [(number, term, weight / math.sqrt(sum(w**2 for w in vector.values())), weights[term]) for number, vector in vectors.items() for term, weight in vector.items()],
        "number int, term string, share double, idf double",
    ).join(known.select("number", "licence"), "number")
    stated = {term for vector in vectors_of_lines.values() for term in vector}
    idf = spark.createDataFrame([(term, weight, term in stated) for term, weight in weights.items()], "term string, idf double, stated boolean")

    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda line: _words(line)), lambda words: F.arrays_overlap(words, telling))
    lines = files.select("path", F.explode(lines).alias("words"), F.lit(-1).alias("of")).unionByName(_passages(files, known))
    unit = ["id", "check", "of"]
    lines = lines.withColumns({"id": F.xxhash64("words"), "check": F.xxhash64(F.lit(1), "words")})
    lines = materialize(lines, "licence-lines")
    distinct = lines.select(*unit, "words").dropDuplicates(unit)
    counts = distinct.select(*unit, F.explode("words").alias("term")).groupBy(*unit, "term").agg(F.count("*").alias("n"))
    known_weight = F.when((F.col("of") >= short) | F.col("stated"), F.col("idf"))
    weighed = counts.join(F.broadcast(idf), "term", "left").withColumn("weight", F.col("n") * F.coalesce(known_weight, F.lit(1.0)))
    norms = weighed.groupBy(*unit).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    compared = (F.col("of") == F.col("number")) | (F.col("of") == -1) & (F.col("number") < short)
    terms = F.broadcast(template_terms.drop("idf").withColumnRenamed("term", "_term"))
    dots = weighed.join(terms, (F.col("term") == F.col("_term")) & compared)
    dots = dots.groupBy(*unit, "number", "licence").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    cosine = F.least(F.lit(1.0), F.round(F.col("dot") / F.col("norm"), 6)).alias("cosine")
    rank = F.when(F.col("number") >= short, 2).when(F.col("licence") != "proprietary", 1).otherwise(0).alias("rank")
    matches = dots.join(norms, unit).select(*unit, F.struct(rank, cosine, "licence").alias("best")).where(F.col("best.cosine") >= least)
    matches = matches.groupBy(*unit).agg(F.max("best").alias("best"))
    own = lines.drop("words").join(matches, unit).groupBy("path").agg(F.max("best").alias("best"))
    own = materialize(own, "licence-own")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    by_folder = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(
        F.min_by(F.struct("best", "path"), F.struct(-F.col("best.rank"), -F.col("best.cosine"), "path")).alias("given")
    )
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(by_folder, "above")
    inherited = materialize(inherited.groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given")), "licence-folders")

    own = own.select(F.col("path").alias("_path"), F.col("best").alias("_own"))
    inherited = inherited.select(F.col("folder").alias("_of"), F.col("given").alias("_given"))
    found = files.withColumn("_folder", folder).join(own, F.col("path").eqNullSafe(F.col("_path")), "left")
    found = found.join(inherited, F.col("_folder") == F.col("_of"), "left")
    best = F.coalesce("_own", "_given.best")
    return found.select(
        *files.columns, best["licence"].alias("licence"), best["cosine"].alias("cosine"),
        F.when(F.col("_own").isNotNull(), F.col("path")).otherwise(F.col("_given.path")).alias("licence_from"),
    )
