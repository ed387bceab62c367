"""Licences of the files of a tree: from their own text, or from the nearest folder above.

A notice is a line of a file, or a run of neighbouring lines of any length that all consist
mostly of one template's words; lines without words do not interrupt it.  A licence file is also
compared as a whole with the full texts of licences.  Notices and licence templates are compared
as sparse vectors of their words, weighted by TF-IDF over the templates: words that few templates
hold count most, and words that none holds count fully against a notice.  A file takes the
licence of its best notice if the cosine is high enough.  A file without one inherits from the
licence file (``LICENSE``, ``COPYING`` and the like) of the nearest folder above it.
Everything runs on built-in functions.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftledger.llm.staging import stored

# Usual wordings of licence notices: short headers, and the lines that open the full texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    *[
        (licence, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
         f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for licence, work, name, version in [
            ("GPL-2.0", "program", "General Public License", 2),
            ("GPL-3.0", "program", "General Public License", 3),
            ("LGPL-3.0", "library", "Lesser General Public License", 3),
        ]
    ],
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
FULL_TEXTS = [(path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
SIMILARITY = 0.75
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
# White space and marks between words; dots and hyphens inside a word stay.
BETWEEN_WORDS = r"[^a-z0-9.-]+|[.-]+(?![a-z0-9])|(?<![a-z0-9])[.-]+"
# The end of a line, with all lines after it that hold no word.
BETWEEN_LINES = r"\n[^A-Za-z0-9]*"
# Rows of one path with equal texts count as one: twice the words point the same way.
LINE = ["path", "version", "line"]


def _words(text):
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS, -1), "")


def _template_terms(templates: DataFrame) -> DataFrame:
    """(term, idf, postings): the templates' inverted index, with weights of unit length."""
    terms = templates.select("template", "licence", F.explode(_words(F.col("wording"))).alias("term"))
    counted = terms.groupBy("template", "licence", "term").agg(F.count(F.lit(1)).alias("tf"))
    total = templates.count()
    idf = counted.groupBy("term").agg(F.log((F.lit(total) + 1) / F.count(F.lit(1))).alias("idf"))
    weighted = counted.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return (
        weighted.join(norms, "template")
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("template", "licence", (F.col("weight") / F.col("norm")).alias("weight"))).alias("postings"))
    )


def _telling_words(index: DataFrame, similarity: float) -> str:
    """A pattern for words of which every line near enough to a template has at least one.

    A line without some of a template's words can only reach the cosine that the others leave
    it.  So for each template words are taken until too little is left, the longest first, as
    running text has fewest of those.
    """
    weights: dict[int, list[tuple[float, str]]] = {}
    for row in index.select("term", F.explode("postings").alias("hit")).select("term", "hit.*").collect():
        weights.setdefault(row.template, []).append((row.weight, row.term))
    telling = set()
    for terms in weights.values():
        left = 1.0
        for weight, term in sorted(terms, key=lambda x: (-len(x[1]), -x[0], x[1])):
            if left < similarity**2 - 1e-9:
                break
            telling.add(term)
            left -= weight**2
    return "(?<![a-z0-9])(" + "|".join(re.escape(term) for term in sorted(telling)) + ")(?![a-z0-9])"


def _weighed_words(lines: DataFrame, index: DataFrame, unseen: float) -> DataFrame:
    """Every word of every line once, with its count ``tf``, its ``idf`` and the product of both."""
    words = lines.select(*LINE, F.explode(_words(F.col("text"))).alias("term"))
    counted = words.groupBy(*LINE, "term").agg(F.count(F.lit(1)).alias("tf"))
    known = counted.join(F.broadcast(index), "term", "left").withColumn("known", F.col("idf").isNotNull())
    idf = F.coalesce("idf", F.lit(unseen))
    return known.withColumn("idf", idf).withColumn("weight", F.col("tf") * idf)


def licence_notices(
    files: DataFrame, templates: DataFrame, similarity: float = SIMILARITY, whole: bool = False
) -> DataFrame:
    """(path, licence, score) of the best matching notice of every file that has one.

    With ``whole``, each file's text is a single notice.
    """
    index = stored(_template_terms(templates))
    unseen = math.log(templates.count() + 1)
    if not whole:
        files = files.where(F.lower("text").rlike(_telling_words(index, similarity)))
    parts = F.array("text") if whole else F.split("text", BETWEEN_LINES, -1)
    lines = stored(
        files.select("path", F.xxhash64("text").alias("version"), parts.alias("parts"))
        .select("path", "version", F.posexplode("parts").alias("line", "text"))
    )
    # No cosine exceeds the root of the share that a template's words have in a line's square
    # length.  Most lines fall short even with the words of all templates together.
    square = F.col("weight") * F.col("weight")
    share = similarity**2 - 1e-9
    near = stored(
        _weighed_words(lines.repartition(*LINE), index, unseen)
        .groupBy(*LINE)
        .agg(F.sum(square).alias("total"), F.sum(F.when(F.col("known"), square)).alias("shared"))
        .where(F.col("shared") >= share * F.col("total"))
        .select(*LINE, "total")
    )
    terms = stored(_weighed_words(lines.join(near, LINE, "left_semi"), index, unseen))
    related = (
        terms.select(*LINE, "weight", F.explode("postings.template").alias("template"))
        .groupBy(*LINE, "template")
        .agg(F.sum(square).alias("shared"))
        .join(near, LINE)
        .where(F.col("shared") >= share * F.col("total"))
    )
    of_template = Window.partitionBy("path", "version", "template")
    run = Window.partitionBy("path", "version", "template", "run")
    notices = (
        related.withColumn("run", F.col("line") - F.row_number().over(of_template.orderBy("line")))
        .withColumn("span", F.struct(F.min("line").over(run).alias("first"), F.max("line").over(run).alias("last")))
        .withColumn("alone", F.struct(F.col("line").alias("first"), F.col("line").alias("last")))
        .select(*LINE, "template", F.explode(F.array_distinct(F.array("span", "alone"))).alias("notice"))
    )
    weights = index.select("term", F.explode("postings").alias("hit")).select("term", "hit.template", "hit.weight")
    words = (
        notices.join(terms.select(*LINE, "term", "tf", "idf"), LINE)
        .groupBy("path", "version", "template", "notice", "term")
        .agg((F.sum("tf") * F.first("idf")).alias("length"))
        .join(F.broadcast(weights), ["term", "template"], "left")
    )
    score = F.sum(F.col("length") * F.col("weight")) / F.sqrt(F.sum(F.col("length") * F.col("length")))
    return (
        words.groupBy("path", "version", "template", "notice")
        .agg(score.alias("score"))
        .where(F.col("score") >= similarity)
        .join(F.broadcast(templates.select("template", "licence")), "template")
        .groupBy("path")
        .agg(F.max(F.struct("score", "licence")).alias("found"))
        .select("path", "found.licence", F.least("found.score", F.lit(1.0)).alias("score"))
    )


def scan_licences(
    files: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    similarity: float = SIMILARITY,
    full_texts: list[tuple[str, str]] = FULL_TEXTS,
) -> DataFrame:
    """``files`` with ``licence``, ``licence_score`` and ``licence_from``.

    ``files`` has ``path``, with folders between slashes, and ``text``.  ``licence_from`` is the
    path of the file that holds the notice: the file itself or an ancestor folder's licence
    file, of several in one folder the first by name.  All three are null for a file without
    either, and for one without a path.  A null or empty text has no notice.  Rows that repeat
    a path count as one file, with the best notice of them all.
    """
    rows = [(n, licence, wording) for n, (licence, wording) in enumerate(templates)]
    known = files.sparkSession.createDataFrame(rows, "template int, licence string, wording string")
    texts = files.sparkSession.createDataFrame([(n, *text) for n, text in enumerate(full_texts)], known.schema)
    named = files.where(F.col("path").isNotNull())
    folder, name = F.regexp_extract("path", "^(.*/)?[^/]*$", 1), F.regexp_extract("path", "([^/]*)$", 1)
    notices = licence_notices(named, known, similarity).withColumn("whole", F.lit(False))
    whole = licence_notices(named.where(name.rlike(LICENCE_FILES)), texts, similarity, whole=True).withColumn("whole", F.lit(True))
    # a full text mentions other licences too, so it counts before the notices in it
    best = F.max_by(F.struct("licence", "score"), F.struct("whole", "score", "licence")).alias("best")
    own = stored(notices.union(whole).groupBy("path").agg(best).select("path", "best.*"))
    folders = stored(
        own.where(name.rlike(LICENCE_FILES))
        .groupBy(folder.alias("folder"))
        .agg(F.min(F.struct("path", "licence", "score")).alias("above"))
    )
    steps = F.split("path", "/", -1)
    above = F.transform(
        F.sequence(F.lit(0), F.size(steps) - 1),
        lambda depth: F.when(depth == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, depth), "/"), F.lit("/"))),
    )
    paths = files.where(F.col("path").isNotNull()).select("path").distinct()
    inherited = (
        paths.select("path", F.explode(above).alias("folder"))
        .join(folders, "folder")
        .groupBy("path")
        .agg(F.max_by("above", F.length("folder")).alias("above"))
    )
    found = stored(
        own.join(inherited, "path", "full").select(
            "path",
            F.coalesce("licence", "above.licence").alias("__licence"),
            F.coalesce("score", "above.score").alias("__score"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("__from"),
        )
    )
    new = {"licence": "__licence", "licence_score": "__score", "licence_from": "__from"}
    kept = [c for c in files.columns if c.lower() not in new]
    return files.join(found.hint("merge"), "path", "left").select(*kept, *[F.col(c).alias(n) for n, c in new.items()])
