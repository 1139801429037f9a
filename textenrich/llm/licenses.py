"""Licences of files, from notices in their text and from licence files above.

Every sentence and every paragraph of a file is compared with passages of known
licences by the cosine of their TF-IDF weights: one-line notices, the usual headers of
source files, and the telling paragraphs of licence files.  A term's weight comes from
the number of passages that hold it in all files, so that common words count little.  A
file without a notice takes the licence of the nearest directory above it that has a
licence file.

Only Spark's own functions are used.  The passages are a short parameter list, so
their terms are constants of the plan and no text is shuffled to be scored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textenrich.llm.scratch import Scratch

_FREE_SOFTWARE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
# Usual notices, headers and paragraphs of licence texts by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause Simplified License", _BSD),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        _BSD,
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        _FREE_SOFTWARE.format("General Public", 2),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _FREE_SOFTWARE.format("General Public", 3),
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _FREE_SOFTWARE.format("Lesser General Public", 3),
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "Subject to the terms of the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
LEAST_SIMILARITY = 0.7


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


# Ends of sentences and lines, and lines that are empty but for comment signs.
_SENTENCE_END = r"\n|(?<=[.!?;]) +"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"


def _passages(files: DataFrame) -> DataFrame:
    """Terms of every sentence, and of every paragraph of several lines.

    A paragraph's terms are those of its sentences, so each text is cut into terms once.
    Outer generators are used, as Spark evaluates the array of a plain one twice.
    """
    paragraphs = files.select("path", F.explode_outer(F.split("text", _PARAGRAPH_END)).alias("paragraph"))
    sentences = F.transform(F.split("paragraph", _SENTENCE_END), _terms).alias("sentences")
    cut = paragraphs.select("path", F.trim("paragraph", F.lit("\n")).contains("\n").alias("long"), sentences)
    whole = F.when(F.col("long"), F.array(F.array_distinct(F.flatten("sentences")))).otherwise(F.array())
    return cut.select("path", F.explode_outer(F.concat("sentences", whole)).alias("terms"))


def _telling(terms: list[str], weight: dict[str, float]) -> list[str]:
    """The heaviest terms, without any of which a passage can't reach the similarity."""
    rest, found = sum(weight[t] for t in terms), []
    least = rest * LEAST_SIMILARITY**2
    for term in sorted(terms, key=lambda t: (-weight[t], t)):
        if rest < least:
            break
        found.append(term)
        rest -= weight[term]
    return found


def notice_scores(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """Best matching licence of each file (path, text) that has a notice.

    Returns (path, license, score).  Of equal scores the licence with more matching
    passages counts, then the name that sorts first.
    """
    spark = files.sparkSession
    rows = spark.createDataFrame([(name, n) for name, ns in notices.items() for n in ns], "license string, notice string")
    known_terms = [(r["license"], r["terms"]) for r in rows.select("license", _terms(F.col("notice")).alias("terms")).collect()]
    vocabulary = sorted({t for _, terms in known_terms for t in terms})
    known = F.filter("terms", lambda term: term.isin(vocabulary))
    held = _passages(files).select(F.explode_outer(known).alias("term")).where("term is not null")
    # One row for each term of the notices.
    counts = {r["term"]: r["n"] for r in held.groupBy("term").agg(F.count("*").alias("n")).collect()}
    total = 1 + max(counts.values(), default=0)
    # Squared weights; a term that no notice has is as telling as the rarest one.
    weight = {t: (1 + math.log(total / (1 + counts.get(t, 0)))) ** 2 for t in vocabulary}
    other = max(weight.values())
    weights = F.create_map(*[F.lit(x) for pair in weight.items() for x in pair])

    def sum_of(found: Column) -> Column:
        return F.aggregate(found, F.lit(0.0), lambda total, term: total + F.element_at(weights, term))

    telling = sorted({t for _, terms in known_terms for t in _telling(terms, weight)})
    likely = _passages(files).where(F.exists("terms", lambda term: term.isin(telling))).withColumn("known", known)
    # No term weighs more than an unknown one, so too few known terms can't reach the similarity.
    likely = likely.where(F.size("known") >= F.size("terms") * LEAST_SIMILARITY**2 * (1 - 1e-9))
    likely = likely.withColumn("shared", sum_of(F.col("known")))
    likely = likely.withColumn("size", F.col("shared") + other * (F.size("terms") - F.size("known")))
    # The cosine is at most the root of the share that any notice knows.
    likely = likely.where(F.col("shared") >= F.col("size") * LEAST_SIMILARITY**2 * (1 - 1e-9))
    scores = [
        F.struct(
            (sum_of(F.array_intersect("known", F.array(*map(F.lit, terms)))) / F.sqrt(F.col("size") * sum(weight[t] for t in terms))).alias("score"),
            F.lit(name).alias("license"),
            F.lit(i).alias("notice"),
        )
        for i, (name, terms) in enumerate(known_terms)
    ]
    matches = likely.select("path", F.explode(F.array(*scores)).alias("match")).where(F.col("match.score") >= LEAST_SIMILARITY)
    found = matches.groupBy("path", "match.license").agg(F.max("match.score").alias("score"), F.countDistinct("match.notice").alias("n"))
    best = F.min(F.struct((-F.col("score")).alias("score"), -F.col("n"), "license")).alias("best")
    return found.groupBy("path").agg(best).select("path", "best.license", (-F.col("best.score")).alias("score"))


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licenses(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """Licence of every file (path, text), or null.

    ``origin`` is 'notice' for one in the file itself and 'directory' for one
    inherited from the licence file at ``license_path``.  Of several licence
    files in a directory the one with the highest score counts.  Files with a
    null text or path have no notice; a null path inherits nothing.
    """
    scratch = Scratch(files.sparkSession, "licenses")
    own = scratch.table(notice_scores(files.select("path", "text").where("path is not null and text is not null"), notices))
    name = F.regexp_extract("path", r"[^/]*$", 0)
    granted = scratch.table(
        own.where(name.rlike(LICENCE_FILE))
        .groupBy(_parent(F.col("path")).alias("above"))
        .agg(F.max(F.struct("score", "license", "path")).alias("grant"))
    )
    # Directories are far fewer than files; each looks up all directories above it.
    directories = files.where("path is not null").select(_parent(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = directories.select(
        "directory",
        F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("up"),
    ).select("directory", "up.depth", "up.above")
    inherited = scratch.table(
        above.join(granted, "above")
        .groupBy("directory")
        .agg(F.max(F.struct("depth", "grant")).alias("nearest"))
        .select(F.col("directory").alias("own directory"), F.col("nearest.grant").alias("nearest grant"))
    )
    rest = [c for c in files.columns if c not in ("text", "license", "score", "origin", "license_path")]
    found = own.select(F.col("path").alias("own path"), F.col("license").alias("own license"), F.col("score").alias("own score"))
    joined = (
        files.select(*rest)
        .join(found, F.col("path") == F.col("own path"), "left")
        .join(inherited, _parent(F.col("path")) == F.col("own directory"), "left")
    )
    grant = F.col("nearest grant")
    return joined.select(
        *rest,
        F.coalesce("own license", grant["license"]).alias("license"),
        F.coalesce("own score", grant["score"]).alias("score"),
        F.when(F.col("own license").isNotNull(), "notice").when(grant.isNotNull(), "directory").alias("origin"),
        F.when(F.col("own license").isNull(), grant["path"]).alias("license_path"),
    )
