"""Licence notices in texts, found by a trained paragraph classifier.

A logistic regression on hashed word n-grams tells licence families apart.  It
learns from the notices below in several wordings, and for the class "unknown"
from ordinary paragraphs and from sentences that merely speak of licences.
Its confidence is calibrated on paragraphs set aside: below the level that keeps
strangers out, a paragraph stays unknown.  A prediction counts once most word
pairs of one of the family's notices are found in the paragraph.

A notice may be wrapped, so runs of neighbouring lines are judged as well as each
line alone.

Everything runs as DataFrame expressions and MLlib stages.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mkopo.session import materialize

#: notices by which texts declare the licence of each family
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "This file is licensed to you under the Apache License, Version 2.0. You may not use this file except in compliance with the License",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license",
        "Released under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1"],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "reserved": ["Copyright by the author. All rights reserved", "No part of this publication may be reproduced without written permission of the publisher"],
}
#: sentences that speak of licences without granting one
NEAR_MISSES = [
    "She renewed her driving license last week",
    "The restaurant lost its license to serve alcohol",
    "A licensed electrician must inspect the work",
    "The committee discussed license fees for the coming year",
    "Public health officials released a general report, version 2",
    "The team released its results under pressure",
    "He was granted permission to leave free of charge",
    "The university at MIT opened a new building",
    "Apache helicopters were licensed for export",
    "The copyright debate continued in parliament",
    "Poetic license allows such words in a work",
    "The general public may visit the library",
]
#: words around a notice
LEADS = ["", "Note:", "Copyright 2024.", "This document is free.", "All texts here:", "See the file for details."]
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *sorted(NOTICES)]
#: words and version numbers
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: paragraphs with one of these may speak of licences, so none of them is taught as an ordinary one
CUES = r"(?i)licen[sc]e|redistribut|permission|permitted|copyright|rights reserved"
#: share of a notice's word pairs that confirms it
CONFIRM = 0.75


def words(text: str | Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD.pattern), F.lit(0))


def word_ngrams(text: str, most: int = 3) -> Column:
    """All runs of one to ``most`` words of a text column, joined by spaces."""

    def of_length(split: Column, n: int) -> Column:
        return F.transform(F.slice(split, n, F.size(split)), lambda _, i: F.array_join(F.slice(split, i + 1, n), " "))

    def runs(split: Column) -> Column:
        return F.concat(split, *[of_length(split, n) for n in range(2, most + 1)])

    # the words are bound to a name once, not split again for each run
    return F.flatten(F.transform(F.array(words(text)), runs))


def _features(paragraphs: DataFrame) -> DataFrame:
    grams = paragraphs.withColumn("ngrams", word_ngrams("paragraph"))
    return HashingTF(inputCol="ngrams", outputCol="features", numFeatures=1 << 12, binary=True).transform(grams)


@dataclass(frozen=True)
class LicenseModel:
    """The fitted classifier and the confidence below which a paragraph stays unknown."""

    classifier: LogisticRegressionModel
    confidence: float


def fit_licenses(spark: SparkSession, ordinary: DataFrame, most_ordinary: int = 500) -> LicenseModel:
    """Train on the notices, the near misses and up to ``most_ordinary`` paragraphs of other texts.

    ``ordinary`` has a column ``text``; its paragraphs with a word such as
    "license" are left out, as nobody has labelled them.
    """
    known = [(lead, notice, FAMILIES.index(family)) for family, notices in NOTICES.items() for notice in notices for lead in LEADS]
    known += [(lead, miss, 0) for miss in NEAR_MISSES for lead in LEADS]
    taught = spark.createDataFrame(known, "lead string, notice string, label int").select(F.concat_ws(" ", "lead", "notice").alias("paragraph"), "label")
    some = ordinary.filter("text IS NOT NULL").select(F.xxhash64("text").alias("at"), F.split("text", "\n")[0].alias("paragraph"))
    some = some.filter(~F.col("paragraph").rlike(CUES)).orderBy("at", "paragraph").limit(most_ordinary).select("paragraph", F.lit(0).alias("label"))
    rows = _features(taught.union(some)).withColumn("aside", F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0).select("label", "features", "aside").coalesce(1).cache()
    classifier = LogisticRegression(maxIter=40, tol=1e-4, regParam=0.001, family="multinomial").fit(rows.filter("NOT aside"))
    chances = vector_to_array("probability")
    strangers = classifier.transform(rows.filter("aside AND label = 0")).select(F.array_max(F.slice(chances, 2, len(FAMILIES))).alias("p"))
    highest = strangers.agg(F.max("p")).first()[0] or 0.0
    rows.unpersist()
    return LicenseModel(classifier, min(0.9, max(0.5, highest)))


def _pairs(notice: str) -> list[str]:
    """The distinct word pairs of a notice."""
    split = WORD.findall(notice.lower())
    return sorted({" ".join(pair) for pair in zip(split, split[1:], strict=False)})


def _hints() -> str:
    """Expression that finds at least one word pair in every text with a notice to confirm.

    So many of a notice's pairs are asked for that they cannot all be missing.
    """
    asked = set()
    for notice in (notice for notices in NOTICES.values() for notice in notices):
        pairs = sorted(_pairs(notice), key=len)
        asked.update(pairs[math.ceil(CONFIRM * len(pairs)) - 1 :])
    # only the start of a word is worth a try
    return "(?i)(?<![a-z0-9])(?:" + "|".join("[^a-z0-9]+".join(map(re.escape, pair.split(" "))) for pair in sorted(asked)) + ")"


def _passages(docs: DataFrame) -> DataFrame:
    """The lines, and runs of lines, that have enough word pairs of a notice to confirm it.

    For each line that begins with one of these pairs, these are the shortest run
    with enough of them, and those with each pair more.  Blank lines end a run.
    ``paragraph`` is a single line, or a run's words from the first pair to the
    last; ``lines`` is the whole text of both.
    """
    spark = docs.sparkSession
    hinted = docs.filter(F.col("text").rlike(_hints()))
    texts = materialize(hinted.select("doc_id", F.monotonically_increasing_id().alias("row"), F.split("text", "\n").alias("all")), "licence-texts")
    notices = [_pairs(notice) for notices in NOTICES.values() for notice in notices]
    known = [(pair, n, i, math.ceil(CONFIRM * len(pairs))) for n, pairs in enumerate(notices) for i, pair in enumerate(pairs)]
    known = F.broadcast(spark.createDataFrame(known, "pair string, notice int, number int, enough int"))

    lines = texts.select("row", F.posexplode("all").alias("at", "line"))
    blank = (~F.col("line").rlike("[\\p{L}\\p{N}]")).cast("int")
    lines = lines.withColumn("part", F.sum(blank).over(Window.partitionBy("row").orderBy("at")))
    split = lines.select("row", "part", "at", F.posexplode(words("line")).alias("from", "word"))
    following = Window.partitionBy("row", "part").orderBy("at", "from")
    end = F.struct(F.lead("at").over(following).alias("last"), F.lead("from").over(following).alias("to"))
    pairs = split.select("*", F.concat_ws(" ", "word", F.lead("word").over(following)).alias("pair"), end.alias("end")).join(known, "pair")

    # where each of the notice's pairs comes next
    onwards = Window.partitionBy("row", "part", "notice").orderBy(F.desc("at"), F.desc("from"))
    ends = [F.min(F.when(F.col("number") == i, F.col("end"))).over(onwards) for i in range(max(map(len, notices)))]
    reached = pairs.select("row", "at", "from", "enough", F.array_sort(F.array_compact(F.array(*ends))).alias("ends")).filter(F.size("ends") >= F.col("enough"))
    runs = reached.select("row", "at", "from", F.explode(F.slice("ends", F.col("enough"), F.size("ends"))).alias("end"))
    runs = runs.groupBy("row", "at", F.col("end.last").alias("last")).agg(F.min("from").alias("from"), F.max("end.to").alias("to"))

    run = runs.join(texts, "row").withColumn("own", F.slice("all", F.col("at") + 1, F.col("last") - F.col("at") + 1))
    run = run.withColumn("split", F.transform("own", words))
    unused = F.size(F.element_at("split", -1)) - 1 - F.col("to")
    said = F.array_join(F.slice(F.flatten("split"), F.col("from") + 1, F.size(F.flatten("split")) - unused - F.col("from")), " ")
    bare = F.transform("own", lambda line: F.regexp_replace(line, "^[^\\p{L}\\p{N}]+|\\s+$", ""))
    alone = F.col("at") == F.col("last")
    return run.select(
        "doc_id", "row", F.col("at").alias("position"), "last",
        F.when(alone, F.col("own")[0]).otherwise(said).alias("paragraph"),
        F.when(alone, F.col("own")[0]).otherwise(F.array_join(bare, " ")).alias("lines"),
    )


def license_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Find the licence notices of each text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per notice: ``doc_id``, ``position`` (its first line, from 0), ``family``,
    ``confidence``, ``match`` (share of the closest notice) and ``paragraph`` (its
    line, or its lines joined by spaces).
    A null or empty text has none; repeated rows each have theirs.
    """
    judged = model.classifier.transform(_features(_passages(docs)))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
    sure = judged.withColumn("family", family).withColumn("confidence", F.array_max(vector_to_array("probability")))
    match = F.lit(0.0)
    for name, notices in NOTICES.items():
        for notice in notices:
            match = F.greatest(match, F.when(F.col("family") == name, notice_share(notice)).otherwise(0.0))
    found = (
        sure.filter((F.col("family") != UNKNOWN) & (F.col("confidence") >= model.confidence))
        .withColumn("match", match)
        .filter(F.col("match") >= CONFIRM)
    )
    # of runs that overlap, the one closest to a notice counts, and a line that is enough alone before any run
    rank = F.struct((F.col("position") != F.col("last")).alias("run"), (-F.col("match")).alias("miss"), (F.col("last") - F.col("position")).alias("more"), "position")
    hits = found.select("doc_id", "row", "family", F.struct(rank.alias("rank"), "position", "last", "confidence", "match", F.col("lines").alias("paragraph")).alias("hit"))
    hits = hits.groupBy("row", "family").agg(F.first("doc_id").alias("doc_id"), F.collect_set("hit").alias("hits"))
    best = F.expr("filter(hits, h -> NOT exists(hits, g -> g.rank < h.rank AND g.position <= h.last AND h.position <= g.last))")
    return hits.select("doc_id", "family", F.explode(best).alias("hit")).select("doc_id", "hit.position", "family", "hit.confidence", "hit.match", "hit.paragraph")


def notice_share(notice: str) -> Column:
    """The share of a notice's word pairs that is among the ``ngrams`` of a paragraph."""
    pairs = _pairs(notice)
    return F.size(F.array_intersect(F.array(*map(F.lit, pairs)), F.col("ngrams"))) / len(pairs)
