"""Licence notices in texts, by a trained paragraph classifier.

Public notice texts of each licence family, shortened in many ways, and ordinary paragraphs of the corpus train a logistic
regression over hashed words and word pairs. It gives every line, and every run of lines that a wrapped notice could fill, a
family or none; of runs that overlap, the one that fits a notice best stands. The least probability that counts
as known is calibrated on paragraphs kept out of training, and a prediction stands only if the paragraph also holds most of
a notice of that family. All steps are DataFrame expressions and `pyspark.ml` stages.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.documents import read_documents

#: Short notices that licensors ask for or that are customary, by family.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0 1.0)."),
    ("reserved", "All rights reserved."),
]
#: Licence identifiers of the SPDX list that source files name in a tag, by family.
SPDX = [
    ("apache", "Apache-2.0"),
    ("mit", "MIT"),
    ("gpl", "GPL-2.0-only"),
    ("gpl", "GPL-2.0-or-later"),
    ("gpl", "GPL-3.0-only"),
    ("gpl", "GPL-3.0-or-later"),
    ("lgpl", "LGPL-2.1-only"),
    ("lgpl", "LGPL-2.1-or-later"),
    ("bsd", "BSD-2-Clause"),
    ("bsd", "BSD-3-Clause"),
    ("mpl", "MPL-2.0"),
    ("cc-by", "CC-BY-4.0"),
    ("cc-by-sa", "CC-BY-SA-4.0"),
    ("cc-by-nc", "CC-BY-NC-4.0"),
    ("cc0", "CC0-1.0"),
]
NOTICES += [(family, f"SPDX-License-Identifier: {name}") for family, name in SPDX]
UNKNOWN = "none"
#: Ordinary paragraphs that training reads at most, about; documents are chosen by key hash.
TRAINING_PARAGRAPHS = 8_000
#: Share of the distinct words and word pairs of a notice that a paragraph must hold to confirm a prediction.
LEAST_SHARE = 0.6
#: A wrapped notice has at most so many lines, a word on each, and so many characters between its first line and its last:
#: twice those of the longest notice.
MOST_LINES, MOST_INNER_CHARS = (2 * max(size(n) for _, n in NOTICES) for size in (lambda n: len(n.split()), len))
#: Terms that a further line must add to a notice: over one, as a stray word that the notice also has adds one, and under
#: what a line of one word adds in a notice that has the word twice.
LINE_COST = 1.25
_HASHER = {"numFeatures": 1 << 14, "binary": True, "inputCol": "terms", "outputCol": "features"}


def terms(text: Column) -> Column:
    """Distinct words and word pairs of a text in lower case; words are letters and digits, with dots and hyphens inside."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"), F.lit(0))

    def both(x: Column) -> Column:
        pairs = F.zip_with(F.slice(x, F.lit(1), F.greatest(F.size(x) - 1, F.lit(0))), F.slice(x, F.lit(2), F.size(x)), lambda a, b: F.concat_ws(" ", a, b))
        return F.array_distinct(F.concat(x, pairs))

    return F.transform(F.array(found), both)[0]


def paragraphs(docs: DataFrame) -> DataFrame:
    """One row per line with text: `doc_id`, `paragraph` (its number from 1 on) and `text`."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("paragraph", "text"))
    return lines.where(F.trim("text") != "").withColumn("paragraph", F.col("paragraph") + 1)


def _once(value: Column, work: Callable[[Column], Column]) -> Column:
    """`work` of a value that is computed once, however often `work` uses it."""
    return F.transform(F.array(value), work)[0]


def _around_telling_lines(docs: DataFrame, telling: str) -> DataFrame:
    """One row per line that matches `telling` in lower case, with the lines whose runs have it as their first such line:
    `ahead`, how many lies before it, `first`, the number from 0 on of the first of them, and `part`, all of them."""

    def around(lines: Column) -> Column:
        marked = F.transform(lines, lambda x, i: F.when(F.lower(x).rlike(telling), i))

        def parts(places: Column) -> Column:
            def part(place: Column, k: Column) -> Column:
                before = F.when(k > 0, F.get(places, k - 1)).otherwise(-1)
                first = F.greatest(before + 1, place - (MOST_LINES - 1))
                return F.struct((place - first).alias("ahead"), first.alias("first"), F.slice(lines, first + 1, place - first + MOST_LINES).alias("part"))

            return F.transform(places, part)

        return _once(F.filter(marked, lambda i: i.isNotNull()), parts)

    likely = docs.where(F.lower("text").rlike(telling))
    others = [c for c in docs.columns if c != "text"]
    return likely.select(*others, F.explode(_once(F.split("text", "\n", -1), around)).alias("near")).select(*others, "near.*")


def line_runs(docs: DataFrame, telling: str) -> DataFrame:
    """One row per line, and per run of lines without a blank one that a wrapped notice could fill, if it matches `telling` in
    lower case: the columns of `docs` but for `text`, `paragraph` (the first line's number from 1 on), `lines` and `text`.

    `telling` must match within a word. Only lines near a match are looked at, so long texts take time in proportion to
    their length and their matches. Indentation doesn't count towards the size of a notice.
    """
    blank = 10 * MOST_INNER_CHARS
    sizes = F.transform("part", lambda x: F.when(F.trim(x) == "", blank).otherwise(F.length(F.trim(x)) + 1))

    def runs(upto: Column) -> Column:
        """`upto` holds the size of the first 0, 1, 2... lines."""

        def starting(start: Column) -> Column:
            def fits(n: Column) -> Column:
                between = F.when(n > 2, F.get(upto, start + n - 1) - F.get(upto, start + 1)).otherwise(0)
                filled = [F.trim(F.get("part", i)) != "" for i in (start, start + n - 1)]
                return (between <= MOST_INNER_CHARS + 1) & filled[0] & filled[1]

            def run(n: Column) -> Column:
                text = F.array_join(F.slice("part", start + 1, n), "\n")
                return F.struct((F.col("first") + start + 1).alias("paragraph"), n.alias("lines"), text.alias("text"))

            lengths = F.sequence(F.col("ahead") - start + 1, F.least(F.lit(MOST_LINES), F.size("part") - start))
            return F.transform(F.filter(lengths, fits), run)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.col("ahead")), starting))

    def sums(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(size)), lambda k: F.aggregate(F.slice(size, F.lit(1), k), F.lit(0), lambda a, b: a + b))

    others = [c for c in docs.columns if c != "text"]
    found = _once(_once(sizes, sums), runs)
    return _around_telling_lines(docs, telling).select(*others, F.explode(found).alias("run")).select(*others, "run.*")


def _notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "family string, notice string")


def _training_notices(spark: SparkSession) -> DataFrame:
    """Every notice whole, without any one of its words if it has more than two, and with words around it."""
    split = _notices(spark).select("family", F.split("notice", " ").alias("w"))
    cut = split.select("family", "w", F.explode(F.sequence(F.lit(0), F.when(F.size("w") > 2, F.size("w")).otherwise(0), F.lit(1))).alias("i"))
    less = cut.select("family", F.array_join(F.filter("w", lambda x, k: k + 1 != F.col("i")), " ").alias("text"))
    around = [F.col("text"), F.concat(F.lit("Copyright 2020 the authors. "), "text"), F.concat("text", F.lit(" See the file for details."))]
    return less.select("family", F.explode(F.array(*around)).alias("text"))


def _notice_share(spark: SparkSession, family: Column | None = None, count: bool = False) -> Column:
    """The largest share (or `count`) of a notice's terms among a row's `terms`; of notices of `family` only, if given."""
    shares = []
    for name, notice in _notices(spark).select("family", terms(F.col("notice"))).collect():
        share = F.size(F.array_intersect("terms", F.array(*map(F.lit, notice)))) / (1 if count else len(notice))
        shares.append(share if family is None else F.when(family == name, share))
    return F.greatest(*shares)


def _telling_words(spark: SparkSession) -> str:
    """A pattern of words without which no text holds `LEAST_SHARE` of any notice's terms."""
    words = set()
    for (notice,) in _notices(spark).select(terms(F.col("notice"))).collect():
        left = notice
        for word in sorted((t for t in notice if " " not in t), key=lambda w: (w not in words, -len(w), w)):
            if len(left) < LEAST_SHARE * len(notice):
                break
            words.add(word)
            left = [t for t in left if word not in t.split(" ")]
    # Most places in a text are inside a word; the look behind spares them the whole list.
    return rf"(?<![a-z0-9])(?:{'|'.join(re.escape(w) for w in sorted(words))})"


def _best_runs(hits: DataFrame) -> DataFrame:
    """Of the runs of one document (`_row`) and family that share lines, the one that holds most of a notice for its length."""
    hit = F.struct((LINE_COST * (F.col("lines") - 1) - F.col("held")).alias("order"), "lines", "paragraph", "doc_id", "probability", "notice_share", "text")

    def keep(kept: Column, new: Column) -> Column:
        shares = lambda k: (k["paragraph"] < new["paragraph"] + new["lines"]) & (new["paragraph"] < k["paragraph"] + k["lines"])
        return F.when(F.exists(kept, shares), kept).otherwise(F.concat(kept, F.array(new)))

    sets = hits.groupBy("_row", "family").agg(F.array_sort(F.collect_list(hit)).alias("hits"))
    kept = F.aggregate("hits", F.slice("hits", 1, 0), keep)
    return sets.select("family", F.explode(kept).alias("hit")).select("family", "hit.*")


def train_licences(docs: DataFrame) -> tuple[LogisticRegressionModel, list[str], float]:
    """Returns the classifier, the family of each class, and the least probability of a known family.

    Ordinary paragraphs that hold half of some notice are left out of training, as their class is not certain.
    """
    spark = docs.sparkSession
    names = [UNKNOWN, *sorted({f for f, _ in NOTICES})]
    part = min(1.0, TRAINING_PARAGRAPHS / 8 / max(1, docs.count()))
    some = paragraphs(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * part)))
    plain = some.withColumn("terms", terms(F.col("text"))).where(_notice_share(spark) < 0.5).select(F.lit(UNKNOWN).alias("family"), "terms")
    rows = _training_notices(spark).select("family", terms(F.col("text")).alias("terms")).unionByName(plain)
    label = reduce(lambda c, i: c.when(F.col("family") == names[i], float(i)), range(1, len(names)), F.when(F.col("family") == UNKNOWN, 0.0))
    rows = rows.select("terms", label.alias("label"), (F.pmod(F.xxhash64("terms"), F.lit(4)) == 0).alias("kept_out")).persist()
    learner = LogisticRegression(maxIter=25, regParam=1e-4, family="multinomial")
    model = learner.fit(HashingTF(**_HASHER).transform(rows.where("NOT kept_out")))
    held = _classify(rows.where("kept_out"), model).groupBy("best", F.round("confidence", 2).alias("p"), "label").count().collect()
    rows.unpersist()
    # The lowest threshold at which at most one in a hundred known predictions on unseen paragraphs is wrong.
    threshold = 0.5
    while threshold < 0.99:
        known = [r for r in held if r["best"] > 0 and r["p"] >= threshold]
        wrong = sum(r["count"] for r in known if r["best"] != r["label"])
        if wrong <= 0.01 * sum(r["count"] for r in known):
            break
        threshold += 0.01
    return model, names, threshold


def _classify(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Adds `best`, the number of the likeliest class, and its probability as `confidence`."""
    scored = model.transform(HashingTF(**_HASHER).transform(rows))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability"))).withColumn("best", F.col("prediction").cast("int"))


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per licence notice: `doc_id`, `paragraph` (its first line, from 1 on), `family`, `probability`, `notice_share`
    (of the closest notice of that family) and `text`, the lines that hold it.

    Documents without text have no rows; repeated documents have their rows repeated.
    """
    docs = docs.select("doc_id", "text")
    model, names, threshold = train_licences(docs)
    family = F.element_at(F.array(*map(F.lit, names)), F.col("best") + 1)
    spark = docs.sparkSession
    runs = line_runs(docs.withColumn("_row", F.monotonically_increasing_id()), _telling_words(spark))
    scored = _classify(runs.withColumn("terms", terms(F.col("text"))), model)
    known = scored.where((F.col("best") > 0) & (F.col("confidence") >= threshold))
    known = known.withColumn("family", family).withColumn("notice_share", _notice_share(spark, F.col("family")))
    hits = known.where(F.col("notice_share") >= LEAST_SHARE).withColumn("held", _notice_share(spark, F.col("family"), count=True))
    best = _best_runs(hits.withColumn("probability", F.col("confidence")))
    return best.select("doc_id", "paragraph", "family", "probability", "notice_share", "text")


def licence_notices(spark: SparkSession, source: str) -> DataFrame:
    """Licence notices in all documents of the folder `source`."""
    return find_licences(read_documents(spark, source))
