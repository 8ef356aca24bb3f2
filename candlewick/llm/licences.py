"""Find licence notices in texts with a trained paragraph classifier.

Logistic regression over the words and word pairs of licences tells the licence
families and ordinary text apart. It learns from the standard wording of the
licences and from all ordinary passages of the corpus; those with the same such
terms and length are one weighted row. A class of its own stands for licences
without templates: it learns from notices whose family's own words are hidden.
All ordinary passages also set the probability that a notice must exceed.
Every passage is scored, as the words of notices are ordinary words too. A
notice is named after a family only if its wording also matches the family's
templates; other licence-like passages are ``unknown``. Everything runs as
DataFrame expressions and Spark ML.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus
from candlewick.session import new_run_dir

UNKNOWN = "unknown"
# The weights balance a few dozen templates against any number of ordinary passages.
NOTICE_WEIGHT = 20.0
ORDINARY_WEIGHT = 2000.0  # of all ordinary passages together, at most
# Share of ordinary passages that may exceed the needed probability.
FALSE_ALARMS = 0.0005
# Share of a notice's word pairs that its family's templates must hold: where it
# names the family, and where it names no licence at all, as full texts do.
LEAST_NAMED_MATCH = 0.3
LEAST_MATCH = 0.6
LEAST_TEXT = 10  # words of a passage that can be known without a name

# Words and word pairs that name a family.
NAMES = {
    "MIT": ["mit"],
    "Apache": ["apache"],
    "GPL": ["gpl", "gnu general"],
    "LGPL": ["lgpl", "lesser general"],
    "BSD": ["bsd"],
    "MPL": ["mpl", "mozilla public"],
    "CC-BY": ["cc by", "commons attribution"],
    "CC-BY-SA": ["by sa", "attribution sharealike"],
    "CC-BY-NC": ["by nc", "attribution noncommercial"],
    "CC0": ["cc0"],
    "proprietary": ["rights reserved"],
}

# The wording of common licence notices, by SPDX family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Distributed under the MIT License. See LICENSE for more information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "Released under the GNU GPL v3 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright 2020 the authors. All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form without the prior "
        "written permission of the publisher.",
    ],
}

def passages(docs: DataFrame) -> DataFrame:
    """doc_id, position and passage: the lines of each text, long ones cut after sentences."""
    parts = F.split("text", r"[\r\n]+| (?=\p{Lu})(?:(?<=\p{Ll}\p{Ll}[.;] )|(?<=\d[.;] ))")
    return docs.select("doc_id", F.posexplode(parts).alias("position", "passage")).where("passage != ''")


def _words(passage: Column) -> Column:
    """Lower-case words with digits as 0, so that version numbers are alike, and "licence" as "license"."""
    plain = F.replace(F.regexp_replace(F.lower(passage), "[1-9]", "0"), F.lit("licence"), F.lit("license"))
    return F.split(plain, r"[^\p{L}0]+")


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined; a lone word stands for itself."""
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(1)))
    return F.filter(F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b)), lambda x: x.isNotNull())


def with_terms(rows: DataFrame) -> DataFrame:
    """``rows`` with the words and word pairs of their passage."""
    return (rows.withColumn("words", _words(F.col("passage"))).withColumn("pairs", _pairs(F.col("words")))
            .withColumn("terms", F.concat("words", "pairs")))


def _strings(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, sorted(values))).cast("array<string>")


@dataclass
class Wording:
    """The words and word pairs of each licence family's templates."""

    words: dict[str, set[str]]
    pairs: dict[str, set[str]]

    @classmethod
    def of(cls, spark: SparkSession, templates: dict[str, list[str]]) -> Wording:
        rows = with_terms(spark.createDataFrame([(f, t) for f, all_ in templates.items() for t in all_],
                                                "family string, passage string"))
        words: dict[str, set[str]] = {f: set() for f in templates}
        pairs: dict[str, set[str]] = {f: set() for f in templates}
        for r in rows.select("family", "words", "pairs").collect():
            words[r["family"]].update(r["words"])
            pairs[r["family"]].update(r["pairs"])
        return cls(words, pairs)

    def vocabulary(self) -> list[str]:
        """All words and word pairs of the templates."""
        return sorted(t for t in set().union(*self.words.values(), *self.pairs.values()) if all(t.split(" ")))

    def shared(self, terms: dict[str, set[str]]) -> set[str]:
        """The terms that at least two families use."""
        uses = Counter(t for own in terms.values() for t in own)
        return {t for t, n in uses.items() if n > 1}


def with_known_terms(rows: DataFrame, wording: Wording) -> DataFrame:
    """``rows`` with the number of words of their passage, and those of its words and word pairs that templates use."""
    terms = wording.vocabulary()
    words, pairs = [t for t in terms if " " not in t], [t for t in terms if " " in t]

    def found(own: Column) -> Column:
        # A pair can only be known if both of its words are.
        known = F.transform(own, lambda w: F.when(w.isin(words), w))
        both = F.filter(_pairs(known), lambda p: p.isin(pairs))
        return F.struct(F.size(own).alias("size"),
                        F.array_sort(F.array_distinct(F.concat(F.array_compact(known), both))).alias("known"))

    # As rows of their own, so that the words are split once however often the terms are used.
    return rows.select("*", F.inline(F.transform(F.array(_words(F.col("passage"))), found)))


def _share_of(pairs: Column, known: Column) -> Column:
    """The share of a passage's distinct word pairs that are known."""
    own = F.array_distinct(pairs)
    return F.coalesce(F.size(F.array_intersect(own, known)) / F.nullif(F.size(own), F.lit(0)), F.lit(0.0))


@dataclass
class Scanner:
    """A trained classifier, the probability that notices must exceed, and the templates' wording."""

    model: PipelineModel
    least: float
    wording: Wording
    names: dict[str, list[str]]

    def scan(self, docs: DataFrame) -> DataFrame:
        """One row for each notice: doc_id, position, family, probability, match and the passage.

        Documents without a notice, and null or empty texts, have no row.
        """
        families = list(self.wording.pairs)
        shares = F.slice("share", 1, len(families))
        family = F.get(F.array(*map(F.lit, families)), F.array_position(shares, F.array_max(shares)).cast("int") - 1)

        def of_family(values: Mapping[str, Iterable[str]]) -> Column:
            return F.coalesce(*[F.when(F.col("family") == f, _strings(values.get(f, []))) for f in families])

        scored = _shares(self.model, with_known_terms(passages(docs), self.wording))
        found = (with_terms(scored.withColumn("probability", _of_notice(len(families)))
                            .where(F.col("probability") > self.least)).withColumn("family", family)
                 .withColumn("match", _share_of(F.col("pairs"), of_family(self.wording.pairs))))
        named = F.arrays_overlap("terms", of_family(self.names)) & (F.col("match") >= LEAST_NAMED_MATCH)
        nameless = ~F.exists("words", lambda w: w.startswith("license")) & (F.size("words") >= LEAST_TEXT)
        named |= nameless & (F.col("match") >= LEAST_MATCH)
        return found.select("doc_id", "position", F.when(named, F.col("family")).otherwise(UNKNOWN).alias("family"),
                            "probability", "match", "passage")


def _shares(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the probability of each class: the families, other licences, ordinary text."""
    return model.transform(_with_rest(rows)).withColumn("share", vector_to_array("probability")).drop(
        "probability", "rawPrediction", "prediction")


def _of_notice(families: int) -> Column:
    """The probability that a passage is a notice of any licence."""
    return 1 - F.get("share", F.lit(families + 1))


def _with_rest(rows: DataFrame) -> DataFrame:
    """``rows`` with the length of the part of a passage's term vector that no template knows."""
    return rows.withColumn("rest", F.sqrt(F.greatest(2 * F.col("size") - 1 - F.size("known"), F.lit(0))))


def _other_notices(notices: DataFrame, wording: Wording) -> DataFrame:
    """Notices without what names their family, as a licence without templates would read."""
    words = wording.shared(wording.words)
    shown = [t for t in wording.vocabulary() if words.issuperset(t.split(" "))]
    return notices.withColumn("known", F.filter("known", lambda t: t.isin(shown))).where(F.size(_known_pairs()) > 1)


def _known_pairs() -> Column:
    return F.filter("known", lambda t: F.contains(t, F.lit(" ")))


def _ordinary(docs: DataFrame, wording: Wording) -> DataFrame:
    """known, size and n: how many ordinary passages have these terms and this many words."""
    everything, shared = set().union(*wording.pairs.values()), wording.shared(wording.pairs)
    # Notices of other licences must not pass for ordinary text.
    telling = {p for p in shared.intersection(wording.vocabulary()) if "license" in p}
    alike = with_known_terms(passages(docs), wording).groupBy("known", "size").agg(F.count("*").alias("n"))
    return alike.where(~F.arrays_overlap("known", _strings(telling)) & (
        (F.size(_known_pairs()) < 0.4 * (F.col("size") - 1)) | ~F.arrays_overlap("known", _strings(everything - shared))))


def _least_probability(scored: DataFrame, families: int, total: int) -> float:
    """The probability, 0.5 at least, that no more than the allowed share of ordinary passages exceeds.

    The passages are counted by the logarithm of their share of ordinary text in
    steps of a hundredth, so only a few counts are collected.
    """
    plain = F.get("share", F.lit(families + 1))
    level = F.floor(100 * F.log(F.greatest(plain, F.lit(1e-15)))).alias("level")
    passed = 0
    for r in scored.where(plain < 0.5).groupBy(level).agg(F.sum("n").alias("n")).orderBy("level").collect():
        passed += r["n"]
        if passed > FALSE_ALARMS * total:
            return max(0.5, 1 - math.exp(r["level"] / 100))
    return 0.5


def train(docs: DataFrame, templates: dict[str, list[str]] | None = None,
          names: dict[str, list[str]] | None = None) -> Scanner:
    """Learn from the templates and all ordinary passages of ``docs``.

    ``templates`` holds notices by family, ``names`` the lower-case words and
    word pairs that name each family.
    """
    spark, templates = docs.sparkSession, templates or TEMPLATES
    wording = Wording.of(spark, templates)
    folder = new_run_dir(spark, "ordinary-passages")
    _ordinary(docs, wording).write.parquet(folder)
    ordinary = spark.read.parquet(folder)
    total = ordinary.agg(F.sum("n")).first()[0] or 0
    notices = with_known_terms(spark.createDataFrame(
        [(t, float(k)) for k, f in enumerate(templates) for t in templates[f]], "passage string, label double"), wording)
    other, plain = float(len(templates)), float(len(templates) + 1)
    rows = notices.select("known", "size", "label", F.lit(NOTICE_WEIGHT).alias("weight")).union(
        _other_notices(notices, wording).select("known", "size", F.lit(other), F.lit(NOTICE_WEIGHT))).union(
        ordinary.select("known", "size", F.lit(plain), F.col("n") * min(1.0, ORDINARY_WEIGHT / max(total, 1))))
    if not total:
        rows = rows.union(spark.createDataFrame([([], 1, plain, 1.0)], rows.schema))
    model = Pipeline(stages=[
        CountVectorizerModel.from_vocabulary(wording.vocabulary(), "known", "counts", binary=True),
        VectorAssembler(inputCols=["counts", "rest"], outputCol="terms_and_rest"),
        Normalizer(inputCol="terms_and_rest", outputCol="features"),
        LogisticRegression(maxIter=40, regParam=1e-5, family="multinomial", standardization=False,
                           weightCol="weight")]).fit(_with_rest(rows))
    return Scanner(model, _least_probability(_shares(model, ordinary), len(templates), total), wording, names or NAMES)


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = corpus.table(spark, base_dir, "documents").select("doc_id", "text")
    return train(docs).scan(docs)
