"""Licence notices in texts: a paragraph classifier, confirmed against templates.

A logistic regression over word n-grams names the licence family of a paragraph, or
``unknown``.  It is trained on notices made from the names of licences, on sentences that
only mention them, and on paragraphs of the corpus.  Other such sentences set the
probability that a family must reach.  A named family is confirmed if the paragraph
holds enough of one of its templates.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.quality import bound
from roadwatch.llm.tables import stored
from roadwatch.sources.tables import read_table

UNKNOWN = "unknown"
# What each licence family is called in notices.
NAMES = {
    "mit": ("MIT License", "MIT licence", "Expat License", "MIT"),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "gpl-2.0": ("GNU General Public License, version 2", "GNU General Public License version 2.0", "GNU GPL version 2",
                "GNU GPL v2", "GPLv2", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"),
    "gpl-3.0": ("GNU General Public License, version 3", "GNU General Public License", "GNU GPL version 3", "GNU GPL v3",
                "GPLv3", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "lgpl": ("GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1",
             "GNU Lesser General Public License, version 3", "GNU Library General Public License", "GNU LGPL", "LGPLv3",
             "LGPL-2.1", "LGPL-3.0"),
    "agpl": ("GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU AGPL version 3",
             "AGPLv3", "AGPL-3.0"),
    "bsd": ("BSD 3-Clause License", "BSD 2-Clause License", "BSD License", "BSD-3-Clause", "BSD-2-Clause"),
    "mpl-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0"),
    "isc": ("ISC License", "ISC"),
    "epl-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL-2.0"),
    "cc-by": ("Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License",
              "CC BY 4.0", "CC BY 3.0", "CC BY", "CC-BY-4.0"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike 4.0 International License",
                 "Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0", "CC BY-SA 3.0", "CC BY-SA", "CC-BY-SA-4.0"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial 4.0 International License",
                 "Creative Commons Attribution-NonCommercial License", "CC BY-NC 4.0", "CC BY-NC", "CC-BY-NC-4.0"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0", "CC BY-ND",
                 "CC-BY-ND-4.0"),
    "cc-by-nc-sa": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0",
                    "CC BY-NC-SA", "CC-BY-NC-SA-4.0"),
    "cc-by-nc-nd": ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
                    "CC BY-NC-ND 4.0", "CC BY-NC-ND", "CC-BY-NC-ND-4.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0 1.0", "CC0-1.0", "CC0", "Unlicense"),
}
# Sentences that put a work under a licence.
GRANTS = (
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under a {}.",
    "Text is available under {}.",
    "This program is distributed under the terms of the {}.", "SPDX-License-Identifier: {}", "Content under {}.",
    "The source code is made available under the {}.", "License: {}")
# Sentences that only speak of a licence; those in the second group set the threshold.
MENTIONS = (
    ("They argued about the {} at the meeting.", "The talk explains the {} to beginners.", "This code does not use the {}.",
     "Few people know the {} well.", "{} and others", "The {} is older than this project.", "Nobody asked for the {}.",
     "We have a question about {}.", "the {}"),
    ("She wrote a book about the {}.", "Is the {} better than others?", "My friend likes the {}."))
# Notices with words of their own.
NOTICES = {
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "apache-2.0": ("you may not use this file except in compliance with the License",),
    "gpl-3.0": ("This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",),
    "public-domain": ("This work is in the public domain.", "This is free and unencumbered software released into the "
                      "public domain."),
    "all-rights-reserved": ("All rights reserved.", "Copyright. All rights reserved.", "All rights reserved by the author."),
}
# Sentences with a notice's words that grant nothing, in the same two groups.
OTHER_USES = (
    ("You need a driving licence to rent a car.", "The fishing license costs ten dollars.",
     "Permission to enter the building was refused.", "He asked for permission to leave early.",
     "The warranty covers parts and labour for two years.", "Civil rights were debated in public.",
     "The table was reserved for the general.", "Copyright law is taught in the third version of the course.",
     "Under the new version of the work plan all are free.", "Public transport is free of charge.",
     "The studio reserved all rights to the film.", "She reserves all her rights in this matter.",
     "The work was released under pressure.", "The album was released by the author in public."),
    ("The club reserved all rights to the name.", "A licence for the bar was granted to the owner.",
     "The general public was not permitted to use the source of the river.", "All seats are reserved.",
     "The terms of the work were distributed to any person under version 2.0 of the plan."))


def examples(group: int) -> list[tuple[str, str]]:
    """Paragraphs and their families; those that grant nothing are of one group."""
    rows = [(text, UNKNOWN) for text in OTHER_USES[group]]
    rows += [(text, family) for family, texts in NOTICES.items() for text in texts for _ in range(3)]
    for family, names in NAMES.items():
        rows += [(grant.format(name), family) for name in names for grant in GRANTS]
        rows += [(mention.format(name), UNKNOWN) for name in names for mention in MENTIONS[group]]
    return rows


def templates() -> dict[str, list[str]]:
    """The notices that confirm each family: its own, and the plainest grant of each name."""
    found = {family: list(texts) for family, texts in NOTICES.items()}
    for family, names in NAMES.items():
        found.setdefault(family, []).extend(grant.format(name) for name in names for grant in GRANTS[:3])
    return found


#: Documents with one of these may hold a notice, so they are no background.
CUES = ("(?i)licen[cs]|copyright|reserved|permi(?:ssion|tted)|redistribut|public domain|cc0|gplv"
        "|\\bcc[ -]by|creative commons|\\bgnu\\b|\\bgpl|\\bbsd\\b|\\bmpl\\b|mozilla|apache|(?-i:\\bMIT\\b)")
WORD = "[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]"

#: Corpus paragraphs used for training and calibration, at most.
BACKGROUND_PARAGRAPHS = 2_000
CONFIRMING_SHARE = 0.75
#: The threshold lies between these, wherever calibration would put it.
LEAST_PROBABILITY, MOST_PROBABILITY = 0.8, 0.95
#: Sums of weights may differ by this much with the order of their terms.
ROUNDING = 1e-6


def words_of(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def grams_of(words: list[str]) -> list[str]:
    return sorted({*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))})


def grams(paragraph: Column) -> Column:
    """Distinct words and word pairs, as :func:`grams_of` has them."""
    def pairs(words: Column) -> Column:
        following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        joined = F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))
        return F.array_distinct(F.concat(words, F.slice(joined, 1, F.size(following))))
    return bound(F.regexp_extract_all(F.lower(paragraph), F.lit(f"({WORD})"), F.lit(1)), pairs)


def one_of(words: list[str]) -> str:
    """A pattern for any of the words, which looks at each letter once."""
    ends, onward = "" in words, {}
    for word in filter(None, words):
        onward.setdefault(word[0], []).append(word[1:])
    branches = [re.escape(first) + one_of(rest) for first, rest in sorted(onward.items())]
    return f"(?:{'|'.join(branches)}){'?' if ends else ''}" if branches else ""


@dataclass(frozen=True)
class LicenceModel:
    """Class names (unknown first), their biases, and each n-gram's weight in each class."""

    classes: tuple[str, ...]
    biases: tuple[float, ...]
    weights: dict[str, tuple[float, ...]]
    threshold: float = 0.5
    fitted: LogisticRegressionModel | None = None

    def telling_words(self) -> list[str]:
        """Words of which a paragraph must hold one for any family to be as likely as ``unknown``.

        A word's reach is what it, and the pairs that are counted with it, can add to a
        family's lead.  Words are taken until the reach of all others leaves every family behind
        by more than the threshold allows.
        """
        due = math.log(self.threshold / (1 - self.threshold))
        leads = {g: [x - w[0] for x in w[1:]] for g, w in self.weights.items()}
        reach: dict[str, list[float]] = {}
        for gram, lead in leads.items():
            word = max(gram.split(), key=lambda w: (max(leads.get(w, [0.0])), w))
            reach[word] = [a + max(b, 0.0) for a, b in zip(reach.get(word, [0.0] * len(lead)), lead)]
        chosen = set()
        for i, bias in enumerate(self.biases[1:]):
            left = bias - self.biases[0] - due + sum(r[i] for w, r in reach.items() if w not in chosen)
            for word in sorted(reach.keys() - chosen, key=lambda w: (-reach[w][i], w)):
                if left < -ROUNDING or not reach[word][i]:
                    break
                chosen.add(word)
                left -= reach[word][i]
            if left >= -ROUNDING:
                return []
        return sorted(chosen)

    def may_be_notice(self, paragraph: Column) -> Column:
        """False only for paragraphs that no family can win."""
        words = self.telling_words()
        if not words:
            return F.lit(True)
        return F.lower(paragraph).rlike(f"(?<![a-z0-9])(?:{one_of(words)})(?![a-z0-9])")

    def named(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` with their family and its probability, where that reaches the threshold."""
        scored = self.fitted.transform(with_features(paragraphs, list(self.weights)))
        best = F.array_max(F.transform(vector_to_array("probability"), lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
        # A generator keeps the best class from being worked out once for each use.
        return scored.select(*paragraphs.columns, F.inline(F.array(F.struct(best.alias("_best"))))).where(
            (F.col("_best.i") > 0) & (F.col("_best.p") >= self.threshold)).select(
            *paragraphs.columns, F.element_at(F.array(*map(F.lit, self.classes)), F.col("_best.i") + 1).alias("family"),
            F.col("_best.p").alias("probability"))


def with_features(paragraphs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add which n-grams of the vocabulary each ``paragraph`` holds, as a sparse vector."""
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_grams", outputCol="features")
    return counter.setBinary(True).transform(paragraphs.withColumn("_grams", grams(F.col("paragraph"))))


def template_share(paragraph: Column, family: Column) -> Column:
    """The largest share of the n-grams of one of the family's templates that the paragraph holds."""
    of_family = F.create_map(*[x for name, texts in templates().items() for x in (F.lit(name), F.array(*[
        F.array(*map(F.lit, grams_of(words_of(text)))) for text in texts]))])
    return bound(grams(paragraph), lambda found: F.array_max(F.transform(
        F.element_at(of_family, family), lambda own: F.size(F.array_intersect(own, found)) / F.size(own))))


def train_licence_model(docs: DataFrame, most: int = BACKGROUND_PARAGRAPHS) -> LicenceModel:
    """Fit the classifier and calibrate when a paragraph counts as unknown.

    Background paragraphs come from documents without any cue, so none is a notice.  The
    threshold is what the likeliest family reaches on sentences that speak of licences,
    or use their words, and were kept out of training.
    """
    spark = docs.sparkSession
    background = (docs.where(~F.col("text").rlike(CUES))
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
                  .select(F.split("text", "\n")[0].alias("paragraph"), F.lit(UNKNOWN).alias("family")))
    rows = examples(0)
    vocabulary = sorted({g for text, _ in rows for g in grams_of(words_of(text))})
    classes = (UNKNOWN, *sorted({family for _, family in rows} - {UNKNOWN}))
    labelled = background.unionByName(spark.createDataFrame(rows, "paragraph string, family string"))
    training = stored(with_features(labelled, vocabulary).select(
        "features", (F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1).cast("double").alias("label")),
        "licence-examples")
    fitted = LogisticRegression(family="multinomial", regParam=0.0005, maxIter=60).fit(training)
    matrix = fitted.coefficientMatrix.toArray()
    model = LicenceModel(classes, tuple(fitted.interceptVector.toArray().tolist()),
                         {g: tuple(matrix[:, i].tolist()) for i, g in enumerate(vocabulary)}, fitted=fitted)
    held_out = spark.createDataFrame([text for text, family in examples(1) if family == UNKNOWN], "string").toDF("paragraph")
    wrong = replace(model, threshold=0.0).named(held_out).agg(F.max("probability")).first()[0]
    return replace(model, threshold=min(MOST_PROBABILITY, max(LEAST_PROBABILITY, math.nextafter(wrong or 0.0, 1.0))))


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """doc_id and the licence of every document, from its most probable paragraph.

    Only doc_id and text are read.  ``family`` is ``unknown`` and the figures are 0 where
    no paragraph is a notice, as in null and empty texts; ``confirmed`` tells whether a
    template agrees; ``notices`` counts the paragraphs that name a family.
    """
    lines = F.filter(F.split("text", "\n"), model.may_be_notice)
    notices = docs.select("doc_id", F.explode(lines).alias("paragraph"))
    named = model.named(notices).withColumn("template_share", template_share(F.col("paragraph"), F.col("family")))
    best = named.groupBy("doc_id").agg(
        F.max(F.struct("probability", "template_share", "family")).alias("best"), F.count("*").alias("n"))
    return docs.select("doc_id").join(best, "doc_id", "left").select(
        "doc_id", F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
        F.coalesce("best.probability", F.lit(0.0)).alias("probability"),
        F.coalesce("best.template_share", F.lit(0.0)).alias("template_share"),
        F.coalesce(F.col("best.template_share") >= CONFIRMING_SHARE, F.lit(False)).alias("confirmed"),
        F.coalesce("n", F.lit(0)).cast("long").alias("notices"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document names."""
    docs = read_table(spark, folder, "documents")
    return licence_notices(docs, train_licence_model(docs))
