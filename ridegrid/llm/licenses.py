"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

A paragraph is a line, or all the lines over which a notice is wrapped: a line break
with the front of a template before it and the rest behind it does not end a paragraph.
A logistic regression over word n-grams assigns each paragraph to a licence family, to
the other licences or to none.  It learns from wordings composed of licence names and
the phrases that carry them, from licence texts, and from the corpus's own paragraphs.
Its vocabulary is sparse: a paragraph without any n-gram of weight has only the intercept
to go by, which means no licence, so only paragraphs with a telling word are scored.

A family's prediction needs the probability that held-out wordings reach, and templates
confirm it: the longest licence name in the paragraph must be one of the family's, or,
without any name, most words of one of its texts must be there.  Otherwise the notice is
``unknown``, like those of other licences; the Lesser and Affero GPL and the ShareAlike
and NoDerivatives variants are licences of their own.

Built-in functions and MLlib only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.session import shared_dir

NONE, UNKNOWN = "none", "unknown"
# Notices by which projects and works name their licence.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "This project is released under the Apache License 2.0.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
        "This project is licensed under the terms of the MIT license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Released under the GNU GPL v3.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available under the Creative Commons Attribution-NonCommercial license.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Available under the Creative Commons Attribution license.",
    ],
}
# Texts that follow a family's first notice, and texts of other licences.
FURTHER_TEXTS = {
    "apache": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND."],
    "mit": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "bsd": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation."],
    "gpl": ["You should have received a copy of the GNU General Public License along with this program."],
    UNKNOWN: ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
              "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
              "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
              "This is free and unencumbered software released into the public domain."],
}
# Names of each family, and ends that a name may have.
NAMES = {
    "apache": (["Apache License", "Apache Software License", "Apache"], ["", ", Version 2.0", " 2.0", "-2.0", " v2"]),
    "mit": (["MIT License", "MIT/X11 License", "Expat License", "MIT"], [""]),
    "bsd": (["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "New BSD License", "Simplified BSD License",
             "BSD-style License", "BSD"], [""]),
    "gpl": (["GNU General Public License", "General Public License", "GNU Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
            ["", ", version 3", " v2", " version 2 or later", "-3.0-or-later"]),
    UNKNOWN: (["Mozilla Public License", "MPL", "ISC License", "ISC", "GNU Lesser General Public License", "Lesser GPL", "LGPL",
               "Lesser General Public License", "Library General Public License", "GNU Affero General Public License",
               "Affero General Public License", "Affero GPL", "AGPL", "Eclipse Public License", "EPL", "European Union Public License",
               "EUPL", "Boost Software License", "zlib License", "Artistic License", "Unlicense", "CC0", "SIL Open Font License",
               "Microsoft Public License", "Open Database License", "Academic Free License", "commercial license",
               "Foundation License", "Community License"], ["", " 2.0", "-3.0", ", edition 4"]),
}
# The terms that Creative Commons licences combine: short and long form.
TERMS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for terms in (), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND"):
    own = ["-".join(["CC BY", *terms]), "Creative Commons " + "-".join(["Attribution", *(TERMS[t] for t in terms)])]
    family = {(): "cc-by", ("NC",): "cc-by-nc"}.get(terms, UNKNOWN)
    names, ends = NAMES.get(family, ([], ["", " 4.0", " 3.0 License", " 4.0 International License"]))
    NAMES[family] = (names + own, ends)
# Phrases that carry a name; every fourth is held out for calibration.
PHRASES = [
    "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "SPDX-License-Identifier: {}",
    "This project is licensed under the terms of the {}.", "{}", "This work is licensed under a {}.", "License: {}",
    "This library is {} licensed.", "Licensed under {}.", "Available under {}", "The code is free software under the {}, see the file for details.",
    "Copyright 2020 the authors. Released under the {}. All rights reserved.", "You may use it under the terms of the {}.",
    "Use of this source code is governed by a {}.", "Published under {}.",
]
FAMILIES = [NONE, *TEMPLATES, UNKNOWN]
# Words of which every name holds one, and texts that can hold a name ("mit" alone is a common German word).
NAMING = ["apache", "mit", "hereby", "bsd", "redistribution", "redistributions", "public", "gpl", "gplv2", "gplv3", "cc", "creative"]
NAMED_TEXT = (r"(?i)\b(apache|hereby|bsd|redistributions?|public\W+licen[sc]e|gpl(v?\d)?|cc\W+by|creative|general\W+public)\b"
              r"|\bMIT\W+licen[sc]e|\b(under|the|identifier)\W+MIT\b")
# Paragraphs without a licence that training uses, at most; drawn by hash.
PLAIN_PARAGRAPHS = 2000
# Share of a template's words that a confirmed paragraph holds.
SHARED_WORDS = 0.6
# Words of the longest template: as far as a notice can reach on either side of a line break.
REACH = max(len(re.findall(r"[^\W_]+", template)) for family in TEMPLATES.values() for template in family)
# Share of held-out notices that the threshold for unknown may cost.
CALIBRATION_LOSS = 0.02


def words_of(text: Column) -> Column:
    """Lower-cased words of letters and digits, of any script."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


@dataclass
class LicenceModel:
    features: PipelineModel
    # Words without which a paragraph has no n-gram of weight for any family.
    telling: list[str]
    threshold: float

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``family`` and ``probability`` to paragraphs with ``text`` and ``words``; those without a notice are dropped."""
        # In small letters and without the word licence behind it, "mit" is German.
        german = ~F.col("text").rlike(r"\bMIT\b|(?i:\bmit\W+licen[sc])")
        paragraphs = paragraphs.withColumn("words", F.when(german, F.array_remove("words", "mit")).otherwise(F.col("words")))
        telling = F.arrays_overlap("words", F.array(*map(F.lit, self.telling)))
        scored = (self.features.transform(paragraphs.where(telling)).where("prediction > 0")
                               .withColumn("longest", longest_name(F.col("words"))))
        named = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
        best = F.array_max(vector_to_array("probability"))
        confirmed = F.coalesce(*[F.when(named == family, confirms(family, F.col("longest"))) for family in TEMPLATES], F.lit(False))
        family = F.when((best >= self.threshold) & confirmed, named).when(speaks_of_licence(F.col("longest")), UNKNOWN)
        scored = scored.where(family.isNotNull())
        return scored.select(*paragraphs.columns, family.alias("family"), best.alias("probability"))


def plain_name(name: str) -> str:
    """A name's words in lower case, set with single spaces."""
    return " ".join(re.findall(r"[^\W_]+", name.lower()))


def longest_name(words: Column) -> Column:
    """The family (or ``unknown``) of the longest licence name in a paragraph's words; null without one."""
    # Versions written onto a name, as in GPLv3, do not belong to it; both spellings of licence count.
    said = F.regexp_replace(F.array_join(words, " "), r"(?<=\p{L})v?\d+\b", "")
    said = F.concat(F.lit(" "), F.regexp_replace(said, "licence", "license"), F.lit(" "))
    names = {plain_name(name): family for family, (names, _) in NAMES.items() for name in names}
    known = F.array(*[F.struct(F.lit(f" {name} ").alias("name"), F.lit(names[name]).alias("family"))
                      for name in sorted(names, key=lambda name: (-len(name), name))])
    return F.get(F.transform(F.array(said), lambda text: F.get(
        F.filter(known, lambda name: text.contains(name["name"])), F.lit(0))["family"]), F.lit(0))


def confirms(family: str, longest: Column) -> Column:
    """Whether templates agree: the longest name is the family's, or without a name most words of one of its texts."""
    return F.when(longest.isNotNull(), longest == family).otherwise(template_share(family) >= SHARED_WORDS)


def speaks_of_licence(longest: Column) -> Column:
    """Whether the paragraph has a licence's name, the word itself, or most words of a text of any licence."""
    word = F.exists("words", lambda word: word.rlike("^licen[sc]ed?$"))
    return longest.isNotNull() | word | F.greatest(*[template_share(family) >= SHARED_WORDS for family in NAMES])


def template_share(family: str) -> Column:
    """The largest share of a text's distinct words that the paragraph holds, over the family's texts."""
    shares = []
    for template in TEMPLATES.get(family, []) + FURTHER_TEXTS.get(family, []):
        distinct = sorted(set(re.findall(r"[^\W_]+", template.lower())))
        shares.append(F.size(F.array_intersect("words", F.array(*map(F.lit, distinct)))) / len(distinct))
    return F.greatest(*shares, F.lit(0.0))


def notices(spark: SparkSession) -> DataFrame:
    """Labelled wordings: every name with its ends in every phrase, and the licence texts."""
    rows = []
    for label, family in enumerate(FAMILIES[1:], 1):
        for i, phrase in enumerate(PHRASES):
            # These names are no notice by themselves; "mit" is a common German word.
            rows += [(phrase.replace("{}", name + end), float(label), i % 4 == 3) for name in NAMES[family][0]
                     for end in NAMES[family][1] if phrase != "{}" or name not in ("MIT", "Apache")]
        for text in TEMPLATES.get(family, []) + FURTHER_TEXTS.get(family, []):
            rows += [(form.replace("{}", text), float(label), False) for form in ("{}", "Note: {} See the file for details.")]
    return spark.createDataFrame([(text.replace("License", spelling), *rest) for text, *rest in rows for spelling in ("License", "Licence")],
                                 "text string, label double, held boolean").distinct()


def plain_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """At most 2000 different ``text`` of ``paragraphs`` that do not speak of licences, drawn by hash."""
    plain = (paragraphs.where(~F.lower("text").rlike("licen[sc]|copyright|redistribut|permission|spdx|creative commons"))
                       .select(F.xxhash64("text").alias("h"), "text"))
    # Only hashes are made distinct and ordered, so that no task sends texts that are not drawn.
    last = plain.select("h").distinct().orderBy("h").limit(PLAIN_PARAGRAPHS).agg(F.max("h")).first()[0]
    return plain.where(F.col("h") <= F.lit(last)).groupBy("h").agg(F.min("text").alias("text")).orderBy("h").select("text")


def train_licences(paragraphs: DataFrame) -> LicenceModel:
    """Train on the composed wordings, the licence texts and at most 2000 different ``paragraphs`` (``text``) that do not speak of licences.

    The threshold for a known family is the probability that all but 2 % of the rightly
    named wordings reach whose phrases training did not see.
    """
    spark = paragraphs.sparkSession
    shared_dir(spark)
    plain = plain_paragraphs(paragraphs).select("text", F.lit(0.0).alias("label"), F.lit(False).alias("held"))
    # Ordinary sentences with the templates' small words, so that those carry no weight.
    common = spark.createDataFrame([(t, 0.0, False) for t in (
        "This work is part of the project and this file is under version control.",
        "You may not use the software in this way under the given conditions.",
        "Version 2.0 of the program was released; see the file for details.",
        "Any person may use a copy of the source free of charge.", "4.0", "version 3", "the general public", "",
        "He lost his driving license on the way to work.", "The council granted permission to build the house.",
        "She works under a licence from the state.", "The film was released under the name of its author.",
        "The boost came from the public, not from the foundation.", "An artistic community lives here.")] * 10,
        "text string, label double, held boolean")
    labelled = (notices(spark).union(plain).union(common).withColumn("words", words_of(F.col("text")))
                .where("size(words) > 0").coalesce(1).checkpoint())
    fitted = labelled.where("NOT held")
    # Every class weighs the same, however many names it has.
    fitted = fitted.join(F.broadcast(fitted.groupBy("label").agg((1000 / F.count("*")).alias("weight"))), "label")
    vocabulary = fitted.where("label > 0")
    ones = CountVectorizer(inputCol="words", outputCol="ones", binary=True).fit(vocabulary)
    pairing = NGram(n=2, inputCol="words", outputCol="pairs")
    twos = CountVectorizer(inputCol="pairs", outputCol="twos", binary=True).fit(pairing.transform(vocabulary))
    joined = VectorAssembler(inputCols=["ones", "twos"], outputCol="features")
    regression = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.002, elasticNetParam=0.9, maxIter=100)
    features = Pipeline(stages=[ones, pairing, twos, joined, regression]).fit(fitted)

    terms = ones.vocabulary + twos.vocabulary
    weights = features.stages[-1].coefficientMatrix.toArray()
    telling = {word for term, column in zip(terms, weights.T) if column[1:].max() > column[0] for word in [term.split(" ")[0]]}
    known = labelled.where(F.col("held") & (F.col("label") < FAMILIES.index(UNKNOWN)))
    held = features.transform(known).where("prediction = label").select(F.array_max(vector_to_array("probability")).alias("p"))
    threshold = held.agg(F.percentile("p", F.lit(CALIBRATION_LOSS))).first()[0]
    return LicenceModel(features, sorted(telling), threshold)


def inside_notice(before: Column, behind: Column) -> Column:
    """Whether the words ``before`` and ``behind`` a line break are the two sides of one template.

    Each side must hold the share of its words that a template needs as a whole.  Words
    behind the break that hold all of the front as well are a notice of their own.
    """
    templates = F.array(*[F.array(*map(F.lit, re.findall(r"[^\W_]+", template.lower())))
                          for family in TEMPLATES.values() for template in family])

    def holds(words: Column, part: Column) -> Column:
        return F.size(F.array_intersect(part, words)) >= SHARED_WORDS * F.size(F.array_distinct(part))

    def cut_at(template: Column, at: Column) -> Column:
        rest = F.size(template) - at
        front, near = F.slice(template, F.lit(1), at), last_words(before, at)
        added = F.array_except(F.array_intersect(front, near), F.slice(behind, F.lit(1), F.size(template)))
        return (holds(near, front) & holds(F.slice(behind, F.lit(1), rest), F.slice(template, at + 1, rest))
                & (F.size(added) > 0))

    return F.exists(templates, lambda template: F.exists(
        F.sequence(F.lit(1), F.size(template) - 1), lambda at: cut_at(template, at)))


def last_words(words: Column, n: Column) -> Column:
    return F.slice(words, F.greatest(F.size(words) - n + 1, F.lit(1)), n)


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph``, ``text`` and ``words`` of each paragraph with a word; null texts have none.

    ``paragraph`` is the number of its first line, from 0.  Lines without a word do
    not interrupt a wrapped notice.  Only texts with a word that names a family are
    searched for wrapped notices, as no other notice is confirmed.
    """
    text = F.col("text").cast("string")
    split = F.split(text, "\n")
    worded = F.filter(F.transform(split, lambda line, at: F.struct(
        at.alias("paragraph"), line.alias("text"), words_of(line).alias("words"))), lambda line: F.size(line["words"]) > 0)
    reach, naming = F.lit(REACH), F.array(*map(F.lit, NAMING))

    def starts_paragraph(at: Column) -> Column:
        """Whether line ``at``, from 1, does not go on with a notice; every line has a word, so ``REACH`` lines suffice."""
        first = F.greatest(at - reach, F.lit(1))
        before = F.flatten(F.transform(F.slice("lines", first, at - first), lambda line: last_words(line["words"], reach)))
        behind = F.flatten(F.transform(F.slice("lines", at, reach), lambda line: F.slice(line["words"], F.lit(1), reach)))
        # As an array's only element, the words are gathered once, not for every comparison.
        sides = F.array(F.struct(last_words(before, reach).alias("before"), F.slice(behind, F.lit(1), reach).alias("behind")))
        return (at == 1) | ~F.exists(sides, lambda side: (
            (F.arrays_overlap(side["before"], naming) | F.arrays_overlap(side["behind"], naming))
            & inside_notice(side["before"], side["behind"])))

    def joined(start: Column, nth: Column) -> Column:
        behind = F.coalesce(F.get("starts", nth + 1), F.size("lines") + 1)
        own = F.slice("lines", start, behind - start)
        return F.struct(own[0]["paragraph"].alias("paragraph"), F.array_join(own["text"], "\n").alias("text"))

    starts = F.filter(F.sequence(F.lit(1), F.size("lines")), starts_paragraph)
    paragraphs = F.when(F.size("lines") > 0, F.transform("starts", joined)).otherwise(
        F.transform(split, lambda line, at: F.struct(at.alias("paragraph"), line.alias("text"))))
    return (docs.select("doc_id", text.alias("text"), F.when(text.rlike(NAMED_TEXT), worded).alias("lines"))
                .select("doc_id", "text", "lines", F.when(F.size("lines") > 0, starts).alias("starts"))
                .select("doc_id", F.explode(paragraphs).alias("p")).select("doc_id", "p.*")
                .withColumn("words", words_of(F.col("text"))).where("size(words) > 0"))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence notices of ``docs`` (``doc_id``, ``text``): one row per paragraph that holds one.

    Returns ``doc_id``, ``paragraph`` (its first line), ``family`` (or ``unknown``), ``probability``
    and ``text``.  Null and empty texts give no row; repeated documents give
    repeated rows; other columns are ignored.
    """
    return model.classify(paragraphs_of(docs)).select("doc_id", "paragraph", "family", "probability", "text")


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence families that its paragraphs name; most have none."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_licences(docs, train_licences(docs.select(F.explode(F.split("text", "\n")).alias("text"))))
    families = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("family")).alias("licences"),
                                           F.count("*").alias("n_notices"))
    return docs.select("doc_id").join(families, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"))
