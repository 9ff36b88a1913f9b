"""Licence notices in invented paragraphs, by family and against wordings that training did not see."""

import random
import re
import textwrap

import pytest
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from ridegrid.llm import licenses as li


def plain(n, seed=1):
    rnd = random.Random(seed)
    vocabulary = "the of and person use file source work is this in to under with version any may made word text line".split()
    return [" ".join(rnd.choice(vocabulary + [f"w{rnd.randrange(200)}"] * 3) for _ in range(rnd.randrange(5, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    return li.train_licences(spark.createDataFrame([(t,) for t in plain(400) + [None, ""]], "text string"))


def test_notices_are_found(spark, model):
    known = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "Released under the MIT License.": "mit",
             "This work is licensed under the GNU General Public License, version 3.": "gpl",
             "licensed under the apache license, version 2.0": "apache", "Licensed under CC BY 4.0.": "cc-by",
             "The code is released under the MIT License": "mit"}
    paragraphs = plain(300, seed=5)
    docs = [(i, "\n".join([paragraphs[3 * i], text, paragraphs[3 * i + 1]]), "a") for i, text in enumerate(known)]
    docs += [(100 + i, t, "b") for i, t in enumerate(paragraphs)] + [(1000 + i, t, "c") for i, t in enumerate(ODD_TEXTS)]
    docs += [(2000, "Licensed under the Zebra Stripes License, edition 7.", "d")]
    found = li.find_licences(spark.createDataFrame(docs, "doc_id long, text string, family string"), model)
    assert not re.search("Python|Arrow|Pandas", found._jdf.queryExecution().toString())
    rows = {(r["doc_id"], r["paragraph"]): r["family"] for r in found.collect()}
    assert {k: v for k, v in rows.items() if k[0] < 100} == {(i, 1): family for i, family in enumerate(known.values())}
    assert not [k for k in rows if 100 <= k[0] < 2000]
    assert rows.get((2000, 0), "unknown") == "unknown"


# Wordings made up for the test; none is among the phrases that training composes.
WORDINGS = {
    "mit": [
        "MIT License",
        "Code is made available under the MIT licence.",
        "Contributions are accepted under the MIT license only",
        "Copyright (c) 2019 Jane Roe. MIT licensed.",
        "The software is provided under the Expat license.",
    ],
    "bsd": [
        "BSD License",
        "Dual licensed? No: BSD 3-Clause only.",
        "This package uses the new BSD license, copyright 2011 by its authors.",
        "Use and copying are governed by the BSD 2-clause license.",
    ],
    "gpl": [
        "Distributed under the GNU General Public License v2.",
        "GPLv2",
        "foo is free software; it comes under the GNU GPL version 3 or any later version",
        "GNU General Public License, version 2 (GPL-2.0)",
        "You can copy this manual under the GNU General Public Licence.",
    ],
    "apache": [
        "This library is Apache 2.0 licensed.",
        "Everything in this folder may be reused under the terms of the Apache License, version 2.",
        "See LICENSE.txt for the text of the Apache License 2.0",
        "We chose the Apache-2.0 license for all our tools.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "The photographs carry a Creative Commons Attribution 3.0 licence",
        "The dataset is shared as CC-BY-4.0",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "Text and figures: Creative Commons Attribution-NonCommercial 4.0",
        "The dataset is shared as CC-BY-NC-4.0",
    ],
    "unknown": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL 2.0 applies to every file here.",
        "ISC License",
        "Released under the ISC license.",
        "Licensed under the Zebra Stripes License, edition 7.",
        "All modules fall under the GNU Lesser General Public License v2.1",
        "The corpus is CC BY-SA 4.0.",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
        "The server is covered by the GNU AGPL v3.",
        "This font is under the SIL Open Font License 1.1.",
    ],
}


def test_new_wordings(spark, model):
    texts = [(text, family) for family, all_ in WORDINGS.items() for text in all_]
    found = li.find_licences(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string"), model)
    families = {r["doc_id"]: r["family"] for r in found.collect()}
    right = [families.get(i) == family for i, (_, family) in enumerate(texts)]
    assert sum(right) >= 0.9 * len(texts), [text for text, ok in zip(texts, right) if not ok]
    # Other licences are never taken for a known family.
    assert all(families.get(i, "unknown") == "unknown" for i, (_, family) in enumerate(texts) if family == "unknown")


def test_ordinary_sentences_are_no_notices(spark, model):
    texts = [
        "Er fährt mit dem Rad unter der Brücke durch.",
        "The public library was released from its duties under the new law.",
        "Version 2.0 of this software source file is under review.",
        "Der Brief kam mit der Post.", "General practice is open to the public.", "The source of the river is in the north.",
    ]
    assert li.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect() == []


def test_wrapped_notices_are_found_whole(spark, model):
    bsd = li.TEMPLATES["bsd"][0]
    mit = li.TEMPLATES["mit"][1]
    before, behind = plain(2, seed=9)
    texts = [("bsd", "\n".join([before, *textwrap.wrap(bsd, width), behind])) for width in (70, 40, 20, 15)]
    texts += [("mit", "\n".join([before, *(f" * {line}" for line in textwrap.wrap(mit, width)), behind])) for width in (76, 30)]
    found = li.find_licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string"), model)
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found.collect()) == [
        (i, 1, family) for i, (family, _) in enumerate(texts)]


def test_neighbouring_notices_stay_apart(spark, model):
    lines = [template for family in li.TEMPLATES.values() for template in family]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(reversed(lines)))], "doc_id long, text string")
    found = li.paragraphs_of(docs).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in found} == {1: len(lines), 2: len(lines)}


def test_variants_are_not_taken_for_the_family(spark, model):
    variants = ["This work is licensed under the GNU Lesser General Public License, version 3.",
                "This work is licensed under the GNU Affero General Public License, version 3.",
                "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-ND 4.0."]
    found = li.find_licences(spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string"), model)
    assert {r["family"] for r in found.collect()} <= {"unknown"}
    words = spark.createDataFrame([(family, t) for family in li.TEMPLATES for t in li.TEMPLATES[family]] + [
        (family, t) for family in ("gpl", "cc-by") for t in variants], "family string, text string").withColumn("words", li.words_of(F.col("text")))
    for family, templates in li.TEMPLATES.items():
        own = words.where(F.col("family") == family).where(li.confirms(family, li.longest_name(F.col("words"))))
        assert sorted(r["text"] for r in own.collect()) == sorted(templates)


def test_copies_do_not_fill_the_plain_sample(spark):
    lines = sorted(set(plain(100)))
    frame = spark.createDataFrame([(t,) for t in lines + [lines[0]] * 3000 + [None]], "text string")
    assert sorted(r["text"] for r in li.plain_paragraphs(frame).collect()) == lines


def test_empty_table(spark, model):
    assert li.find_licences(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
