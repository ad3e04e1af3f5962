"""Licence notices in documents: a trained paragraph classifier, confirmed by comparison with templates.

A logistic regression over sparse word pairs tells the licence family of each
paragraph. SPDX identifiers and reserved rights are read as they stand. What
resembles a template but is too uncertain, or too far from all templates of its
family, is reported as unknown, and so is other licence wording. All steps are
Spark ML and SQL functions.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from udara.session import materialize

#: Customary notices of each licence family.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License",
                   "Distributed under the terms of the Apache License 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License", "Licensed under the 3-clause BSD License"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
              "Licensed under CC BY 4.0"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "Licensed under CC BY-NC 4.0"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "Licensed under CC BY-SA 4.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Released under the GPL version 2 or later"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License",
             "Released under the LGPL version 2.1 or later"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Licensed under the Mozilla Public License 2.0"],
}
NONE, UNKNOWN, RESERVED = "none", "unknown", "all-rights-reserved"
#: Identifiers of each family after ``SPDX-License-Identifier:``, the first that fits.
SPDX = {"Apache-2.0": "apache-2", "BSD": "(0?bsd)", "CC-BY-NC": r"cc-by-nc-\d", "CC-BY-SA": r"cc-by-sa-\d", "CC-BY": r"cc-by-\d",
        "LGPL": "lgpl-", "GPL": "gpl-", "MIT": r"mit(?![\w-])", "MPL-2.0": "mpl-2"}
_IDENTIFIER = r"(?i)spdx-licen[cs]e-identifier:\s*\(*"
_RESERVED = ("(?i)all rights (are )?reserved|todos los derechos reservados|tous droits réservés|alle rechte vorbehalten|"
             "todos os direitos reservados|tutti i diritti riservati")
#: Wording of licence notices in general, whatever the licence.
WORDING = (f"{_IDENTIFIER}|{_RESERVED}|" r"\blicen[cs]ed (under|to you)\b|\b(released|distributed|available|published) under\b.{0,80}\blicen[cs]e\b|"
           r"\bterms of (the|this)\b.{0,80}\blicen[cs]e\b|\bpermission is (hereby )?(granted|given)\b|\b(dedicated to|released into) the public domain\b|"
           r"\bmay not be (copied|reproduced|distributed|redistributed)\b")
#: Documents whose paragraphs stand for text without a licence in training.
ORDINARY_DOCUMENTS = 300
#: Least share of a template's word pairs in a paragraph of its family, and in any licence notice at all.
CONFIRMED, RELATED = 0.6, 0.25
#: Share of true notices that the probability from which a family is named may leave unknown.
LEFT_UNKNOWN = 0.02


def _breaks() -> list[str]:
    """Word pairs inside which a notice may be wrapped."""
    texts = [text for texts in TEMPLATES.values() for text in texts] + ["all rights reserved"]
    words = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    return sorted({f"{a} {b}" for line in words for a, b in zip(line, line[1:])})


def paragraphs(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``paragraph``, ``content``): the lines of each text with their number from 0; none for null.

    A line that goes on with a notice of the line before, judged by the two
    words at the break, belongs to that one, without its comment signs.
    """
    breaks = _breaks()

    def joined(lines: Column) -> Column:
        def numbered(line: Column, i: Column) -> Column:
            last = F.regexp_extract(F.right(F.get(lines, i - 1), F.lit(60)), r"([\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 1)
            first = F.regexp_extract(F.left(line, F.lit(60)), r"^[^\p{L}\p{N}]*([\p{L}\p{N}]+)", 1)
            goes_on = (i > 0) & F.lower(F.concat_ws(" ", last, first)).isin(breaks)
            return F.when(goes_on, F.concat(F.lit(" "), F.regexp_replace(line, r"^[\s/*#;%-]+", ""))).otherwise(
                F.concat(F.lit("\n"), i.cast("string"), F.lit("\t"), line))
        return F.array_join(F.transform(lines, numbered), "")

    # As the variable of a function the lines are split once, not again for each line.
    whole = documents.select("doc_id", F.get(F.transform(F.array(F.split("text", "\n")), joined), F.lit(0)).alias("text"))
    rows = whole.select("doc_id", F.explode(F.split(F.substring("text", 2, (1 << 31) - 1), "\n")).alias("line"))
    number = F.substring_index("line", "\t", 1)
    return rows.select("doc_id", number.cast("int").alias("paragraph"),
                       F.expr("substring(line, instr(line, '\t') + 1)").alias("content")).where("content != ''")


def _pairs(content: Column) -> Column:
    """Distinct pairs of neighbouring words, in lower case."""
    words = F.filter(F.split(F.lower(content), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    heads = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.transform(heads, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))))


def templates(spark: SparkSession) -> DataFrame:
    """(``family``, ``content``, ``pairs``) of each template."""
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, content string").withColumn("pairs", _pairs(F.col("content")))


def _nearest(pairs: str, known: DataFrame, family: Column) -> Column:
    """Largest share of a template's pairs that the paragraph holds, over the templates of its family."""
    share = F.lit(0.0)
    for own, wanted in known.select("family", "pairs").collect():
        common = F.size(F.array_intersect(F.col(pairs), F.array(*map(F.lit, wanted)))) / len(wanted)
        share = F.greatest(share, F.when(family == own, common).otherwise(0.0))
    return share


def fit(documents: DataFrame) -> tuple[PipelineModel, float]:
    """Train the paragraph classifier; also returns the probability from which it names a family.

    Examples are the templates, whole and with one or two words missing, and
    the paragraphs of a bounded sample of documents (``ORDINARY_DOCUMENTS``,
    by hash) that hold less than half of every template and no licence wording. A fifth is kept to
    calibrate that probability.
    """
    spark = documents.sparkSession
    known = templates(spark)
    words = F.split("content", " ")
    missing = F.transform(F.sequence(F.lit(0), F.size(words)), lambda i: F.transform(
        F.array(F.lit(0), F.lit(1)), lambda more: F.concat_ws(" ", F.filter(words, lambda w, k: (k < i) | (k > i + more)))))
    notices = known.select("family", F.explode(F.array_union(F.array("content"), F.flatten(missing))).alias("content"))
    picked = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(ORDINARY_DOCUMENTS)
    ordinary = paragraphs(documents.join(F.broadcast(picked), "doc_id", "left_semi")).where(~F.col("content").rlike(WORDING))
    ordinary = ordinary.withColumn("pairs", _pairs(F.col("content")))
    for _, wanted in known.select("family", "pairs").collect():
        held = F.size(F.array_intersect("pairs", F.array(*map(F.lit, wanted)))) / len(wanted)
        ordinary = ordinary.where(held < 0.5)
    examples = materialize(notices.union(ordinary.select(F.lit(NONE), "content"))
                           .withColumn("kept", F.pmod(F.xxhash64("content"), F.lit(5)) == 0))
    families = [NONE, *TEMPLATES]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    vocabulary = [r[0] for r in known.select(F.explode("pairs").alias("pair")).distinct().orderBy("pair").collect()]
    features = [RegexTokenizer(inputCol="content", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
                NGram(n=2, inputCol="words", outputCol="word_pairs"),
                CountVectorizerModel.from_vocabulary(vocabulary, inputCol="word_pairs", outputCol="counts").setBinary(True)]
    learner = LogisticRegression(featuresCol="counts", labelCol="label", regParam=0.001, maxIter=40, family="multinomial")
    examples = examples.withColumn("label", label)
    whole = F.col("content").isin([text for texts in TEMPLATES.values() for text in texts])
    model = Pipeline(stages=[*features, learner]).fit(examples.where(~F.col("kept") | whole))
    right = (model.transform(examples.where(F.col("kept") & (F.col("family") != NONE)))
             .select(F.get(vector_to_array("probability"), F.col("label").cast("int")).alias("chance")))
    level = right.agg(F.percentile("chance", F.lit(LEFT_UNKNOWN))).first()[0]
    return model, min(0.9, level or 0.5)


def _stated(content: Column) -> Column:
    """Family of an SPDX identifier, unknown for others and for a choice of several; null without one."""
    family = F.when(content.rlike(_IDENTIFIER + r"[^\s()]+\)*\s+(or|and)\s"), UNKNOWN)
    for name, start in SPDX.items():
        family = family.when(content.rlike(_IDENTIFIER + start), name)
    return family.when(content.rlike(_IDENTIFIER), UNKNOWN)


def scan(documents: DataFrame, model: PipelineModel, level: float) -> DataFrame:
    """Licence notices: ``doc_id``, ``paragraph``, ``family``, ``probability``, ``similarity`` and ``content``.

    Every paragraph of every text is classified; those without a licence are
    left out. Null and empty texts have none. ``probability`` and
    ``similarity`` are those of the likeliest family of templates, and 1 for
    SPDX identifiers and reserved rights.
    """
    known = templates(documents.sparkSession)
    content, count = F.col("content"), len(TEMPLATES)
    found = (model.transform(paragraphs(documents)).withColumn("worded", content.rlike(WORDING)).where("prediction != 0 OR worded")
             .withColumn("chances", F.slice(vector_to_array("probability"), 2, count))
             .withColumn("probability", F.array_max("chances"))
             .withColumn("best", F.get(F.array(*map(F.lit, TEMPLATES)), F.array_position("chances", F.col("probability")).cast("int") - 1))
             .withColumn("pairs", _pairs(content)))
    found = found.withColumn("similarity", _nearest("pairs", known, F.col("best"))).where((F.col("similarity") >= RELATED) | F.col("worded"))
    sure = (F.col("probability") >= level) & (F.col("similarity") >= CONFIRMED)
    reserved = F.when(~sure & content.rlike(_RESERVED), RESERVED)
    found = found.withColumn("stated", F.coalesce(_stated(content), reserved))
    literal = F.col("stated").isNotNull()
    return found.select("doc_id", "paragraph", F.coalesce("stated", F.when(sure, F.col("best")).otherwise(UNKNOWN)).alias("family"),
                        *[F.when(literal, 1.0).otherwise(F.col(c)).alias(c) for c in ("probability", "similarity")], "content")
