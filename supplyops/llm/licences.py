"""Licence notices in documents.

Every paragraph (line) is classified by a logistic regression over hashed words and
word pairs. It is trained on variations of the notices below, with words missing,
against paragraphs of the corpus. Predictions below a calibrated probability, and
those that no notice of the family confirms, count as an unknown licence.

Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyops.llm.staging import stage

#: Usual wordings by which texts refer to common public licences.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
        "Released under the Apache License 2.0."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0."],
}
NONE, UNKNOWN = "none", "unknown"
FEATURES = 1 << 15
#: Variations of each notice, and paragraphs of the corpus (about), to train on.
VARIATIONS, CORPUS_PARAGRAPHS = 60, 6_000
#: Share of the notices' variations that may fall under the cut-off.
NOTICE_LOSS = 0.02
#: Share of a notice's word pairs that must recur to confirm its family.
MIN_TEMPLATE_OVERLAP = 0.6
LICENCE_WORDS = "(?i)licen[cs]|copyright|redistribut|warrant"
#: Words and word pairs of ``paragraph``; the words are bound once, in an array of one.
TERMS = r"""transform(array(filter(split(lower(paragraph), '[^\\p{L}\\p{N}]+'), w -> w <> '')),
    words -> concat(words, transform(slice(words, 2, size(words)), (w, i) -> words[i] || ' ' || w)))[0]"""


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    return spark.createDataFrame(rows, "family string, paragraph string")


def _paragraphs(documents: DataFrame) -> DataFrame:
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph_no", "paragraph"))
            .where(F.col("paragraph").rlike(r"[\p{L}\p{N}]")))


def _training(documents: DataFrame) -> DataFrame:
    """Notices with up to a fifth of their words missing, and a sample of other paragraphs."""
    kept = "array_join(filter(split(paragraph, ' '), (w, i) -> pmod(xxhash64(w, i, variation), 100) >= variation % 20), ' ')"
    varied = (_notices(documents.sparkSession).withColumn("variation", F.explode(F.sequence(F.lit(0), F.lit(VARIATIONS - 1))))
              .select("family", F.expr(kept).alias("paragraph")))
    total = documents.count()
    other = (_paragraphs(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, total))) < CORPUS_PARAGRAPHS // 4))
             .where(~F.col("paragraph").rlike(LICENCE_WORDS)).select(F.lit(NONE).alias("family"), "paragraph"))
    return varied.union(other)


def find_licences(documents: DataFrame) -> DataFrame:
    """Paragraphs of ``documents`` (``doc_id``, ``text``) that state a licence.

    Returns ``(doc_id, paragraph_no, family, probability, template_overlap)``, with
    paragraphs counted from 0 and ``family`` a key of ``NOTICES`` or ``unknown``: a
    paragraph that reads like a notice but whose family is uncertain. Null and empty
    texts have no paragraphs. Repeated rows are reported each time, a null ``doc_id``
    stays null, and other columns are not read.
    """
    documents = documents.select("doc_id", "text")
    families = [NONE, *sorted(NOTICES)]
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    training = stage(_training(documents).select("paragraph", label.cast("double").alias("label")), "licence-training")
    featured = hashing.transform(training.withColumn("terms", F.expr(TERMS)))
    model = LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial").fit(featured)

    likely = F.array_max(F.slice("chances", 2, len(families) - 1))

    def chances(paragraphs: DataFrame) -> DataFrame:
        return model.transform(hashing.transform(paragraphs)).withColumn("chances", vector_to_array("probability"))
    cut = (chances(featured.drop("features").where("label > 0")).agg(F.percentile_approx(likely, NOTICE_LOSS, 10_000)).first()[0])

    found = (chances(_paragraphs(documents).withColumn("terms", F.expr(TERMS))).where("prediction > 0")
             .select("doc_id", "paragraph_no", "terms", likely.alias("probability"),
                     F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1).alias("guess")))
    notices = (_notices(documents.sparkSession).withColumn("terms", F.expr(TERMS))
               .groupBy(F.col("family").alias("guess")).agg(F.collect_list("terms").alias("notices")))
    overlap = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, "terms")) / F.size(F.array_distinct(n))))
    return (found.join(F.broadcast(notices), "guess").withColumn("template_overlap", overlap)
            .withColumn("family", F.when((F.col("probability") >= cut) & (F.col("template_overlap") >= MIN_TEMPLATE_OVERLAP), F.col("guess")).otherwise(UNKNOWN))
            .where((F.col("family") != UNKNOWN) | (F.col("template_overlap") > 0))
            .select("doc_id", "paragraph_no", "family", "probability", "template_overlap"))
