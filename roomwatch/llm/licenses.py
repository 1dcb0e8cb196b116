"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of a document is matched with the positions of
the same pair in the license templates.  A match votes for a diagonal, the
document position minus the template position: a verbatim copy puts all its votes on
one diagonal, and inserted or missing words move the rest to a diagonal beside it.
Neighbouring diagonals are merged, and a merged span counts if it holds enough of
the template's word pairs.  The joined rows carry the words themselves, so hash
collisions don't vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwatch.llm.words import words
from roomwatch.sources.tables import read_table

# Short names of licenses; only a verbatim occurrence counts.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening sentences of common license notices, by label.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files",
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "gpl": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
           "free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "cc-by": "this work is licensed under a creative commons attribution",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
}

# Words that may be inserted or missing between two parts of one notice.
MAX_SHIFT = 3
# Share of a notice's word pairs that its span must hold.
LEAST_COVERAGE = 0.7


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Each template's neighbouring words, with their position and the template's number of pairs."""
    texts = [*((t, label, True) for t, label in phrases.items()), *((t, label, False) for label, t in notices.items())]
    rows = [(i, label, phrase, at, *pair, len(parts) - 1) for i, (text, label, phrase) in enumerate(texts)
            for parts in [text.split()] for at, pair in enumerate(zip(parts, parts[1:], strict=False))]
    return spark.createDataFrame(rows, "template int, label string, phrase boolean, at int, first string, second string, pairs int")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document with its license labels.

    ``spans`` lists every accepted span as label, start, end (words from 0, end
    exclusive) and share of the template found.  The other columns are those of
    ``license_labels``.  Null and empty texts give no labels.  Rows with equal id and
    text give one row, rows with equal ids and different texts one each.  Templates need at
    least two words.
    """
    spark = docs.sparkSession
    templates = template_pairs(spark, phrases, notices)
    known = [r[0] for r in templates.select(F.xxhash64("first", "second")).distinct().collect()]
    split = docs.select("doc_id", F.xxhash64("text").alias("text_id"), words(F.col("text")).alias("words"))
    split = split.withColumn("n_words", F.size("words")).withColumn(
        "hashes", F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b)))
    # Word pairs of no template can't match, and are left out before the join.
    places = F.filter(F.transform("hashes", lambda h, i: F.when(h.isin(known), i)), lambda i: i.isNotNull())
    pairs = F.transform("places", lambda i: F.struct(
        i.alias("place"), F.get("words", i).alias("first"), F.get("words", i + 1).alias("second")))
    document = ["doc_id", "text_id", "n_words"]
    votes = (split.withColumn("places", places).select(*document, F.inline_outer(pairs))
             .join(F.broadcast(templates), ["first", "second"], "left")
             .groupBy(*document, "template", "label", "phrase", "pairs", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("found")))
    # Single stray votes would join unrelated diagonals.
    votes = votes.withColumn("counts", F.when(F.col("phrase"), F.size("found") == F.col("pairs")).otherwise(F.size("found") > 1))
    along = Window.partitionBy(*document, "template", "counts").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
    votes = votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
    spans = (votes.groupBy(*document, "template", "label", "phrase", "pairs", "counts", "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"), F.min("diagonal").alias("low"),
                  F.max("diagonal").alias("high"))
             .withColumn("share", F.size("found") / F.col("pairs"))
             .withColumn("accepted", F.col("counts") & (F.col("phrase") | (F.col("share") >= LEAST_COVERAGE))))
    base = F.col("accepted") & F.col("phrase")
    span = F.struct("label", (F.col("low") + F.array_min("found")).alias("start"),
                    (F.col("high") + F.array_max("found") + 2).alias("end"), "share")
    return (spans.groupBy(*document).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("low"))).alias("first_word"),
        F.max(F.when(base, F.col("low"))).alias("last_word"), F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
        F.collect_set(F.when(F.col("accepted"), F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("accepted"), F.least("share", F.lit(1.0)))), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(F.col("accepted"), span))).alias("spans")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names or quotes, for deciding what may be used."""
    def joined(labels: str):
        return F.array_join(F.sort_array(labels), ",").alias(labels)

    found = find_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base",
                        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
                        joined("base_labels"), joined("labels"), "score")
