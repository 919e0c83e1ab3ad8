"""License scan by diagonal voting.

Every pair of neighbouring words of every document is joined, by its hash, to
the positions of the same pair in known license phrases and notices. A pair at
word ``p`` of the document and ``t`` of the template votes for diagonal
``p - t``. A phrase occurs where all its pairs vote for one diagonal. Notices
may have words changed, left out or added, so diagonals close to each other are
merged first, and the merged span is verified: it must cover enough of the
notice's pairs in not much more room than the notice takes.

Missing texts have no words. Documents that agree in id and text share their
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandtrace.llm import common

KEY = ["doc_id", "text_key"]

# Short names of licenses: every exact occurrence counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common license notices, which may occur without the name.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files to deal in the software without restriction": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl-notice",
    "you may not use this file except in compliance with the license you may obtain a copy of the "
    "license at": "apache-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
    "this work is licensed under a creative commons attribution": "creative-commons",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
MAX_SHIFT = 3  # words inserted or left out at one place of a notice
LEAST_COVER = 0.7  # share of a notice's word pairs that must be found


def templates(spark: SparkSession) -> DataFrame:
    """Word pairs of all phrases and notices with their positions (a few hundred rows)."""
    known = [(text, label, True) for text, label in PHRASES.items()]
    known += [(text, label, False) for text, label in NOTICES.items()]
    return spark.createDataFrame(
        [(text, label, exact, at, *pair, len(text.split()) - 1)
         for text, label, exact in known for at, pair in enumerate(zip(text.split(), text.split()[1:]))],
        "template string, label string, exact boolean, at int, t1 string, t2 string, n_pairs int"
    ).withColumn("pair", F.xxhash64("t1", "t2"))


def votes(docs: DataFrame) -> DataFrame:
    """Per document, template and diagonal, the template positions that were found."""
    texts = docs.select("doc_id", common.text_key(docs.text).alias("text_key"),
                        common.words(docs.text).alias("words")).filter(F.size("words") > 1)
    n = F.size("words") - 1
    pairs = texts.select(*KEY, F.posexplode(F.arrays_zip(
        F.slice("words", 1, n).alias("w1"), F.slice("words", 2, n).alias("w2"))).alias("pos", "w")).select(
        *KEY, "pos", "w.*", F.xxhash64("w.w1", "w.w2").alias("pair"))
    known = F.broadcast(templates(docs.sparkSession))  # fixed in size
    return (pairs.join(known, "pair").filter("w1 = t1 and w2 = t2")
            .groupBy(*KEY, "template", "label", "exact", "n_pairs", (F.col("pos") - F.col("at")).alias("diagonal"))
            .agg(F.collect_set("at").alias("ats"), F.min("pos").alias("first"), F.max("pos").alias("last")))


def spans(docs: DataFrame) -> DataFrame:
    """Verified places: ``doc_id, text_key, label, exact, start, cover``; start counts words from 0."""
    found = common.stored(votes(docs), "license-votes")
    phrases = found.filter(F.col("exact") & (F.size("ats") == F.col("n_pairs"))).select(
        *KEY, "label", "exact", F.col("diagonal").alias("start"), F.lit(1.0).alias("cover"))
    # A new cluster begins where the next diagonal is further than a gap allows.
    along = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True))
    merged = (found.filter(~F.col("exact")).withColumn("apart", apart.cast("int"))
              .withColumn("cluster", F.sum("apart").over(along))
              .groupBy(*KEY, "template", "label", "exact", "n_pairs", "cluster")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("n_found"),
                   F.min("first").alias("start"), F.max("last").alias("last")))
    cover = F.col("n_found") / F.col("n_pairs")
    fits = F.col("last") - F.col("start") + 1 <= 1.5 * F.col("n_pairs")
    notices = merged.filter((cover >= LEAST_COVER) & fits).select(*KEY, "label", "exact", "start", cover.alias("cover"))
    return phrases.union(notices)


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its license phrases and notices; score is the best coverage of any of them."""
    docs = common.read(spark, data_dir, "documents")
    exact, labels = F.col("exact"), lambda x: F.array_join(F.sort_array(F.collect_set(x)), ",")
    found = spans(docs).groupBy(*KEY).agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(exact, F.col("label"))).alias("base_labels"), labels("label").alias("labels"),
        F.max("cover").alias("score"))
    rows = docs.select("doc_id", common.text_key(docs.text).alias("text_key"),
                       F.size(common.words(docs.text)).cast("long").alias("n_words"))
    same = rows.doc_id.eqNullSafe(found.doc_id) & (rows.text_key == found.text_key)
    return rows.join(found, same, "left").select(
        rows.doc_id, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
