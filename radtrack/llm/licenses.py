"""License scans: which documents carry license names or license texts, and where.

Documents and license texts are cut into words. Each pair of neighbouring words is a hash, and Spark
joins all pairs of all documents to their places in the license texts. A license that stands in a
document leaves its hits on one diagonal: place in the document less place in the text is the same for
all of them. Hits are counted for each diagonal. A few words put in or left out move the rest to a
neighbouring diagonal, so neighbours are merged. A merged span is then verified: only as many word pairs
count as the document holds in the order of the license, each of them once.

Everything runs as DataFrame expressions. The license texts are a fixed part of this module, so they
are sent to all tasks whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radtrack.sources.tables import read_table

#: Names that count wherever their words stand in a row.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Openings and grants by which license texts are known when their name is missing, of at most 63 words.
TEXTS = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "This work is licensed under a Creative Commons Attribution",
    "proprietary": "All rights reserved. No part of this publication may be reproduced",
}
#: Share of a license text's word pairs that must stand in order, and how far apart their diagonals may lie.
LEAST_SHARE = 0.8
NEIGHBOURS = 12


def _words(text: Column) -> Column:
    """Words of letters and digits, with all characters beyond ASCII as letters; A-Z count as a-z."""
    return F.filter(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Hash of each word with the one after it."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def _templates(spark: SparkSession) -> DataFrame:
    """Word pairs of all names and texts: template, label, named, pairs, offset, hash."""
    rows = [(k, label, text, named) for k, (text, label, named) in enumerate(
        [(name, label, True) for name, label in NAMES.items()] + [(text, label, False) for label, text in TEXTS.items()])]
    words = spark.createDataFrame(rows, "template int, label string, text string, named boolean") \
        .withColumn("words", _words(F.col("text"))).withColumn("pairs", F.size("words") - 1)
    return words.select("template", "label", "named", "pairs", F.posexplode(_pairs(F.col("words"))).alias("offset", "hash")) \
        .where("offset < pairs")


#: Word pairs that `near`, the offsets found on each diagonal from `diagonal` on, holds in the order of the text.
#: It is the length of the longest common subsequence. For each place in turn, one addition moves the bits of `free`,
#: the offsets at which no longer sequence ends yet.
_IN_ORDER = f"""
pairs - bit_count(aggregate(
    transform(sequence(0, pairs + {NEIGHBOURS} - 1), step -> aggregate(near, 0L, (bits, hit) -> bits | IF(
        diagonal + step - hit.diagonal BETWEEN 0 AND pairs - 1,
        hit.found & shiftleft(1L, diagonal + step - hit.diagonal), 0L))),
    shiftleft(1L, pairs) - 1,
    (free, found) -> (free + (free & found) | free & ~found) & shiftleft(1L, pairs) - 1))"""


def scan_licenses(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for every row of `docs`: n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of license names, first_word and last_word are the smallest and largest of
    them, and base_labels are their licenses. `labels` adds those of license texts, and `score` is the
    largest verified share of any license found, so 1 for a name. Null and empty texts have no words.
    Rows that share a doc_id are told apart.
    """
    row = F.struct(F.monotonically_increasing_id().alias("row"), "doc_id")
    words = docs.select(row.alias("own"), _words(F.coalesce("text", F.lit(""))).alias("words"))
    # The first entry stands for the document itself, so that it stays without a hit.
    entries = words.select("own", F.size("words").alias("n_words"), F.posexplode(
        F.concat(F.array(F.lit(None).cast("long")), _pairs(F.col("words")))).alias("place", "hash"))
    hits = entries.join(F.broadcast(_templates(spark)), "hash", "left").where("place = 0 OR template IS NOT NULL")
    diagonals = hits.groupBy("own", "n_words", "template", "label", "named", "pairs",
                             (F.col("place") - 1 - F.col("offset")).alias("diagonal")) \
        .agg(F.expr("bit_or(shiftleft(1L, offset))").alias("found"))
    # A name needs all its pairs on one diagonal. A text may be spread over neighbouring ones.
    diagonals = diagonals.where("template IS NULL OR NOT named OR bit_count(found) = pairs")
    neighbours = Window.partitionBy("own", "template").orderBy("diagonal").rangeBetween(0, NEIGHBOURS)
    merged = diagonals.withColumns({"together": F.bit_count(F.bit_or("found").over(neighbours)),
                                    "near": F.collect_list(F.struct("diagonal", "found")).over(neighbours)})
    enough = F.col("together") >= LEAST_SHARE * F.col("pairs")
    share = F.when(F.col("named"), 1.0).when(enough, F.expr(_IN_ORDER) / F.col("pairs"))
    verified = merged.withColumn("share", share).withColumn("share", F.when(F.col("share") >= LEAST_SHARE, F.col("share")))
    name = F.col("named") & F.col("share").isNotNull()
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    return verified.groupBy("own").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if(name).alias("n_base"),
        F.min(F.when(name, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(name, F.col("diagonal"))).cast("long").alias("last_word"),
        joined(F.when(name, F.col("label"))).alias("base_labels"),
        joined(F.when(F.col("share").isNotNull(), F.col("label"))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).select("own.doc_id", "*").drop("own")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and texts in the whole documents table."""
    return scan_licenses(spark, read_table(spark, folder, "documents"))
