"""Finds licences in texts by diagonal voting.

All runs of three words are hashed and joined to the places of the same runs in known
licence texts.  A match at word p of a text and word q of a template votes for the diagonal
p - q, where the template would start.  An unchanged copy puts all votes on one diagonal;
words added or left out split them over neighbouring diagonals, which are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from packetlake.session import materialize

RUN = 3
#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
#: The GNU notice in a program's files, its middle part, and the opening of Creative Commons texts.
_NOTICE = ("this {} is free software you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free "
           "software foundation either version {} of the license or at your option any later version")
_PUBLISHED = "gnu {} public license as published by the free software foundation either version {}"
_ACCEPTED = ("by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons {} 4 0 "
             "international public license public license to the extent this public license may be interpreted as a contract you are granted the licensed rights")
#: Further wordings, found with small changes if they are long.
TEMPLATES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the "
            "software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
            "distribute sublicense and or sell copies of the software"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
            "are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the "
            "above copyright notice and this permission notice appear in all copies"],
    "apache-2": ["licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a "
                 "copy of the license at",
                 "terms and conditions for use reproduction and distribution 1 definitions license shall mean the terms and conditions for use reproduction "
                 "and distribution as defined by sections 1 through 9 of this document"],
    "gpl-2": ["gnu general public license version 2", _PUBLISHED.format("general", "2"), _NOTICE.format("program", "general", "2"),
              "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is "
              "intended to guarantee your freedom to share and change free software to make sure the software is free for all its users"],
    "gpl-3": ["gnu general public license version 3", _PUBLISHED.format("general", "3"), _NOTICE.format("program", "general", "3"),
              "the gnu general public license is a free copyleft license for software and other kinds of works the licenses for most software and other "
              "practical works are designed to take away your freedom to share and change the works"],
    "lgpl": ["gnu lesser general public license", _NOTICE.format("library", "lesser general", "2 1"), _NOTICE.format("program", "lesser general", "3"),
             "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license "
             "supplemented by the additional permissions listed below"],
    "agpl": ["gnu affero general public license", _NOTICE.format("program", "affero general", "3"),
             "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure "
             "cooperation with the community in the case of network server software"],
    "mpl-2": ["mozilla public license version 2", "mozilla public license v 2 0",
              "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you "
              "can obtain one at"],
    "cc-by": ["creative commons attribution 4 0", _ACCEPTED.format("attribution")],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", _ACCEPTED.format("attribution sharealike")],
    "cc-by-nc": ["creative commons attribution noncommercial", _ACCEPTED.format("attribution noncommercial")],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives", _ACCEPTED.format("attribution noderivatives")],
}
#: Words that a template may be shifted by within one copy, and the share of it that must be there.
SLACK = 8
COVER = 0.8

#: What divides words once letters are lower-case: all ASCII characters but digits and a-z.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-case words of a text.  The Kelvin sign alone would turn into an ASCII letter, so it gives way to a kappa."""
    return F.array_remove(F.split(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("κ"))), GAPS), "")


def runs(column: str) -> Column:
    """A hash of each word and the two after it."""
    return F.transform(column, lambda word, i: F.xxhash64(word, *(F.get(column, i + n) for n in range(1, RUN))))


def template_runs(spark: SparkSession, phrases: dict[str, list[str]], templates: dict[str, list[str]]) -> DataFrame:
    """(run, template, label, base, at, runs): every run of every template, with the template's number of runs."""
    known = [(label, text, base) for base, group in ((True, phrases), (False, templates)) for label, texts in group.items() for text in texts]
    rows = spark.range(1).select(F.posexplode(F.array(*(F.struct(F.lit(a).alias("label"), F.lit(b).alias("text"), F.lit(c).alias("base")) for a, b, c in known)))
                                 .alias("template", "x")).select("template", "x.*")
    rows = rows.withColumn("w", F.split("text", " ")).withColumn("runs", F.size("w") - (RUN - 1))
    return rows.select("template", "label", "base", "runs", F.posexplode(runs("w")).alias("at", "run")).where("at < runs")


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, list[str]] = PHRASES,
         templates: dict[str, list[str]] = TEMPLATES) -> tuple[DataFrame, DataFrame]:
    """The texts, as (row, ``key``, n_words), and the spans found in them, as (row, label, base, first, last, cover).

    ``first`` and ``last`` are the numbers of a span's first and last word.  A span of one of
    the ``phrases`` (``base``) is always exact.  So are short templates; of one with 20 runs or
    more, a share of ``COVER`` must be there, and of wordings that start together only the one
    with the greatest share counts, as versions of a notice differ in a word.  ``row`` numbers the rows of ``docs``, so repeated
    rows and null keys stay apart.  Null texts are empty.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key), words(F.col(text)).alias("w"))
    hashed = rows.select("row", key, F.size("w").cast("bigint").alias("n_words"), runs("w").alias("hashes"))
    placed = hashed.select("row", key, "n_words", F.posexplode_outer("hashes").alias("pos", "run"))
    known = template_runs(docs.sparkSession, phrases, templates)
    # The first word's row stays, match or not: it carries the text's own columns.
    votes = placed.join(F.broadcast(known), "run", "left").where("template IS NOT NULL OR coalesce(pos, 0) = 0").drop("run")
    votes = materialize(votes, "licenses")
    texts = votes.where("coalesce(pos, 0) = 0").select("row", key, "n_words").dropDuplicates(["row"])

    diagonals = votes.where("template IS NOT NULL").groupBy("row", "template", "label", "base", "runs", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.min("pos").alias("first"), F.max("pos").alias("last"), F.collect_set("at").alias("places"))
    exact = diagonals.where(F.size("places") == F.col("runs"))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > SLACK, F.lit(True)).cast("int")
    merged = (diagonals.where("runs >= 20").withColumn("apart", apart)
              .withColumn("copy", F.sum("apart").over(in_order)).groupBy("row", "template", "label", "base", "runs", "copy")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found")))
    long = merged.where((F.col("found") >= COVER * F.col("runs")) & (F.col("last") - F.col("first") < F.col("runs") / COVER + SLACK))
    by_start = Window.partitionBy("row").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("first").over(by_start) > SLACK, F.lit(True)).cast("int")
    long = long.withColumn("cover", F.col("found") / F.col("runs")).withColumn("begins", begins).withColumn("place", F.sum("begins").over(by_start))
    long = long.withColumn("best", F.max("cover").over(Window.partitionBy("row", "place"))).where("cover = best")
    spans = exact.where("runs < 20").select("row", "label", "base", "first", "last", F.lit(1.0).alias("cover")).union(
        long.select("row", "label", "base", "first", "last", "cover"))
    return texts, spans.withColumn("last", F.col("last") + RUN - 1)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row of ``docs``.

    ``n_base`` counts the places of the plain phrases, ``first_word`` and ``last_word`` are the
    least and greatest of their first words, and ``score`` is the best cover of any licence found.
    """
    texts, spans = find(docs, key, text)
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    base = F.when(F.col("base"), F.col("first")).cast("bigint")
    found = spans.groupBy("row").agg(F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
                                     joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
                                     F.max("cover").alias("score"))
    return (texts.join(found, "row", "left").drop("row")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}, ["n_base", "base_labels", "labels", "score"]))
