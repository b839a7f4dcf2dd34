"""Find license phrases and notices in documents by votes for alignment diagonals.

Every place of a document is looked up by a hash of the words there among the places of all license
texts. A match votes for a diagonal: how far the license text would have to be moved to lie on the
document. A phrase stands where all its places vote for one diagonal. A longer notice may have words
added or left out, which moves its votes to neighbouring diagonals, so those are counted together.

All steps are DataFrame expressions. A document's words are never copied or shuffled; only places
that match a license text are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanstar.llm.tables import with_text
from loanstar.session import checkpoint_dir

#: License names that count wherever their words stand together, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Labels of notices that name a version or grant the license themselves, and how they begin.
NOTICES = {
    "apache-2.0": "Apache License, Version 2.0",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc": "CC BY-NC",
    "cc-by-nd": "CC BY-ND",
    "cc-by-sa": "CC BY-SA",
    "gpl-2.0": "GNU General Public License, version 2",
    "gpl-3.0": "GNU General Public License, version 3",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
}
#: What parts words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 5
LEAST_SHARE = 0.8
#: How far votes for one notice may lie apart, in words added or left out.
SHIFT = 4


def license_words(text: Column) -> Column:
    """The lower-case words of a text."""
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def license_places(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str], gram: int) -> DataFrame:
    """Every place of every license text with the ``gram`` words that stand there (all, if the text has fewer).

    The table is as large as the texts given, which the caller holds in memory, so it may be broadcast.
    """
    texts = [(label, phrase, True) for phrase, label in phrases.items()] + [(label, notice, False) for label, notice in notices.items()]
    rows = [F.struct(F.lit(n).alias("license"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(phrase).alias("phrase")) for n, (label, text, phrase) in enumerate(texts)]
    words = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", license_words(F.col("text"))).withColumn("length", F.size("words"))
    span = F.least("length", F.lit(gram))
    places = words.where("length > 1").select("license", "label", "phrase", "length", "words", span.alias("span"), F.explode(F.sequence(F.lit(0), F.col("length") - span)).alias("place"))
    here = F.slice("words", F.col("place") + 1, F.col("span"))
    return places.select("license", "label", "phrase", "length", "place", here.alias("gram"), F.xxhash64(here[0], here[1]).alias("key"))


def matching_places(docs: DataFrame, places: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (a number for each document), ``id``, ``n_words`` and, for each match, ``at`` and its license place.

    A document without a match has one row without a license.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"), license_words(with_text(docs, text_col)).alias("words"))
    placed = words.select("*", F.posexplode_outer("words").alias("at", "word"))
    key = F.xxhash64("word", F.get("words", F.col("at") + 1))
    same = (key == places["key"]) & (F.slice("words", F.col("at") + 1, F.size("gram")) == F.col("gram"))
    found = placed.join(F.broadcast(places), same, "left").where("license is not null or at = 0 or at is null")
    return found.select("row", "id", F.size("words").alias("n_words"), "at", "license", "label", "phrase", "length", "place", F.size("gram").alias("span"))


def find_license_spans(matches: DataFrame, least_share: float = LEAST_SHARE, shift: int = SHIFT) -> DataFrame:
    """``row``, ``label``, ``phrase``, ``first_word``, ``end_word`` and ``score`` of each license text found.

    A phrase, or a notice of fewer than ten words, must stand there word for word. Of a longer one
    the share ``least_share`` must, over votes at most ``shift`` diagonals apart; ``score`` is that share.
    """
    votes = matches.where("license is not null").groupBy("row", "license", (F.col("at") - F.col("place")).alias("diagonal"))
    diagonals = votes.agg(
        *[F.first(c).alias(c) for c in ("label", "phrase", "length", "span")],
        F.collect_set("place").alias("places"),  # no more than the license text has
        F.min("at").alias("first_word"),
        F.max(F.col("at") + F.col("span")).alias("end_word"),
    ).withColumn("strict", F.col("phrase") | (F.col("length") < 2 * GRAM))
    whole = diagonals.where("strict and size(places) = length - span + 1").withColumn("score", F.lit(1.0))

    near = Window.partitionBy("row", "license").orderBy("diagonal").rangeBetween(-shift, shift)
    together = diagonals.where("not strict").select(
        "*",
        F.array_distinct(F.flatten(F.collect_list("places").over(near))).alias("near_places"),
        F.min("first_word").over(near).alias("near_first"),
        F.max("end_word").over(near).alias("near_end"),
    )
    covered = F.array_distinct(F.flatten(F.transform("near_places", lambda p: F.sequence(p, p + F.col("span") - 1))))
    share = F.size(covered) / F.greatest(F.col("length"), F.col("near_end") - F.col("near_first"))
    scored = together.withColumn("score", share).where(F.col("score") >= least_share)
    best = F.max(F.struct("score", -F.col("diagonal"))).over(near)
    merged = scored.withColumn("best", best).where(F.col("best")["score"] == F.col("score")).where(-F.col("best.col2") == F.col("diagonal"))
    columns = ["row", "label", "phrase", "score"]
    return whole.select(*columns, "first_word", "end_word").unionByName(merged.select(*columns, F.col("near_first").alias("first_word"), F.col("near_end").alias("end_word")))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    gram: int = GRAM,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with the licenses it names: ``id_col``, ``n_words`` and

    * ``n_base``, ``first_word``, ``last_word``: how often one of ``phrases`` stands in the text, and
      where the first and the last begin (words count from 0; null without any);
    * ``base_labels``: the labels of those phrases, sorted and parted by commas;
    * ``labels``: the same with those of ``notices``, which may differ in a few words;
    * ``score``: the share of words that the best match has in common with its license, 0 without any;
    * ``spans``: ``first_word``, ``end_word`` (exclusive) and ``label`` of every match, in order.

    Words are runs of digits, letters a to z in either case and characters beyond ASCII. A phrase or
    notice of one word is never found. A null text is empty. Null and repeated ids and repeated rows
    each give a row. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    matches = matching_places(docs, license_places(docs.sparkSession, phrases, notices, gram), id_col, text_col).checkpoint()
    texts = matches.groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"))
    base = F.col("phrase")
    found = (
        find_license_spans(matches)
        .groupBy("row")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(base, F.col("first_word"))).alias("last_word"),
            F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
            F.collect_set("label").alias("labels"),
            F.max("score").alias("score"),
            F.sort_array(F.collect_list(F.struct("first_word", "end_word", "label"))).alias("spans"),
        )
    )

    def joined(labels: str) -> Column:
        return F.array_join(F.sort_array(F.coalesce(labels, F.array().cast("array<string>"))), ",").alias(labels)

    return texts.join(found, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        joined("base_labels"),
        joined("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("spans", F.array().cast("array<struct<first_word int, end_word int, label string>>")).alias("spans"),
    )
