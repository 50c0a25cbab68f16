"""Licence scans by diagonal voting.

Every run of three words is looked up among the runs of the licence templates.
A hit votes for the diagonal it lies on: its place in the text less its place
in the template.  A licence that is quoted word for word has all its votes on
one diagonal; added or missing words move the rest to a diagonal nearby, so
neighbouring ones are merged before the span is checked against the template.
Whole licence texts are cut into short sections that are voted on separately, so
any part of a licence is found, not only its opening words.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm.rows import ascii_lower, row_key, same_row

RUN = 3
MAX_SHIFT = 4
"""Diagonals that are this many words apart, at most, are merged."""
MIN_COVERAGE = 0.8
"""Share of a notice's word runs that a span must have."""
SECTION = 20
"""Words in a section of a licence text."""
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short statements, which count where all their words stand consecutively.
STATEMENTS = {
    "the mit license": "mit",
    "spdx license identifier mit": "mit",
    "the apache license": "apache-2",
    "apache license 2 0": "apache-2",
    "spdx license identifier apache 2 0": "apache-2",
    "the bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "2 clause bsd": "bsd",
    "3 clause bsd": "bsd",
    "gnu general public license": "gpl",
    "under the gpl": "gpl",
    "under the gnu gpl": "gpl",
    "spdx license identifier gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "under the lgpl": "lgpl",
    "gnu affero general public license": "agpl",
    "under the agpl": "agpl",
    "all rights reserved": "all-rights-reserved",
}
#: The kinds of Creative Commons licences differ by their last words.
STATEMENTS |= {
    f"creative commons attribution{use}{change}": f"cc-by{of_use}{of_change}"
    for use, of_use in {"": "", " noncommercial": "-nc", " non commercial": "-nc"}.items()
    for change, of_change in {"": "", " sharealike": "-sa", " share alike": "-sa", " noderivatives": "-nd",
                              " noderivs": "-nd", " no derivatives": "-nd", " no derivative works": "-nd"}.items()}
STATEMENTS |= {f"cc by {version}": "cc-by" for version in range(1, 5)} | {
    f"cc by {kind}": f"cc-by-{kind.replace(' ', '-')}" for kind in ("sa", "nd", "nc sa", "nc nd")}
#: Word runs that tell a licence from similar ones; a span must have those of its template.
DECISIVE = ["gnu general public"]
#: Files with whole licence texts.
TEXTS = {"mit": "mit", "apache-2.0": "apache-2", "bsd": "bsd", "gpl-2": "gpl", "gpl-3": "gpl"}
#: Opening words of licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
}


def _runs(words: Column) -> Column:
    """Hashes of all runs of RUN words."""
    return F.when(F.size(words) >= RUN, F.transform(
        F.sequence(F.lit(0), F.size(words) - RUN),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(RUN)))))


def _with_words(rows: DataFrame, text: str) -> DataFrame:
    return rows.withColumn("words", F.array_remove(F.split(ascii_lower(F.col(text)), NOT_WORD), ""))


def sections(texts: dict[str, str]) -> dict[str, str]:
    """The licence texts in sections of SECTION words; the last one of a text may be longer."""
    found = {}
    for name, label in texts.items():
        text = (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text("utf-8")
        words = [w for w in re.split(NOT_WORD, text.lower()) if w]
        starts = range(0, max(len(words) - SECTION, 0) + 1, SECTION)
        for start in starts:
            end = len(words) if start == starts[-1] else start + SECTION
            found[" ".join(words[start:end])] = label
    return found


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str],
              statements: dict[str, str], texts: dict[str, str]) -> DataFrame:
    """One row for each word run of each template, of which ``runs`` is the number.

    ``exact`` marks phrases; ``whole`` marks them and statements, which need all runs.
    ``needed`` has the places of the template's decisive runs.
    """
    rows = [(t, label, exact, whole)
            for own, exact, whole in ((phrases, True, True), (statements, False, True),
                                      (notices | sections(texts), False, False))
            for t, label in own.items()]
    found = _with_words(spark.createDataFrame(
        rows, "template string, label string, exact boolean, whole boolean"), "template")
    needed = F.filter(F.sequence(F.lit(0), F.size("words") - RUN),
                      lambda i: F.array_join(F.slice("words", i + 1, RUN), " ").isin(DECISIVE))
    return (found.withColumn("runs", F.size("words") - RUN + 1)
            .select("template", "label", "exact", "whole", "runs", needed.alias("needed"),
                    F.posexplode(_runs(F.col("words"))).alias("place", "run")))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
         key: str = "doc_id", text: str = "text", statements: dict[str, str] = STATEMENTS,
         texts: dict[str, str] = TEXTS) -> DataFrame:
    """The licence spans of all documents: ``row`` (the document's id and text
    hash), ``label``, ``exact``, ``first_word``, ``n_words`` and ``score``.

    Phrases (``exact``) and statements count where their words stand consecutively;
    of statements that begin at the same word, only the longest counts.  Notices
    and sections of licence texts need their decisive word runs, and MIN_COVERAGE of
    all runs, within a span that is not much longer than they are; ``score`` is the
    share found.  Templates have three words or more.  A document whose text is NULL or
    shorter has no spans.
    """
    runs = (_with_words(docs.select(row_key(key, text).alias("row"), F.col(text).alias("text")), "text")
            .select("row", F.posexplode(_runs(F.col("words"))).alias("at", "run")))
    template = ["template", "label", "exact", "whole", "runs"]
    votes = (runs.join(F.broadcast(templates(docs.sparkSession, phrases, notices, statements, texts)), "run")
             .groupBy("row", *template, (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.min("at").alias("start"), F.max("at").alias("end"),
                  F.collect_set("place").alias("places"), F.first("needed").alias("needed")))
    quoted = votes.where(F.col("whole") & (F.size("places") == F.col("runs"))).select(
        "row", "label", "exact", F.col("diagonal").alias("first_word"),
        (F.col("runs") + RUN - 1).alias("n_words"), F.lit(1.0).alias("score"))
    longest = F.max("n_words").over(Window.partitionBy("row", "exact", "first_word"))
    quoted = quoted.withColumn("longest", longest).where("exact or n_words = longest").drop("longest")
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MAX_SHIFT
    merged = (votes.where("not whole").withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("apart").over(by_diagonal))
              .groupBy("row", *template, "span")
              .agg(F.min("start").alias("first_word"), (F.max("end") - F.min("start") + RUN).alias("n_words"),
                   F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                   F.first("needed").alias("needed"))
              .withColumn("score", F.size("places") / F.col("runs")))
    near = merged.where((F.col("score") >= MIN_COVERAGE) & (F.size(F.array_except("needed", "places")) == 0)
                        & (F.col("n_words") <= 1.25 * (F.col("runs") + RUN))).select(quoted.columns)
    return quoted.unionByName(near)


def license_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score``.

    ``score`` is that of the best span, 0 without one.  A NULL text has no words.
    """
    found = scan(docs, key=key, text=text).groupBy("row").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"))
    rows = docs.select(F.col(key), row_key(key, text).alias("own"),
                       F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD)).cast("long").alias("n_words"))
    return rows.join(found, same_row("own", "row"), "left").select(
        key, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")),
        F.coalesce("score", F.lit(0.0)).alias("score"))
