"""Held-out accuracy on the given documents, and odd rows."""

import os

from pyspark.sql import functions as F

from visitflow.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where("lang is not null")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = language.train(docs.where(~held_out), rows=300)
    found = language.predict(docs.where(held_out), model).join(docs, "doc_id")
    n, right = found.agg(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))).first()
    assert n > 1_000 and right / n > 0.97


def test_unseen_words_use_shorter_grams(spark):
    rows = [("the thing there", "en")] * 5 + [("der schnee schmilzt", "de")] * 5 + [(None, "en"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    odd = [(1, "thinner"), (2, "SCHNELL schneller"), (3, None), (4, "123 !?"), (None, "the"), (5, ""),
           (5, ""), (8, "½ ²"), (6, "the " * 50_000), (7, "你好")]
    docs = spark.createDataFrame([(*r, "old") for r in odd], "doc_id long, text string, score string")
    got = [(r.doc_id, r.lang_pred) for r in language.predict(docs, model).collect()]
    assert sorted(got[:8], key=repr) == sorted(
        [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (None, "en"), (5, "und"), (5, "und"), (8, "und")], key=repr)
    assert got[8] == (6, "en") and got[9][1] in ("de", "en")


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(none)
    assert language.predict(none, model).collect() == []
    some = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert language.predict(some, model).first().lang_pred == "und"
