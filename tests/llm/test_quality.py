"""Measures against a plain count, and the classifier on documents it has not seen."""

import os
import random
import re

from pyspark.sql import functions as F

from visitflow.llm import quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered))


def test_measures():
    rng = random.Random(1)
    texts = [None, "", " ", "a a a a a a", "é b\x1fc #*<\n\n \nx\nx\r\nx\r", "\n".join(["same line"] * 9)]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "#", " é"], k=rng.randint(1, 90))) for _ in range(200)]
    assert [quality.text_measures(t) for t in texts] == [plain_measures(t) for t in texts]


def test_substring_hashes_do_not_depend_on_the_place():
    a, b = quality.ngram_features("Some words"), quality.ngram_features("and some words")
    assert set(a[:3]) <= set(b[:5]) and len(a) == 2 + 1 + 11 + 10 + 9


def test_classifier_on_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0
    model = quality.train(docs, labels.where(~unseen), rows=1_500)
    found = quality.judge(docs, model).join(labels.where(unseen), "doc_id")
    good, bad = (found.where(f"quality = {q}").agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.97 and bad < 0.2


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, kept string"
    rows = [(1, None, "en", "x"), (None, "word " * 9, None, None), (2, " ".join(map(str, range(50_000))), "", ""),
            (2, "one two three four five six seven eight nine ten", "", ""), (2, None, "", "")]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(None, 1), (1, None), (2, 1)], "doc_id long, quality int")
    assert quality.train(docs, labels) is None
    got = sorted((r.n_words, r.base_failed, r.kept) for r in quality.judge(docs, None).collect())
    assert got == [(0, True, False), (0, True, False), (9, True, False), (10, False, True), (50_000, False, True)]
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 2
    assert quality.keep_good(docs.limit(0), labels).count() == 0
