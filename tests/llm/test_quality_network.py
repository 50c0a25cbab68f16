"""Word vectors against a plain sum over neighbours, and scores of unseen documents."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from visitflow.llm import quality_network


def test_words(monkeypatch):
    monkeypatch.setattr(quality_network, "PIECE", 40)
    texts = [None, "", "one two!! 12a", "two one", "é" * 100, "a " * 90, "!!"]
    words = quality_network._Words()
    found = {}
    for rows, slots in words.pieces(pa.array(["skipped", *texts])[1:]):
        for row, slot in zip(rows.tolist(), slots.tolist()):
            found.setdefault(row, []).append(slot)
    one, two, signs, number, letter = found[2]
    assert found[3] == [two, one] and found[6] == [signs]
    assert found[5] == [letter] * 90 and set(found) == {2, 3, 4, 5, 6}


def test_word_vectors(spark):
    texts = ["a b c d a", "b a", None, "", "e"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    patterns, want = quality_network._patterns().astype(int), np.zeros((quality_network.SLOTS, quality_network.SIZE))
    for text in filter(None, texts):
        _, slots = quality_network._Words().slots(np.frombuffer(text.encode(), np.uint8), np.array([0]))
        for i, slot in enumerate(slots):
            for near in [*slots[max(i - 2, 0):i], *slots[i + 1:i + 3]]:
                want[slot] += patterns[:, near]
    want /= np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-9)
    assert np.allclose(quality_network.word_vectors(docs), want, atol=1e-6)


def test_scores_of_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0
    model = quality_network.train(docs, labels.where(~unseen), rows=1_500)
    found = quality_network.score(docs, model).join(labels.where(unseen), "doc_id").toPandas()
    assert (found.score >= 0.5)[found.quality == 1].mean() > 0.97
    assert (found.score >= 0.5)[found.quality == 0].mean() < 0.25
    assert abs(found.score.mean() - found.quality.mean()) < 0.05


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "word " * 9, None), (2, "", ""), (2, "one two", ""), (3, "three", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(None, 1), (1, None), (2, 1), (3, 1)], "doc_id long, quality int")
    for given, least, most in ((labels, 0.9, 1), (labels.limit(0), 0.5, 0.5)):
        model = quality_network.train(docs, given)
        got = quality_network.score(docs, model).collect()
        assert len(got) == len(rows) and all(least <= r.score <= most for r in got)
    assert quality_network.score(docs.limit(0), model).count() == 0
    assert not quality_network.train(docs.limit(0), labels).vectors.any()
