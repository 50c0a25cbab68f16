"""The stages one after the other on the given documents."""

import os

import corpus_pipeline
from visitflow.llm.bpe import decode, read_ranks


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left, counts = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.freeze(stage(spark, left, folder), "test-stage")
        assert left.columns == docs.columns, name
        counts.append(left.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    ranks = read_ranks()
    tokens = decode(corpus_pipeline.tokens(spark, left, folder), ranks)
    text = {r.doc_id: r.text for r in left.collect()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in tokens.collect()} == text


def test_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "ids"]
