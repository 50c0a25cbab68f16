"""Encoding and decoding against the tokenizer library, text by text."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard

from visitflow.llm import bpe

ODD_TEXTS = [
    "It's what they've said:  two  blanks, 3½ ١٢ and\n\n\n new lines \t ", None, "", " ", "\n",
    "naïve café 你好 \U0001f600\U0001f3fd é    x", "<|endoftext|> is plain text",
    "a" * 5_000, "word " * 20_000, "\x00\x01 \x1f\u0085end", "It's what they've said",
    "It's what they've said",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_round_trip_and_library_ids(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 3_000)
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no key", "x"), (3, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    want = sorted(((k, library.encode_ordinary(t or "")) for k, t, _ in rows), key=repr)
    assert sorted(((r.doc_id, r.ids) for r in out), key=repr) == want
    for r in out:
        if r.doc_id is not None:
            assert bytes(r.decoded) == (ODD_TEXTS[r.doc_id] or "").encode()


def test_empty_table_and_text_keys(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(none, ranks), ranks).collect() == []
    named = spark.createDataFrame([("a", "one two"), ("b", None)], "name string, body string")
    got = {r.name: r.ids for r in bpe.encode(named, ranks, key="name", text="body").collect()}
    assert got["b"] == [] and len(got["a"]) >= 2


def test_decode_null_ids(spark, ranks):
    df = spark.createDataFrame([([0, 1],), (None,), ([],)], "ids array<int>")
    inverse = {v: k for k, v in ranks.items()}
    got = [r.decoded for r in bpe.decode(df, ranks).collect()]
    assert bytes(got[0]) == inverse[0] + inverse[1] and got[1] is None and bytes(got[2]) == b""


def test_ids_as_bytes(spark):
    df = spark.createDataFrame([(0, [1, 70_000]), (1, None), (2, []), (3, [5])], "k int, ids array<int>").coalesce(1)
    got = {r.k: r.b for r in df.select("k", bpe.ids_as_bytes("ids").alias("b")).collect()}
    assert got == {0: np.array([1, 70_000], "<u4").tobytes(), 1: None, 2: b"", 3: b"\x05\0\0\0"}


def test_remembered_words_are_small(ranks):
    words = [b"made%dup" % (i * 7_919) for i in range(50_000)]
    chunk = pa.RecordBatch.from_pylist([{"words": zstandard.compress(b"\xff".join(words))}])
    schema = pa.schema([("id_counts", pa.binary()), ("ids", pa.binary())])
    encoded = bpe._encode_words(ranks, schema)(iter([chunk]))
    tracemalloc.start()
    try:
        next(encoded)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held / len(words) < 300
