"""Suffix sorting and removal against brute force."""

import random

import pyarrow as pa

from visitflow.llm import substring_dedup as sd


def test_suffix_array():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 7, 30, 200]:
        for symbols in (1, 2, 3, 20):
            for _ in range(20):
                text = [rng.randrange(symbols) for _ in range(n)]
                assert sd.suffix_array(text) == sorted(range(n), key=lambda i: text[i:])


def plain(rows):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if key is not None:
                first[data[i:i + 50]] = min(key, first.get(data[i:i + 50], key))
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - 49):
            if key is not None and first.get(data[i:i + 50], key) < key:
                gone[i:i + 50] = [True] * 50
        yield (key, bytes(b for b, g in zip(data, gone) if not g), sum(gone),
               sum(b and not a for a, b in zip([False, *gone], gone)))


def test_removal(spark):
    rng = random.Random(2)
    words = [f"wörd{i}" for i in range(60)] + ["a", "\n"]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 400, "ab" * 300]
    for _ in range(30):
        base = rng.choices(words, k=rng.randint(5, 150))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 3])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy[rng.randrange(5):]))
    rng.shuffle(texts)
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[9]), (3, texts[3]), (3, texts[12])]
    docs = spark.createDataFrame([(*r, "e") for r in rows], "doc_id long, text string, anchor string")
    got = sd.remove_repeated_strings(docs).collect()
    assert (sorted(((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got), key=repr)
            == sorted(plain(rows), key=repr))
    assert sd.remove_repeated_strings(docs.limit(0)).count() == 0


def test_repeated_starts():
    """Parts of a piece that different other pieces share, in any order."""
    rng = random.Random(3)
    for _ in range(40):
        passages = [bytes(rng.choices(b"ab\0", k=60)) for _ in range(3)]
        pieces = [b"".join(rng.sample(passages, 2))[rng.randrange(9):] + bytes([i]) for i in range(8)]
        ids = [rng.randrange(6) for _ in pieces]
        first = {}
        for i, piece in zip(ids, pieces):
            for at in range(len(piece) - 49):
                first[piece[at:at + 50]] = min(i, first.get(piece[at:at + 50], i))
        assert [list(x) for x in sd.repeated_starts(ids, pieces)] == [
            [at for at in range(len(p) - 49) if first[p[at:at + 50]] < i] for i, p in zip(ids, pieces)]


def test_anchors_that_matter_in_any_batches():
    rng = random.Random(4)
    for _ in range(200):
        rows = sorted((rng.randrange(4), rng.randrange(3), rng.randrange(3), n) for n in range(rng.randrange(1, 25)))
        table = pa.table({"id": [r[2] for r in rows], "text_hash": [0] * len(rows), "anchor": [r[0] for r in rows],
                          "around": [r[1] for r in rows], "place": [r[3] for r in rows]})
        got = [(r["place"], r["repeated"]) for b in sd._keep_shared(table.to_batches(rng.choice([1, 2, 5, 99])))
               for r in b.to_pylist()]
        want = []
        for anchor, around, key, place in rows:
            same = [r for r in rows if r[0] == anchor]
            repeated = key > min(r[2] for r in same if r[1] == around)
            if repeated or len({r[1] for r in same}) > 1 < len({r[2] for r in same}):
                want.append((place, repeated))
        assert sorted(got) == sorted(want)
