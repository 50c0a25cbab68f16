"""Fingerprints, links and components against brute force."""

import random

import xxhash

from visitflow.llm import simhash


def naive_fingerprint(text, k):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    n = min(k, len(words))
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42)
         for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def naive_components(rows, bits):
    """rows: (key, fingerprint); the least key that each row reaches."""
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None)
            for g in group]


def test_fingerprints_and_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(5)
    vocabulary = ["Word%d" % i for i in range(300)] + ["Éte", "naïve", " x"]
    texts = [None, "", " \n", "One", "one", "ONE two", "a b c", "a\x0bb c d"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(60, 400))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 12])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    rows = [(i, t, -1) for i, t in enumerate(texts)] + [(3, "One", 0), (None, texts[20], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    got = simhash.near_duplicates(docs).collect()
    prints = [(k, naive_fingerprint(t, 3)) for k, t, _ in rows]
    want = [(k, f, c) for (k, f), c in zip(prints, naive_components(prints, 3))]
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=repr) == sorted(want, key=repr)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})


def test_clusters_of_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(6)
    prints = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(40):
            value = centre
            for _ in range(rng.randint(0, 4)):
                value ^= 1 << rng.randrange(64)
            prints.add(value)
    rows = [(simhash._signed(p),) for p in prints]
    from visitflow.llm.components import connected_components
    links = simhash.close_links(spark.createDataFrame(rows, "fingerprint long"), 3)
    root = {r.node: r.root for r in connected_components(links).collect()}
    want = naive_components([(simhash._signed(p), p) for p in prints], 3)
    assert [root.get(simhash._signed(p), simhash._signed(p)) for p in prints] == want


def test_columns_with_names_of_helpers(spark):
    docs = spark.createDataFrame([(1, "one", "a", "b"), (2, "One", "c", "d"), (1, "one", "a", "b")],
                                 "doc_id long, text string, repeated string, kept_id string")
    assert [tuple(r) for r in simhash.keep_one_of_each(docs).collect()] == [(1, "one", "a", "b")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
