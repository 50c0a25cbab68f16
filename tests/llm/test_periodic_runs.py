"""Runs against a search through all periods and places."""

import hashlib
import random

import numpy as np

from visitflow.llm import periodic_runs


def plain_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            smaller = any(all(words[k] == words[k + r] for k in range(start, start + length - r)) for r in range(1, q))
            if end > start and length >= max(6, 4 * q) and not smaller:
                found.add((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
    if len(words) > 10:
        start, period = rng.randrange(len(words) - 5), rng.randint(1, 6)
        for i in range(start + period, min(len(words), start + period * rng.randint(3, 9))):
            words[i] = words[i - period]
    return words


def test_runs(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_GRID_PLACES", 50)
    rng = random.Random(1)
    for _ in range(1500):
        words = random_words(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, int)).tolist()] == plain_runs(words)


def test_common_extensions():
    rng = random.Random(2)
    for _ in range(150):
        words = random_words(rng) + [0, 1]
        pairs = [(i, j) for i in range(len(words)) for j in range(len(words)) if i != j]
        want = [next((k for k in range(len(words)) if max(i, j) + k == len(words) or words[i + k] != words[j + k]))
                for i, j in pairs]
        assert periodic_runs.CommonExtensions(np.array(words))(*np.array(pairs).T).tolist() == want


def test_long_text():
    words = np.arange(300_000) % 1000
    assert periodic_runs.find_runs(words).tolist() == [[0, 300_000, 1000]]


def test_report(spark):
    texts = [None, "", " \n", "a", "a b c " * 4, "x\n" + "la " * 7 + "y", "é ü\x0b" * 5 + "end " + "z " * 10]
    rows = [(i, t, "c") for i, t in enumerate(texts)] + [(4, texts[4], "c"), (None, "z " * 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = periodic_runs.run_report(docs).collect()
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        told = "".join("%d,%d,%d\n" % r for r in runs), " ".join(w for i, w in enumerate(words) if i not in dropped)
        want = (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                *(hashlib.sha256(t.encode()).hexdigest() for t in told))
        assert want in [tuple(r) for r in got]
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
