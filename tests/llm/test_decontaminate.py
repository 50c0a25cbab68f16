"""Retrieval and removal against brute force."""

import random

import pytest

from visitflow.llm import decontaminate
from visitflow.llm.decontaminate import ItemIndex


@pytest.fixture
def words():
    return ["the", "of"] * 30 + [f"w{i}" for i in range(400)]


def sentence(rng, words, n):
    return " ".join(rng.choices(words, k=n)) + "."


def test_search_finds_all_above_threshold(words, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK", 4)
    rng = random.Random(9)
    index = ItemIndex([sentence(rng, words, rng.randint(5, 40)) for _ in range(300)])
    for _ in range(150):
        terms = rng.sample(range(len(index.terms)), rng.randint(1, 150))
        scores = [0.0] * len(index.items)
        for t in terms:
            for item, weight in zip(*index.postings[t]):
                scores[item] += weight
        assert sorted(index.search(terms)) == [i for i, s in enumerate(scores) if s >= 1]


def test_items_in_documents(spark, words):
    rng = random.Random(8)
    items = [f"{sentence(rng, words, 20)} {sentence(rng, words, 8)}" for _ in range(60)] + ["Yes.", None, ""]
    filler = lambda n: sentence(rng, words, n)
    changed = items[5].split()
    changed[0] = changed[14] = "other"
    rows = [(1, filler(300)), (2, filler(70) + items[3].upper() + filler(90)), (3, None), (4, ""), (5, "Yes."),
            (6, filler(10) + " ".join(changed[:8] + changed[8:])), (7, " ".join(items[7].split()[:14])),
            (8, filler(60_000)), (None, items[0]), (None, "clean"), (1, filler(30)), (9, filler(9_000) + items[2])]
    changed[14] = items[5].split()[14]
    rows.append((10, filler(200) + " " + " ".join(changed)))
    docs = spark.createDataFrame([(*r, "i") for r in rows], "doc_id long, text string, item string")
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id int, text string")
    left = decontaminate.remove_contaminated(docs, bench)
    assert left.columns == docs.columns
    got = sorted((r.doc_id for r in left.collect()), key=repr)
    assert got == sorted([1, 1, 3, 4, 5, 6, 7, 8, None], key=repr)
    assert decontaminate.remove_contaminated(docs, bench.limit(0)).count() == len(rows)
    assert decontaminate.remove_contaminated(docs.limit(0), bench).count() == 0
