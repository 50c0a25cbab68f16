"""Near words and usual spellings against every edit of every word."""

import random
from collections import Counter

from visitflow.llm import spelling_variants


def plain(counts):
    letters = {c for w in counts for c in w}
    near = {}
    for word in counts:
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
                 | {a + c + b[1:] for a, b in cuts if b for c in letters})
        near[word] = sorted((w for w in edits if w != word and w in counts), key=lambda w: (-counts[w], w))
    form = {w: next((x for x in near[w][:1] if counts[x] >= 2 * n), None) for w, n in counts.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return [(w, form[w], root(w), n, len(near[w]), form[w] and counts[form[w]]) for w, n in counts.items()]


def test_variants(spark):
    rng = random.Random(1)
    counts = {"".join(rng.choices("abé", k=rng.randint(4, 7))): rng.choice([2, 3, 7, 14, 40]) for _ in range(400)}
    counts |= {"x" * k: 3 * 2 ** (k - 5) for k in range(5, 40)}  # a long chain of forms
    counts |= {"long" * 3000: 9, "long" * 3000 + "s": 3, "ÿabcd": 5, "abcdÿ": 5}
    rows = [(w, n, "c") for w, n in counts.items()] + [(None, 5, "c"), ("split", 1, ""), ("split", 2, "")]
    words = spark.createDataFrame(rows, "word string, n long, form string").repartition(5)
    want = plain({w: n for w, n in (counts | {"split": 3}).items() if n >= 3 and len(w) >= 5})
    got = spelling_variants.group_variants(words).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(r.form is not None for r in got) > 50


def test_words_are_counted(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "_COUNTED", 2)
    rows = [("The Élan the",), ("élan Élan x×y naïve_ab12the",), (None,), ("",), ("ŁódŹ",)]
    docs = spark.createDataFrame(rows, "text string")
    got = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert got == Counter(["the"] * 3 + ["Élan"] * 2 + ["élan", "x×y", "naïve", "ab", "ód"])


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("four",)], "text string")
    assert spelling_variants.group_variants(spelling_variants.count_words(docs)).count() == 0
