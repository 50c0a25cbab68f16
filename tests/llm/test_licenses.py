"""Licence spans against a plain search."""

import random
import re
from pathlib import Path

from visitflow.llm import licenses

MIT = next(t for t, label in licenses.NOTICES.items() if label == "mit")


def plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(places), min((i for i, _ in places), default=None),
            max((i for i, _ in places), default=None), ",".join(sorted({x for _, x in places})))


def test_phrases(spark):
    rng = random.Random(2)
    parts = ["Under the MIT License.", "apache License, Version 2.0", "CC-BY-NC", "cc by", "é", "the", "under",
             "\n", "mit license", "Ünder the mit license"]
    texts = [None, "", "cc by nc", "cc", " CC BY\tNC cc by nc", "under the mit license" * 2, "x " * 30_000 + "cc by nc"]
    texts += [rng.choice([" ", "-"]).join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(80)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "cc by nc", "", 2), (2, "cc by nc", "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, row int")
    got = licenses.license_report(docs).collect()
    want = sorted(((i, *plain(t)) for i, t, *_ in rows), key=repr)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=repr) == want
    assert all(set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in got)
    assert licenses.license_report(docs.limit(0)).count() == 0


def test_notices_with_changed_words(spark):
    words = MIT.split()
    changed = [*words[:9], "kindly", *words[9:20], *words[21:]]
    rows = [(1, f"Intro. {MIT.title()}."), (2, "a b c " + " ".join(changed)), (3, " ".join(words[:14])),
            (4, " filler ".join(words))]
    got = {r.doc_id: r for r in licenses.license_report(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].labels for i in (1, 2, 3, 4)] == ["mit", "mit", "", ""]
    assert got[1].score == 1 and 0.8 <= got[2].score < 1 and got[3].score == 0 and got[1].n_base == 0


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in licenses.license_report(docs).orderBy("doc_id").collect()]


def test_short_statements(spark):
    assert labels(spark, [
        "This work is licensed under the GNU General Public License, version 3.", "(c) Someone. All rights reserved.",
        "Distributed under the 3-clause BSD license.", "under the GNU Lesser General Public License",
        "all rights are reserved", "The general public has a license."]) == [
            "gpl", "all-rights-reserved", "bsd", "lgpl", "", ""]


def test_quotes_from_within_licence_texts(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    names = list(licenses.TEXTS)
    words = [(folder / f"{name}.txt").read_text().split() for name in names]
    middles = ["Before it. " + " ".join(w[len(w) // 2:len(w) // 2 + 45]) + " After it." for w in words]
    assert labels(spark, middles) == [licenses.TEXTS[name] for name in names]


def test_similar_licences_are_told_apart(spark):
    notice = "This work is licensed under a Creative Commons {} International License."
    kinds = {"Attribution 4.0": "cc-by", "Attribution-NonCommercial 4.0": "cc-by-nc",
             "Attribution-ShareAlike 4.0": "cc-by-sa", "Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd"}
    assert labels(spark, [notice.format(kind) for kind in kinds]) == list(kinds.values())
    gpl = next(t for t, label in licenses.NOTICES.items() if label == "gpl") + " license"
    assert labels(spark, [gpl, gpl.replace("gnu general", "gnu lesser general")]) == ["gpl", "lgpl"]
    assert labels(spark, ["CC BY 4.0", "CC BY-SA 4.0", "under the creative commons attribution"]) == [
        "cc-by", "cc-by-sa", "cc-by"]
