"""Entities against a plain search.  All addresses and numbers are made up for the test."""

import random
import re

from visitflow.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_entities(spark):
    rng = random.Random(11)
    parts = ["a@b.c", "x.y+z@sub.host-1.org", "@", ".", "..", "_", " ", "-", "+", "(", ")", "10.0.0.1", "256.1.1.1",
             "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+49 (30) 123-4567", "+1",
             "0", "7", "12", "é", "\U0001f600", "\n", "word"]
    texts = [None, "", "1.2.3.4.5.6.7.8", "a@b.c_x@d.e", "a@b.c.d@e.f", "0000.0001.2.3", "4" * 5_000, "1 " * 20_000,
             "a" * 60_000 + "@b.cc", "+1" + " " * 30_000, "a@" + ".".join("b" * 120), "x" * 30_000 + " a@b.c"]
    texts += ["".join(rng.choices(parts, k=rng.randint(2, 25))) for _ in range(700)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "a@b.c", "", ""), (2, texts[2], "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, row string")
    got = pd.personal_data_report(docs).collect()
    assert sorted(((r.doc_id, r.base_spans) for r in got), key=repr) == sorted(((i, plain(t)) for i, t, *_ in rows), key=repr)
    assert all(r.n_email == r.base_spans.count("email:") and r.n_card == r.base_spans.count("card:") for r in got)
    assert pd.personal_data_report(docs.limit(0)).count() == 0


def test_disclosing_words(spark):
    rng = random.Random(12)
    filler = [f"common{c}" for c in "abcdefghij"]
    some = lambda n: " ".join(rng.choices(filler, k=n))
    rows = [(i, f"{some(20)} Zebulon {some(2)} zeb@mail.example {some(20)}") for i in range(5)]
    rows += [(i, f"{some(30)} one{i}@mail.example") for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = {r.doc_id: r for r in pd.personal_data_report(docs).collect()}
    for i, text in rows:
        at = text.find("Zebulon")
        want = f",term:{at}:{at + 7}" if at >= 0 else ""
        assert report[i].spans == plain(text) + want
    clean = {r.doc_id: r.text for r in pd.sanitise(docs).collect()}
    assert clean[0] == rows[0][1].replace("Zebulon", "").replace("zeb@mail.example", "[email]")
    assert clean[7] == rows[7][1].replace("one7@mail.example", "[email]")


def test_disclosing_words_far_from_the_entity(spark):
    some = lambda n: " ".join(f"common{c}" for c in "abcdefghij" * n)
    rows = [(i, f"Zebulon {some(i + 3)} Zebulon {'x ' * i}zeb@mail.example {some(9)} \U0001f600 ZEBULON.") for i in range(5)]
    rows += [(i, f"{some(3)} one{i}@mail.example") for i in range(5, 60)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    report = {r.doc_id: r.spans for r in pd.personal_data_report(docs).collect()}
    for i, text in rows:
        names = "".join(f",term:{m.start()}:{m.end()}" for m in re.finditer("(?i)zebulon", text))
        assert report[i] == plain(text) + names
    assert not [r for r in pd.sanitise(docs).collect() if "zebulon" in r.text.lower()]


def test_very_long_matches(spark):
    # Made-up addresses and numbers with very many parts.
    long_domain = "a@b" + ".c" * 200_000
    texts = [(1, long_domain), (2, "1." * 20_000), (3, "+1" + " 2" * 200_000), (4, "a." * 200_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r.base_spans for r in pd.personal_data_report(docs).collect()}
    assert got[1] == f"email:0:{len(long_domain)}"
    assert got[2].startswith("ip:0:7,ip:8:15,") and got[3] == got[4] == ""
