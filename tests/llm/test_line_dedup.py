"""Repeated passages against a plain loop over documents."""

import random

from pyspark.sql import functions as F

from visitflow.llm import line_dedup


def plain(rows):
    """(id, text) of each row, in order, without stretches of pairs that an earlier place
    has.  Of an odd number of lines the last one stays, unless three stand together there."""
    seen, out = {}, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        lines = (text or "").split("\n")
        told = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        stretches, last = [], None
        for i, (a, b) in enumerate(zip(told, told[1:])):
            own = (doc, text, i)
            first = seen.setdefault((lines[a], lines[b]), own)
            if first == own:
                last = None
                continue
            if last is None:
                stretches.append([i, i, False])
            else:
                together = first == (*last[:2], last[2] + 1)
                stretches[-1][2] |= together and (i - stretches[-1][0]) % 2 == 1
            stretches[-1][1], last = i, first
        gone = set()
        for first, final, together in stretches:
            end = final + 2 if (final - first) % 2 == 0 or together else final + 1
            gone |= set(range(told[first], [*told, len(lines)][end]))
        out.append((doc, text if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)))
    return out


def removed(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_dedup.remove_repeated_chunks(docs).orderBy("doc_id").collect()]


def test_short_passages_between_other_lines(spark):
    passages = [[f"passage {p} line {i}" for i in range(2 + p % 3)] for p in range(60)]
    first = ["\n".join([f"a{p}", *own, f"b{p}"]) for p, own in enumerate(passages)]
    again = ["\n".join([f"c{p}", "", *own, "", f"d{p}"]) for p, own in enumerate(passages)]
    assert removed(spark, first + again) == first + [f"c{p}\n\nd{p}" for p in range(60)]


def test_passages_shift_with_their_lines(spark):
    rng = random.Random(3)
    passage = "\n".join(f"line {rng.random()}" for _ in range(60))
    assert removed(spark, [passage, "new\nlines\n" + passage, passage]) == [passage, "new\nlines", ""]


def test_passages_that_stand_nowhere_else_stay(spark):
    texts = ["b\nc", "a\nb\nz", "a\nb\nc", "x\nb\nc\na\nb\ny"]
    assert removed(spark, texts) == [*texts[:2], "c", "x\ny"]


def test_columns_with_names_of_helpers(spark):
    columns = ["doc_id", "text", "_lines", "_removed", "lines", "chunks", "found", "own", "row", "cut"]
    docs = spark.createDataFrame([(i, "a\nb\nc", *"cdefghij"[:8]) for i in range(2)], columns)
    got = line_dedup.remove_repeated_chunks(docs)
    assert got.columns == columns
    assert sorted(map(tuple, got.collect())) == [(0, "a\nb\nc", *"cdefghij"[:8]), (1, "", *"cdefghij"[:8])]


def test_single_lines_stay(spark):
    texts = ["Title\n\none\n\ntwo", "Title\n\nthree\n\nfour", "x\ntwo\r\n\r\n\n\ny\n\n\n", "\n\n\n", "\n\n\n"]
    assert removed(spark, texts) == texts


def test_removal(spark):
    rng = random.Random(4)
    lines = [f"l{i}" for i in range(40)] + [""] * 4
    texts = ["\n".join(lines[a:a + rng.randint(1, 25)]) for a in (rng.randrange(30) for _ in range(40))]
    texts += ["\n".join(rng.choices(["", "a", "b", " ", "c"], k=rng.randint(1, 9))) for _ in range(40)]
    texts += ["", None, "\n\n\n\n", "one line", "one line", texts[0] + "\nx\n" + texts[0]]
    rows = [(i, t, len(t or ""), "c") for i, t in enumerate(texts)]
    rows += [(0, texts[0], 1, "c"), (None, texts[1], 1, "c"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, hash string")
    want = plain([r[:2] for r in rows])
    out = line_dedup.remove_repeated_chunks(docs)
    got = out.collect()
    assert out.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted(want, key=repr)
    assert sum(len(t or "") for _, t in want) < sum(len(r[1] or "") for r in rows) / 2
    assert out.where((F.length("text") != F.col("n_chars")) & (F.col("n_chars") > 1)).count() == 0
    assert line_dedup.remove_repeated_chunks(docs.limit(0)).count() == 0
