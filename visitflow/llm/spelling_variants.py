"""Words that differ by one letter, and the spelling that most texts use.

Two words are near if one letter inserted, deleted or replaced turns one into the
other.  All beginnings of words are numbered like the nodes of a trie, all endings
like those of a trie of reversed words.  A word that skips one letter is then a pair
of numbers (beginning before it, ending after it), and so is a word cut between two
letters.  Two words with the same skipping pair differ by a replaced letter; a
skipping pair that equals a cut is a deleted one.  A pair has no more words than
there are letters, so no group is large, and no two words are ever compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.lookup import freeze

MIN_LETTERS = 5
MIN_COUNT = 3
MARGIN = 2
"""A spelling is a variant of a near one that occurs so many times as often."""
WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_COUNTED = 500_000
"""Different words that a task counts before it passes them on."""
_NAMED = 3
"""Beginnings of so many letters are numbered by their letters, longer ones in order."""


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words of Latin letters, with A-Z as a-z."""
    def run(batches):
        counts: Counter = Counter()

        def told():
            words = "\n".join(counts).encode().translate(_LOWER).decode().split("\n") if counts else []
            return pa.RecordBatch.from_pydict({"word": words, "n": list(counts.values())},
                                              pa.schema([("word", pa.string()), ("n", pa.int64())]))
        for batch in batches:
            for value in batch.column(0):
                counts.update(WORD.findall(value.as_py() or ""))
                if len(counts) > _COUNTED:
                    yield told()
                    counts.clear()
        yield told()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _number_beginnings(batches):
    """Adds the trie nodes of sorted words; a word shares those of the letters that
    it has in common with the word before."""
    first = TaskContext.get().partitionId() << 40
    number, last, nodes = first, "", []
    for batch in batches:
        found = []
        for word in batch.column("word").to_pylist():
            shared = len(commonprefix([last, word]))
            named, value = [-1], 0
            for letter in word[:_NAMED]:
                value = value << 21 | ord(letter) + 1
                named.append(-1 - value)
            kept = nodes[:shared + 1] if shared > _NAMED else []
            nodes = named + kept[_NAMED + 1:]
            new = len(word) + 1 - len(nodes)
            nodes += range(number, number + new)
            number, last = number + max(new, 0), word
            found.append(nodes)
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(found, pa.list_(pa.int64()))],
                                         ["word", "nodes"])


def _trie_nodes(words: DataFrame) -> DataFrame:
    """``word`` and ``nodes``: numbers of its beginnings of 0, 1, 2, ... letters.

    Words with the same first letters go to the same task, which reads them in
    order and keeps only the last one.
    """
    return (words.repartition(F.left("word", F.lit(_NAMED + 1))).sortWithinPartitions("word")
            .mapInArrow(_number_beginnings, "word string, nodes array<long>"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (minus count, word) of all words that have a near one.

    ``words`` holds different words with their count ``n``.  ``best`` is the near
    word that occurs most, the first in order among equals.
    """
    backwards = _trie_nodes(words.select(F.reverse("word").alias("word"))).select(
        F.reverse("word").alias("word"), F.col("nodes").alias("endings"))
    nodes = words.join(_trie_nodes(words.select("word")), "word").join(backwards, "word")
    # letter ``at`` (from 1) is skipped; of equal letters in a row, only the first one counts as deleted
    skips = F.expr("""transform(sequence(1, length(word)), at -> struct(
        nodes[at - 1] as beginning, endings[length(word) - at] as ending, false as whole,
        at = 1 or substr(word, at, 1) != substr(word, at - 1, 1) as deletes))""")
    cuts = F.expr("""transform(sequence(0, length(word)), at -> struct(
        nodes[at] as beginning, endings[length(word) - at] as ending, true as whole, true as deletes))""")
    pairs = nodes.select("word", "n", F.inline(F.concat(skips, cuts)))
    groups = (pairs.groupBy("beginning", "ending")
              .agg(F.collect_list(F.struct((-F.col("n")).alias("n"), "word", "whole", "deletes")).alias("members"))
              .where("size(members) > 1"))
    near = F.expr("""filter(members, x -> x.word != own.word and (
        (not x.whole and not own.whole) or (x.whole and own.deletes) or (own.whole and x.deletes)))""")
    return (groups.select("members", F.explode("members").alias("own"))
            .select("own.word", near.alias("near")).where("size(near) > 0")
            .select("word", F.size("near").alias("n_near"),
                    F.array_min(F.transform("near", lambda x: F.struct(x.n, x.word))).alias("best"))
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the steps from ``word`` to ``form`` end.

    Counts grow by ``MARGIN`` with each step, which bounds the steps; every join
    doubles those that are taken at once.
    """
    most = -(forms.agg(F.min("best.n")).first()[0] or -1)
    steps = max(math.log(most, MARGIN), 1)
    roots = freeze(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = freeze(roots.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """The usual spelling of every word that is long and frequent enough.

    ``words`` holds ``word`` and its count ``n``; NULL words are skipped and
    repeated ones added up.  ``form`` is the near word that occurs most, if it
    occurs ``MARGIN`` times as often (else NULL), ``root`` the end of the chain of
    forms, the word itself if it has none.
    """
    words = freeze(words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= MIN_COUNT), "words")
    near = freeze(words.join(near_words(words), "word", "left").withColumn(
        "form", F.expr(f"if(-best.n >= {MARGIN} * n, best.word, null)")), "near-words")
    roots = _last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.expr("if(form is null, null, -best.n)").alias("form_n"))
