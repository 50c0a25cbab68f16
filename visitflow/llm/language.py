"""Language identification: known words first, character n-grams for the rest.

A word that training has seen counts with its log frequency in each language.
An unseen word falls back to its character 4-grams, then 3-grams and so on, as
soon as any of that length is known.  A document's language is the one under
which its words are likeliest.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
GRAM_SIZES = (4, 3, 2, 1)
TRAIN_ROWS = 5_000
"""About so many training documents are taken of each language, at most."""
ENTRIES = 20_000
"""Words, and n-grams of each length, that are kept of each language, at most."""
MIN_COUNT = 3
CACHED_WORDS = 400_000
"""Words whose scores a task remembers before it starts anew."""
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log frequencies by language; row i of ``scores`` belongs to the entry numbered i."""

    languages: list[str]
    entries: dict[tuple[int, str], int]
    scores: np.ndarray


def _grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked; of size 1, without marks."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def _count_entries(batches):
    """(language, size, entry, count) of each batch; size 0 stands for whole words."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.setdefault(language, Counter()).update(WORD.findall((text or "").lower()))
        for language, words in counts.items():
            found = Counter({(0, w): n for w, n in words.items()})
            for word, n in words.items():
                for size in GRAM_SIZES:
                    for gram in _grams(word, size):
                        found[size, gram] += n
            if found:
                yield pa.RecordBatch.from_pydict({
                    "language": [language] * len(found), "size": [s for s, _ in found],
                    "entry": [x for _, x in found], "n": list(found.values())},
                    pa.schema([("language", pa.string()), ("size", pa.int32()),
                               ("entry", pa.string()), ("n", pa.int64())]))


def train(docs: DataFrame, text: str = "text", language: str = "lang",
          rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a language.

    ``rows`` bounds the sample of each language: of a language with more rows,
    an even share picked by the hash of the text is used.  The model holds
    ``ENTRIES`` entries a language and length at most, so it is small whatever
    the corpus.  Rows with a NULL text are skipped.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"))
    totals = known.groupBy("language").count()
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(1_000_000.0) * rows / F.col("count")
    # There are few languages, so rows are picked where they are, before anything moves.
    counted = (known.join(F.broadcast(totals), "language").where(share).select("text", "language")
               .mapInArrow(_count_entries, "language string, size int, entry string, n long")
               .groupBy("language", "size", "entry").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("language", "size").orderBy(F.desc("n"), "entry"))
    best = (counted.where((F.col("n") >= MIN_COUNT) | (F.col("size") == 1))
            .withColumn("place", place).where(F.col("place") <= ENTRIES).drop("place").toPandas())
    languages = sorted(best["language"].unique())
    entries: dict[tuple[int, str], int] = {}
    for key in zip(best["size"].tolist(), best["entry"]):
        entries.setdefault(key, len(entries))
    counts = np.zeros((len(entries), len(languages)))
    at = [entries[k] for k in zip(best["size"].tolist(), best["entry"])]
    counts[at, np.searchsorted(languages, best["language"])] = best["n"]
    sizes = np.array([size for size, _ in entries], int)
    for size in (0, *GRAM_SIZES):
        own = sizes == size
        counts[own] = np.log((counts[own] + 0.5) / (counts[own].sum(axis=0) + 0.5 * own.sum() + 1))
    return LanguageModel(languages, entries, counts.astype(np.float32))


def _word_scores(model: LanguageModel, word: str) -> np.ndarray | None:
    if (row := model.entries.get((0, word))) is not None:
        return model.scores[row]
    for size in GRAM_SIZES:
        rows = [r for g in _grams(word, size) if (r := model.entries.get((size, g))) is not None]
        if rows:
            return model.scores[rows].mean(axis=0)
    return None


class _Predictor:
    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.scores = np.zeros((1024, len(model.languages)), np.float32)

    def _row(self, word: str) -> int:
        """The number of a word that has not come up yet."""
        row = self.rows[word] = len(self.rows)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        found = _word_scores(self.model, word)
        self.scores[row] = 0 if found is None else found
        return row

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall((text or "").lower())
        # number signs such as ½ are part of words, but no letters
        if not self.model.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        if len(self.rows) > CACHED_WORDS:
            self.rows = {}
        known = self.rows
        rows = [known[w] if w in known else self._row(w) for w in words]
        total = self.scores[rows].sum(axis=0, dtype=float)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id",
            text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (the language's probability) of every row.

    A text that is NULL or has no letter is ``und`` with score 0.  Only the
    text is looked at; ties go to the first language by name.
    """
    def run(batches):
        guess = _Predictor(model)
        for batch in batches:
            found = [guess(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")
