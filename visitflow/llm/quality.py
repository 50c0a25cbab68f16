"""Quality rules: a few hard limits, then a trained classifier.

The classifier is a logistic regression on hashed word and character n-grams,
trained on labelled documents.  A second regression on documents that it has
not seen turns its scores into probabilities, so that a fixed threshold means
the same for every training run.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
"""Share of words in repeated 5-word windows above which a text fails."""
MIN_PROBABILITY = 0.5
"""Documents that are less likely than this to be good are rejected."""
TRAIN_ROWS = 5_000
"""About so many labelled rows are used for training, at most."""
FEATURES = 1 << 14
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of anything but ASCII white space.  A line is a duplicate if
    it has a word and equals an earlier line.  A word is repeated if it lies in
    a window of five words that the text has more than once.
    """
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    windows = list(zip(*(words[i:] for i in range(5))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 5 - max(i, end)
                end = i + 5
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def base_failed(n_words, n_repeat_words):
    """Whether the hard limits reject a text; for columns as well as numbers."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base)]), dtype=np.uint64)[:n]


def ngram_features(text: str | None) -> np.ndarray:
    """Hashed features, repeats included: words, word pairs, and 2 to 4 bytes in a row.

    Hashes of all substrings come from one running sum of the bytes times
    powers of an odd base.  The first half of the features is for words.
    """
    data = np.frombuffer(b" " + (text or "").encode().translate(_LOWER) + b" ", np.uint8)
    power, inverse = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power, dtype=np.uint64)])

    def hashed(starts, ends, salt):
        value = (sums[ends] - sums[starts]) * inverse[starts] * np.uint64(0xD6E8FEB86659FD93)
        value = (value ^ (value >> np.uint64(32))) * np.uint64(2 * salt + 0xD6E8FEB86659FD93)
        return (value >> np.uint64(40)).astype(np.int64) % (FEATURES // 2)

    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside.astype(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    found = [hashed(starts, ends, 1), hashed(starts[:-1], ends[1:], 2)]
    for size in (2, 3, 4):
        first = np.arange(max(len(data) - size + 1, 0))
        found.append(hashed(first, first + size, size) + FEATURES // 2)
    return np.concatenate(found)


def _frequencies(text: str | None) -> np.ndarray:
    counts = np.bincount(ngram_features(text), minlength=FEATURES).astype(float)
    for half in (counts[:FEATURES // 2], counts[FEATURES // 2:]):
        half *= 100 / max(half.sum(), 1)
    return counts


@dataclass
class QualityModel:
    """Weights of the features, and the line that turns a score into log odds."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, text: str | None) -> float:
        found = ngram_features(text)
        words = found < FEATURES // 2
        score = sum(100 * self.weights[part].sum() / max(len(part), 1)
                    for part in (found[words], found[~words]))
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.intercept, -50, 50))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Fit the classifier on documents with a label (``quality`` 1 or 0).

    ``rows`` bounds the training rows: of more labels, an even share picked by
    the hash of the id is used.  A fifth of them only calibrates.  Without both
    good and bad examples in either part there is no model.
    """
    @F.udf(VectorUDT())
    def features(text):
        found = _frequencies(text)
        at = np.flatnonzero(found)
        return Vectors.sparse(FEATURES, at, found[at])

    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label"))
    share = 1_000_000.0 * rows / max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    examples = (docs.select("doc_id", "text").join(picked, "doc_id").dropDuplicates(["doc_id"])
                .select(features("text").alias("features"), "label",
                        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("calibrates"))
                .persist())
    try:
        parts = {(r.calibrates, r.label) for r in examples.select("calibrates", "label").distinct().collect()}
        if len(parts) < 4:
            return None
        fitted = LogisticRegression(maxIter=40, regParam=0.02).fit(examples.where("not calibrates"))
        line = F.udf(lambda score: Vectors.dense([score]), VectorUDT())
        unseen = fitted.transform(examples.where("calibrates")).select(
            "label", line(vector_to_array("rawPrediction")[1]).alias("features"))
        calibrated = LogisticRegression(maxIter=40, regParam=0.001).fit(unseen)
        slope = calibrated.coefficients[0]
        return QualityModel(fitted.coefficients.toArray(), slope,
                            slope * fitted.intercept + calibrated.intercept)
    finally:
        examples.unpersist()


def judge(docs: DataFrame, model: QualityModel | None, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``key``, the measures, ``base_failed``, ``probability`` and ``kept`` of every row.

    Without a model only the hard limits count and the probability is NULL.  A
    NULL text has no words.  Equal rows each get a row; other columns are not
    read.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            measures = list(zip(*map(text_measures, texts))) or [()] * len(names)
            chance = [model and model.probability(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(m, pa.int64()) for m in measures),
                 pa.array(chance, pa.float64())], [key, *names, "probability"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, " + ", ".join(f"{n} long" for n in names) + ", probability double")
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & F.coalesce(F.col("probability") >= MIN_PROBABILITY, F.lit(True)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the hard limits and the trained classifier."""
    model = train(docs, labels)

    @F.arrow_udf(BooleanType())
    def good(texts: pa.Array) -> pa.Array:
        return pa.array([_passes(t, model) for t in texts.to_pylist()], pa.bool_())

    return docs.where(good("text"))


def _passes(text: str | None, model: QualityModel | None) -> bool:
    n_words, *_, n_repeat_words = text_measures(text)
    return not base_failed(n_words, n_repeat_words) and (
        model is None or model.probability(text) >= MIN_PROBABILITY)
