"""Quality scores from the company that words keep.

Every word has a vector that sums up its neighbours all over the corpus (random
indexing: each neighbour adds its own sparse pattern of +1 and -1).  A document
is described by the mean and the spread of its words' vectors, and a network
with one hidden layer, trained on labelled documents, turns that into a score.
Labelled documents that the network has not seen set the temperature that makes
the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 14
"""Vectors in the table; a word's slot follows from its hash, so rare words share vectors."""
SIZE = 32
PATTERN = 4
"""Entries of a word's own pattern that are not zero."""
REACH = 2
"""Words to either side that count as neighbours."""
TRAIN_ROWS = 5_000
"""About so many labelled documents are used for training, at most."""
HIDDEN = 24
STEPS = 1_000
PIECE = 1 << 18
"""Bytes that are read at once; longer texts are cut at white space."""

_KINDS = np.ones(256, np.uint8)
"""White space and control characters 0, letters and all beyond ASCII 1, digits 2, other signs 3."""
_KINDS[:33] = _KINDS[127] = 0
_KINDS[48:58] = 2
_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(PIECE + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class _Words:
    """Finds the words of texts: runs of letters, of digits or of other signs."""

    def __init__(self):
        self.power, self.inverse = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def slots(self, data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and slot of each word of ``data``; a word never goes on past a place in ``firsts``."""
        kinds = _KINDS[data]
        new = np.ones(len(data) + 1, bool)
        new[1:-1] = kinds[1:] != kinds[:-1]
        new[firsts] = True
        edges = np.flatnonzero(new)
        told = kinds[edges[:-1]] > 0
        starts, ends = edges[:-1][told], edges[1:][told]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.power[:len(data)], out=sums[1:])
        value = (sums[ends] - sums[starts]) * self.inverse[starts] * np.uint64(0xD6E8FEB86659FD93)
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return starts, 1 + ((value >> np.uint64(40)) % np.uint64(SLOTS - 1)).astype(np.int32)

    def pieces(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, slot) of all words of a column of texts, a piece at a time."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at, end = int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = min(at + PIECE, end)
            whole = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            if whole > at:
                stop = whole
            elif len(spaces := np.flatnonzero(_KINDS[data[at:stop]] == 0)):
                stop = at + int(spaces[-1]) + 1
            inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
            starts, slots = self.slots(data[at:stop], inner)
            yield np.searchsorted(offsets, starts + at, "right") - 1, slots
            at = stop


def _patterns() -> np.ndarray:
    """Each slot's own pattern, a column each; all zero for slot 0, which is no word."""
    rng = np.random.default_rng(0)
    table = np.zeros((SIZE, SLOTS), np.int8)
    places = rng.permuted(np.tile(np.arange(SIZE), (SLOTS, 1)), axis=1)[:, :PATTERN]
    table[places.T, np.arange(SLOTS)] = rng.choice([-1, 1], (PATTERN, SLOTS))
    table[:, 0] = 0
    return table


def _add_neighbours(table: np.ndarray, rows: np.ndarray, slots: np.ndarray, patterns: np.ndarray) -> None:
    """Add the patterns of each word's neighbours in the same text to its column of ``table``."""
    if not len(slots):
        return
    gaps = np.repeat(np.flatnonzero(np.diff(rows)) + 1, REACH)
    slots = np.concatenate([np.zeros(REACH, np.int32), np.insert(slots, gaps, 0), np.zeros(REACH, np.int32)])
    own, size = patterns.take(slots, axis=1), len(slots) - 2 * REACH
    around = sum(own[:, step:step + size] for step in range(2 * REACH + 1) if step != REACH)
    middle = slots[REACH:-REACH].astype(np.uint16)
    order = np.argsort(middle, kind="stable")
    firsts = np.flatnonzero(np.diff(middle[order], prepend=-1))
    table[:, middle[order[firsts]]] += np.add.reduceat(around.take(order, axis=1), firsts, axis=1, dtype=np.int32)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector a slot, from the neighbours of all words in all texts.

    The table has ``SLOTS`` rows of unit length (zero if no word has the slot),
    however large the corpus is.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def run(batches):
        table, words, patterns = np.zeros((SIZE, SLOTS), np.int64), _Words(), _patterns()
        for batch in batches:
            for rows, slots in words.pieces(batch.column(0)):
                _add_neighbours(table, rows, slots, patterns)
        table[:, 0] = 0
        used = np.flatnonzero(table.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, table[:, used])],
                                         ["slot", *names])

    sums = (docs.select(text).mapInArrow(run, "slot int, " + ", ".join(f"{n} long" for n in names))
            .groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    vectors = np.zeros((SLOTS, SIZE), np.float32)
    vectors[sums["slot"]] = sums[names]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _describe(words: _Words, texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros without words."""
    both = np.concatenate([vectors, vectors ** 2], axis=1).T.copy()
    total, counts = np.zeros((len(texts), 2 * SIZE)), np.zeros((len(texts), 1))
    for rows, slots in words.pieces(texts):
        if len(rows):
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            total[rows[firsts]] += np.add.reduceat(both.take(slots, axis=1), firsts, axis=1).T
            counts[rows[firsts], 0] += np.diff(firsts, append=len(rows))
    total /= np.maximum(counts, 1)
    total[:, SIZE:] = np.sqrt(np.maximum(total[:, SIZE:] - total[:, :SIZE] ** 2, 0))
    return total


@dataclass
class QualityNetwork:
    """Word vectors, the weights of both layers, and the temperature of the scores."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def log_odds(self, described: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.tanh((described - self.centre) / self.scale @ inner + inner_bias) @ outer + outer_bias

    def probability(self, described: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(described) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _fit_layers(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Weights and biases that minimise the logistic loss, by Adam over all rows."""
    rng = np.random.default_rng(1)
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (_sigmoid(hidden @ layers[2] + layers[3]) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-3 * layers[0], back.sum(axis=0),
                  hidden.T @ error + 1e-3 * layers[2], error.sum(keepdims=True)]
        for w, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return layers


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", rows: int = TRAIN_ROWS) -> QualityNetwork:
    """Learn word vectors from all of ``docs`` and the network from those with a label (1 or 0).

    ``rows`` bounds the labelled rows: of more labels, an even share picked by
    the hash of the id is used.  A fifth of them only sets the temperature.
    Labels without an id or a value are skipped; of repeated ids, one row
    counts.  Without both good and bad examples every score is the share of
    good ones (0.5 without labels).
    """
    vectors = word_vectors(docs, text)
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(key).alias("id")).agg(F.min(label).cast("double").alias("y"))
    share = 1_000_000.0 * rows / max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
    chosen = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(picked, "id")
              .groupBy("id", "y").agg(F.min("text").alias("text"))
              .select("text", "y", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0).alias("apart"),
                      F.xxhash64("id", F.lit(2)).alias("place")))

    def run(batches):
        words = _Words()
        for batch in batches:
            found = _describe(words, batch.column(0), vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.list_(pa.float64())), *batch.columns[1:]], ["x", "y", "apart", "place"])

    examples = chosen.mapInArrow(run, "x array<double>, y double, apart boolean, place long").toPandas()
    examples = examples.sort_values("place")
    x, y = np.array(examples["x"].tolist()).reshape(-1, 2 * SIZE), examples["y"].to_numpy()
    apart = examples["apart"].to_numpy(bool)
    centre, scale = (x[~apart].mean(axis=0), x[~apart].std(axis=0) + 1e-6) if (~apart).any() else (
        np.zeros(2 * SIZE), np.ones(2 * SIZE))
    if len(set(y[~apart])) < 2:
        good = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
        constant = [np.zeros((2 * SIZE, 1)), np.zeros(1), np.zeros(1), np.array([np.log(good / (1 - good))])]
        return QualityNetwork(vectors, constant, centre, scale)
    model = QualityNetwork(vectors, _fit_layers((x[~apart] - centre) / scale, y[~apart]), centre, scale)
    if apart.any():
        odds = model.log_odds(x[apart]) * np.where(y[apart] == 1, 1, -1)
        tried = np.geomspace(0.25, 16, 49)
        model.temperature = float(tried[np.argmin([-np.log(_sigmoid(odds / t)).mean() for t in tried])])
    return model


def score(docs: DataFrame, model: QualityNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every row.

    A NULL or empty text gets the score of a document without words.  Equal rows
    each get a row; other columns are not read.
    """
    def run(batches):
        words = _Words()
        for batch in batches:
            chance = model.probability(_describe(words, batch.column(1), model.vectors))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance, pa.float64())], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, score double")
