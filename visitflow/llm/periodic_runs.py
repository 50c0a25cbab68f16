"""Runs of words that repeat themselves with a period, and texts without them.

A run is a stretch of words that repeats its first ``q`` words four times or
more and goes on as far as it can.  Every run with period ``q`` holds four
neighbours on the grid of all multiples of ``q``, and those four words are equal;
so only such places are looked at closely.  From there, the run reaches as far
as the texts that start (and end) there and ``q`` words later agree.  These
common extensions come from a difference cover: of every seven places three are
sampled such that any two places have sampled places at the same distance, less
than seven words on.  Only texts that start at sampled places are sorted, and the
least agreement between two ranks gives that of any two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_LENGTH = 6
MIN_REPEATS = 4
COVER = (0, 1, 3)
"""Residues modulo 7 whose differences are all residues."""
_MODULUS = 7
_STEPS = np.array([[next(s for s in range(7) if (a + s) % 7 in COVER and (a + d + s) % 7 in COVER)
                    for d in range(7)] for a in range(7)])
"""Words from a place with residue a, and another d words on, to the next samples of both."""
_GRID_PLACES = 1 << 20


class CommonExtensions:
    """How many words agree from two places of a sequence on."""

    def __init__(self, words: np.ndarray):
        """``words`` are numbers of 0 or more."""
        n = self.n = len(words)
        self.padded = np.concatenate([words.astype(np.int64), -1 - np.arange(2 * _MODULUS)])
        samples = np.flatnonzero(np.isin(np.arange(n + 1) % _MODULUS, COVER))
        self.place = np.full(n + 1, -1)
        self.place[samples] = np.arange(len(samples))
        windows = np.lib.stride_tricks.sliding_window_view(self.padded, _MODULUS)[samples]
        # levels[k] numbers the samples by their first 7 * 2**k words
        order = np.lexsort(windows.T[::-1])
        new = (windows[order][1:] != windows[order][:-1]).any(axis=1)
        levels = [self._number(order, new)]
        reach = len(COVER)
        while levels[-1].max(initial=0) + 1 < len(samples):
            now = levels[-1]
            later = np.full(len(now), -1)
            later[:-reach] = now[reach:]
            order = np.lexsort((later, now))
            new = (now[order][1:] != now[order][:-1]) | (later[order][1:] != later[order][:-1])
            levels.append(self._number(order, new))
            reach *= 2
        self.rank = levels[-1]
        self._least = self._minima(self._neighbours(np.argsort(self.rank), samples, levels))

    @staticmethod
    def _number(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        numbers = np.empty(len(order), np.int64)
        numbers[order] = np.concatenate([[0], np.cumsum(new)])
        return numbers

    def _neighbours(self, order: np.ndarray, samples: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Agreement of each sampled text with the next one in order."""
        a, b = order[:-1].copy(), order[1:].copy()
        for k in range(len(levels) - 1, -1, -1):
            step, inside = len(COVER) << k, np.maximum(a, b) < len(samples)
            same = np.zeros(len(a), bool)
            same[inside] = levels[k][a[inside]] == levels[k][b[inside]]
            a[same] += step
            b[same] += step
        start = samples[order[:-1]]
        moved = (a - order[:-1]) // len(COVER) * _MODULUS
        return moved + self._compare(start + moved, samples[order[1:]] + moved, np.full(len(a), _MODULUS))

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        """Least of 1, 2, 4, ... neighbouring values."""
        table = [values]
        while len(table[-1]) > 1 << (len(table) - 1):
            last, half = table[-1], 1 << (len(table) - 1)
            table.append(np.minimum(last[:-half], last[half:]))
        return table

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Agreement word by word, up to ``most`` (7 or less) words."""
        agree, alike = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for step in range(_MODULUS):
            at = [np.minimum(x + step, len(self.padded) - 1) for x in (i, j)]
            alike &= (step < most) & (self.padded[at[0]] == self.padded[at[1]])
            agree += alike
        return agree

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Agreement from the different places ``i`` and ``j``, each less than the length."""
        step = _STEPS[i % _MODULUS, (j - i) % _MODULUS]
        agree = self._compare(i, j, step)
        far = np.flatnonzero((agree == step) & (np.maximum(i, j) + step < self.n))
        ranks = [self.rank[self.place[x[far] + step[far]]] for x in (i, j)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in range(len(self._least)):
            own = level == k
            least = np.minimum(self._least[k][low[own]], self._least[k][high[own] - (1 << k)])
            agree[far[own]] += least
        return agree


def _grid(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) wherever four neighbours on a period's grid are equal."""
    n, period = len(words), 1
    while period <= n // MIN_REPEATS:
        # as many periods at once as have about _GRID_PLACES places together
        last = min(n // MIN_REPEATS, period + max(_GRID_PLACES * period // n, 1) - 1)
        periods = np.arange(period, last + 1)
        counts = (n - 1) // periods - MIN_REPEATS + 2
        every = np.repeat(periods, counts)
        place = (np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts)) * every
        for step in range(1, MIN_REPEATS):
            same = words[place] == words[place + step * every]
            place, every = place[same], every[same]
        yield place, every
        period = last + 1


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs, by start, then period.

    ``words`` are numbers of 0 or more, equal for equal words.
    """
    found = [part for part in _grid(words) if len(part[0])]
    if not found:
        return np.empty((0, 3), np.int64)
    place, period = np.concatenate(found, axis=1)
    ahead = CommonExtensions(words)(place, place + period)
    # the words before a place are those after it in the reversed text
    before = np.zeros(len(place), np.int64)
    inner = place > 0
    n = len(words)
    before[inner] = CommonExtensions(words[::-1])(n - place[inner], n - place[inner] - period[inner])
    return _longest(place - before, before + ahead + period, period)


def _longest(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Runs that are long enough, each once and with its smallest period."""
    enough = length >= np.maximum(MIN_LENGTH, MIN_REPEATS * period)
    runs = np.unique(np.stack([start, length, period], axis=1)[enough], axis=0)
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run, after the first period of it."""
    ends = np.zeros(n + 1, np.int64)
    np.add.at(ends, runs[:, 0] + runs[:, 2], 1)
    np.add.at(ends, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(ends[:-1]) > 0


def numbered(words: list) -> np.ndarray:
    """The words as numbers, equal for equal words."""
    known: dict = {}
    return np.array([known.setdefault(w, len(known)) for w in words], np.int64)


COLUMNS = ("n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string")


def _report(words: list[bytes]) -> tuple:
    runs = find_runs(numbered(words))
    if not len(runs):
        return 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest()
    start, length, period = min(runs.tolist(), key=lambda r: (-r[1], r[0], r[2]))
    told = "".join(f"{a},{b},{c}\n" for a, b, c in runs.tolist())
    kept = [words[i] for i in np.flatnonzero(~repeated_words(runs, len(words)))]
    return (len(runs), start, length, period, 1000 * length // period,
            hashlib.sha256(told.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest())


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the text
    without repeats, for every row of ``docs``.

    Words are separated by ASCII white space and numbered from 0.  A text without
    runs has NULL for the longest one; a NULL text counts as empty.  Of equally
    long runs the first counts, then the one with the smallest period.  Equal
    rows each get a row; other columns are not read.  ``runs_sha256`` is over a
    line ``start,length,period`` a run, ``collapsed_sha256`` over the words that
    are left, with a blank between them.
    """
    kind = docs.schema[key].dataType.simpleString()
    fields = [f.split() for f in COLUMNS.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = [_report((x.as_py() or b"").split()) for x in texts]
            columns = zip(*found) if found else [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, types[t]) for c, (_, t) in zip(columns, fields))],
                [key, *(name for name, _ in fields)])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {COLUMNS}")
