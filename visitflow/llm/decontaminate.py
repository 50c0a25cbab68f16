"""Finding passages of evaluation items in training documents.

The items form an inverted index with BM25 weights.  Every passage of every
document is a query; block-max WAND skips items that cannot reach their
threshold.  What is retrieved is then compared word by word: five-word shingles
of the whole item, and the words of its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

WORD = re.compile(r"[^\W_]+")
SHINGLE = 5
MIN_SIMILARITY = 0.8
"""Share of an item's shingles that a passage must have."""
MIN_ANSWER = 0.5
"""Share of the words of an item's answer, its last sentence, that it must have too."""
K1, B = 1.2, 0.75
BLOCK = 64
"""Postings that share one maximum weight."""
GROUPS = 256
"""Groups of items whose bounds are tested at once before a search."""
INDEX_BYTES = 1_000_000
"""Text of the items that are indexed at once; more items make more passes."""


@dataclass
class Item:
    shingles: frozenset
    answer: Counter

    def is_in(self, words: list[str]) -> bool:
        found = self.shingles & set(zip(*(words[i:] for i in range(SHINGLE))))
        if len(found) < MIN_SIMILARITY * len(self.shingles):
            return False
        return (self.answer & Counter(words)).total() >= MIN_ANSWER * self.answer.total()


class ItemIndex:
    """Postings by term: item numbers, weights, and the largest weight of each block.

    Weights are divided by the least score that a passage with enough of the
    item's shingles can have, so that 1 is the threshold of every item.  Each
    missing shingle can cost one word at most, so that score is what is left
    without the heaviest words.
    """

    def __init__(self, texts: list[str]):
        self.items, weights = [], []
        split = [WORD.findall(t.lower()) for t in texts]
        split = [(t, w) for t, w in zip(texts, split) if len(w) >= SHINGLE]
        holders = Counter(x for _, words in split for x in set(words))
        mean = sum(len(w) for _, w in split) / max(len(split), 1)
        self.longest = max((len(w) for _, w in split), default=0)
        postings: dict[str, list[tuple[int, float]]] = {}
        for text, words in split:
            shingles = frozenset(zip(*(words[i:] for i in range(SHINGLE))))
            last = re.split(r"(?<=[.?!:])\s+", text.strip())[-1]
            self.items.append(Item(shingles, Counter(WORD.findall(last.lower()))))
            scores = {x: log(1 + (len(split) - holders[x] + 0.5) / (holders[x] + 0.5)) * n * (K1 + 1)
                      / (n + K1 * (1 - B + B * len(words) / mean)) for x, n in Counter(words).items()}
            spare = len(words) - SHINGLE + 1 - int(np.ceil(MIN_SIMILARITY * len(shingles)))
            least = sum(sorted(scores.values())[:max(len(scores) - spare, 1)])
            for x, score in scores.items():
                postings.setdefault(x, []).append((len(self.items) - 1, score / least * (1 + 1e-9)))
        self.terms = {x: i for i, x in enumerate(postings)}
        self.postings = [(np.array([i for i, _ in p]), np.array([w for _, w in p])) for p in postings.values()]
        self.block_top = [np.maximum.reduceat(w, np.arange(0, len(w), BLOCK)) for _, w in self.postings]
        groups = max(min(len(self.items), GROUPS), 1)
        self.bounds = np.zeros((len(self.postings), groups), np.float32)
        for bound, (numbers, weights) in zip(self.bounds, self.postings):
            np.maximum.at(bound, numbers * groups // len(self.items), weights)
        self.top = np.array([w.max() for _, w in self.postings] + [0.0])

    def search(self, terms: list[int]) -> list[int]:
        """Items whose score reaches 1 for a query of distinct terms (block-max WAND)."""
        cursors = [[int(self.postings[t][0][0]), t, 0] for t in terms]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for at, (item, term, _) in enumerate(cursors):
                bound += self.top[term]
                if bound >= 1:
                    pivot = item
                    break
            if pivot is None:
                return found
            while at + 1 < len(cursors) and cursors[at + 1][0] == pivot:
                at += 1
            own = cursors[:at + 1]
            places = [int(np.searchsorted(self.postings[t][0], pivot)) for _, t, _ in own]
            blocks = sum(self.block_top[t][p // BLOCK] for (_, t, _), p in zip(own, places)
                         if p < len(self.postings[t][0]))
            after = pivot + 1
            if blocks >= 1:
                if sum(self.postings[t][1][p] for (_, t, _), p in zip(own, places)
                       if p < len(self.postings[t][0]) and self.postings[t][0][p] == pivot) >= 1:
                    found.append(pivot)
            else:  # no item can make it before one of these blocks ends or another term joins in
                ends = [int(self.postings[t][0][min((p // BLOCK + 1) * BLOCK, len(self.postings[t][0])) - 1])
                        for (_, t, _), p in zip(own, places) if p < len(self.postings[t][0])]
                after = max(after, min([e + 1 for e in ends] + [c[0] for c in cursors[at + 1:at + 2]]))
            moved = []
            for _, term, _ in own:
                p = int(np.searchsorted(self.postings[term][0], after))
                if p < len(self.postings[term][0]):
                    moved.append([int(self.postings[term][0][p]), term, p])
            cursors = moved + cursors[at + 1:]
        return found

    def is_in(self, text: str | None) -> bool:
        """Whether a passage of the text has an item.

        Passages are twice as long as the longest item and overlap by half, so
        that every place where an item fits is whole in one of them.
        """
        if not self.items or not text:
            return False
        words = WORD.findall(text.lower())
        numbers = np.array([self.terms.get(w, -1) for w in words], np.int64)
        bounds = np.concatenate([[0.0], np.cumsum(self.top[numbers])])
        starts = np.arange(0, max(len(words) - self.longest, 1), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        for a, b in zip(starts, ends):
            if bounds[b] - bounds[a] < 1:
                continue
            terms = np.unique(numbers[a:b])
            terms = terms[terms >= 0]
            if (self.bounds[terms].sum(axis=0) >= 0.9999).any():
                for item in self.search(terms.tolist()):
                    if self.items[item].is_in(words[a:b]):
                        return True
        return False


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text",
                        item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` without a passage of ``items``.

    Items of fewer than SHINGLE words can't be told from ordinary language and
    don't count; neither do NULL ones.  Rows with a NULL or empty text stay.
    Items are indexed in blocks of about INDEX_BYTES, each a pass over what the
    blocks before it have left.
    """
    items = items.where(F.col(item_text).isNotNull()).select(F.col(item_text).alias("item")).distinct()
    size = items.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    blocks = -(-size // INDEX_BYTES)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        index = ItemIndex(sorted(r.item for r in own.toLocalIterator()))
        docs = docs.where(~_contaminated(index)(text))
    return docs


def _contaminated(index: ItemIndex):
    @F.arrow_udf(BooleanType())
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([index.is_in(t) for t in texts.to_pylist()], pa.bool_())

    return run
