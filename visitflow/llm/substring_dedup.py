"""Removal of repeated byte strings with suffix arrays.

A byte goes if it lies in a string of LENGTH bytes that also starts in an
earlier document.  Equal strings pick equal anchors: of all runs of ANCHOR bytes
in a string, the one with the least hash.  So only places with the same anchor
can match.  Where all that surrounds an anchor is the same in an earlier
document, it is repeated as a whole.  Where it differs, the different
surroundings are put next to each other.  Those that also share half of what a
string has beside its anchor, on one side of it, have their suffixes sorted; equal
strings are then neighbours.

Suffixes are sorted by linear grouping (Baier, "Linear-time suffix sorting",
2016): first into groups with the same Lyndon prefix, from the largest group
down, then within all groups in one sweep.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.lookup import freeze

LENGTH = 50
ANCHOR = 16
SIDE = (LENGTH - ANCHOR) // 2
"""Bytes that every string has left or right of its anchor, or more."""
BLOCK_BYTES = 500_000
"""Texts are searched for anchors together up to about this size."""
SORTED_BYTES = 50_000
"""Surroundings are sorted together up to about this size; those of one anchor always are."""
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes in lexicographic order."""
    n = len(text)
    symbols = sorted(set(text))
    number = {c: g for g, c in enumerate(symbols)}
    group = [number[c] for c in text]
    lists: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        lists[g].append(i)
    below, above = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    prefix, smaller, descending = [1] * n, list(range(n)), []

    def group_above(old: int) -> int:
        """A new group, next after ``old`` in order."""
        new, upper = len(lists), above[old]
        lists.append([])
        below.append(old)
        above.append(upper)
        if upper < new:
            below[upper] = new
        above[old] = new
        return new

    current = len(symbols) - 1
    while current >= 0:
        own = [i for i in lists[current] if group[i] == current]
        if own:
            descending.append(own)
            for i in own:
                smaller[i] = i - 1
            follows: dict[int, int] = {}
            for i in own:  # the nearest position before i whose suffix is smaller
                j = i - 1
                while j >= 0 and (k := smaller[j]) != j:
                    if k >= 0:
                        smaller[j] = smaller[k]
                    j = k
                if j >= 0:
                    follows[j] = follows.get(j, 0) + 1
            size = prefix[own[0]]
            if len(follows) == 1:
                (p, times), = follows.items()
                group[p] = new = group_above(group[p])
                lists[new].append(p)
                prefix[p] += times * size
            else:
                for times in sorted(set(follows.values()), reverse=True):
                    moved: dict[int, int] = {}
                    for p, found in follows.items():
                        if found == times:
                            old = group[p]
                            if old not in moved:
                                moved[old] = group_above(old)
                            group[p] = moved[old]
                            lists[moved[old]].append(p)
                            prefix[p] += times * size
        current = below[current]
    free, at = {}, 0
    for own in reversed(descending):
        free[group[own[0]]] = at
        at += len(own)
    ends = np.arange(n) + np.array(prefix, int)
    waiting = np.argsort(ends, kind="stable").tolist()  # what comes into order after the suffix at its end
    cuts = np.searchsorted(ends[waiting], np.arange(n + 2)).tolist()
    order = [0] * n
    for place in range(-1, n):
        end = n if place < 0 else order[place]
        for i in waiting[cuts[end]:cuts[end + 1]]:
            own_group = group[i]
            order[free[own_group]] = i
            free[own_group] += 1
    return order


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * _MIX
    return value ^ (value >> np.uint64(32))


def anchors(data: np.ndarray, first: np.ndarray, sizes: np.ndarray, power: np.ndarray, inverse: np.ndarray):
    """Hash of each anchor, hash of its surroundings, their start and size, and
    where in them the anchor stands.

    The surroundings are all strings of LENGTH bytes that pick this anchor.
    ``data`` holds texts that start at ``first``; no string leaves its text.
    """
    n = len(data) - LENGTH + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[:len(data)], dtype=np.uint64)])
    runs = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(data) - ANCHOR + 1])
    least, span, width = (runs & _HIGH) | np.arange(len(runs), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    picked = (least & ~_HIGH).astype(np.int64)
    for end in first + sizes:
        picked[max(end - LENGTH + 1, 0):end] = -1
    starts = np.flatnonzero(np.diff(picked, prepend=-2))
    ends = np.append(starts[1:], n) + LENGTH - 1
    inside = picked[starts] >= 0
    starts, ends = starts[inside], ends[inside]
    offsets = picked[starts] - starts
    around = _mixed((sums[ends] - sums[starts]) * inverse[starts] + offsets.astype(np.uint64))
    return runs[picked[starts]], around, starts, ends - starts, offsets


def _find_anchors(batches):
    power = inverse = np.ones(1, np.uint64)

    def found(rows):
        nonlocal power, inverse
        data = np.frombuffer(b"".join(text for *_, text in rows), np.uint8)
        if len(power) < len(data):
            power, inverse = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), b)]), dtype=np.uint64)
                              for b in (_BASE, _INVERSE))
        sizes = np.array([len(text) for *_, text in rows])
        first = np.cumsum(sizes) - sizes
        anchor, around, starts, spans, offsets = anchors(data, first, sizes, power, inverse)
        row = np.searchsorted(first, starts, "right") - 1
        ids, hashes = (np.array([r[i] for r in rows], np.int64)[row] for i in (0, 1))
        return pa.RecordBatch.from_pydict({
            "id": ids, "text_hash": hashes, "anchor": anchor.view(np.int64), "around": around.view(np.int64),
            "place": ((starts - first[row]) * 64 + offsets) * 128 + spans})

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2).cast(pa.binary()).to_pylist()):
            if len(row[2]) >= LENGTH:
                rows.append(row)
                size += len(row[2])
            if size >= BLOCK_BYTES:
                yield found(rows)
                rows, size = [], 0
    if rows:
        yield found(rows)


def _keep_shared(batches):
    """Anchors, sorted with their surroundings and ids, to those that matter.

    ``repeated`` places have the surroundings of an earlier document.  Of the
    others, those stay whose anchor another document has, and which isn't always
    surrounded alike.  Rows wait until that is known; these are of one document.
    """
    anchor = around = first = None
    ids, arounds, waiting = (0, 0), (0, 0), []
    for batch in batches:
        if not batch.num_rows:
            continue
        own, a, r = (np.asarray(batch.column(n)) for n in ("id", "anchor", "around"))
        new = np.diff(a, prepend=a[:1]) != 0
        new[0] = a[0] != anchor
        other = new | (np.diff(r, prepend=r[:1]) != 0)
        other[0] |= r[0] != around
        run = np.maximum.accumulate(np.where(other, np.arange(len(a)), -1))
        firsts = np.where(run < 0, own[0] if first is None else first, own[run])
        cuts = np.flatnonzero(new)
        if not new[0]:
            cuts = np.append(0, cuts)
        low, high = np.minimum.reduceat(own, cuts), np.maximum.reduceat(own, cuts)
        near, far = np.minimum.reduceat(r, cuts), np.maximum.reduceat(r, cuts)
        if not new[0]:
            low[0], high[0] = min(low[0], ids[0]), max(high[0], ids[1])
            near[0], far[0] = min(near[0], arounds[0]), max(far[0], arounds[1])
        matters = (low != high) & (near != far)
        repeated = own > firsts
        stays = repeated | np.repeat(matters, np.diff(np.append(cuts, len(a))))
        batch = batch.drop_columns("around").append_column("repeated", pa.array(repeated))
        if not new[0] and matters[0]:
            yield from waiting
        if new[0] or matters[0] or len(cuts) > 1:
            waiting = []
        yield batch.filter(pa.array(stays))
        if not matters[-1]:
            last = batch.slice(int(cuts[-1]))
            waiting.append(last.filter(pa.array(~repeated[cuts[-1]:])))
        anchor, around, first = a[-1], r[-1], firsts[-1]
        ids, arounds = (low[-1], high[-1]), (near[-1], far[-1])


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the LENGTH symbols from each position on; 0 where fewer are left."""
    power, inverse = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), b)]), dtype=np.uint64)
                      for b in (_BASE, _INVERSE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + 1).astype(np.uint64) * power[:-1], dtype=np.uint64)])
    n = max(len(data) - LENGTH + 1, 0)
    hashes = np.zeros(len(data), np.uint64)
    hashes[:n] = _mixed((sums[LENGTH:] - sums[:n]) * inverse[:n])
    return hashes


def _joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces as symbols with a 0 after each, where each starts, and their sizes with the 0."""
    text = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.int16) + 1
    sizes = np.array([len(p) + 1 for p in pieces])
    first = np.cumsum(sizes) - sizes
    text[first + sizes - 1] = 0
    return text, first, sizes


def _room(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Symbols from each position to the end of its piece."""
    return np.repeat(first + sizes - 1, sizes) - np.arange(int(sizes.sum()))


def _least_ids(ids: np.ndarray, pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece and start in it, the smallest id of the pieces with that string.

    Suffixes with a string in common are neighbours in the suffix array.
    """
    data, first, sizes = _joined(pieces)
    order = np.array(suffix_array(data.tolist()))
    order = order[_room(first, sizes)[order] >= LENGTH]
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    new = np.concatenate([[True], (windows[order[1:]] != windows[order[:-1]]).any(axis=1)])
    least = np.zeros(len(data), np.int64)
    least[order] = np.minimum.reduceat(np.repeat(ids, sizes)[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return [least[a:a + n - LENGTH] for a, n in zip(first, sizes)]


def repeated_starts(ids: list[int], pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, where strings start that a piece with a smaller id has too.

    Hashes tell which parts of the pieces can be repeated.  Each different part
    is sorted once, however many pieces have it.
    """
    data, first, sizes = _joined(pieces)
    own = np.repeat(np.array(ids, np.int64), sizes)
    valid = np.flatnonzero(_room(first, sizes) >= LENGTH)
    found: list[list[np.ndarray]] = [[] for _ in pieces]
    if len(valid):
        hashes = _rolling_hashes(data)[valid]
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        ordered = own[valid[order]]
        differs = np.minimum.reduceat(ordered, starts) != np.maximum.reduceat(ordered, starts)
        shared = np.zeros(len(data) + 1, np.int8)
        shared[valid[order]] = np.repeat(differs, np.diff(np.append(starts, len(order))))
        edges = np.flatnonzero(np.diff(shared, prepend=0))
        parts: dict[bytes, list[tuple[int, int]]] = {}
        for a, b, piece in zip(edges[::2], edges[1::2], np.searchsorted(first, edges[::2], "right") - 1):
            at = int(a - first[piece])
            parts.setdefault(pieces[piece][at:at + int(b - a) + LENGTH - 1], []).append((int(piece), at))
        if parts:
            owners = np.array([min(ids[piece] for piece, _ in places) for places in parts.values()], np.int64)
            for least, places in zip(_least_ids(owners, list(parts)), parts.values()):
                for piece, at in places:
                    found[piece].append(np.flatnonzero(least < ids[piece]) + at)
    return [np.sort(np.concatenate(f)) if f else np.empty(0, np.int64) for f in found]


def comparable(rows: list[dict]) -> list[dict]:
    """Surroundings of one anchor that can have a string in common with those of
    another document: SIDE bytes on one side of the anchor are equal."""
    owners: dict[tuple[bool, bytes], int | None] = {}
    sides = []
    for row in rows:
        at, piece = row["offset"], row["piece"]
        own = [(True, piece[at:at + ANCHOR + SIDE])]
        if at >= SIDE:
            own.append((False, piece[at - SIDE:at + ANCHOR]))
        for side in own:
            if owners.setdefault(side, row["id"]) != row["id"]:
                owners[side] = None
        sides.append(own)
    return [row for row, own in zip(rows, sides) if any(owners[side] is None for side in own)]


def _sort_surroundings(batches):
    """Surroundings, sorted by anchor, to the repeated stretches of their documents."""
    def repeated(rows):
        out = []
        for row, starts in zip(rows, repeated_starts([r["id"] for r in rows], [r["piece"] for r in rows])):
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
                out.append({"id": row["id"], "text_hash": row["text_hash"],
                            "start": row["start"] + int(run[0]), "size": len(run) + LENGTH - 1})
        return pa.RecordBatch.from_pylist(out, pa.schema([(n, pa.int64()) for n in ("id", "text_hash", "start", "size")]))

    rows, size = [], 0
    for _, group in groupby((r for b in batches for r in b.to_pylist()), lambda r: r["anchor"]):
        group = comparable(list(group))
        rows += group
        size += sum(len(r["piece"]) for r in group)
        if size >= SORTED_BYTES:
            yield repeated(rows)
            rows, size = [], 0
    if rows:
        yield repeated(rows)


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """What both joins read of the documents; being the same, it is shuffled once."""
    return docs.select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))


def _same_text():
    return (F.col("text_hash") == F.col("at.text_hash")) & F.col("id").eqNullSafe(F.col("at.id"))


def repeated_stretches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``at`` (id and text hash) and ``stretches`` (start and size in bytes; they may overlap) of
    documents with strings that a document with a smaller ``key`` has too."""
    own = _rows(docs, key, text)
    found = own.where("id is not null and text is not null").mapInArrow(
        _find_anchors, "id long, text_hash long, anchor long, around long, place long")
    shared = freeze(found.repartition("anchor").sortWithinPartitions("anchor", "around", "id").mapInArrow(
        _keep_shared, "id long, text_hash long, anchor long, place long, repeated boolean"), "shared-anchors")
    place = [F.shiftright("place", 13).alias("start"), (F.col("place") % 128).alias("size")]
    offset = (F.shiftright("place", 7) % 64).alias("offset")
    whole = shared.where("repeated").select("id", "text_hash", *place)
    open_places = (shared.where("not repeated").select(F.struct("id", "text_hash").alias("at"), "anchor", *place, offset)
                   .groupBy("at").agg(F.collect_list(F.struct("anchor", "start", "size", "offset")).alias("places")))
    parts = (own.join(open_places, _same_text()).select("id", "text_hash", "text", F.explode("places").alias("p"))
             .select("id", "text_hash", "p.anchor", "p.start", "p.offset", F.substring(
                 F.col("text").cast("binary"), (F.col("p.start") + 1).cast("int"), F.col("p.size").cast("int")).alias("piece")))
    partly = parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_surroundings, "id long, text_hash long, start long, size long")
    return (whole.unionByName(partly).groupBy(F.struct("id", "text_hash").alias("at"))
            .agg(F.collect_set(F.struct("start", "size")).alias("stretches")))


def _cut(key: str):
    def run(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            found = batch.column(2)
            places = found.flatten()
            starts, ends = (np.asarray(places.field(i)) for i in (0, 1))
            ends = starts + ends
            counts = np.asarray(found.value_lengths().fill_null(0))
            last = np.cumsum(counts)
            for text, a, b in zip(batch.column(1).to_pylist(), last - counts, last):
                data = np.frombuffer((text or "").encode(), np.uint8)
                n = len(data) + 1
                gone = np.cumsum(np.bincount(starts[a:b], minlength=n) - np.bincount(ends[a:b], minlength=n))[:-1] > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64())], [key, "kept", "n_removed", "n_spans"])
    return run


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` (a long), ``kept`` (the bytes that remain), ``n_removed`` and
    ``n_spans`` (removed runs) of every row.

    Strings are judged on the input, and never reach over the end of a
    document.  A NULL text is empty.  Rows without a key neither lose bytes nor
    cost others any; rows with equal key and text fare alike.
    """
    rows = _rows(docs, key, text).join(repeated_stretches(docs, key, text), _same_text(), "left")
    return rows.select(F.col("id").alias(key), "text", "stretches").mapInArrow(
        _cut(key), f"`{key}` long, kept binary, n_removed long, n_spans long")
