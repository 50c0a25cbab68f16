"""Near duplicates by SimHash fingerprints.

Fingerprints within a few bits of each other are found with pivot distance
tables.  Each fingerprint carries its Hamming distances to fixed reference
fingerprints; by the triangle inequality two fingerprints can only be close if
all these distances are, so most pairs are discarded by their largest
difference and only the survivors are compared bit by bit.

Tables are compared within buckets of fingerprints that agree in half of their
bit blocks, which close pairs always do somewhere.  Large buckets are cut into
tiles, and every pair of tiles is a task of its own.  Only links that join
something new leave a bucket, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components
from visitflow.operators.lookup import freeze

SEED = 42
PIVOTS = [xxhash.xxh64_intdigest(str(i)) for i in range(16)]
"""The reference fingerprints."""
TILE = 2048
"""Fingerprints of a large bucket that are compared at once with as many others."""
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words.

    Words are separated by ASCII white space, A-Z count as a-z, repeated
    shingles count as often as they occur, and a text of fewer words is one
    shingle.  A bit is set if it is in more than half of the shingles' hashes.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view("<i8"))], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def _agreeing_blocks(bits: int) -> list[int]:
    """Masks such that fingerprints within ``bits`` bits agree under one of them.

    The fingerprint is cut into twice as many blocks as bits may differ; at
    least half of the blocks are then equal.
    """
    edges = np.linspace(0, 64, 2 * bits + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, bits)] or [(1 << 64) - 1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _spanning_links(bits: int):
    """Links that connect what is within ``bits`` bits in one group of tables."""
    def run(group: pa.Table) -> pa.Table:
        own = group.column("fingerprint").to_numpy()
        table = np.array(group.column("distances").to_pylist(), np.int8)
        left, links = np.arange(len(own)), []
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                i = reached.pop()
                near = np.abs(table[left] - table[i]).max(axis=1) <= bits
                near[near] = np.bitwise_count((own[left[near]] ^ own[i]).view(np.uint64)) <= bits
                links += [(own[i], own[j]) for j in left[near]]
                reached += left[near].tolist()
                left = left[~near]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return run


def close_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all values of ``fingerprint`` that
    differ in at most ``bits`` bits, directly or through others such."""
    distances = F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(p))))
                          .cast("tinyint") for p in PIVOTS])
    masks = F.array(*[F.lit(_signed(m)) for m in _agreeing_blocks(bits)])
    rows = (prints.select("fingerprint").distinct()
            .select("fingerprint", F.posexplode(masks).alias("band", "mask"))
            .select("fingerprint", "band", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")))
    shared = (rows.groupBy("band", "bits").count().where("count > 1")
              .withColumn("tiles", F.ceil(F.col("count") / TILE).cast("int")))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (rows.join(shared, ["band", "bits"])
            .select("band", "bits", "fingerprint", tile.alias("tile"), other.alias("other"))
            .select("band", "bits", F.least("tile", "other").alias("t"),
                    F.greatest("tile", "other").alias("u"), "fingerprint",
                    distances.alias("distances"))
            .groupBy("band", "bits", "t", "u")
            .applyInArrow(_spanning_links(bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the least key that can be reached over links, the own
    one included.  Texts without words have fingerprint 0 and are linked like
    any other.  Rows without a key take part; if no row of a component has a
    key, its id is NULL.  Equal rows each get a row.  Other columns are not read.
    """
    prints = freeze(fingerprints(docs, shingle, key, text), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    roots = connected_components(close_links(prints, bits))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with only the document of the least ``doc_id`` of each group of
    near duplicates.

    Rows that share their ``doc_id`` and text count once.  Of a group without
    any ``doc_id``, every different text stays.
    """
    found = near_duplicates(docs, shingle, bits)
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy(F.col("doc_id").alias("kept_id")).agg((F.count(F.lit(1)) > 1).alias("repeated")))
    rows = docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")))
    return rows.where("not repeated").select("row.*").union(
        rows.where("repeated").select("row.*").dropDuplicates(["doc_id", "text"]))
