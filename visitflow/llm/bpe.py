"""Byte-level BPE encoding and decoding of whole documents.

Encoding explodes documents into pre-tokens with their positions, brings equal
pre-tokens together so that each distinct one is encoded once, joins the token
ids back and reassembles every document by position.  Decoding joins the ids
with the table of token bytes.

To keep the shuffles small, pre-tokens travel as chunks: one row holds the
pre-tokens that a block of documents has in one hash bucket, with the positions
of each.  A very frequent pre-token is therefore one entry per block, whatever
the number of its occurrences, and no task sees more than its share of it.

The input should be a stored table: a block is named after the partition it was
read from, so a task that runs again must see the same rows.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
BLOCK_CHARS = 14_000_000
"""Documents are put in blocks of about this many characters."""
CACHED_WORDS = 500_000
"""Pre-tokens that one task remembers before it starts its dictionary anew."""
_SEPARATOR = b"\xff"  # never occurs in UTF-8
_LEVEL = 9  # of compression


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to id from a rank file (base64 token, blank, id per line).

    Without a path, ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(numbers: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), _LEVEL)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of documents in blocks of about BLOCK_CHARS characters."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            keys.append(key.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARS:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _explode(pattern: str, buckets: int, schema: pa.Schema):
    """Documents to chunks of pre-tokens with positions, and one row per block
    with the ids of its documents and their numbers of pre-tokens."""
    def run(batches):
        split = regex.compile(pattern).findall
        partition = TaskContext.get().partitionId()
        for n, (keys, texts) in enumerate(_blocks(batches)):
            block, numbers, sizes, sequence = f"{partition}-{n}", {}, [], []
            for text in texts:
                found = split(text)
                sizes.append(len(found))
                sequence.append(np.array([numbers.setdefault(w, len(numbers)) for w in found],
                                         np.uint32))
            texts.clear()  # the list itself is still held by its maker
            yield pa.RecordBatch.from_pylist(
                [{"block": block, "bucket": n % buckets, "keys": keys, "sizes": sizes}], schema)
            words = [w.encode() for w in numbers]
            bucket = np.array([zlib.crc32(w) % buckets for w in words], np.int64)
            by_bucket = np.argsort(bucket, kind="stable")
            renumbered = np.empty(len(words), np.uint32)
            renumbered[by_bucket] = np.arange(len(words), dtype=np.uint32)
            sequence = renumbered[np.concatenate(sequence)]
            positions = np.argsort(sequence, kind="stable").astype(np.uint32)
            counts = np.bincount(sequence, minlength=len(words))
            ends = np.cumsum(counts)
            del numbers, sequence
            cuts = np.flatnonzero(np.diff(bucket[by_bucket], prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = positions[ends[a] - counts[a]:ends[b - 1]]
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "bucket": int(bucket[by_bucket[a]]),
                    "words": zstandard.compress(
                        _SEPARATOR.join([words[i] for i in by_bucket[a:b]]), _LEVEL),
                    "counts": _pack(counts[a:b]),
                    "positions": _pack(np.diff(own, prepend=np.uint32(0)))}], schema)
    return run


def _encode_words(ranks: dict[bytes, int], schema: pa.Schema):
    """Replace the pre-tokens of every chunk by their token ids."""
    def run(batches):
        core = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})._core_bpe
        known: dict[bytes, bytes] = {}  # ids as four bytes each, a third of a list's size
        for batch in batches:
            for row in batch.to_pylist():
                packed = row.pop("words")
                if packed is not None:
                    if len(known) > CACHED_WORDS:
                        known.clear()
                    ids = []
                    for word in zstandard.decompress(packed).split(_SEPARATOR):
                        if word not in known:
                            known[word] = array("I", core.encode_single_piece(word)).tobytes()
                        ids.append(known[word])
                    row["id_counts"] = _pack(np.array([len(x) // 4 for x in ids]))
                    row["ids"] = _pack(np.frombuffer(b"".join(ids), np.uint32))
                yield pa.RecordBatch.from_pylist([row], schema)
    return run


def _reassemble(schema: pa.Schema):
    """The chunks of one block to one row of token ids per document."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        documents = next(r for r in rows if r["keys"] is not None)
        chunks = [r for r in rows if r["ids"] is not None]
        starts = np.concatenate([[0], np.cumsum(documents["sizes"], dtype=np.int64)])
        word_at, first, length, ids = np.empty(starts[-1], np.int32), [], [], []
        n_words = n_ids = 0
        for chunk in chunks:
            counts, sizes = _unpack(chunk["counts"]), _unpack(chunk["id_counts"]).astype(np.int32)
            positions = np.cumsum(_unpack(chunk["positions"]), dtype=np.uint32)
            word_at[positions] = np.repeat(np.arange(n_words, n_words + len(counts), dtype=np.int32),
                                           counts)
            ids.append(_unpack(chunk["ids"]).astype(np.int32))
            first.append(n_ids + np.cumsum(sizes, dtype=np.int32) - sizes)
            length.append(sizes)
            n_words, n_ids = n_words + len(counts), n_ids + len(ids[-1])
        if not chunks:
            flat, ends = np.empty(0, np.int32), np.zeros(1, np.int32)
        else:
            first, length = np.concatenate(first), np.concatenate(length)
            ends = np.cumsum(np.append(np.int32(0), length[word_at]), dtype=np.int32)
            shift = np.repeat(first[word_at] - ends[:-1], length[word_at])
            shift += np.arange(ends[-1], dtype=np.int32)
            flat = np.concatenate(ids)[shift]
        lists = pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), pa.array(flat))
        return pa.Table.from_arrays([pa.array(documents["keys"], schema.field(0).type), lists],
                                    schema=schema)
    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document: ``key`` and ``ids`` (array of int).

    One row comes out for each row that goes in, also where keys are repeated
    or NULL.  A NULL or empty text has no ids.  Other columns are not read.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = [("block", pa.string()), ("bucket", pa.int32()),
              ("keys", pa.list_(to_arrow_type(kind))), ("sizes", pa.list_(pa.int32())),
              ("counts", pa.binary()), ("positions", pa.binary())]
    shared_sql = (f"block string, bucket int, keys array<{kind.simpleString()}>, "
                  "sizes array<int>, counts binary, positions binary")
    chunks = docs.select(key, text).mapInArrow(
        _explode(pattern, buckets, pa.schema([*shared, ("words", pa.binary())])),
        f"{shared_sql}, words binary")
    encoded = chunks.repartition("bucket").mapInArrow(
        _encode_words(ranks, pa.schema([*shared, ("id_counts", pa.binary()), ("ids", pa.binary())])),
        f"{shared_sql}, id_counts binary, ids binary")
    out = pa.schema([(key, to_arrow_type(kind)), ("ids", pa.list_(pa.int32()))])
    return encoded.groupBy("block").applyInArrow(
        _reassemble(out), f"`{key}` {kind.simpleString()}, ids array<int>")


def _token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def _cut(data: pa.Buffer, ends: np.ndarray, lists: pa.Array) -> pa.Array:
    """``data`` cut at ``ends`` without a copy of it; NULL where ``lists`` are."""
    whole = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), data])
    return pc.if_else(lists.is_valid(), whole, pa.scalar(None, pa.binary())) if lists.null_count else whole


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids",
           into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of each row stand for.

    The token table has a fixed size (that of the vocabulary), so every task
    holds it whole.  NULL ids decode to NULL; an id outside the table is an
    error.  A column that is already called ``into`` is replaced.
    """
    table = _token_bytes(ranks)

    @F.arrow_udf(BinaryType())
    def to_bytes(lists: pa.Array) -> pa.Array:
        found = table.take(lists.flatten())
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
        offsets = np.frombuffer(found.buffers()[1], np.int32)[found.offset:][:len(found) + 1]
        data = found.buffers()[2]
        return _cut(found.buffers()[2], offsets[ends], lists)

    return encoded.withColumn(into, to_bytes(F.col(ids)))


@F.arrow_udf(BinaryType())
def ids_as_bytes(lists: pa.Array) -> pa.Array:
    """Token ids as little-endian unsigned 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
    return _cut(pa.py_buffer(lists.flatten().to_numpy().astype("<i4", copy=False)), 4 * ends, lists)
