"""Telling rows apart when ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(key: str, text: str) -> Column:
    """A row's id and the hash of its text; rows that agree in both are the same document."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z, everything else as it is; NULL as empty."""
    return F.translate(F.coalesce(text, F.lit("")), *LETTERS)


def same_row(a: str, b: str) -> Column:
    """Whether two row keys are equal, also where ids are NULL."""
    return ((F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))
            & F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")))
