"""Row position and previous-row values within a key, ordered in time.

A plain window partitioned by the key would put every row of a hot key (a
crawler holding a large share of all visits) into one task.  Here the window
is partitioned by (key, time bucket) instead, so a hot key spreads over many
tasks.  Each bucket is then summarised (row count and last row), a second,
small window over the bucket summaries gives every bucket its row offset and
the last row of the preceding bucket, and a join on (key, bucket) - whose big
side is already partitioned on those columns - stitches the buckets
together.  The result equals a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             carry: Sequence[str], time_col: str = "visit_start_time",
             bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``rn`` (1-based position within ``keys`` by ``order``) and
    ``prev_<c>`` (value of ``c`` on the preceding row, NULL on the first) for
    every ``c`` in ``carry``.  ``order`` must start with ``time_col``.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    part = [*keys, "_bucket"]
    # Dealt out by all columns: a shuffle on the keys alone, left by a join before
    # this, would also do for the window, and keep a hot key in one task.
    d = df.withColumn("_bucket", F.floor(F.col(time_col) / bucket_seconds)).repartition(*part)
    w = Window.partitionBy(*part).orderBy(*order)
    d = d.select("*", F.row_number().over(w).alias("_rb"),
                 *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    last = F.max_by(F.struct(*[F.col(c) for c in carry] or [F.lit(0).alias("_")]),
                    F.struct(*[F.col(c) for c in order]))
    summary = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(
        *part,
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_last").over(wb).alias("_prev"))
    out = d.join(summary, part)
    prev = [F.when(F.col("_rb") == 1, F.col("_prev").getField(c))
            .otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carry]
    rn = (F.col("_offset") + F.col("_rb")).cast("int").alias("rn")
    return out.select(*[F.col(c) for c in df.columns], rn, *prev)


def first_by(value: Column | str, order: Sequence[str], skip_null: bool = True) -> Column:
    """Aggregate: value of the first row by ``order`` (NULLs skipped).

    ``min_by`` is a partial aggregate, so this is safe on hot keys.
    """
    v = F.col(value) if isinstance(value, str) else value
    ordk = F.struct(*[F.col(c) for c in order])
    if skip_null:
        return F.min_by(v, F.when(v.isNotNull(), ordk))
    return F.min_by(v, ordk)


def last_by(value: Column | str, order: Sequence[str], skip_null: bool = True) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    ordk = F.struct(*[F.col(c) for c in order])
    if skip_null:
        return F.max_by(v, F.when(v.isNotNull(), ordk))
    return F.max_by(v, ordk)
