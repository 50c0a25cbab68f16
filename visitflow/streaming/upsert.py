"""Session table with one current row per session id, merged batch by batch.

Each applied batch is reduced to one partial row per session id (its row
count and its winning row) and written to its own folder named by the
batch id with overwrite; the current table aggregates the partials.  Applying
a batch again replaces its partial, so re-runs change nothing, and the
result does not depend on how deliveries are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPSERT_COLUMNS = ["session_id", "full_visitor_id", "visit_id", "visit_number",
                  "visit_start_time", "visit_date", "totals", "hits", "loaded_at"]

# Winner among deliveries of one session: latest loaded_at, then later
# start, then greater totals text.
_RANK = ["loaded_at", "visit_start_time", "totals"]


def _winner(cols):
    return F.max_by(F.struct(*[F.col(c) for c in cols]),
                    F.struct(*[F.col(c) for c in _RANK]))


def batch_partial(batch: DataFrame) -> DataFrame:
    """One row per session id of a batch: its deliveries and winning row."""
    return batch.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        _winner([c for c in UPSERT_COLUMNS if c != "session_id"]).alias("row"))


def apply_batch(batch: DataFrame, table_dir: str, batch_id: str) -> None:
    (batch_partial(batch).write.mode("overwrite")
     .parquet(f"{table_dir.rstrip('/')}/batch={batch_id}"))


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    parts = spark.read.parquet(table_dir)
    rank = F.struct(*[F.col("row").getField(c) for c in _RANK])
    best = F.max_by(F.col("row"), rank)
    merged = parts.groupBy("session_id").agg(F.sum("deliveries").alias("deliveries"),
                                             best.alias("row"))
    return merged.select("session_id", *[F.col("row").getField(c).alias(c)
                                         for c in UPSERT_COLUMNS if c != "session_id"],
                         "deliveries")
