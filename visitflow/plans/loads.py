"""Continuous-load jobs over the history export.

The export is first laid out as a landing folder of files in ``loaded_at``
order (one file per load month), which is how deliveries arrive; the streams
then consume that folder a few files per batch.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.session import new_work_path
from visitflow.sources.exports import EXPORT_COLUMNS, HISTORY, read_export
from visitflow.streaming import upsert as U
from visitflow.streaming import visit_stream as VS


# Files of one landing folder may be read in any order, so a stream over a
# replayed landing must tolerate rows up to one folder's span out of order.
ARRIVAL_SLACK = "32 days"


ROWS_PER_FILE = 50_000


def land_by_arrival(df: DataFrame, landing_dir: str, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Replay rows as deliveries: one folder per load month, written oldest
    first (a file stream reads older folders first).  A month is one file, or
    ranges of ``loaded_at`` of about ``rows_per_file`` rows: a stream's batches
    depend on the rows that arrive, not on how a shuffle happens to be cut.
    Only the months and their sizes reach the driver.  Returns the folders in
    arrival order."""
    month = F.date_format(F.col("loaded_at"), "yyyyMM")
    folders = []
    for m, n in df.groupBy(month.alias("m")).agg(F.count(F.lit(1))).orderBy("m").collect():
        path = f"{landing_dir.rstrip('/')}/m{m}"
        (df.where(month == m).repartitionByRange(ceil(n / rows_per_file), "loaded_at")
         .sortWithinPartitions("loaded_at").write.mode("overwrite").parquet(path))
        folders.append(path)
    return folders


def _arrivals(spark, data_dir):
    """A landing folder of the history export replayed in arrival order."""
    df = read_export(spark, data_dir, HISTORY)
    root = new_work_path(spark, "landing")
    land_by_arrival(df, f"{root}/files")
    return root, f"{root}/files/m*"


def incremental_visit_load(spark: SparkSession, data_dir: str, files_per_batch: int = 2) -> DataFrame:
    """Replay the history export as deliveries and load it continuously into a
    de-duplicated session store; returns the store."""
    root, landing = _arrivals(spark, data_dir)
    store, ckpt = f"{root}/store", f"{root}/checkpoint"
    VS.run_incremental_load(spark, landing, store, ckpt, files_per_batch)
    return VS.read_store(spark, store)


def channel_revenue_stream(spark: SparkSession, data_dir: str, files_per_batch: int = 2) -> DataFrame:
    """Replay the history export and maintain hourly channel revenue from the
    stream; returns the current value of every (hour, channel)."""
    root, landing = _arrivals(spark, data_dir)
    out, ckpt = f"{root}/channel_revenue", f"{root}/checkpoint_channel"
    VS.run_channel_revenue(spark, landing, out, ckpt, files_per_batch,
                           arrival_slack=ARRIVAL_SLACK)
    return VS.read_channel_revenue(spark, out)


def session_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history export into the session table in yearly batches of
    delivery time."""
    df = read_export(spark, data_dir, HISTORY)
    table = new_work_path(spark, "session_table")
    years = [r[0] for r in df.select(F.year("loaded_at").alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        U.apply_batch(df.where(F.year("loaded_at") == y), table, str(y))
    return U.current_table(spark, table)
