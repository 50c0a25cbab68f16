"""Streaming loads of the visit export.

Deliveries land as parquet files in arrival (``loaded_at``) order.  Each
stream keeps its progress and state in a checkpoint folder, so a stopped job
restarts where it left off; sinks write one folder per micro-batch id with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.

Copies are told by the hash of their row.  A batch is compared with what the
store already holds of the same load days, so a row is neither stored twice nor
lost, however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.calendar import utc_hour_start
from visitflow.functions.numeric import to_number
from visitflow.functions.text import clean_text
from visitflow.sources.exports import EXPORT_COLUMNS, EXPORT_SCHEMA, TOTALS_SCHEMA, row_key

MICRO = 1_000_000.0


def read_deliveries(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _day_folders(spark: SparkSession, store_dir: str, days: list[int | None]) -> list[str]:
    """The store's folders of these load days; a missing day has one, too."""
    names = ",".join("__HIVE_DEFAULT_PARTITION__" if d is None else str(d) for d in days)
    wanted = spark._jvm.org.apache.hadoop.fs.Path(f"{store_dir.rstrip('/')}/batch=*/loaded_day={{{names}}}")
    found = wanted.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(wanted)
    return [f.getPath().toString() for f in found or []]


def _batch_writer(store_dir: str):
    """Append the rows of a batch that no other batch has stored."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.floor(F.unix_micros("loaded_at") / 86_400_000_000)
        rows = (batch.withColumn("row_key", row_key()).withColumn("loaded_day", day)
                .dropDuplicates(["row_key"]))
        # Only the folders of the batch's own days are listed and read, however large the store is.
        days = [r.day for r in batch.select(day.alias("day")).distinct().collect()]
        folders = _day_folders(spark, store_dir, days) if days else []
        if folders:
            stored = (spark.read.schema("row_key string, loaded_day long, batch long").option("basePath", store_dir)
                      .parquet(*folders).where(F.col("batch") != batch_id).drop("batch"))
            # Stored keys grow with the data, so they are never sent through the driver.
            rows = rows.join(stored.hint("merge"), (rows.row_key == stored.row_key)
                             & rows.loaded_day.eqNullSafe(stored.loaded_day), "left_anti")
        # Few files a day: later batches of the same days list them all.
        rows.hint("rebalance", F.col("loaded_day")).write.mode("overwrite").partitionBy("loaded_day").parquet(
            f"{store_dir.rstrip('/')}/batch={batch_id}")
    return write


def run_incremental_load(spark: SparkSession, landing_dir: str, store_dir: str,
                         checkpoint_dir: str, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Append the distinct rows of newly landed files to the session store."""
    stream = read_deliveries(spark, landing_dir, files_per_batch)
    writer = (stream.writeStream.foreachBatch(_batch_writer(store_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(store_dir).select(*EXPORT_COLUMNS)


def hourly_channel_revenue(stream: DataFrame, lateness: str = "60 days") -> DataFrame:
    """Visits, buyers and revenue per (UTC start hour, cleaned channel),
    maintained under an event-time watermark that accepts rows ``lateness``
    behind; exact re-deliveries are dropped first, by the hash of their row, so
    that only the few columns needed are shuffled."""
    rev = to_number(F.from_json("totals", TOTALS_SCHEMA).getField("transactionRevenue"))
    rows = (stream.select(row_key().alias("_row_key"),
                          utc_hour_start(F.col("visit_start_time")).alias("hour"),
                          F.timestamp_seconds("visit_start_time").alias("event_time"),
                          clean_text(F.col("channel_grouping")).alias("channel"),
                          F.coalesce(rev, F.lit(0.0)).alias("_rev"))
            .withWatermark("event_time", lateness)
            .dropDuplicates(["event_time", "_row_key"]))
    return (rows.groupBy(F.window("event_time", "1 hour").alias("_w"), "hour", "channel")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("_rev") > 0).alias("buyers"),
                 (F.sum("_rev") / MICRO).alias("revenue"))
            .drop("_w"))


def run_channel_revenue(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, lateness_days: int = 60,
                        arrival_slack: str | None = None):
    """Emit updated (hour, channel) rows per batch; the latest batch's row of a
    key is its current value (see ``read_channel_revenue``).

    Rows are accepted up to ``lateness_days`` behind the newest event time,
    widened by ``arrival_slack`` when deliveries may be read out of order.
    """
    days = lateness_days + (int(arrival_slack.split()[0]) if arrival_slack else 0)
    agg = hourly_channel_revenue(read_deliveries(spark, landing_dir, files_per_batch),
                                 f"{days} days")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{out_dir.rstrip('/')}/batch={batch_id}"))

    query = (agg.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_channel_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct("visits", "buyers", "revenue"), F.col("batch_id"))
    return (updates.groupBy("hour", "channel").agg(latest.alias("_v"))
            .select("hour", "channel", "_v.visits", "_v.buyers", "_v.revenue"))
