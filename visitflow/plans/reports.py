"""Operational reports over both exports: traffic, delivery quality, top lists.

Exact copies (rows equal in every column) are removed with ``dropDuplicates``
where a report asks for it; that is a shuffle on the full row, partially
de-duplicated per task first.  Distinct visitor counts per day use a
mergeable HLL sketch, revenue quantiles the approximate percentile, both
with partial aggregation, so no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from visitflow.functions.calendar import micros_day
from visitflow.functions.numeric import to_number
from visitflow.functions.text import clean_text
from visitflow.sources.exports import (EXPORT_COLUMNS, HISTORY, TOTALS_SCHEMA, read_export,
                                       read_exports, row_key)

VISITOR = "full_visitor_id"
MICRO = 1_000_000.0


def _totals(field: str):
    return to_number(F.from_json("totals", TOTALS_SCHEMA).getField(field))


def _distinct_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(EXPORT_COLUMNS)


def approx_daily_visitors(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct visitors per shop-local day, estimated with an HLL sketch
    (exact in its list mode for small days), plus the exact row count."""
    df = read_exports(spark, data_dir)
    return df.groupBy("visit_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(VISITOR, lg_k)).alias("visitors"),
        F.count(F.lit(1)).alias("rows"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    df = read_export(spark, data_dir, HISTORY)
    rev = _totals("transactionRevenue")
    buying = df.select(clean_text(F.col("channel_grouping")).alias("channel"),
                       (rev / MICRO).alias("revenue")).where(F.col("revenue") > 0)
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (buying.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("buying_visits"), q.alias("_q"))
            .select("channel", "buying_visits", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def daily_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct_rows(read_exports(spark, data_dir).drop("export"))
    rows = df.select("visit_date", VISITOR,
                     clean_text(F.col("channel_grouping")).alias("channel"),
                     _totals("newVisits").alias("_new"), _totals("bounces").alias("_bounce"),
                     F.coalesce(_totals("transactionRevenue"), F.lit(0.0)).alias("_rev"))
    return (rows.groupBy("visit_date", "channel").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(VISITOR).alias("visitors"),
        F.count_if(F.col("_new") == 1).alias("new_visits"),
        F.count_if(F.col("_bounce") == 1).alias("bounces"),
        (F.sum("_rev") / MICRO).alias("revenue"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("visits")))


def landing_pages(df: DataFrame, top: int = 20) -> DataFrame:
    """Top landing paths by visits; ``df`` has landing_path, bounces, revenue."""
    per_path = df.groupBy("landing_path").agg(
        F.count(F.lit(1)).alias("visits"),
        (F.count_if(F.col("_bounce") == 1) / F.count(F.lit(1))).alias("bounce_share"),
        (F.coalesce(F.sum("_rev"), F.lit(0.0)) / MICRO).alias("revenue"))
    # a top-k report: the ranking window runs over one row per path after a
    # per-task top-k cut, so it never sees more than top x tasks rows
    ranked = per_path.orderBy(F.desc("visits"), F.asc("landing_path")).limit(top)
    w = Window.orderBy(F.desc("visits"), F.asc("landing_path"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "landing_path", "visits", "bounce_share", "revenue")


def top_landing_pages(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    from visitflow.operators.hits import with_first_hit
    # Copies are told by a hash, so that no hit list is shuffled
    rows = with_first_hit(read_export(spark, data_dir, HISTORY)).where(F.col("hit").isNotNull()).select(
        row_key().alias("row"), clean_text(F.col("hit").getField("page").getField("pagePath")).alias("landing_path"),
        _totals("bounces").alias("_bounce"), _totals("transactionRevenue").alias("_rev"))
    return landing_pages(rows.dropDuplicates(["row"]), top)


def late_arrival_report(spark: SparkSession, data_dir: str, late_hours: float = 48.0) -> DataFrame:
    df = read_exports(spark, data_dir)
    lag = (F.unix_micros("loaded_at") / MICRO - F.col("visit_start_time")) / 3600.0
    return (df.select("export", micros_day(F.col("loaded_at")).alias("load_day"), lag.alias("_lag"))
            .groupBy("export", "load_day").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_lag") > late_hours).alias("late_rows"),
                F.max("_lag").alias("max_lag_hours")))


def repeat_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_exports(spark, data_dir)
    per_row = df.groupBy("export", *EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    per_session = per_row.groupBy("export", "session_id").agg(
        F.sum("_k").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return (per_session.groupBy("export").agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_distinct") >= 2).alias("conflicting_sessions"))
        .select("export", "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("copies"),
                "sessions", "conflicting_sessions"))


def visitor_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct_rows(read_exports(spark, data_dir).drop("export"))
    rev = _totals("transactionRevenue")
    return (df.select(VISITOR, "visit_start_time", "visit_number", rev.alias("_rev"))
            .groupBy(VISITOR).agg(
                F.timestamp_seconds(F.min("visit_start_time")).alias("first_visit"),
                F.timestamp_seconds(F.max("visit_start_time")).alias("last_visit"),
                F.count(F.lit(1)).alias("visits"),
                F.count_if(F.col("_rev") > 0).alias("purchases"),
                (F.coalesce(F.sum("_rev"), F.lit(0.0)) / MICRO).alias("revenue"),
                F.max("visit_number").alias("max_visit_number")))


def top_visitors_by_visits(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    df = read_export(spark, data_dir, HISTORY)
    per_visitor = df.select(VISITOR, _totals("hits").alias("_hits")).groupBy(VISITOR).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("_hits") == 1) / F.count(F.lit(1))).alias("one_hit_share"))
    # The grand total is one number; it is computed once and passed as a literal.
    total = df.count()
    ranked = per_visitor.orderBy(F.desc("rows"), F.asc(VISITOR)).limit(top)
    w = Window.orderBy(F.desc("rows"), F.asc(VISITOR))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), VISITOR, "rows",
                         (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"),
                         "one_hit_share")


# Reference SQL (DuckDB) over the raw tables, stating what the reports return.

TOP_VISITORS_BY_VISITS_SQL = """
WITH per AS (
  SELECT full_visitor_id, count(*) AS rows,
         avg(CASE WHEN TRY_CAST(json_extract_string(totals, '$.hits') AS DOUBLE) = 1
                  THEN 1.0 ELSE 0.0 END) AS one_hit_share
  FROM visits GROUP BY full_visitor_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, full_visitor_id) AS INTEGER) AS rank,
       full_visitor_id, rows, rows / (SELECT count(*) FROM visits) AS share, one_hit_share
FROM per ORDER BY rows DESC, full_visitor_id LIMIT 10
"""

VISITOR_REVENUE_HISTORY_SQL = """
WITH rows AS (SELECT * FROM visits UNION SELECT * FROM scoring_visits),
r AS (SELECT full_visitor_id, visit_start_time, visit_number,
             TRY_CAST(json_extract_string(totals, '$.transactionRevenue') AS DOUBLE) AS rev
      FROM rows)
SELECT full_visitor_id,
       make_timestamp(min(visit_start_time) * 1000000) AS first_visit,
       make_timestamp(max(visit_start_time) * 1000000) AS last_visit,
       count(*) AS visits, count(*) FILTER (WHERE rev > 0) AS purchases,
       coalesce(sum(rev), 0) / 1000000.0 AS revenue, max(visit_number) AS max_visit_number
FROM r GROUP BY full_visitor_id
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH rows AS (
  SELECT 'history' AS export, epoch_us(loaded_at) AS lus, visit_start_time FROM visits
  UNION ALL
  SELECT 'scoring', epoch_us(loaded_at), visit_start_time FROM scoring_visits),
r AS (SELECT export, CAST(make_timestamp(lus) AS DATE) AS load_day,
             (lus / 1000000.0 - visit_start_time) / 3600.0 AS lag FROM rows)
SELECT export, load_day, count(*) AS rows, count(*) FILTER (WHERE lag > 48) AS late_rows,
       max(lag) AS max_lag_hours
FROM r GROUP BY export, load_day
"""

REPEAT_DELIVERY_AUDIT_SQL = """
WITH rows AS (
  SELECT 'history' AS export, * FROM visits
  UNION ALL
  SELECT 'scoring' AS export, * FROM scoring_visits),
d AS (SELECT DISTINCT * FROM rows),
per AS (SELECT export, count(*) AS rows, count(DISTINCT session_id) AS sessions
        FROM rows GROUP BY export),
dist AS (SELECT export, count(*) AS distinct_rows FROM d GROUP BY export),
conf AS (SELECT export, count(*) AS conflicting_sessions
         FROM (SELECT export, session_id FROM d GROUP BY export, session_id
               HAVING count(*) >= 2) GROUP BY export)
SELECT per.export, per.rows, dist.distinct_rows, per.rows - dist.distinct_rows AS copies,
       per.sessions, coalesce(conf.conflicting_sessions, 0) AS conflicting_sessions
FROM per JOIN dist USING (export) LEFT JOIN conf USING (export)
"""

DAILY_CHANNEL_SUMMARY_SQL = """
WITH rows AS (SELECT * FROM visits UNION SELECT * FROM scoring_visits),
r AS (SELECT visit_date,
             CASE WHEN channel_grouping IS NULL THEN 'not_available' ELSE replace(replace(
               regexp_replace(lower(regexp_replace(channel_grouping,
                 '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')),
                 '.*(not set|not available|not provided|none).*', 'not_available', 'g'),
               '(', ''), ')', '') END AS channel,
             full_visitor_id,
             TRY_CAST(json_extract_string(totals, '$.newVisits') AS DOUBLE) AS nv,
             TRY_CAST(json_extract_string(totals, '$.bounces') AS DOUBLE) AS b,
             coalesce(TRY_CAST(json_extract_string(totals, '$.transactionRevenue') AS DOUBLE), 0)
               AS rev
      FROM rows)
SELECT visit_date, channel, count(*) AS visits, count(DISTINCT full_visitor_id) AS visitors,
       count(*) FILTER (WHERE nv = 1) AS new_visits, count(*) FILTER (WHERE b = 1) AS bounces,
       sum(rev) / 1000000.0 AS revenue,
       (count(*) FILTER (WHERE b = 1)) / count(*) AS bounce_rate
FROM r GROUP BY visit_date, channel
"""
