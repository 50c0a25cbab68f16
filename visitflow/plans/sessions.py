"""Window and visitor-level session jobs (history export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.calendar import utc_day, utc_hour, weekday_text
from visitflow.operators import sessions as S
from visitflow.operators.lookup import freeze
from visitflow.operators.ranking import group_medians
from visitflow.operators.windows import window_labels, feature_rows
from visitflow.plans.common import labelled_window_rows, numeric_export, windows_for
from visitflow.sources.exports import HISTORY, read_export

VISITOR = "full_visitor_id"


def training_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit in each feature window, with the visitor's window label."""
    rows = labelled_window_rows(spark, data_dir)
    return rows.select("split", "session_id", VISITOR, "visit_start_time", "revenue", "label")


def visitor_window_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per (split, visitor with feature rows)."""
    base = numeric_export(spark, data_dir)
    visitors = feature_rows(base.select(VISITOR, "visit_start_time")).select("split", VISITOR).distinct()
    labels = window_labels(base, F.col("revenue"))
    return (visitors.join(labels, ["split", VISITOR], "left")
            .select("split", VISITOR, F.coalesce("label", F.lit(0.0)).alias("label")))


def _window(spark, data_dir, split):
    return labelled_window_rows(spark, data_dir, split)


def pageviews_mean_fill(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = S.fill_pageviews(_window(spark, data_dir, split))
    return rows.select("session_id", VISITOR, "pageviews")


def visitor_median_fill(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = _window(spark, data_dir, split)
    feats = freeze(rows.groupBy("split", VISITOR).agg(F.max("pageviews_raw").alias("pageviews_max"),
                                                      F.avg("pageviews_raw").alias("pageviews_mean")))
    med = group_medians(feats, ["split"], ["pageviews_max", "pageviews_mean"]).toDF("split", "_mx", "_mm")
    return (feats.join(F.broadcast(med), "split", "left")
            .select(VISITOR, F.coalesce("pageviews_max", "_mx").alias("pageviews_max"),
                    F.coalesce("pageviews_mean", "_mm").alias("pageviews_mean")))


def session_gaps(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = S.with_gaps(S.fill_pageviews(_window(spark, data_dir, split)))
    return rows.select("session_id", VISITOR, "visit_start_time", "rn", "days_since_last",
                       "hits_prev_ratio", "pageviews_prev_ratio")


def first_last_visit(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = _window(spark, data_dir, split)
    return rows.groupBy(VISITOR).agg(
        F.timestamp_seconds(F.min("visit_start_time")).alias("first_visit"),
        F.timestamp_seconds(F.max("visit_start_time")).alias("last_visit"),
        F.count(F.lit(1)).alias("visits"))


def days_to_anchor(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = S.with_anchor(_window(spark, data_dir, split))
    return rows.select("session_id", VISITOR, "anchor", "days_since_pred")


def page_ratios(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = S.with_page_ratios(S.fill_pageviews(_window(spark, data_dir, split)))
    return rows.select("session_id", "hits_per_page", "avg_time_per_page")


def visitor_core_stats(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = S.with_gaps(S.fill_pageviews(_window(spark, data_dir, split)))
    c = F.col
    n = F.count(F.lit(1))
    return rows.groupBy(VISITOR).agg(
        n.alias("total_visits"),
        F.max("visit_number_d").alias("visit_number_max"),
        F.avg("bounces").alias("bounce_ratio"),
        F.max("hits").alias("hits_max"),
        F.avg("hits").alias("hits_mean"),
        F.avg("pageviews").alias("pageviews_mean"),
        S.samp_std(c("pageviews")).alias("pageviews_std"),
        S.pop_std_multi(c("time_on_site")).alias("time_on_site_std"),
        F.max("revenue").alias("revenue_max"),
        (F.count_if(c("revenue") > 0) / n).alias("has_rev_ratio"),
        F.max("days_since_last").alias("days_since_last_max"),
        S.gap_mean(c("days_since_last"), n).alias("gap_mean"),
        S.gap_std(c("days_since_last"), n).alias("gap_std"),
        F.max("label").alias("label"))


def revenue_conditional_stats(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = S.session_rows(_window(spark, data_dir, split))
    return rows.groupBy(VISITOR).agg(*S.revenue_conditional_aggs())


def visit_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_export(spark, data_dir, HISTORY)
    day = utc_day(F.col("visit_start_time"))
    return df.select("session_id", F.timestamp_seconds("visit_start_time").alias("visit_time"),
                     F.dayofmonth(day).alias("visit_day"),
                     weekday_text(day).alias("visit_day_of_week"),
                     utc_hour(F.col("visit_start_time")).alias("visit_hour"))


# Reference SQL (DuckDB): UTC calendar parts of each visit start.
VISIT_TIME_PARTS_SQL = """
SELECT session_id, make_timestamp(visit_start_time * 1000000) AS visit_time,
       CAST(day(make_timestamp(visit_start_time * 1000000)) AS INTEGER) AS visit_day,
       CAST(isodow(make_timestamp(visit_start_time * 1000000)) - 1 AS VARCHAR) AS visit_day_of_week,
       CAST(hour(make_timestamp(visit_start_time * 1000000)) AS INTEGER) AS visit_hour
FROM visits
"""


# Reference SQL (DuckDB) for the window jobs.  Feature and label ranges of
# the three windows, both ends inclusive, on the UTC date of the visit start.
WINDOW_ROWS_SQL = """
WITH w(split, x0, x1, l0, l1) AS (VALUES
  ('train', DATE '2016-08-02', DATE '2017-01-17', DATE '2017-03-02', DATE '2017-05-02'),
  ('val',   DATE '2016-12-02', DATE '2017-05-17', DATE '2017-07-02', DATE '2017-09-02'),
  ('test',  DATE '2017-05-01', DATE '2017-10-16', DATE '2017-12-01', DATE '2018-02-01')),
v AS (SELECT session_id, full_visitor_id, visit_start_time,
             CAST(make_timestamp(visit_start_time * 1000000) AS DATE) AS day,
             coalesce(TRY_CAST(json_extract_string(totals, '$.transactionRevenue') AS DOUBLE), 0)
               AS revenue,
             TRY_CAST(json_extract_string(totals, '$.hits') AS DOUBLE) AS hits,
             TRY_CAST(json_extract_string(totals, '$.pageviews') AS DOUBLE) AS pageviews_raw,
             TRY_CAST(json_extract_string(totals, '$.timeOnSite') AS DOUBLE) AS time_on_site,
             coalesce(TRY_CAST(json_extract_string(totals, '$.bounces') AS DOUBLE), 0) AS bounces,
             visit_number, loaded_at, device
      FROM visits),
lab AS (SELECT w.split, v.full_visitor_id, ln(1 + sum(v.revenue)) AS label
        FROM w JOIN v ON v.day BETWEEN w.l0 AND w.l1 GROUP BY w.split, v.full_visitor_id)
SELECT w.split, v.session_id, v.full_visitor_id, v.visit_start_time, v.revenue,
       coalesce(lab.label, 0) AS label, v.day, v.hits, v.pageviews_raw, v.time_on_site,
       v.bounces, v.visit_number, v.loaded_at, v.device
FROM w JOIN v ON v.day BETWEEN w.x0 AND w.x1
LEFT JOIN lab ON lab.split = w.split AND lab.full_visitor_id = v.full_visitor_id
"""

TRAINING_WINDOW_SPLIT_SQL = f"""
SELECT split, session_id, full_visitor_id, visit_start_time, revenue, label
FROM ({WINDOW_ROWS_SQL})
"""

VISITOR_WINDOW_LABEL_SQL = f"""
SELECT DISTINCT split, full_visitor_id, label FROM ({WINDOW_ROWS_SQL})
"""

FIRST_LAST_VISIT_SQL = f"""
SELECT full_visitor_id, make_timestamp(min(visit_start_time) * 1000000) AS first_visit,
       make_timestamp(max(visit_start_time) * 1000000) AS last_visit, count(*) AS visits
FROM ({WINDOW_ROWS_SQL}) WHERE split = 'train' GROUP BY full_visitor_id
"""

DAYS_TO_ANCHOR_SQL = f"""
WITH r AS (SELECT * FROM ({WINDOW_ROWS_SQL}) WHERE split = 'train'),
a AS (SELECT *, (SELECT CAST(max(day) + INTERVAL 15 DAY + INTERVAL 1 MONTH AS DATE) FROM r)
             AS anchor FROM r)
SELECT session_id, full_visitor_id, anchor, CAST(anchor - day AS INTEGER) AS days_since_pred
FROM a
"""


# Ratio with the project's rule for a zero or missing denominator.
_RATIO_SQL = """CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL
     WHEN {b} = 0 THEN CASE WHEN {a} > 0 THEN CAST('Infinity' AS DOUBLE)
                            WHEN {a} < 0 THEN CAST('-Infinity' AS DOUBLE) END
     ELSE {a} / {b} END"""

SESSION_GAPS_SQL = f"""
WITH r AS (SELECT * FROM ({WINDOW_ROWS_SQL}) WHERE split = 'train'),
f AS (SELECT *, coalesce(pageviews_raw, avg(pageviews_raw) OVER ()) AS pageviews FROM r),
s AS (SELECT *, row_number() OVER w AS rn, lag(visit_start_time) OVER w AS pt,
             lag(hits) OVER w AS ph, lag(pageviews) OVER w AS pp
      FROM f
      WINDOW w AS (PARTITION BY full_visitor_id ORDER BY visit_start_time, session_id, loaded_at))
SELECT session_id, full_visitor_id, visit_start_time, CAST(rn AS INTEGER) AS rn,
       CASE WHEN rn = 1 THEN 0.0 ELSE (visit_start_time - pt) / 86400.0 END AS days_since_last,
       CASE WHEN rn = 1 THEN 0.0 ELSE {_RATIO_SQL.format(a="hits", b="ph")} END AS hits_prev_ratio,
       CASE WHEN rn = 1 THEN 0.0 ELSE {_RATIO_SQL.format(a="pageviews", b="pp")} END
         AS pageviews_prev_ratio
FROM s
"""

PAGE_RATIOS_SQL = f"""
WITH r AS (SELECT * FROM ({WINDOW_ROWS_SQL}) WHERE split = 'train'),
f AS (SELECT *, coalesce(pageviews_raw, avg(pageviews_raw) OVER ()) AS pageviews FROM r)
SELECT session_id, {_RATIO_SQL.format(a="hits", b="pageviews")} AS hits_per_page,
       {_RATIO_SQL.format(a="time_on_site", b="pageviews")} AS avg_time_per_page
FROM f
"""

VISITOR_CORE_STATS_SQL = f"""
WITH r AS (SELECT * FROM ({WINDOW_ROWS_SQL}) WHERE split = 'train'),
f AS (SELECT *, coalesce(pageviews_raw, avg(pageviews_raw) OVER ()) AS pageviews FROM r),
s AS (SELECT *, row_number() OVER w AS rn, lag(visit_start_time) OVER w AS pt
      FROM f
      WINDOW w AS (PARTITION BY full_visitor_id ORDER BY visit_start_time, session_id, loaded_at)),
g AS (SELECT *, CASE WHEN rn = 1 THEN 0.0 ELSE (visit_start_time - pt) / 86400.0 END AS days
      FROM s)
SELECT full_visitor_id, count(*) AS total_visits,
       CAST(max(visit_number) AS DOUBLE) AS visit_number_max, avg(bounces) AS bounce_ratio,
       max(hits) AS hits_max, avg(hits) AS hits_mean, avg(pageviews) AS pageviews_mean,
       stddev_samp(pageviews) AS pageviews_std,
       CASE WHEN count(time_on_site) > 1 THEN stddev_pop(time_on_site) END AS time_on_site_std,
       max(revenue) AS revenue_max,
       count(*) FILTER (WHERE revenue > 0) / count(*) AS has_rev_ratio,
       max(days) AS days_since_last_max,
       CASE WHEN count(*) > 1 THEN sum(days) / (count(*) - 1) END AS gap_mean,
       CASE WHEN count(*) > 1 THEN stddev_pop(days) FILTER (WHERE rn > 1) END AS gap_std,
       max(label) AS label
FROM g GROUP BY full_visitor_id
"""

REVENUE_CONDITIONAL_STATS_SQL = f"""
WITH r AS (SELECT * FROM ({WINDOW_ROWS_SQL}) WHERE split = 'train'),
f AS (SELECT *, coalesce(pageviews_raw, avg(pageviews_raw) OVER ()) AS pageviews,
             CAST(CAST(max(day) OVER () + INTERVAL 15 DAY + INTERVAL 1 MONTH AS DATE) - day
                  AS DOUBLE) AS dsp
      FROM r),
s AS (SELECT *, row_number() OVER w AS rn, lag(visit_start_time) OVER w AS pt
      FROM f
      WINDOW w AS (PARTITION BY full_visitor_id ORDER BY visit_start_time, session_id, loaded_at)),
g AS (SELECT *, CASE WHEN rn = 1 THEN 0.0 ELSE (visit_start_time - pt) / 86400.0 END AS days
      FROM s),
a AS (SELECT full_visitor_id,
             avg(hits) FILTER (WHERE revenue = 0) AS h0, avg(hits) FILTER (WHERE revenue > 0) AS h1,
             avg(pageviews) FILTER (WHERE revenue = 0) AS p0,
             avg(pageviews) FILTER (WHERE revenue > 0) AS p1,
             last(dsp ORDER BY visit_start_time, session_id, loaded_at)
               FILTER (WHERE revenue > 0) AS last_rev_days_diff,
             first(dsp ORDER BY visit_start_time, session_id, loaded_at)
               FILTER (WHERE revenue > 0) AS first_rev_days_diff,
             avg(days) FILTER (WHERE revenue > 0) AS avg_days_between_revs
      FROM g GROUP BY full_visitor_id)
SELECT full_visitor_id, {_RATIO_SQL.format(a="h0", b="h1")} AS hits_rev_ratio,
       {_RATIO_SQL.format(a="p0", b="p1")} AS pageview_rev_ratio,
       last_rev_days_diff, first_rev_days_diff, avg_days_between_revs
FROM a
"""

PAGEVIEWS_MEAN_FILL_SQL = f"""
SELECT session_id, full_visitor_id, coalesce(pageviews_raw, avg(pageviews_raw) OVER ()) AS pageviews
FROM ({WINDOW_ROWS_SQL}) WHERE split = 'train'
"""
