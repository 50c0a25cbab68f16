"""Per-visit numeric session values and per-visitor session aggregates.

Input is the typed session table of ``sources.exports.typed_sessions``
restricted to feature windows (one row per (split, visit)).  All per-split
scalars (mean page views, last day, medians) are computed by a grouped
aggregate over at most one row per split and joined back as a broadcast of
that tiny table, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.calendar import DAY_SECONDS, prediction_anchor, utc_day
from visitflow.functions.numeric import gap_mean, nan_to_null, ratio
from visitflow.operators.ordered import first_by, last_by, sequence
from visitflow.operators.ranking import group_medians

VISITOR = "full_visitor_id"
# Visits of a visitor are ordered by start, then session id, then delivery
# time; the hash of the small columns only separates rows that tie on all three.
ORDER = ["visit_start_time", "session_id", "loaded_at", "row_tiebreak"]

_RAW_CONTENT = ["visit_id", "visit_number", "visit_date", "channel_grouping"]


def tiebreak(df: DataFrame) -> Column:
    cols = [c for c in _RAW_CONTENT if c in df.columns]
    return F.xxhash64(*[F.col(c) for c in cols]) if cols else F.lit(0).cast("long")


def cast_and_fill(typed: DataFrame) -> DataFrame:
    """Numeric per-visit values with the project's default fills.

    revenue, bounces, new_visits and ad_page: absent = 0;  is_true_direct:
    1 when true else 0;  is_video_ad: 0 only when false (absent counts as 1).
    """
    keep = [F.col(c) for c in typed.columns if c != "hits"]
    return typed.select(
        *keep,
        F.coalesce(F.col("totals_transaction_revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("totals_bounces"), F.lit(0.0)).alias("bounces"),
        F.coalesce(F.col("totals_new_visits"), F.lit(0.0)).alias("new_visits"),
        F.when(F.col("ts_is_true_direct"), 1.0).otherwise(0.0).alias("is_true_direct"),
        F.when(F.col("ts_ad_is_video_ad") == F.lit(False), 0.0).otherwise(1.0).alias("is_video_ad"),
        F.coalesce(F.col("ts_ad_page"), F.lit(0.0)).alias("ad_page"),
        F.when(F.col("device_is_mobile"), 1.0)
        .when(F.col("device_is_mobile") == F.lit(False), 0.0).alias("is_mobile"),
        F.col("totals_hits").alias("hits"),
        F.col("totals_pageviews").alias("pageviews_raw"),
        F.col("totals_time_on_site").alias("time_on_site"),
        F.col("totals_transactions").alias("transactions"),
        F.col("visit_number").cast("double").alias("visit_number_d"),
        utc_day(F.col("visit_start_time")).alias("day"),
        tiebreak(typed).alias("row_tiebreak"),
    )


def per_split(rows: DataFrame, *aggs: Column) -> DataFrame:
    """Join per-split scalars (one row per split, broadcast) back to rows."""
    scalars = rows.groupBy("split").agg(*aggs)
    return rows.join(F.broadcast(scalars), "split", "left")


def fill_pageviews(rows: DataFrame) -> DataFrame:
    """pageviews = own value, else the split's mean page views."""
    out = per_split(rows, F.avg("pageviews_raw").alias("_pv_mean"))
    return out.withColumn("pageviews", F.coalesce("pageviews_raw", "_pv_mean")).drop("_pv_mean")


def with_anchor(rows: DataFrame) -> DataFrame:
    """anchor = split's last UTC day + 15 days + 1 month; days_since_pred."""
    out = per_split(rows, F.max("day").alias("_last_day"))
    return (out.withColumn("anchor", prediction_anchor(F.col("_last_day")))
            .withColumn("days_since_pred", F.datediff("anchor", "day"))
            .drop("_last_day"))


def with_page_ratios(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("hits_per_page", ratio(F.col("hits"), F.col("pageviews")))
            .withColumn("avg_time_per_page", ratio(F.col("time_on_site"), F.col("pageviews"))))


GAP_CARRY = ["visit_start_time", "hits", "pageviews"]


def with_gaps(rows: DataFrame, extra_carry=(), extra=None) -> DataFrame:
    """rn, days since the previous visit and hits / page-view ratios to it.

    ``extra_carry`` adds more previous-row values to the same pass and
    ``extra`` (a function of the sequenced frame) derives columns from them.
    """
    seq = sequence(rows, ["split", VISITOR], ORDER, GAP_CARRY + list(extra_carry))
    if extra is not None:
        seq = extra(seq)
    first = F.col("rn") == 1
    return (seq
            .withColumn("days_since_last",
                        F.when(first, 0.0).otherwise(
                            (F.col("visit_start_time") - F.col("prev_visit_start_time"))
                            / float(DAY_SECONDS)))
            .withColumn("hits_prev_ratio",
                        F.when(first, 0.0).otherwise(ratio(F.col("hits"), F.col("prev_hits"))))
            .withColumn("pageviews_prev_ratio",
                        F.when(first, 0.0).otherwise(
                            ratio(F.col("pageviews"), F.col("prev_pageviews"))))
            .drop("prev_visit_start_time", "prev_hits", "prev_pageviews"))


def session_rows(window_rows: DataFrame) -> DataFrame:
    """All per-visit derived values of feature-window rows."""
    return with_gaps(with_page_ratios(with_anchor(fill_pageviews(window_rows))))


def pop_std_multi(x: Column) -> Column:
    """Population deviation over non-missing values, NULL unless > 1 of them."""
    return F.when(F.count(x) > 1, nan_to_null(F.stddev_pop(x)))


def samp_std(x: Column) -> Column:
    return nan_to_null(F.stddev_samp(x))


def gap_std(x: Column, n: Column) -> Column:
    """Population deviation over all rows but the visitor's first."""
    return F.when(n > 1, nan_to_null(F.stddev_pop(F.when(F.col("rn") > 1, x))))


def visitor_numeric_aggs() -> list[Column]:
    """The per-visitor numeric aggregates (one pass, partial-aggregated)."""
    c = F.col
    n = F.count(F.lit(1))
    out = [
        n.alias("total_visits"),
        F.max("visit_number_d").alias("visit_number_max"),
        F.avg("bounces").alias("bounce_ratio"),
        F.max("transactions").alias("transactions_max"),
        F.avg("transactions").alias("transactions_mean"),
        F.max("hits").alias("hits_max"),
        F.avg("hits").alias("hits_mean"),
        F.max("new_visits").alias("include_first_visit"),
        F.avg("new_visits").alias("new_visits_mean"),
        F.avg("is_true_direct").alias("is_true_direct_mean"),
        F.avg("is_video_ad").alias("is_video_ad_mean"),
        F.max("pageviews").alias("pageviews_max"),
        F.avg("pageviews").alias("pageviews_mean"),
        samp_std(c("pageviews")).alias("pageviews_std"),
        F.avg("time_on_site").alias("time_on_site_mean"),
        F.max("time_on_site").alias("time_on_site_max"),
        pop_std_multi(c("time_on_site")).alias("time_on_site_std"),
        nan_to_null(F.avg("avg_time_per_page")).alias("avg_time_per_page_mean"),
        F.max("avg_time_per_page").alias("avg_time_per_page_max"),
        pop_std_multi(c("avg_time_per_page")).alias("avg_time_per_page_std"),
        F.max("revenue").alias("revenue_max"),
        (F.count_if(c("revenue") > 0) / n).alias("has_rev_ratio"),
        F.avg("revenue").alias("revenue_mean"),
        F.max("ad_page").alias("ad_page_max"),
        F.avg("ad_page").alias("ad_page_mean"),
        pop_std_multi(c("ad_page")).alias("ad_page_std"),
    ]
    for name, alias in (("days_since_last", "days_since_last"),
                        ("hits_prev_ratio", "hits_prev_ratio"),
                        ("pageviews_prev_ratio", "pageviews_prev_ratio")):
        out += [F.max(name).alias(f"{alias}_max"),
                gap_mean(c(name), n).alias(f"{alias}_gap_mean"),
                gap_std(c(name), n).alias(f"{alias}_gap_std")]
    out += [
        F.max("hits_per_page").alias("hits_per_page_max"),
        nan_to_null(F.avg("hits_per_page")).alias("hits_per_page_mean"),
        samp_std(c("hits_per_page")).alias("hits_per_page_std"),
        F.min("days_since_pred").alias("days_since_pred_min"),
        F.max("days_since_pred").alias("days_since_pred_max"),
    ]
    return out


def revenue_conditional_aggs() -> list[Column]:
    """Buying vs non-buying visits, and timing of first and last purchase."""
    c = F.col
    buy = c("revenue") > 0
    none = c("revenue") == 0
    return [
        ratio(F.avg(F.when(none, c("hits"))), F.avg(F.when(buy, c("hits")))).alias("hits_rev_ratio"),
        ratio(F.avg(F.when(none, c("pageviews"))),
              F.avg(F.when(buy, c("pageviews")))).alias("pageview_rev_ratio"),
        last_by(F.when(buy, c("days_since_pred")).cast("double"), ORDER).alias("last_rev_days_diff"),
        first_by(F.when(buy, c("days_since_pred")).cast("double"), ORDER).alias("first_rev_days_diff"),
        F.avg(F.when(buy, c("days_since_last"))).alias("avg_days_between_revs"),
    ]


def visitor_session_numeric(rows: DataFrame, with_label: bool = True, fill: bool = True) -> DataFrame:
    """One row per (split, visitor): numeric + revenue-conditional aggregates,
    then visitor-level fills (median page views, mean hits per page) per split
    unless ``fill`` is off.
    """
    aggs = visitor_numeric_aggs() + revenue_conditional_aggs()
    if with_label:
        aggs.append(F.max("label").alias("label"))
    feats = rows.groupBy("split", VISITOR).agg(*aggs)
    if not fill:
        return feats
    medians = group_medians(feats, ["split"], ["pageviews_max", "pageviews_mean"]).toDF(
        "split", "_m_pv_max", "_m_pv_mean")
    scalars = feats.groupBy("split").agg(
        nan_to_null(F.avg("hits_per_page_max")).alias("_a_hpp_max"),
        nan_to_null(F.avg("hits_per_page_mean")).alias("_a_hpp_mean"))
    filled = feats.join(F.broadcast(scalars), "split", "left").join(F.broadcast(medians), "split", "left")
    return (filled
            .withColumn("pageviews_max", F.coalesce("pageviews_max", "_m_pv_max"))
            .withColumn("pageviews_mean", F.coalesce("pageviews_mean", "_m_pv_mean"))
            .withColumn("hits_per_page_max", F.coalesce("hits_per_page_max", "_a_hpp_max"))
            .withColumn("hits_per_page_mean", F.coalesce("hits_per_page_mean", "_a_hpp_mean"))
            .drop("_m_pv_max", "_m_pv_mean", "_a_hpp_max", "_a_hpp_mean"))
