"""Reports on visitors, channels, products and category drift, over both exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.functions.calendar import utc_day
from visitflow.functions.numeric import to_number
from visitflow.functions.text import clean_text
from visitflow.operators import vocabulary as V
from visitflow.operators.windows import feature_rows
from visitflow.plans.categories import _CLEAN_SQL, categorised_rows, session_vocabulary
from visitflow.plans.common import typed_export, windows_for
from visitflow.sources.exports import SCORING, TOTALS_SCHEMA, read_exports, row_key
from visitflow.sources.literal import literal_to_json

VISITOR = "full_visitor_id"
MICRO = 1_000_000.0
DIRECT = "direct"


def _distinct_visits(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """``row`` (a content key) and ``columns`` of both exports; rows that are equal
    in every column of the export come once."""
    return read_exports(spark, data_dir).select(row_key().alias("row"), *columns).dropDuplicates(["row"])


def _revenue() -> Column:
    value = to_number(F.from_json("totals", TOTALS_SCHEMA).getField("transactionRevenue"))
    return (F.coalesce(value, F.lit(0.0)) / MICRO).alias("revenue")


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first visit, how many visitors come back in each later month
    and how much they spend."""
    month = F.trunc(utc_day(F.col("visit_start_time")), "month").alias("month")
    active = (_distinct_visits(spark, data_dir, VISITOR, month, _revenue())
              .groupBy(VISITOR, "month").agg(F.sum("revenue").alias("revenue"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy(VISITOR))))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    size = F.max(F.when(F.col("months_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_month"))
    return (active.groupBy("cohort_month", later.cast("int").alias("months_later"))
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum("revenue").alias("revenue"))
            .withColumn("cohort_size", size)
            .select("cohort_month", "months_later", "cohort_size", "visitors",
                    (F.col("visitors") / F.col("cohort_size")).alias("retention"), "revenue"))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by the channel of the purchase visit, and by the last channel
    other than direct that had brought the visitor by then.

    The last channel is looked up within a day first and then over the days
    before, so a visitor with very many visits is not one task's work.
    """
    visits = _distinct_visits(spark, data_dir, VISITOR, "visit_start_time", _revenue(),
                              clean_text(F.col("channel_grouping")).alias("channel"))
    is_direct, buys = F.col("channel") == DIRECT, F.col("revenue") > 0
    moments = (visits.where(~is_direct | buys)
               .groupBy(VISITOR, utc_day(F.col("visit_start_time")).alias("day"), "visit_start_time").agg(
                   F.max(F.when(~is_direct, F.col("channel"))).alias("brought"),
                   F.count_if(is_direct & buys).alias("purchases"),
                   F.sum(F.when(is_direct, F.col("revenue")).otherwise(0.0)).alias("revenue")))
    same_day = Window.partitionBy(VISITOR, "day").orderBy("visit_start_time")
    days_before = Window.partitionBy(VISITOR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (moments.groupBy(VISITOR, "day")
               .agg(F.max_by("brought", F.when(F.col("brought").isNotNull(), F.col("visit_start_time"))).alias("brought"))
               .select(VISITOR, "day", F.last("brought", ignorenulls=True).over(days_before).alias("earlier")))
    credited = (moments.withColumn("brought", F.last("brought", ignorenulls=True).over(same_day))
                .where("purchases > 0").join(earlier, [VISITOR, "day"])
                .select(F.coalesce("brought", "earlier", F.lit(DIRECT)).alias("channel"), F.lit(0).alias("own"),
                        F.lit(0.0).alias("own_revenue"), "purchases", "revenue"))
    own = visits.where(buys).select(
        "channel", F.lit(1).alias("own"), F.col("revenue").alias("own_revenue"),
        F.when(is_direct, 0).otherwise(1).alias("purchases"),
        F.when(is_direct, 0.0).otherwise(F.col("revenue")).alias("revenue"))
    return own.unionByName(credited).groupBy("channel").agg(
        F.sum("own").alias("own_purchases"), F.sum("own_revenue").alias("own_revenue"),
        F.sum("purchases").alias("credited_purchases"), F.sum("revenue").alias("credited_revenue"))


_PRODUCT_HITS = ("array<struct<eCommerceAction: struct<action_type: string>, "
                 "product: array<struct<productSKU: string, v2ProductName: string, productPrice: string>>>>")
#: What the shop's action types 1 to 6 mean, in their order.
PRODUCT_ACTIONS = ["clicks", "detail_views", "cart_adds", "cart_removals", "checkouts", "purchases"]


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how often it was listed, clicked, viewed, put in the cart and
    bought, over all hits of all visits."""
    visits = _distinct_visits(spark, data_dir, "hits").where("hits is not null and hits != '[]'")
    listed = (visits.select("row", F.explode(F.from_json(literal_to_json("hits"), _PRODUCT_HITS)).alias("hit"))
              .select("row", to_number(F.col("hit.eCommerceAction.action_type")).alias("action"),
                      F.explode("hit.product").alias("product"))
              .select("row", "action", F.col("product.productSKU").alias("product_sku"),
                      F.col("product.v2ProductName").alias("product_name"),
                      to_number(F.col("product.productPrice")).alias("price"))
              .where("product_sku is not null"))
    actions = [F.count_if(F.col("action") == i).alias(name) for i, name in enumerate(PRODUCT_ACTIONS, 1)]
    per_visit = listed.groupBy("product_sku", "row").agg(
        F.max("product_name").alias("product_name"), F.count(F.lit(1)).alias("listed"), *actions,
        F.sum("price").alias("price"), F.count("price").alias("priced"))
    return per_visit.groupBy("product_sku").agg(
        F.max("product_name").alias("product_name"), F.count(F.lit(1)).alias("visits"),
        *[F.sum(c).alias(c) for c in ("listed", *PRODUCT_ACTIONS)],
        F.try_divide(F.sum("price"), F.sum("priced") * MICRO).alias("mean_price"))


def category_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category column, how far the scoring export has moved from the training
    window: values that training lacks, the share of visits outside of the
    vocabulary, and the total variation distance between both."""
    columns = V.SESSION_ENCODED
    train = categorised_rows(feature_rows(typed_export(spark, data_dir), windows_for("train")))
    scoring = categorised_rows(typed_export(spark, data_dir, SCORING))
    sides = [V.unpivot_values(rows, columns).select("column_name", "value", F.lit(a).alias("train"), F.lit(b).alias("scoring"))
             for rows, a, b in ((train, 1, 0), (scoring, 0, 1))]
    counts = sides[0].union(sides[1]).groupBy("column_name", "value").agg(
        F.sum("train").alias("train"), F.sum("scoring").alias("scoring"))
    totals = counts.groupBy("column_name").agg(F.sum("train").alias("all_train"), F.sum("scoring").alias("all_scoring"))
    known = session_vocabulary(train).select("column_name", "value", F.lit(True).alias("known"))
    share = lambda side: F.try_divide(F.col(side), F.col(f"all_{side}"))
    found = (counts.join(known, ["column_name", "value"], "left").join(totals, "column_name").groupBy("column_name").agg(
        F.count_if((F.col("train") == 0) & (F.col("scoring") > 0)).alias("new_values"),
        F.sum(F.when(F.col("known"), 0.0 * share("scoring")).otherwise(share("scoring"))).alias("outside_share"),
        (F.sum(F.abs(share("train") - share("scoring"))) / 2).alias("shift")))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("new_values", F.lit(0)).alias("new_values"), "outside_share", "shift")


# Reference SQL (DuckDB) over the raw tables.

_VISITS_SQL = f"""
SELECT full_visitor_id, visit_start_time, {_CLEAN_SQL.format(x="channel_grouping")} AS channel,
       coalesce(TRY_CAST(json_extract_string(totals, '$.transactionRevenue') AS DOUBLE), 0) / 1000000 AS revenue
FROM (SELECT * FROM visits UNION SELECT * FROM scoring_visits)"""

VISITOR_RETENTION_COHORTS_SQL = f"""
WITH v AS (SELECT full_visitor_id, revenue,
                  CAST(date_trunc('month', make_timestamp(visit_start_time * 1000000)) AS DATE) AS month
           FROM ({_VISITS_SQL})),
c AS (SELECT full_visitor_id, min(month) AS cohort_month FROM v GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       any_value(cohort_size) AS cohort_size, count(DISTINCT full_visitor_id) AS visitors,
       count(DISTINCT full_visitor_id) / any_value(cohort_size) AS retention, sum(revenue) AS revenue
FROM v JOIN c USING (full_visitor_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH v AS ({_VISITS_SQL}),
p AS (SELECT channel AS own, revenue, CASE WHEN channel <> 'direct' THEN channel ELSE coalesce(
        (SELECT max(struct_pack(t := o.visit_start_time, c := o.channel)).c FROM v o
         WHERE o.full_visitor_id = v.full_visitor_id AND o.channel <> 'direct'
           AND o.visit_start_time <= v.visit_start_time), 'direct') END AS credited
      FROM v WHERE revenue > 0),
e AS (SELECT own AS channel, 1 AS a, revenue AS b, 0 AS c, 0.0 AS d FROM p
      UNION ALL SELECT credited, 0, 0.0, 1, revenue FROM p)
SELECT channel, CAST(sum(a) AS BIGINT) AS own_purchases, sum(b) AS own_revenue,
       CAST(sum(c) AS BIGINT) AS credited_purchases, sum(d) AS credited_revenue
FROM e GROUP BY channel
"""
