"""First-hit feature jobs (history export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import categories as C
from visitflow.operators import vocabulary as V
from visitflow.operators.hits import (product_list_features, sentinel_repair, visitor_hit_numeric,
                                      with_first_hit, with_hit_prev_ratios)
from visitflow.operators.lookup import freeze
from visitflow.operators.sessions import ORDER, cast_and_fill
from visitflow.plans.common import labelled_window_rows, windows_for
from visitflow.operators.windows import attach_label, feature_rows, window_labels
from visitflow.sources.exports import HISTORY, read_export, read_table, typed_sessions

VISITOR = "full_visitor_id"


def hit_rows(typed: DataFrame) -> DataFrame:
    """Typed session rows with every first-hit value the hit features use."""
    with_hit = with_first_hit(typed)
    numeric = cast_and_fill(with_hit)
    h = F.col("hit")
    return numeric.select(
        *[F.col(c) for c in numeric.columns if c not in ("hit_number",)],
        *[c for c in sentinel_repair(h)],
        *product_list_features(h),
        F.col("hit").getField("hour").try_cast("double").alias("hit_hour"),
        F.when(F.lower(h.getField("isEntrance")) == "true", 1.0)
        .when(F.lower(h.getField("isEntrance")) == "false", 0.0).alias("hit_is_entrance"),
        F.when(F.lower(h.getField("isExit")) == "true", 1.0)
        .when(F.lower(h.getField("isExit")) == "false", 0.0).alias("hit_is_exit"),
        F.when(F.lower(h.getField("promotionActionInfo").getField("promoIsView")) == "true", 1.0)
        .when(F.lower(h.getField("promotionActionInfo").getField("promoIsView")) == "false", 0.0)
        .alias("hit_promo_is_view"),
        F.when(F.lower(h.getField("promotionActionInfo").getField("promoIsClick")) == "true", 1.0)
        .when(F.lower(h.getField("promotionActionInfo").getField("promoIsClick")) == "false", 0.0)
        .alias("hit_promo_is_click"),
        *C.cleaned_hit_categories(),
    )


def hit_window_rows(spark: SparkSession, data_dir: str, split: str | None = "train",
                    typed: DataFrame | None = None) -> DataFrame:
    base = hit_rows(typed if typed is not None else typed_sessions(read_export(spark, data_dir, HISTORY)))
    wins = windows_for(split)
    labels = window_labels(base, F.col("revenue"), wins)
    return attach_label(feature_rows(base, wins), labels)


def stored_hit_rows(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Window rows with typed first-hit columns, stored once: what reads them more than
    once doesn't decode the hit lists again."""
    return freeze(hit_window_rows(spark, data_dir, split).drop("hits", "hit", "custom_dimensions", "dimensions"),
                  "hit-rows")


def product_list_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_first_hit(read_export(spark, data_dir, HISTORY))
    return rows.select("session_id", *product_list_features(F.col("hit")))


def hit_prev_ratios(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = with_hit_prev_ratios(stored_hit_rows(spark, data_dir, split))
    return rows.select("session_id", VISITOR, "hit_number_ratio", "product_len_ratio",
                       "max_price_ratio")


HIT_AGGREGATE_COLUMNS = [
    "screen_depth_max", "views1_max", "hit_number_mean", "hit_number_max", "hit_number_min",
    "hour_mean", "hour_max", "is_entrance_mean", "promo_is_view_mean", "product_len_mean",
    "product_len_max", "mean_price_mean", "max_price_max", "promotion_len_mean",
    "hit_number_ratio_mean", "hit_number_ratio_max", "product_len_ratio_mean",
    "product_len_ratio_max", "max_price_ratio_mean", "max_price_ratio_max",
]


def hit_aggregates(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows = with_hit_prev_ratios(stored_hit_rows(spark, data_dir, split))
    return visitor_hit_numeric(rows).select(VISITOR, *HIT_AGGREGATE_COLUMNS)


def hit_vocabulary(train_rows: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Hit vocabularies with codes (overrides applied), mean and frequency."""
    vocab = freeze(V.learn_vocabulary(train_rows, V.HIT_VOCAB))
    collapsed = V.collapse(train_rows, V.HIT_ENCODED, vocab)
    first = V.first_values(collapsed, V.HIT_ENCODED, ORDER)
    enc = V.category_encodings(first, V.HIT_ENCODED, vocab)
    if overrides is not None:
        enc = V.apply_overrides(enc, overrides, "hits")
    return enc


def hit_category_encode(spark: SparkSession, data_dir: str, column: str = "page_hostname",
                        split: str = "train") -> DataFrame:
    train = stored_hit_rows(spark, data_dir, "train")
    spec = [s for s in V.HIT_VOCAB if s.column == column]
    vocab = freeze(V.learn_vocabulary(train, spec))
    collapsed = V.collapse(train, [column], vocab)
    first = V.first_values(collapsed, [column], ORDER)
    enc = V.category_encodings(first, [column], vocab)
    enc = freeze(V.apply_overrides(enc, read_table(spark, data_dir, "value_overrides"), "hits"))
    rows = train if split == "train" else stored_hit_rows(spark, data_dir, split)
    # the first row's value as it is (NULL kept), then collapsed and encoded
    first_rows = rows.groupBy(VISITOR).agg(
        F.min_by(F.col(column), F.struct(*[F.col(c) for c in ORDER])).alias(column))
    coded = V.encode(first_rows, [column], enc)
    return coded.select(VISITOR, F.col(f"{column}_code").alias("code"),
                        F.col(f"{column}_mean").alias("mean"), F.col(f"{column}_freq").alias("freq"))


def revenue_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-hit rows left-joined to every visit row with the same visitor and
    start; repeated keys fan out on both sides (k rows give k*k)."""
    left = read_export(spark, data_dir, HISTORY).select("session_id", VISITOR, "visit_start_time")
    right = cast_and_fill(typed_sessions(read_export(spark, data_dir, HISTORY))).select(
        VISITOR, "visit_start_time", "revenue")
    return left.join(right, [VISITOR, "visit_start_time"], "left").select(
        "session_id", VISITOR, "visit_start_time", "revenue")
