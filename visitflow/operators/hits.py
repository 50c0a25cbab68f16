"""First-hit values of each visit and the per-visitor hit features.

The staged first-hit table keeps the decoded first hit as a struct (``hit``)
next to its element count; the projections below derive typed values,
product-list statistics with higher-order functions (no Python), sentinel
repairs, ratios to the previous visit and visitor aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.numeric import gap_mean, nan_to_null, ratio, to_flag, to_number
from visitflow.functions.text import is_missing_like
from visitflow.operators.ordered import sequence
from visitflow.sources.literal import (DIMENSIONS_SCHEMA, PRODUCT_SCHEMA, decode_literal_list, literal_list_head,
                                      read_first_hit)

VISITOR = "full_visitor_id"

PRODUCT_FIELDS = ["productPrice", "productListPosition", "v2ProductCategory"]
PRODUCTS_TYPE = T.ArrayType(T.StructType(
    [T.StructField(f, T.StringType()) for f in PRODUCT_FIELDS]))


def with_first_hit(df: DataFrame) -> DataFrame:
    """Add ``hit_count`` and ``hit`` (first hit struct, NULL when none) and
    ``dimensions`` (decoded custom-dimension list) to raw export rows."""
    # the Python decoding runs once per row; both fields are read from it
    staged = df.withColumn("_head", literal_list_head(F.col("hits")))
    return (staged.select(*[F.col(c) for c in df.columns],
                          F.col("_head").getField("count").alias("hit_count"),
                          read_first_hit(F.col("_head")).alias("hit"))
            .withColumn("dimensions", decode_literal_list(F.col("custom_dimensions"),
                                                          DIMENSIONS_SCHEMA)))


def _flag_number(c: Column) -> Column:
    return to_flag(c).cast("double")


def hit_products(hit: Column) -> Column:
    """Products of the first hit, three text fields each, in list order."""
    return F.transform(hit.getField("product"),
                       lambda p: F.struct(*[p.getField(f).alias(f) for f in PRODUCT_FIELDS])
                       ).cast(PRODUCTS_TYPE)


def first_hit_columns(hit: Column | None = None) -> list[Column]:
    """Typed columns of the first hit (all NULL when there is no hit)."""
    hit = F.col("hit") if hit is None else hit
    g = hit.getField
    page, app, cg = g("page"), g("appInfo"), g("contentGroup")
    return [
        to_number(g("hitNumber")).alias("hit_number"),
        to_number(g("hour")).alias("hit_hour"),
        g("type").alias("hit_type"),
        _flag_number(g("isEntrance")).alias("hit_is_entrance"),
        _flag_number(g("isExit")).alias("hit_is_exit"),
        g("referer").alias("hit_referer"),
        page.getField("hostname").alias("hit_page_hostname"),
        page.getField("pagePath").alias("hit_page_path"),
        page.getField("pagePathLevel1").alias("hit_page_path_level1"),
        page.getField("pagePathLevel2").alias("hit_page_path_level2"),
        page.getField("pagePathLevel3").alias("hit_page_path_level3"),
        page.getField("pagePathLevel4").alias("hit_page_path_level4"),
        page.getField("pageTitle").alias("hit_page_title"),
        page.getField("searchKeyword").alias("hit_search_keyword"),
        g("eCommerceAction").getField("action_type").alias("hit_action_type"),
        g("eventInfo").getField("eventCategory").alias("hit_event_category"),
        g("eventInfo").getField("eventAction").alias("hit_event_action"),
        to_number(app.getField("screenDepth")).alias("hit_screen_depth"),
        to_number(cg.getField("contentGroupUniqueViews1")).alias("hit_content_group_unique_views1"),
        cg.getField("contentGroup2").alias("hit_content_group2"),
        app.getField("landingScreenName").alias("hit_landing_screen_name"),
        app.getField("exitScreenName").alias("hit_exit_screen_name"),
        g("social").getField("socialNetwork").alias("hit_social_network"),
        g("social").getField("hasSocialSourceReferral").alias("hit_has_social_source_referral"),
        _flag_number(g("promotionActionInfo").getField("promoIsView")).alias("hit_promo_is_view"),
        _flag_number(g("promotionActionInfo").getField("promoIsClick")).alias("hit_promo_is_click"),
        hit_products(hit).alias("hit_products"),
        F.size(g("promotion")).alias("hit_promotion_count"),
    ]


FIRST_HIT_COLUMNS = [
    "hit_number", "hit_hour", "hit_type", "hit_is_entrance", "hit_is_exit", "hit_referer",
    "hit_page_hostname", "hit_page_path", "hit_page_path_level1", "hit_page_path_level2",
    "hit_page_path_level3", "hit_page_path_level4", "hit_page_title", "hit_search_keyword",
    "hit_action_type", "hit_event_category", "hit_event_action", "hit_screen_depth",
    "hit_content_group_unique_views1", "hit_content_group2", "hit_landing_screen_name",
    "hit_exit_screen_name", "hit_social_network", "hit_has_social_source_referral",
    "hit_promo_is_view", "hit_promo_is_click", "hit_products", "hit_promotion_count",
]


def product_list_features(hit: Column | None = None) -> list[Column]:
    """Size, mean/max price, max position, first category; promotion count.

    Lists of a missing first hit count as empty.  Prices stay in millionths.
    """
    hit = F.col("hit") if hit is None else hit
    products = F.coalesce(hit.getField("product"), F.array().cast(T.ArrayType(PRODUCT_SCHEMA)))
    promos = hit.getField("promotion")
    prices = F.transform(products, lambda p: to_number(p.getField("productPrice")))
    positions = F.transform(products, lambda p: to_number(p.getField("productListPosition")))
    known = F.filter(prices, lambda x: x.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x)
    return [
        F.size(products).alias("product_len"),
        F.coalesce(F.size(promos), F.lit(0)).alias("promotion_len"),
        F.when(F.size(known) > 0, nan_to_null(total / F.size(known))).alias("mean_price"),
        F.array_max(prices).alias("max_price"),
        F.array_max(positions).alias("max_position"),
        F.try_element_at(products, F.lit(1)).getField("v2ProductCategory").alias("first_category"),
    ]


def sentinel_repair(hit: Column | None = None) -> list[Column]:
    """Screen depth (missing -> 1), content-group views (missing -> 0), hit number (missing -> 0)."""
    hit = F.col("hit") if hit is None else hit
    def repaired(text: Column, default: float) -> Column:
        return F.when(text.isNull() | is_missing_like(text), F.lit(default)).otherwise(
            to_number(text))
    app, cg = hit.getField("appInfo"), hit.getField("contentGroup")
    return [
        repaired(app.getField("screenDepth"), 1.0).alias("screen_depth"),
        *[repaired(cg.getField(f"contentGroupUniqueViews{i}"), 0.0).alias(f"views{i}")
          for i in (1, 2, 3)],
        F.coalesce(to_number(hit.getField("hitNumber")), F.lit(0.0)).alias("hit_number"),
    ]


HIT_ORDER = ["visit_start_time", "session_id", "loaded_at", "row_tiebreak"]


HIT_CARRY = ["hit_number", "product_len", "max_price"]


def with_hit_prev_ratios(rows: DataFrame, keys=("split", VISITOR)) -> DataFrame:
    """Ratios of hit number, product count and max price to the previous visit;
    0 on a visitor's first row."""
    return hit_ratio_columns(sequence(rows, list(keys), HIT_ORDER, HIT_CARRY))


def hit_ratio_columns(seq: DataFrame) -> DataFrame:
    """Ratio columns from a sequenced frame carrying ``prev_`` hit values."""
    first = F.col("rn") == 1
    out = seq
    for src, name in (("hit_number", "hit_number_ratio"), ("product_len", "product_len_ratio"),
                      ("max_price", "max_price_ratio")):
        out = out.withColumn(name, F.when(first, 0.0).otherwise(
            ratio(F.col(src), F.col(f"prev_{src}"))))
    return out.drop("prev_hit_number", "prev_product_len", "prev_max_price")


def hit_visitor_aggs() -> list[Column]:
    c = F.col
    n = F.count(F.lit(1))
    single = n == 1
    out = [
        n.alias("_n"),
        F.max("screen_depth").alias("screen_depth_max"),
        F.max("views1").alias("views1_max"),
        F.max("views2").alias("views2_max"),
        F.max("views3").alias("views3_max"),
        F.avg("hit_number").alias("hit_number_mean"),
        F.max("hit_number").alias("hit_number_max"),
        F.min("hit_number").alias("hit_number_min"),
        F.avg("hit_hour").alias("hour_mean"),
        F.max("hit_hour").alias("hour_max"),
        F.avg("hit_is_entrance").alias("is_entrance_mean"),
        F.avg("hit_is_exit").alias("is_exit_mean"),
        F.avg("hit_promo_is_click").alias("promo_is_click_mean"),
        F.avg("hit_promo_is_view").alias("promo_is_view_mean"),
        F.avg("product_len").alias("product_len_mean"),
        F.max("product_len").cast("double").alias("product_len_max"),
        nan_to_null(F.avg("mean_price")).alias("mean_price_mean"),
        F.max("max_price").alias("max_price_max"),
        F.avg("promotion_len").alias("promotion_len_mean"),
        F.max("promotion_len").cast("double").alias("promotion_len_max"),
    ]
    for name in ("hit_number_ratio", "product_len_ratio", "max_price_ratio"):
        out += [F.when(~single, gap_mean(c(name), n)).alias(f"{name}_mean"),
                F.when(~single, F.max(name)).alias(f"{name}_max")]
    return out


def visitor_hit_numeric(rows: DataFrame) -> DataFrame:
    """One row per (split, visitor); missing hour statistics take the split's
    mean over visitors."""
    feats = rows.groupBy("split", VISITOR).agg(*hit_visitor_aggs()).drop("_n")
    scalars = feats.groupBy("split").agg(F.avg("hour_mean").alias("_hm"),
                                         F.avg("hour_max").alias("_hx"))
    return (feats.join(F.broadcast(scalars), "split", "left")
            .withColumn("hour_mean", F.coalesce("hour_mean", "_hm"))
            .withColumn("hour_max", F.coalesce("hour_max", "_hx"))
            .drop("_hm", "_hx"))
