"""Category vocabularies, collapse to 'others', and code/mean/frequency encodings.

A vocabulary is a long table (column_name, value, rows, code): learned ones
keep the K most frequent values of a column (ties by value, binary order) and
may end with an 'others' bucket; fixed ones are hand-written lists.  All
columns are counted in one aggregation over an unpivoted view.  Encodings
are learned from each training visitor's first (collapsed) value.  Lookups
join the vocabulary as a broadcast when its size is within the checked
limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.ranking import with_place

OTHERS = "others"
VISITOR = "full_visitor_id"


@dataclass(frozen=True)
class VocabSpec:
    column: str
    top_k: int | None          # None keeps every value
    others: bool               # append an 'others' bucket
    count_missing: bool = True  # a NULL value is counted as a value


# Learned session vocabularies: K, 'others' bucket, missing counted.
SESSION_VOCAB = (
    VocabSpec("channel_grouping", 7, True, False),
    VocabSpec("browser", 12, True),
    VocabSpec("device_category", None, False, False),
    VocabSpec("operating_system", 8, True),
    VocabSpec("city", 200, True),
    VocabSpec("continent", None, False),
    VocabSpec("country", 100, True),
    VocabSpec("metro", 30, True),
    VocabSpec("network_domain", 200, True),
    VocabSpec("region", 100, True),
    VocabSpec("sub_continent", None, False, False),
    VocabSpec("ad_content", 5, True),
    VocabSpec("keyword", 15, True),
    VocabSpec("medium", None, False),
    VocabSpec("referral_path", 15, True),
    VocabSpec("source", 15, True),
)

# Hand-fixed session vocabularies, codes = position from 1.
FIXED_VOCAB = {
    "ad_network_type": ["not_available", "google search", "others"],
    "ad_slot": ["not_available", "top", "rhs"],
    "campaign": ["not_available", "data share promo", "aw - dynamic search ads whole site",
                 "aw - accessories", "aw - apparel", "others"],
    "visit_day_of_week": ["0", "1", "2", "3", "4", "5", "6"],
}

SESSION_ENCODED = [s.column for s in SESSION_VOCAB] + list(FIXED_VOCAB)

# Learned first-hit vocabularies: K, 'others' bucket, missing counted.
HIT_VOCAB = (
    VocabSpec("content_group1", None, True, False),
    VocabSpec("content_group2", None, True, False),
    VocabSpec("content_group3", None, True, False),
    VocabSpec("dimension_value", None, True, False),
    VocabSpec("dimension_index", None, True, False),
    VocabSpec("exit_screen_name", None, True, False),
    VocabSpec("landing_screen_name", None, True, False),
    VocabSpec("screen_name", None, True, False),
    VocabSpec("action_type", None, True, False),
    VocabSpec("event_action", None, True, True),
    VocabSpec("event_category", None, True, False),
    VocabSpec("page_hostname", None, True, True),
    VocabSpec("page_path", 100, True, True),
    VocabSpec("page_path_level1", 10, True, True),
    VocabSpec("page_path_level2", 30, True, True),
    VocabSpec("page_path_level3", 50, True, True),
    VocabSpec("page_path_level4", 30, True, True),
    VocabSpec("page_title", 100, True, True),
    VocabSpec("search_keyword", None, True, True),
    VocabSpec("referer", 200, True, True),
    VocabSpec("has_social_source_referral", None, True, True),
    VocabSpec("social_network", 8, True, True),
    VocabSpec("hit_type", None, True, False),
    VocabSpec("first_category", 50, True, True),
)
HIT_ENCODED = [s.column for s in HIT_VOCAB]

# Column names used by the hand-kept override table, per scope.
OVERRIDE_NAMES = {
    "sessions": {
        "channelGrouping": "channel_grouping", "device_browser": "browser",
        "device_deviceCategory": "device_category", "device_operatingSystem": "operating_system",
        "geoNetwork_city": "city", "geoNetwork_continent": "continent",
        "geoNetwork_country": "country", "geoNetwork_metro": "metro",
        "geoNetwork_networkDomain": "network_domain", "geoNetwork_region": "region",
        "geoNetwork_subContinent": "sub_continent", "trafficSource_adContent": "ad_content",
        "trafficSource_adwordsClickInfo_adNetworkType": "ad_network_type",
        "trafficSource_adwordsClickInfo_slot": "ad_slot", "trafficSource_campaign": "campaign",
        "trafficSource_keyword": "keyword", "trafficSource_medium": "medium",
        "trafficSource_referralPath": "referral_path", "trafficSource_source": "source",
        "visit_day_of_week": "visit_day_of_week",
    },
    "hits": {
        "hits_contentGroup.contentGroup1": "content_group1",
        "hits_contentGroup.contentGroup2": "content_group2",
        "hits_contentGroup.contentGroup3": "content_group3",
        "customDimensions_value": "dimension_value", "customDimensions_index": "dimension_index",
        "hits_appInfo.exitScreenName": "exit_screen_name",
        "hits_appInfo.landingScreenName": "landing_screen_name",
        "hits_appInfo.screenName": "screen_name",
        "hits_eCommerceAction.action_type": "action_type",
        "hits_eventInfo.eventAction": "event_action",
        "hits_eventInfo.eventCategory": "event_category",
        "hits_page.hostname": "page_hostname", "hits_page.pagePath": "page_path",
        "hits_page.pagePathLevel1": "page_path_level1", "hits_page.pagePathLevel2": "page_path_level2",
        "hits_page.pagePathLevel3": "page_path_level3", "hits_page.pagePathLevel4": "page_path_level4",
        "hits_page.pageTitle": "page_title", "hits_page.searchKeyword": "search_keyword",
        "hits_referer": "referer", "hits_social.hasSocialSourceReferral": "has_social_source_referral",
        "hits_social.socialNetwork": "social_network", "hits_type": "hit_type",
        "first_hits_product_category": "first_category",
    },
}


def unpivot_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Long view (ids..., column_name, value) of text category columns."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                      F.col(c).cast("string").alias("value"))
                             for c in columns]))
    return df.select(*ids, kv.alias("_kv")).select(*ids, "_kv.column_name", "_kv.value")


def _spec_table(spark, specs: Sequence[VocabSpec]) -> DataFrame:
    rows = [(s.column, s.top_k, s.others, s.count_missing) for s in specs]
    return spark.createDataFrame(
        rows, "column_name string, top_k int, others boolean, count_missing boolean")


def learn_vocabulary(rows: DataFrame, specs: Sequence[VocabSpec]) -> DataFrame:
    """(column_name, value, rows, code) for the learned vocabularies."""
    spark = rows.sparkSession
    spec = F.broadcast(_spec_table(spark, specs))
    counts = (unpivot_values(rows, [s.column for s in specs])
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
              .join(spec, "column_name")
              .where(F.col("value").isNotNull() | F.col("count_missing")))
    ranked = (with_place(counts, ["column_name"], [F.desc("rows"), F.asc_nulls_first("value")], "code")
              .where(F.col("top_k").isNull() | (F.col("code") <= F.col("top_k"))))
    kept = ranked.select("column_name", "value", "rows", "code")
    sizes = (ranked.groupBy("column_name")
             .agg(F.max("code").alias("_n"),
                  F.max(F.when(F.col("value") == OTHERS, 1).otherwise(0)).alias("_has")))
    extra = (spec.where("others").join(sizes, "column_name", "left")
             .where(F.coalesce("_has", F.lit(0)) == 0)
             .select("column_name", F.lit(OTHERS).alias("value"),
                     F.lit(None).cast("long").alias("rows"),
                     (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("code")))
    return kept.withColumn("code", F.col("code").cast("int")).unionByName(extra)


def fixed_vocabulary(rows: DataFrame, fixed: dict[str, list[str]] = FIXED_VOCAB) -> DataFrame:
    """The fixed lists with their row counts in ``rows`` (0 when absent)."""
    spark = rows.sparkSession
    listed = spark.createDataFrame(
        [(c, v, i + 1) for c, values in fixed.items() for i, v in enumerate(values)],
        "column_name string, value string, code int")
    counts = (unpivot_values(rows, list(fixed))
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    return (F.broadcast(listed).join(counts, ["column_name", "value"], "left")
            .select("column_name", "value",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "code"))


def apply_overrides(vocab: DataFrame, overrides: DataFrame, scope: str) -> DataFrame:
    """Replace codes by hand-kept ones where (column, value) is in both tables."""
    names = OVERRIDE_NAMES[scope]
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    ov = (overrides.where(F.col("scope") == scope)
          .select(F.element_at(mapping, F.col("column_name")).alias("column_name"),
                  F.col("value"), F.col("code").cast("int").alias("_ocode"))
          .where(F.col("column_name").isNotNull())
          .groupBy("column_name", "value").agg(F.max("_ocode").alias("_ocode")))
    return (vocab.join(F.broadcast(ov), ["column_name", "value"], "left")
            .withColumn("overridden", F.col("_ocode").isNotNull())
            .withColumn("code", F.coalesce("_ocode", "code").cast("int"))
            .drop("_ocode"))


def _lookup_row(table: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row holding, per column, a map value -> struct(fields) of its
    non-NULL vocabulary entries, the entry of a NULL value, and whether a
    NULL value is in the vocabulary."""
    entry = "struct(" + (", ".join(f"cast({f} as double) as {f}" for f in fields) or "true as _in") + ")"
    aggs = []
    for c in columns:
        own = f"column_name = '{c}' and value is"
        aggs += [F.expr(f"map_from_entries(collect_list(if({own} not null, struct(value, {entry}), null))) as _map_{c}"),
                 F.expr(f"max(if({own} null, {entry}, null)) as _null_{c}"),
                 F.expr(f"max(if({own} null, true, null)) as _hasnull_{c}")]
    return table.agg(*aggs)


MAP_LOOKUP_MAX_ENTRIES = 500_000


def encode(df: DataFrame, columns: Sequence[str], table: DataFrame,
           fields: Sequence[str] = ("code", "mean", "freq")) -> DataFrame:
    """Collapse each column to its vocabulary ('others' outside it; a NULL
    value stays when NULL is in the vocabulary) and add ``<c>_<field>`` of
    the collapsed value.

    With at most ``MAP_LOOKUP_MAX_ENTRIES`` vocabulary rows the lookups are
    hash-map probes against a single broadcast row; beyond that each column
    is resolved by a shuffle join.
    """
    columns, fields = list(columns), list(fields)
    table = table.where(F.col("column_name").isin(columns)).select(
        "column_name", "value", *fields).persist()
    if table.count() > MAP_LOOKUP_MAX_ENTRIES:
        return _encode_by_join(df, columns, table, fields)
    # The lookup row is joined to every row through a constant key, as a
    # broadcast hash join of one row.
    row = _lookup_row(table, columns, fields).withColumn("_one", F.lit(1))
    out = df.withColumn("_one", F.lit(1)).join(F.broadcast(row), "_one").drop("_one")
    collapsed = {}
    for c in columns:
        member = f"if({c} is null, coalesce(_hasnull_{c}, false), map_contains_key(_map_{c}, {c}))"
        collapsed[c] = F.expr(f"if({member}, {c}, '{OTHERS}')")
    keep = [F.col(c) for c in df.columns if c not in collapsed]
    out = out.select(*keep, *[v.alias(c) for c, v in collapsed.items()],
                     *[F.col(f"_{k}_{c}") for c in columns for k in ("map", "null")])
    if fields:
        looked = [F.expr(f"if({c} is null, _null_{c}, try_element_at(_map_{c}, {c})).{f} as {c}_{f}")
                  for c in columns for f in fields]
        out = out.select(*[F.col(c) for c in df.columns], *looked)
    else:
        out = out.select(*[F.col(c) for c in df.columns])
    return out


def _encode_by_join(df: DataFrame, columns, table: DataFrame, fields) -> DataFrame:
    out = df
    for c in columns:
        t = table.where(F.col("column_name") == c)
        members = t.select(F.col("value").alias(f"_v_{c}"), F.lit(True).alias(f"_in_{c}"))
        out = (out.join(members, out[c].eqNullSafe(members[f"_v_{c}"]), "left")
               .withColumn(c, F.when(F.col(f"_in_{c}"), F.col(c)).otherwise(F.lit(OTHERS)))
               .drop(f"_v_{c}", f"_in_{c}"))
        if fields:
            vals = t.select(F.col("value").alias(f"_v_{c}"),
                            *[F.col(f).cast("double").alias(f"{c}_{f}") for f in fields])
            out = out.join(vals, out[c].eqNullSafe(vals[f"_v_{c}"]), "left").drop(f"_v_{c}")
    return out


def collapse(df: DataFrame, columns: Sequence[str], vocab: DataFrame) -> DataFrame:
    """Values outside their column's vocabulary become 'others' (NULL stays
    only when NULL is itself a vocabulary value)."""
    return encode(df, columns, vocab, fields=())


def first_values(rows: DataFrame, columns: Sequence[str], order: Sequence[str],
                 keys: Sequence[str] = (VISITOR,), label: str | None = "label") -> DataFrame:
    """Per key, each column's first non-NULL value by ``order``."""
    from visitflow.operators.ordered import first_by
    aggs = [first_by(c, order).alias(c) for c in columns]
    if label:
        aggs.append(F.max(label).alias(label))
    return rows.groupBy(*keys).agg(*aggs)


def category_encodings(first: DataFrame, columns: Sequence[str], vocab: DataFrame) -> DataFrame:
    """Vocabulary rows with mean label and visitor share of first values.

    NULL values never match here (plain equality), so a NULL vocabulary entry
    keeps NULL mean and frequency.
    """
    counts = (unpivot_values(first, columns, ids=["label"])
              .groupBy("column_name", "value")
              .agg(F.avg("label").alias("mean"), F.count("label").alias("_k"),
                   F.count(F.lit(1)).alias("_all")))
    # Every visitor has one row per column (NULL values included), so the
    # per-column sum of _all is the number of visitors; one row per column.
    visitors = counts.groupBy("column_name").agg(F.sum("_all").alias("_visitors"))
    stats = counts.join(F.broadcast(visitors), "column_name").select(
        "column_name", "value", "mean", (F.col("_k") / F.col("_visitors")).alias("freq"))
    return vocab.join(stats, ["column_name", "value"], "left")
