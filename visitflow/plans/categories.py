"""Category cleaning, vocabulary and encoding jobs (history export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.text import apply_rules, clean_text, console_os, display_slot, google_source
from visitflow.functions.text import AD_CONTENT_RULES, KEYWORD_RULES, REFERRAL_PATH_RULES
from visitflow.operators import categories as C
from visitflow.operators import vocabulary as V
from visitflow.operators.hits import product_list_features, with_first_hit
from visitflow.operators.interactions import interaction_features
from visitflow.operators.lookup import freeze
from visitflow.operators.ordered import first_by
from visitflow.operators.sessions import ORDER, session_rows, visitor_session_numeric
from visitflow.plans.common import labelled_window_rows, numeric_export, typed_export
from visitflow.plans.sessions import _RATIO_SQL, VISITOR_WINDOW_LABEL_SQL, WINDOW_ROWS_SQL
from visitflow.sources.exports import read_table

VISITOR = "full_visitor_id"


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_export(spark, data_dir)
    return typed.select("session_id", *C.cleaned_categories())


def hit_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_first_hit(typed_export(spark, data_dir))
    cols = C.cleaned_hit_categories()
    wanted = ["hit_type", "page_hostname", "page_path", "page_path_level1", "page_path_level2",
              "page_title", "search_keyword", "referer", "action_type", "event_category",
              "event_action", "content_group2", "social_network", "screen_name",
              "dimension_value"]
    return rows.select("session_id", *cols).select("session_id", *wanted)


def _single(spark, data_dir, name, expr):
    typed = typed_export(spark, data_dir)
    return typed.select("session_id", expr.alias(name))


def os_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "operating_system",
                   console_os(clean_text(F.col("device_operating_system"))))


def ad_content_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "ad_content",
                   apply_rules(clean_text(F.col("ts_ad_content")), AD_CONTENT_RULES))


def keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "keyword",
                   apply_rules(clean_text(F.col("ts_keyword")), KEYWORD_RULES))


def referral_path_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "referral_path",
                   apply_rules(clean_text(F.col("ts_referral_path")), REFERRAL_PATH_RULES))


def source_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "source", google_source(clean_text(F.col("ts_source"))))


def ad_slot_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "ad_slot", display_slot(clean_text(F.col("ts_ad_slot"))))


def session_category_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_export(spark, data_dir)
    return typed.select("session_id", *C.normalised_categories())


# ---------------------------------------------------------------- encodings

def categorised_rows(rows: DataFrame) -> DataFrame:
    """Window rows with the normalised session categories added."""
    keep = [F.col(c) for c in rows.columns if c not in C.NORMALISED_CATEGORIES]
    return rows.select(*keep, *C.normalised_categories())


def train_category_rows(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    return categorised_rows(labelled_window_rows(spark, data_dir, "train", base))


def session_vocabulary(train_rows: DataFrame) -> DataFrame:
    """Learned plus fixed session vocabularies (column_name, value, rows, code)."""
    return V.learn_vocabulary(train_rows, V.SESSION_VOCAB).unionByName(
        V.fixed_vocabulary(train_rows))


def session_encodings(train_rows: DataFrame, vocab: DataFrame,
                      overrides: DataFrame | None) -> DataFrame:
    """(column_name, value, rows, code, overridden, mean, freq) learned on train."""
    collapsed = V.collapse(train_rows, V.SESSION_ENCODED, vocab)
    first = V.first_values(collapsed, V.SESSION_ENCODED, ORDER)
    enc = V.category_encodings(first, V.SESSION_ENCODED, vocab)
    if overrides is not None:
        enc = V.apply_overrides(enc, overrides, "sessions")
    return enc


def vocab_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = train_category_rows(spark, data_dir)
    return V.learn_vocabulary(rows, V.SESSION_VOCAB).select("column_name", "value", "rows", "code")


def fixed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.fixed_vocabulary(train_category_rows(spark, data_dir))


def _learned(spark, data_dir):
    rows = freeze(train_category_rows(spark, data_dir))
    vocab = freeze(session_vocabulary(rows))
    return rows, vocab


COLLAPSE_COLUMNS = ["channel_grouping", "browser", "operating_system", "country", "city",
                    "network_domain", "source", "keyword", "referral_path", "campaign",
                    "ad_slot", "device_category"]


def category_collapse(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    rows, vocab = _learned(spark, data_dir)
    if split != "train":
        rows = categorised_rows(labelled_window_rows(spark, data_dir, split))
    collapsed = V.collapse(rows, V.SESSION_ENCODED, vocab)
    codes = vocab.where(F.col("column_name") == "channel_grouping").select(
        F.col("value").alias("_cg"), "code")
    out = collapsed.join(F.broadcast(codes), collapsed["channel_grouping"] == codes["_cg"], "left")
    return out.select("session_id", *COLLAPSE_COLUMNS, F.col("code").cast("int").alias("code"))


def first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, vocab = _learned(spark, data_dir)
    cols = ["channel_grouping", "browser", "country", "source", "device_category"]
    collapsed = V.collapse(rows, cols, vocab)
    return V.first_values(collapsed, cols, ORDER, label=None)


def _encodings(spark, data_dir, with_overrides=True):
    rows, vocab = _learned(spark, data_dir)
    overrides = read_table(spark, data_dir, "value_overrides") if with_overrides else None
    return rows, freeze(session_encodings(rows, vocab, overrides))


def target_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    _, enc = _encodings(spark, data_dir, with_overrides=False)
    return enc.select("column_name", "value", "mean")


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    _, enc = _encodings(spark, data_dir, with_overrides=False)
    return enc.select("column_name", "value", "freq")


def encoding_override(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vocab = _learned(spark, data_dir)
    overrides = read_table(spark, data_dir, "value_overrides")
    return V.apply_overrides(vocab, overrides, "sessions").select(
        "column_name", "value", "code", "overridden")


def encoded_by_visit(rows: DataFrame, columns, encodings: DataFrame, buckets: int,
                     keys=("split", VISITOR)) -> DataFrame:
    """Per visitor, first non-NULL code/mean/freq of each column in visit
    buckets 1..n (bucket n holds visits n and later); ``rows`` need ``rn``.

    Buckets below n hold exactly one visit (position = bucket), so they are
    read off that row; only the last bucket needs a first-non-NULL by
    position.  Both are partial aggregates.
    """
    enc = V.encode(rows, columns, encodings)
    aggs = []
    for x in (f"{c}_{f}" for c in columns for f in ("code", "mean", "freq")):
        aggs += [F.expr(f"max(if(rn = {b}, {x}, null)) as {x}_{b}") for b in range(1, buckets)]
        aggs.append(F.expr(f"min_by({x}, if(rn >= {buckets} and {x} is not null, rn, null)) as {x}_{buckets}"))
    return enc.groupBy(*keys).agg(*aggs)


def encode_and_pivot(spark: SparkSession, data_dir: str, column: str = "channel_grouping",
                     split: str = "train") -> DataFrame:
    train, enc = _encodings(spark, data_dir)
    rows = train if split == "train" else categorised_rows(
        labelled_window_rows(spark, data_dir, split))
    seq = session_rows(rows)
    wide = encoded_by_visit(seq, [column], enc, 3)
    return wide.select(VISITOR, *[F.col(f"{column}_{f}_{b}").alias(f"{f}_{b}")
                                  for b in (1, 2, 3) for f in ("code", "mean", "freq")])


def interaction_stats(spark: SparkSession, data_dir: str, key: str = "browser",
                      split: str = "train") -> DataFrame:
    rows = categorised_rows(labelled_window_rows(spark, data_dir, split))
    seq = session_rows(rows)
    feats = visitor_session_numeric(seq, fill=False)  # missing values don't count in group means
    firsts = V.first_values(seq, [key], ORDER, keys=("split", VISITOR), label=None)
    visitors = feats.join(firsts, ["split", VISITOR])
    out = interaction_features(visitors, [key], suffix=False)
    return out.select(VISITOR, "mean_pageviews", "max_days_gap", "mean_hits_per_page",
                      "mean_pageviews_prev_ratio", "mean_total_hits", "max_hits_prev_ratio",
                      "mean_total_visits", "mean_max_visit_number", "mean_revenue")


# Reference SQL (DuckDB) for the text cleaning jobs, written from the
# cleaning rule: trim Unicode blanks, lower case, a line holding a
# missing-like phrase becomes not_available, parentheses removed, NULL is
# not_available.
_CLEAN_SQL = """CASE WHEN {x} IS NULL THEN 'not_available' ELSE replace(replace(
  regexp_replace(lower(regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')),
                 '.*(not set|not available|not provided|none).*', 'not_available', 'g'),
  '(', ''), ')', '') END"""

# Output column -> (raw column, JSON path) of the session categories.
_CATEGORY_SOURCES = {
    "channel_grouping": ("channel_grouping", None),
    "browser": ("device", "$.browser"),
    "operating_system": ("device", "$.operatingSystem"),
    "device_category": ("device", "$.deviceCategory"),
    "continent": ("geo_network", "$.continent"),
    "sub_continent": ("geo_network", "$.subContinent"),
    "country": ("geo_network", "$.country"),
    "region": ("geo_network", "$.region"),
    "metro": ("geo_network", "$.metro"),
    "city": ("geo_network", "$.city"),
    "network_domain": ("geo_network", "$.networkDomain"),
    "source": ("traffic_source", "$.source"),
    "medium": ("traffic_source", "$.medium"),
    "campaign": ("traffic_source", "$.campaign"),
    "keyword": ("traffic_source", "$.keyword"),
    "referral_path": ("traffic_source", "$.referralPath"),
    "ad_content": ("traffic_source", "$.adContent"),
    "ad_slot": ("traffic_source", "$.adwordsClickInfo.slot"),
    "ad_network_type": ("traffic_source", "$.adwordsClickInfo.adNetworkType"),
}


def _raw_sql(name: str) -> str:
    col, path = _CATEGORY_SOURCES[name]
    return col if path is None else f"json_extract_string({col}, '{path}')"


def _clean_sql(name: str) -> str:
    return _CLEAN_SQL.format(x=_raw_sql(name))


TEXT_CLEAN_SQL = "SELECT session_id, " + ", ".join(
    f"{_clean_sql(n)} AS {n}" for n in _CATEGORY_SOURCES) + " FROM visits"

OS_NAME_MAP_SQL = f"""
SELECT session_id, replace(replace({_clean_sql("operating_system")},
  'nintendo wiiu', 'nintendo wii'), 'nintendo 3ds', 'nintendo wii') AS operating_system
FROM visits
"""

SOURCE_RULE_SQL = f"""
SELECT session_id, CASE WHEN starts_with(c, 'google.') THEN 'google_com' ELSE c END AS source
FROM (SELECT session_id, {_clean_sql("source")} AS c FROM visits)
"""

AD_SLOT_NORMALISE_SQL = f"""
SELECT session_id, CASE WHEN c = 'google display network' THEN 'not_available' ELSE c END
  AS ad_slot
FROM (SELECT session_id, {_clean_sql("ad_slot")} AS c FROM visits)
"""

KEYWORD_RULES_SQL = f"""
SELECT session_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(c,
    '.*google.*merch.*', 'google merchandise', 'g'),
    '.*google.*store.*|.*google.*shop.*|.google.*shop.*', 'google store', 'g'),
    '.*youtube.*|.you.*tube.*', 'youtube', 'g'),
    '.*shirt.*', 'shirt', 'g') AS keyword
FROM (SELECT session_id, {_clean_sql("keyword")} AS c FROM visits)
"""


def _rules_sql(x: str, rules: list[tuple[str, str]]) -> str:
    for pattern, family in rules:
        x = f"regexp_replace({x}, '{pattern}', '{family}', 'g')"
    return x


# Ad-content families in rule order; a digit is any Unicode digit.
AD_CONTENT_RULES_SQL = f"""
SELECT session_id, {_rules_sql("c", [
    (r".*\p{Nd}*/\p{Nd}*/\p{Nd}*", "daily ad display"),
    (r".*keyword.*", "keyword search"),
    (r".*full auto.*ad.*", "full auto ad"),
    (r".*google.*store.*|.*google.*merchandise.*|.*google.*paraphernalia.*",
     "google merchandise store")])} AS ad_content
FROM (SELECT session_id, {_clean_sql("ad_content")} AS c FROM visits)
"""

# Referral-path families in rule order ('yt_abount' is the intended spelling).
REFERRAL_PATH_RULES_SQL = f"""
SELECT session_id, {_rules_sql("c", [
    (".*yt/about.*", "yt_abount"), (".*analytics.*web.*", "analytics_web"),
    (".permissions.*using.*logo.*", "permission_logo"), (".*googletopia.*", "googletopia"),
    (".*visit.*google.*", "visit_google"), (".*google.*merch.*", "google_merchandise_store"),
    (".*forum.*", "forum"), (".*comment.*", "comment"), (".*intl.*", "intl")])} AS referral_path
FROM (SELECT session_id, {_clean_sql("referral_path")} AS c FROM visits)
"""


_KEYWORD_RULES = [
    (".*google.*merch.*", "google merchandise"),
    (".*google.*store.*|.*google.*shop.*|.google.*shop.*", "google store"),
    (".*youtube.*|.you.*tube.*", "youtube"), (".*shirt.*", "shirt")]
_AD_CONTENT_RULES = [
    (r".*\p{Nd}*/\p{Nd}*/\p{Nd}*", "daily ad display"), (".*keyword.*", "keyword search"),
    (".*full auto.*ad.*", "full auto ad"),
    (".*google.*store.*|.*google.*merchandise.*|.*google.*paraphernalia.*",
     "google merchandise store")]
_REFERRAL_RULES = [
    (".*yt/about.*", "yt_abount"), (".*analytics.*web.*", "analytics_web"),
    (".permissions.*using.*logo.*", "permission_logo"), (".*googletopia.*", "googletopia"),
    (".*visit.*google.*", "visit_google"), (".*google.*merch.*", "google_merchandise_store"),
    (".*forum.*", "forum"), (".*comment.*", "comment"), (".*intl.*", "intl")]


def _normalised_sql(name: str) -> str:
    c = _clean_sql(name)
    if name == "operating_system":
        return (f"replace(replace({c}, 'nintendo wiiu', 'nintendo wii'), "
                "'nintendo 3ds', 'nintendo wii')")
    if name == "ad_content":
        return _rules_sql(c, _AD_CONTENT_RULES)
    if name == "keyword":
        return _rules_sql(c, _KEYWORD_RULES)
    if name == "referral_path":
        return _rules_sql(c, _REFERRAL_RULES)
    if name == "source":
        return f"regexp_replace({c}, '^google\\..*$', 'google_com', 's')"
    if name == "ad_slot":
        return f"regexp_replace({c}, '^google display network$', 'not_available')"
    return c


SESSION_CATEGORY_NORMALISE_SQL = "SELECT session_id, " + ", ".join(
    f"{_normalised_sql(n)} AS {n}" for n in _CATEGORY_SOURCES) + """,
  CAST(isodow(make_timestamp(visit_start_time * 1000000)) - 1 AS VARCHAR) AS visit_day_of_week
FROM visits"""

# Learned session vocabularies: column, K (NULL keeps all), 'others' bucket.
_VOCAB_SPEC_SQL = ", ".join(f"('{c}', {k}, {o})" for c, k, o in [
    ("channel_grouping", 7, "true"), ("browser", 12, "true"), ("device_category", "NULL", "false"),
    ("operating_system", 8, "true"), ("city", 200, "true"), ("continent", "NULL", "false"),
    ("country", 100, "true"), ("metro", 30, "true"), ("network_domain", 200, "true"),
    ("region", 100, "true"), ("sub_continent", "NULL", "false"), ("ad_content", 5, "true"),
    ("keyword", 15, "true"), ("medium", "NULL", "false"), ("referral_path", 15, "true"),
    ("source", 15, "true")])

# Normalised categories of the training window's rows (UTC start date).
_TRAIN_NORMALISED_SQL = SESSION_CATEGORY_NORMALISE_SQL + """
WHERE CAST(make_timestamp(visit_start_time * 1000000) AS DATE)
      BETWEEN DATE '2016-08-02' AND DATE '2017-01-17'"""

VOCAB_TOPK_SQL = f"""
WITH spec(column_name, k, others) AS (VALUES {_VOCAB_SPEC_SQL}),
t AS ({_TRAIN_NORMALISED_SQL}),
long AS (SELECT column_name, value FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (session_id))
         INTO NAME column_name VALUE value)),
counts AS (SELECT column_name, value, count(*) AS rows FROM long
           WHERE column_name IN (SELECT column_name FROM spec) GROUP BY column_name, value),
ranked AS (SELECT c.column_name, c.value, c.rows, s.k, s.others,
                  row_number() OVER (PARTITION BY c.column_name ORDER BY c.rows DESC, c.value) AS code
           FROM counts c JOIN spec s USING (column_name)),
kept AS (SELECT * FROM ranked WHERE k IS NULL OR code <= k),
extra AS (SELECT s.column_name, 'others' AS value, CAST(NULL AS BIGINT) AS rows,
                 (SELECT count(*) FROM kept WHERE kept.column_name = s.column_name) + 1 AS code
          FROM spec s
          WHERE s.others AND NOT EXISTS (SELECT 1 FROM kept
                                         WHERE kept.column_name = s.column_name
                                           AND kept.value = 'others'))
SELECT column_name, value, rows, CAST(code AS INTEGER) AS code FROM kept
UNION ALL
SELECT column_name, value, rows, CAST(code AS INTEGER) AS code FROM extra
"""

# Hand-fixed vocabularies: code = position in each list.
_FIXED_VOCAB_SQL = ", ".join(
    f"('{c}', '{v}', {i})" for c, values in [
        ("ad_network_type", ["not_available", "google search", "others"]),
        ("ad_slot", ["not_available", "top", "rhs"]),
        ("campaign", ["not_available", "data share promo", "aw - dynamic search ads whole site",
                      "aw - accessories", "aw - apparel", "others"]),
        ("visit_day_of_week", ["0", "1", "2", "3", "4", "5", "6"])]
    for i, v in enumerate(values, start=1))

FIXED_VOCABULARY_SQL = f"""
WITH fixed(column_name, value, code) AS (VALUES {_FIXED_VOCAB_SQL}),
t AS ({_TRAIN_NORMALISED_SQL}),
long AS (SELECT column_name, value FROM (UNPIVOT t ON ad_network_type, ad_slot, campaign,
         visit_day_of_week INTO NAME column_name VALUE value)),
counts AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value)
SELECT f.column_name, f.value, coalesce(c.rows, 0) AS rows, CAST(f.code AS INTEGER) AS code
FROM fixed f LEFT JOIN counts c ON c.column_name = f.column_name AND c.value = f.value
"""

_ENCODED_COLUMNS = [
    "channel_grouping", "browser", "device_category", "operating_system", "city", "continent",
    "country", "metro", "network_domain", "region", "sub_continent", "ad_content", "keyword",
    "medium", "referral_path", "source",
    "ad_network_type", "ad_slot", "campaign", "visit_day_of_week"]

# Per train-window visitor and encoded column: the collapsed value of the
# first visit (by start, session id, delivery time) and the visitor's label.
_FIRST_VALUES_SQL = f"""
WITH vocab AS (SELECT column_name, value FROM ({VOCAB_TOPK_SQL})
               UNION ALL SELECT column_name, value FROM ({FIXED_VOCABULARY_SQL})),
t AS ({_TRAIN_NORMALISED_SQL.replace("SELECT session_id, ",
        "SELECT session_id, full_visitor_id, visit_start_time, loaded_at, ", 1)}),
long AS (SELECT * FROM (UNPIVOT t ON {", ".join(_ENCODED_COLUMNS)}
         INTO NAME column_name VALUE value)),
collapsed AS (
  SELECT l.full_visitor_id, l.visit_start_time, l.session_id, l.loaded_at, l.column_name,
         CASE WHEN v.value IS NULL THEN 'others' ELSE l.value END AS value
  FROM long l LEFT JOIN vocab v ON v.column_name = l.column_name AND v.value = l.value),
first AS (SELECT full_visitor_id, column_name,
                 first(value ORDER BY visit_start_time, session_id, loaded_at) AS value
          FROM collapsed GROUP BY full_visitor_id, column_name),
labels AS (SELECT full_visitor_id, label FROM ({VISITOR_WINDOW_LABEL_SQL}) WHERE split = 'train')
SELECT f.full_visitor_id, f.column_name, f.value, l.label
FROM first f JOIN labels l USING (full_visitor_id)
"""

TARGET_MEAN_ENCODING_SQL = f"""
WITH vocab AS (SELECT column_name, value FROM ({VOCAB_TOPK_SQL})
               UNION ALL SELECT column_name, value FROM ({FIXED_VOCABULARY_SQL})),
f AS ({_FIRST_VALUES_SQL})
SELECT v.column_name, v.value, avg(f.label) AS mean
FROM vocab v LEFT JOIN f ON f.column_name = v.column_name AND f.value = v.value
GROUP BY v.column_name, v.value
"""

FREQUENCY_ENCODING_SQL = f"""
WITH vocab AS (SELECT column_name, value FROM ({VOCAB_TOPK_SQL})
               UNION ALL SELECT column_name, value FROM ({FIXED_VOCABULARY_SQL})),
f AS ({_FIRST_VALUES_SQL}),
n AS (SELECT count(DISTINCT full_visitor_id) AS visitors FROM f)
SELECT v.column_name, v.value,
       CASE WHEN count(f.full_visitor_id) = 0 THEN NULL
            ELSE count(f.full_visitor_id) / (SELECT visitors FROM n) END AS freq
FROM vocab v LEFT JOIN f ON f.column_name = v.column_name AND f.value = v.value
GROUP BY v.column_name, v.value
"""

_FIRST_CATEGORY_COLUMNS = ["channel_grouping", "browser", "country", "source", "device_category"]

FIRST_CATEGORY_SQL = f"""
SELECT full_visitor_id, {", ".join(
    f"max(value) FILTER (WHERE column_name = '{c}') AS {c}" for c in _FIRST_CATEGORY_COLUMNS)}
FROM ({_FIRST_VALUES_SQL}) GROUP BY full_visitor_id
"""

_COLLAPSE_COLUMNS = ["channel_grouping", "browser", "operating_system", "country", "city",
                     "network_domain", "source", "keyword", "referral_path", "campaign",
                     "ad_slot", "device_category"]

CATEGORY_COLLAPSE_SQL = f"""
WITH vocab AS (SELECT column_name, value, code FROM ({VOCAB_TOPK_SQL})
               UNION ALL SELECT column_name, value, code FROM ({FIXED_VOCABULARY_SQL})),
t AS ({_TRAIN_NORMALISED_SQL}),
c AS (SELECT session_id, {", ".join(
    f"CASE WHEN EXISTS (SELECT 1 FROM vocab v WHERE v.column_name = '{c}' AND v.value = t.{c})"
    f" THEN t.{c} ELSE 'others' END AS {c}" for c in _COLLAPSE_COLUMNS)} FROM t)
SELECT c.*, v.code
FROM c LEFT JOIN vocab v ON v.column_name = 'channel_grouping' AND v.value = c.channel_grouping
"""


def _nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


# Group statistics of visitors sharing the normalised browser of their first
# visit, from per-visitor session aggregates of the training window.
INTERACTION_STATS_SQL = f"""
WITH r AS (SELECT * FROM ({WINDOW_ROWS_SQL}) WHERE split = 'train'),
f AS (SELECT *, coalesce(pageviews_raw, avg(pageviews_raw) OVER ()) AS pageviews,
             {_normalised_sql("browser").replace("device", "r.device")} AS g FROM r),
s AS (SELECT *, row_number() OVER w AS rn, lag(visit_start_time) OVER w AS pt,
             lag(hits) OVER w AS ph, lag(pageviews) OVER w AS pp
      FROM f
      WINDOW w AS (PARTITION BY full_visitor_id ORDER BY visit_start_time, session_id, loaded_at)),
x AS (SELECT *, CASE WHEN rn = 1 THEN 0.0 ELSE (visit_start_time - pt) / 86400.0 END AS days,
             CASE WHEN rn = 1 THEN 0.0 ELSE {_RATIO_SQL.format(a="hits", b="ph")} END AS hpr,
             CASE WHEN rn = 1 THEN 0.0 ELSE {_RATIO_SQL.format(a="pageviews", b="pp")} END AS ppr,
             {_RATIO_SQL.format(a="hits", b="pageviews")} AS hpp
      FROM s),
v AS (SELECT full_visitor_id,
             first(g ORDER BY visit_start_time, session_id, loaded_at) AS g,
             avg(pageviews) AS pageviews_mean, max(days) AS days_since_last_max,
             {_nan_null("avg(hpp)")} AS hits_per_page_mean, max(ppr) AS pageviews_prev_ratio_max,
             avg(hits) AS hits_mean, max(hpr) AS hits_prev_ratio_max, count(*) AS total_visits,
             CAST(max(visit_number) AS DOUBLE) AS visit_number_max, max(revenue) AS revenue_max
      FROM x GROUP BY full_visitor_id),
grp AS (SELECT g,
               {_nan_null("avg(pageviews_mean)")} AS mean_pageviews,
               {_nan_null("max(days_since_last_max)")} AS max_days_gap,
               {_nan_null("avg(hits_per_page_mean)")} AS mean_hits_per_page,
               {_nan_null("avg(pageviews_prev_ratio_max)")} AS mean_pageviews_prev_ratio,
               {_nan_null("avg(hits_mean)")} AS mean_total_hits,
               {_nan_null("avg(hits_prev_ratio_max)")} AS max_hits_prev_ratio,
               {_nan_null("avg(total_visits)")} AS mean_total_visits,
               {_nan_null("avg(visit_number_max)")} AS mean_max_visit_number,
               {_nan_null("avg(revenue_max)")} AS mean_revenue
        FROM v GROUP BY g)
SELECT v.full_visitor_id, mean_pageviews, max_days_gap, mean_hits_per_page,
       mean_pageviews_prev_ratio, mean_total_hits, max_hits_prev_ratio, mean_total_visits,
       mean_max_visit_number, mean_revenue
FROM v LEFT JOIN grp USING (g)
"""

# Session columns of the override table under their flattened export names.
_OVERRIDE_NAMES_SQL = ", ".join(f"('{a}', '{b}')" for a, b in [
    ("channelGrouping", "channel_grouping"), ("device_browser", "browser"),
    ("device_deviceCategory", "device_category"), ("geoNetwork_country", "country"),
    ("trafficSource_source", "source")])

ENCODING_OVERRIDE_SQL = f"""
WITH vocab AS (SELECT column_name, value, code FROM ({VOCAB_TOPK_SQL})
               UNION ALL SELECT column_name, value, code FROM ({FIXED_VOCABULARY_SQL})),
names(ref, column_name) AS (VALUES {_OVERRIDE_NAMES_SQL}),
o AS (SELECT n.column_name, v.value, v.code AS override
      FROM value_overrides v JOIN names n ON n.ref = v.column_name
      WHERE v.scope = 'sessions')
SELECT vocab.column_name, vocab.value, CAST(coalesce(o.override, vocab.code) AS INTEGER) AS code,
       o.override IS NOT NULL AS overridden
FROM vocab LEFT JOIN o ON o.column_name = vocab.column_name AND o.value = vocab.value
"""

_ORDER_SQL = "visit_start_time, session_id, loaded_at"

ENCODE_AND_PIVOT_SQL = f"""
WITH enc AS (
  SELECT o.value, o.code, m.mean, f.freq
  FROM ({ENCODING_OVERRIDE_SQL}) o
  JOIN ({TARGET_MEAN_ENCODING_SQL}) m ON m.column_name = o.column_name AND m.value = o.value
  JOIN ({FREQUENCY_ENCODING_SQL}) f ON f.column_name = o.column_name AND f.value = o.value
  WHERE o.column_name = 'channel_grouping'),
t AS ({_TRAIN_NORMALISED_SQL.replace("SELECT session_id, ",
        "SELECT session_id, full_visitor_id, visit_start_time, loaded_at, ", 1)}),
c AS (SELECT full_visitor_id, visit_start_time, session_id, loaded_at,
             CASE WHEN channel_grouping IN (SELECT value FROM enc) THEN channel_grouping
                  ELSE 'others' END AS value
      FROM t),
s AS (SELECT *, least(row_number() OVER (PARTITION BY full_visitor_id ORDER BY {_ORDER_SQL}), 3)
                  AS b
      FROM c),
e AS (SELECT s.*, CAST(enc.code AS DOUBLE) AS code, enc.mean, enc.freq
      FROM s LEFT JOIN enc ON enc.value = s.value)
SELECT full_visitor_id, {", ".join(
    f"first({x} ORDER BY {_ORDER_SQL}) FILTER (WHERE b = {b} AND {x} IS NOT NULL) AS {x}_{b}"
    for b in (1, 2, 3) for x in ("code", "mean", "freq"))}
FROM e GROUP BY full_visitor_id
"""
