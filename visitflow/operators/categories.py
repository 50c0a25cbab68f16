"""Session and first-hit category fields: cleaning and family rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.calendar import utc_day, weekday_text
from visitflow.functions.text import (AD_CONTENT_RULES, KEYWORD_RULES, REFERRAL_PATH_RULES,
                                      apply_rules, clean_text, console_os, display_slot,
                                      google_source)

# Output category name -> typed session column it is cleaned from.
SESSION_CATEGORY_SOURCES = {
    "channel_grouping": "channel_grouping",
    "browser": "device_browser",
    "operating_system": "device_operating_system",
    "device_category": "device_category",
    "continent": "geo_continent",
    "sub_continent": "geo_sub_continent",
    "country": "geo_country",
    "region": "geo_region",
    "metro": "geo_metro",
    "city": "geo_city",
    "network_domain": "geo_network_domain",
    "source": "ts_source",
    "medium": "ts_medium",
    "campaign": "ts_campaign",
    "keyword": "ts_keyword",
    "referral_path": "ts_referral_path",
    "ad_content": "ts_ad_content",
    "ad_slot": "ts_ad_slot",
    "ad_network_type": "ts_ad_network_type",
}
SESSION_CATEGORIES = list(SESSION_CATEGORY_SOURCES)

# Per-category family rules applied after cleaning.
_RULES = {
    "operating_system": console_os,
    "ad_content": lambda c: apply_rules(c, AD_CONTENT_RULES),
    "keyword": lambda c: apply_rules(c, KEYWORD_RULES),
    "referral_path": lambda c: apply_rules(c, REFERRAL_PATH_RULES),
    "source": google_source,
    "ad_slot": display_slot,
}


def cleaned_categories(prefix: str = "") -> list[Column]:
    """text_clean of every session category of a typed session row."""
    return [clean_text(F.col(src)).alias(prefix + name)
            for name, src in SESSION_CATEGORY_SOURCES.items()]


def normalised_category(name: str) -> Column:
    c = clean_text(F.col(SESSION_CATEGORY_SOURCES[name]))
    rule = _RULES.get(name)
    return rule(c) if rule else c


def normalised_categories() -> list[Column]:
    """Final category fields: cleaned text, family rules, and weekday."""
    return [normalised_category(n).alias(n) for n in SESSION_CATEGORIES] + [
        weekday_text(utc_day(F.col("visit_start_time"))).alias("visit_day_of_week")]


NORMALISED_CATEGORIES = SESSION_CATEGORIES + ["visit_day_of_week"]

# First-hit category name -> expression on the staged first-hit row.
HIT_CATEGORY_SOURCES = {
    "hit_type": lambda h: h.getField("type"),
    "page_hostname": lambda h: h.getField("page").getField("hostname"),
    "page_path": lambda h: h.getField("page").getField("pagePath"),
    "page_path_level1": lambda h: h.getField("page").getField("pagePathLevel1"),
    "page_path_level2": lambda h: h.getField("page").getField("pagePathLevel2"),
    "page_path_level3": lambda h: h.getField("page").getField("pagePathLevel3"),
    "page_path_level4": lambda h: h.getField("page").getField("pagePathLevel4"),
    "page_title": lambda h: h.getField("page").getField("pageTitle"),
    "search_keyword": lambda h: h.getField("page").getField("searchKeyword"),
    "referer": lambda h: h.getField("referer"),
    "action_type": lambda h: h.getField("eCommerceAction").getField("action_type"),
    "event_category": lambda h: h.getField("eventInfo").getField("eventCategory"),
    "event_action": lambda h: h.getField("eventInfo").getField("eventAction"),
    "content_group1": lambda h: h.getField("contentGroup").getField("contentGroup1"),
    "content_group2": lambda h: h.getField("contentGroup").getField("contentGroup2"),
    "content_group3": lambda h: h.getField("contentGroup").getField("contentGroup3"),
    "social_network": lambda h: h.getField("social").getField("socialNetwork"),
    "has_social_source_referral": lambda h: h.getField("social").getField("hasSocialSourceReferral"),
    "screen_name": lambda h: h.getField("appInfo").getField("screenName"),
    "landing_screen_name": lambda h: h.getField("appInfo").getField("landingScreenName"),
    "exit_screen_name": lambda h: h.getField("appInfo").getField("exitScreenName"),
}
HIT_CATEGORIES = list(HIT_CATEGORY_SOURCES) + ["dimension_value", "dimension_index"]


def cleaned_hit_categories(hit: Column | None = None,
                           dims: Column | None = None) -> list[Column]:
    """text_clean of the first hit's and first custom dimension's categories."""
    hit = F.col("hit") if hit is None else hit
    dims = F.col("dimensions") if dims is None else dims
    first_dim = F.try_element_at(dims, F.lit(1))
    out = [clean_text(f(hit)).alias(n) for n, f in HIT_CATEGORY_SOURCES.items()]
    out += [clean_text(first_dim.getField("value")).alias("dimension_value"),
            clean_text(first_dim.getField("index")).alias("dimension_index")]
    return out
