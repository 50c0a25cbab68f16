"""Category text normalisation and the ordered rewrite rules.

Cleaning order: strip outer white space, lower case, whole-line replacement of
missing-like text by ``not_available``, removal of parentheses, NULL to
``not_available``.  Regular expressions run in the JVM.  ``(?d)`` makes ``.``
stop only at a line feed (as in Python), ``(?U)`` makes ``\\d`` and ``\\s``
Unicode-aware.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "not_available"

# White space at either end: Unicode white space plus the ASCII separators
# (file, group, record, unit) that Python's str.strip also removes.
_OUTER_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Texts that mark a missing value, matched anywhere inside a line.  Matches start where a
# line does: tried from everywhere, the time would grow with the square of the text's length.
MISSING_LIKE_WORDS = ["not set", "not available", "not provided", "none"]
_MISSING_LIKE = r"(?d)(?<![^\n]).*?(?:" + "|".join(MISSING_LIKE_WORDS) + ").*"


def strip_outer(c: Column) -> Column:
    return F.regexp_replace(c, _OUTER_SPACE, "")


def is_missing_like(c: Column) -> Column:
    """True when the trimmed, lower-cased text contains a missing-like word."""
    low = F.lower(strip_outer(c))
    return F.coalesce(
        low.rlike("(?d)" + "|".join(MISSING_LIKE_WORDS)), F.lit(False))


def clean_text(c: Column) -> Column:
    """Normalise one category text; never NULL."""
    s = strip_outer(c.cast("string"))
    s = F.lower(s)
    s = F.regexp_replace(s, _MISSING_LIKE, NOT_AVAILABLE)
    s = F.regexp_replace(s, r"[()]", "")
    return F.coalesce(s, F.lit(NOT_AVAILABLE))


def apply_rules(c: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply (pattern, replacement) rules in order; each rewrites every match."""
    for pattern, replacement in rules:
        c = F.regexp_replace(c, "(?dU)" + pattern, F.lit(replacement))
    return c


# Game-console operating systems folded into one group (literal substrings).
CONSOLE_OS_NAMES = [
    ("nintendo wiiu", "nintendo wii"),
    ("nintendo 3ds", "nintendo wii"),
]

# Ad-content families: (pattern, family), applied in this order.
AD_CONTENT_RULES = [
    (r".*\d*/\d*/\d*", "daily ad display"),
    (r".*keyword.*", "keyword search"),
    (r".*full auto.*ad.*", "full auto ad"),
    (r".*google.*store.*|.*google.*merchandise.*|.*google.*paraphernalia.*",
     "google merchandise store"),
]

# Search-keyword families: (pattern, family), applied in this order.
KEYWORD_RULES = [
    (r".*google.*merch.*", "google merchandise"),
    (r".*google.*store.*|.*google.*shop.*|.google.*shop.*", "google store"),
    (r".*youtube.*|.you.*tube.*", "youtube"),
    (r".*shirt.*", "shirt"),
]

# Referral-path families: (pattern, family), applied in this order.
# The family name 'yt_abount' is spelled so on purpose (downstream codes use it).
REFERRAL_PATH_RULES = [
    (r".*yt/about.*", "yt_abount"),
    (r".*analytics.*web.*", "analytics_web"),
    (r".permissions.*using.*logo.*", "permission_logo"),
    (r".*googletopia.*", "googletopia"),
    (r".*visit.*google.*", "visit_google"),
    (r".*google.*merch.*", "google_merchandise_store"),
    (r".*forum.*", "forum"),
    (r".*comment.*", "comment"),
    (r".*intl.*", "intl"),
]


def console_os(c: Column) -> Column:
    for search, replacement in CONSOLE_OS_NAMES:
        c = F.replace(c, F.lit(search), F.lit(replacement))
    return c


def google_source(c: Column) -> Column:
    """A source starting with 'google.' becomes 'google_com'."""
    return F.when(c.startswith("google."), F.lit("google_com")).otherwise(c)


def display_slot(c: Column) -> Column:
    """The display-network ad slot counts as not available."""
    return F.when(c == "google display network", F.lit(NOT_AVAILABLE)).otherwise(c)
