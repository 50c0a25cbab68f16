"""Decoding of Python-literal list columns (single quotes, True, None).

``custom_dimensions`` is a list of small dicts of text; the JVM JSON reader
decodes it with single quotes allowed, and only rows it cannot read exactly
go through Python.  ``hits`` holds ``True``/``None`` tokens everywhere, so it
is decoded by one Python function that returns just the element count and the
first hit re-encoded as JSON; the JVM then reads that JSON with a declared
schema.  That function is the only Python code on the ingest path and runs once
per staged export.

Hit lists are long texts.  They go to Python some rows at a time rather than in
Arrow batches of thousands, so that its memory doesn't depend on how many rows a
task has.
"""

from __future__ import annotations

import ast
import json
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The decoding functions travel with the task (by value), so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


PRODUCT_SCHEMA = _text_struct(
    "productSKU", "v2ProductName", "v2ProductCategory", "productVariant",
    "productBrand", "productPrice", "localProductPrice", "productListName",
    "productListPosition")
PROMOTION_SCHEMA = _text_struct("promoId", "promoName", "promoCreative", "promoPosition")

HIT_SCHEMA = T.StructType([
    *[T.StructField(n, T.StringType()) for n in (
        "hitNumber", "time", "hour", "minute", "isInteraction", "isEntrance",
        "isExit", "type", "referer", "dataSource")],
    T.StructField("page", _text_struct(
        "pagePath", "hostname", "pageTitle", "pagePathLevel1", "pagePathLevel2",
        "pagePathLevel3", "pagePathLevel4", "searchKeyword", "searchCategory")),
    T.StructField("appInfo", _text_struct(
        "screenName", "landingScreenName", "exitScreenName", "screenDepth")),
    T.StructField("eCommerceAction", _text_struct("action_type", "step")),
    T.StructField("eventInfo", _text_struct("eventCategory", "eventAction", "eventLabel")),
    T.StructField("product", T.ArrayType(PRODUCT_SCHEMA)),
    T.StructField("promotion", T.ArrayType(PROMOTION_SCHEMA)),
    T.StructField("promotionActionInfo", _text_struct("promoIsView", "promoIsClick")),
    T.StructField("contentGroup", _text_struct(
        "contentGroup1", "contentGroup2", "contentGroup3", "contentGroup4",
        "contentGroup5", "contentGroupUniqueViews1", "contentGroupUniqueViews2",
        "contentGroupUniqueViews3", "previousContentGroup1", "previousContentGroup2",
        "previousContentGroup3", "previousContentGroup4", "previousContentGroup5")),
    T.StructField("social", _text_struct(
        "socialInteractionNetworkAction", "hasSocialSourceReferral", "socialNetwork")),
    T.StructField("transaction", _text_struct("currencyCode", "affiliation")),
    T.StructField("item", _text_struct("currencyCode")),
    T.StructField("exceptionInfo", _text_struct("isFatal")),
    T.StructField("latencyTracking", _text_struct(
        "domLatencyMetricsSample", "pageLoadSample", "speedMetricsSample")),
])

DIMENSION_SCHEMA = _text_struct("index", "value")
DIMENSIONS_SCHEMA = T.ArrayType(DIMENSION_SCHEMA)

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}

# Python escapes that the JVM reader would not read the way Python does.
_PY_ONLY_ESCAPES = r"\\[xUN0-7abfv]"


def _refuse(name):
    raise ValueError(name)


def _as_json(text: str) -> str | None:
    """A literal without escapes, written as JSON; None where the two may differ in meaning.

    Between texts in double quotes there must be whole texts in single quotes only.
    """
    pieces = text.split('"')
    if "\\" in text or "\0" in text or any(x.count("'") % 2 for x in pieces[::2]):
        return None
    parts = "\0".join(pieces[::2]).split("'")
    bare = '"'.join(parts[::2])
    if "true" in bare or "false" in bare or "null" in bare:
        return None
    parts[::2] = bare.replace("True", "true").replace("False", "false").replace("None", "null").split('"')
    pieces[::2] = '"'.join(parts).split("\0")
    return '"'.join(pieces)


def _literal(text):
    """The value of a Python literal, None if it isn't one.

    Most texts mean the same as JSON once quotes and names are changed, and are read
    many times faster that way; all others are left to Python's own reader.
    """
    try:
        return json.loads(_as_json(text), parse_constant=_refuse)
    except (ValueError, TypeError, RecursionError):
        pass
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def _to_json(value) -> str | None:
    if value is None:
        return None
    return json.dumps(value, default=str, ensure_ascii=False)


@F.udf(T.StringType(), useArrow=False)
def literal_to_json(text: str | None) -> str | None:
    """Python literal text -> JSON text (NULL when not a literal)."""
    return None if text is None else _to_json(_literal(text))


HEAD_SCHEMA = T.StructType([
    T.StructField("count", T.IntegerType()),
    T.StructField("first", T.StringType()),
])


@F.udf(HEAD_SCHEMA, useArrow=False)
def literal_list_head(text: str | None) -> tuple[int | None, str | None]:
    """Python literal list -> (element count, first element as JSON)."""
    value = None if text is None else _literal(text)
    if not isinstance(value, (list, tuple)):
        return None, None
    return len(value), _to_json(value[0]) if value else None


def decode_literal_list(c: Column, schema: T.ArrayType) -> Column:
    """Decode a Python-literal list of plain dicts of text.

    The JVM reader handles rows without ``True``/``None`` tokens or Python-only
    escapes; the remaining rows (and only they) are sent through Python.
    """
    jvm = F.from_json(c, schema, _JSON_OPTIONS)
    need_python = c.isNotNull() & (jvm.isNull() | c.rlike(_PY_ONLY_ESCAPES))
    via_python = F.from_json(literal_to_json(F.when(need_python, c)), schema)
    return F.when(need_python, via_python).otherwise(jvm)


def read_first_hit(head: Column) -> Column:
    """First hit struct from the ``literal_list_head`` result."""
    return F.from_json(head.getField("first"), HIT_SCHEMA)
