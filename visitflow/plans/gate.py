"""The gate before all other jobs: sound rows of the raw exports pass, broken ones are set aside."""

from __future__ import annotations

import json
import math
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from visitflow.session import new_work_path, remove_at_end
from visitflow.sources.exports import EXPORT_TABLES, JSON_COLUMNS, read_exports
from visitflow.sources.literal import _literal

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RULES = ["json", "lists", "numbers", "session_id"]
ANY = "any"
#: Fields of ``totals`` that other jobs read as numbers.
NUMBERS = ["bounces", "hits", "newVisits", "pageviews", "timeOnSite", "transactions", "transactionRevenue"]
_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _json_object(text: str | None) -> dict | None:
    def refuse(name):
        raise ValueError(name)  # NaN and Infinity aren't JSON

    try:
        value = json.loads(text, parse_constant=refuse, parse_int=str, parse_float=str) if text else None
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _is_number(value) -> bool:
    return isinstance(value, str) and bool(_NUMBER.fullmatch(value.strip(" "))) and math.isfinite(float(value))


def _is_list_of_objects(text: str | None) -> bool:
    if text is None:
        return True
    value = _literal(text)
    return isinstance(value, list) and all(isinstance(v, dict) for v in value)


@F.udf(ArrayType(StringType()), useArrow=False)
def _broken_content(totals: str | None, device: str | None, geo_network: str | None, traffic_source: str | None,
                    hits: str | None, custom_dimensions: str | None) -> list[str]:
    fields = _json_object(totals)
    checks = {
        "json": fields is not None and all(_json_object(x) is not None for x in (device, geo_network, traffic_source)),
        "lists": all(map(_is_list_of_objects, (hits, custom_dimensions))),
        "numbers": all(fields.get(n) is None or _is_number(fields[n]) for n in NUMBERS) if fields else True}
    return [rule for rule, holds in checks.items() if not holds]


def broken_rules() -> Column:
    """Names of the rules that a raw row breaks, in the order of ``RULES``.

    json: a JSON column isn't a JSON object.  lists: a list column is neither
    NULL nor a Python-literal list of objects.  numbers: a number in ``totals``
    is there, but isn't finite or no number.  session_id: it isn't made of the
    visitor's and the visit's id; a missing id counts as broken.
    """
    own = F.col("session_id") == F.concat("full_visitor_id", F.lit("_"), F.col("visit_id").cast("string"))
    return F.concat(_broken_content(*JSON_COLUMNS, "hits", "custom_dimensions"),
                    F.when(F.coalesce(own, F.lit(False)), F.array().cast("array<string>")).otherwise(F.array(F.lit("session_id"))))


def split_exports(exports: DataFrame, path: str) -> DataFrame:
    """Write the raw rows of ``exports`` to ``path`` in one pass, unchanged.

    Sound rows go to the folders ``export=.../sound=true``, broken ones to
    ``export=.../sound=false``; ``broken_rules`` says why.  Returns what was written.
    """
    checked = exports.withColumn("broken_rules", broken_rules())
    checked.withColumn("sound", F.size("broken_rules") == 0).write.partitionBy("export", "sound").parquet(path)
    written = StructType([*exports.schema, StructField("broken_rules", ArrayType(StringType())),
                          StructField("sound", BooleanType())])
    return exports.sparkSession.read.schema(written).parquet(path)


def export_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and rule, how many rows there are and how many break the rule."""
    path = new_work_path(spark, "checked-exports")
    checked = split_exports(read_exports(spark, data_dir), path)
    remove_at_end(spark, path)
    failed = {r: F.count_if(F.array_contains("broken_rules", r)) for r in RULES} | {ANY: F.count_if(~F.col("sound"))}
    counts = checked.groupBy("export").agg(
        F.count(F.lit(1)).alias("rows"), F.create_map(*[x for r, n in failed.items() for x in (F.lit(r), n)]).alias("failed"))
    names = spark.createDataFrame([(e, r) for e in EXPORT_TABLES for r in failed], "export string, rule string")
    return names.join(counts, "export", "left").select(
        "export", "rule", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce(F.col("failed")[F.col("rule")], F.lit(0)).alias("failed"))
