import time

from pyspark.sql import functions as F

from visitflow.functions.text import AD_CONTENT_RULES, apply_rules, clean_text


def _clean(spark, values, rules=None):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    c = clean_text(F.col("x"))
    if rules:
        c = apply_rules(c, rules)
    return [r[0] for r in df.select(c).collect()]


def test_clean_rules(spark):
    got = _clean(spark, [" (Direct) ", "(not set)", "nonesuch", None, "A ", "Chrome\t"])
    assert got == ["direct", "not_available", "not_available", "not_available", "a", "chrome"]


def test_clean_is_idempotent(spark):
    values = [" (Direct) ", "Mixed Case", "x (y) z", "not available in this export"]
    once = _clean(spark, values)
    assert _clean(spark, once) == once


def test_ad_content_dates_with_unicode_digits(spark):
    # Made-up ad texts; the second uses Arabic-Indic digits.
    got = _clean(spark, ["ad 3/11/14 foo", "ad ٣/١١/١٤ foo", "plain"],
                 AD_CONTENT_RULES)
    assert got == ["daily ad display foo", "daily ad display foo", "plain"]


def test_long_texts_are_cleaned_in_linear_time(spark):
    started = time.monotonic()
    rows = spark.createDataFrame([("a b " * 100_000,), ("x\n" + "y" * 1000 + " None\nz",)], "t string")
    long, marked = (r[0] for r in rows.select(clean_text(F.col("t"))).collect())
    assert len(long) == 399_999 and marked == "x\nnot_available\nz"
    assert time.monotonic() - started < 60
