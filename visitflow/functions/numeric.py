"""Numeric helpers with the project's missing-value and ratio rules.

Missing is always NULL, never NaN: aggregates then skip it the way the
feature definitions expect.  Ratios keep +/-Infinity for a zero denominator
(x/0 with x > 0 is +Infinity, x < 0 is -Infinity, 0/0 is missing) instead of
raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")
LARGEST = 1.7976931348623157e308
"""The largest finite double, which stands for infinity in model inputs."""


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den with the infinity rule for a zero denominator."""
    num = num.cast("double")
    den = den.cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0,
              F.when(num > 0, F.lit(POS_INF))
              .when(num < 0, F.lit(NEG_INF))
              .otherwise(F.lit(None).cast("double")))
        .otherwise(nan_to_null(num / den))
    )


def to_number(text: Column) -> Column:
    """Text (or a bare JSON number kept as text) to double; bad text is NULL."""
    return nan_to_null(text.try_cast("double"))


def to_flag(text: Column) -> Column:
    """JSON boolean kept as text ('true'/'false') to BOOLEAN; anything else NULL."""
    low = F.lower(F.trim(text))
    return (F.when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def gap_mean(x: Column, n: Column) -> Column:
    """sum(x) / (n - 1), NULL when n = 1 (first row of a series carries 0)."""
    return F.when(n > 1, nan_to_null(F.coalesce(F.sum(x), F.lit(0.0)) / (n - 1)))
