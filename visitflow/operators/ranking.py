"""Places of rows in an order, and medians, without gathering a group in one task.

Rows are sorted in ranges that together hold all groups, so a large group spreads
over many tasks.  A row's place is its place in its range plus the rows that its
group has in earlier ranges; only these counts, a row for each group and range, are
ever brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.lookup import freeze

_RANGE_BITS = 33
"""``monotonically_increasing_id`` has the partition above so many bits."""


def with_place(rows: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "place") -> DataFrame:
    """``rows`` with their place (from 1) within their group, by ``order``.

    NULL is a group like any other.  Rows that are equal in ``order`` get different
    places, in no given order.
    """
    by = [*(F.col(g).asc_nulls_first() for g in group), *order]
    placed = freeze(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("_at", F.monotonically_increasing_id()), "places")
    part = F.shiftright("_at", _RANGE_BITS)
    parts = placed.groupBy(*group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*(F.col(g).alias(f"_{g}") for g in group), "_part",
                          (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = part == F.col("_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return placed.join(starts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(out))


def group_medians(rows: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Exact medians of number columns, a row for each group; NULLs don't count."""
    values = rows.select(*group, F.explode(F.array(*(
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns))).alias("_x")).select(
        *group, "_x.*").where("_value is not null")
    keys = [*group, "_column"]
    placed = with_place(values, keys, [F.col("_value")])
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    middle = (2 * F.col("place") >= F.col("_size")) & (2 * F.col("place") <= F.col("_size") + 2)
    found = placed.join(sizes, same).where(middle).groupBy(*group).agg(*(
        F.avg(F.when(F.col("_column") == c, F.col("_value"))).alias(c) for c in columns))
    return found
