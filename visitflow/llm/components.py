"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.lookup import freeze


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per ``a``, the least of it and its ``b``s."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.where("b > a").join(_least_neighbour(both), "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger node to the smaller."""
    least = _least_neighbour(links)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is connected to) for every node
    of ``links`` (columns ``a`` and ``b``) that is not a root itself.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the
    links no longer change, which takes about log(n) rounds.  Nodes of any
    degree are safe: a neighbourhood is only ever reduced to its minimum.
    Links with a NULL end and links of a node to itself are left out.
    """
    links = freeze(links.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"))
                   .where("x != y").toDF("a", "b").distinct(), "links")
    before = None
    while before != (before := _state(links)):
        links = freeze(_small_star(freeze(_large_star(links), "links")), "links")
    return links.toDF("node", "root")
