"""Removal of repeated passages of several lines.

Every line is hashed, and so is known every pair of neighbouring lines.  Where pairs
stand further up in the corpus, one after the other, they form a repeated stretch,
whatever surrounds it.  The stretch is cut into chunks of two lines, and one of three
if the number of lines is odd, each of which stands as a whole in one earlier place.
If there is no place for the three, the stretch's last line stays: lines that only
repeat others one by one are text of their own.  Blank lines carry no text; they don't
count as neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.rows import row_key, same_row
from visitflow.operators.lookup import freeze


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) == ""


def line_pairs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row``, the hashes ``a`` and ``b`` of two neighbouring lines, and where the
    first and the second one are (``at``, ``next``), and the next line that isn't blank (``end``)."""
    lined = docs.select(row_key(key, text).alias("row"), _lines(text).alias("lines"))
    told = lined.select("row", F.size("lines").alias("n"), F.filter(
        F.transform("lines", lambda x, i: F.when(~_is_blank(x), F.struct(i.alias("at"), F.xxhash64(x).alias("hash")))),
        lambda t: t.isNotNull()).alias("told"))
    follower = lambda i: F.get("told", i + 1)
    # The outer form keeps the optimizer from testing the arrays ahead of time, which
    # would split the text anew.
    return (told.select("row", F.explode_outer(F.transform("told", lambda t, i: F.struct(
        t.hash.alias("a"), follower(i).hash.alias("b"), t.at.alias("at"), follower(i).at.alias("next"),
        F.coalesce(follower(i + 1).at, F.col("n")).alias("end")))).alias("pair"))
        .select("row", "pair.*").where("b is not null"))


def _mixed_hashes(docs: DataFrame, text: str) -> DataFrame:
    """Hashes that different lines share, from a comparison of the lines themselves."""
    lines = docs.select(F.explode_outer(_lines(text)).alias("line")).where(~_is_blank(F.col("line")))
    return (lines.select(F.xxhash64("line").alias("hash"), "line").distinct()
            .groupBy("hash").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("hash"))


def _repeated_chunks(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """``row`` and ``chunks``: the line numbers (from ``start`` to before ``end``) that repeat earlier places."""
    own, source = F.struct(F.col("row.id").isNull().alias("last"), "row", "at", "next"), F.col("first")
    before = Window.partitionBy("row").orderBy("at")
    joined = F.lag("next").over(before) == F.col("at")
    # the three lines of this pair and the one before stand together in an earlier place, too
    triple = (F.lag("first.row").over(before) == source.row) & (F.lag("first.next").over(before) == source.at)
    repeats = (pairs.join(shared, ["a", "b"]).where(own != source).select("row", "at", "next", "end", "first").distinct()
               .select("row", "at", "next", "end", F.coalesce(joined, F.lit(False)).alias("joined"),
                       F.coalesce(triple, F.lit(False)).alias("triple"), F.row_number().over(before).alias("i"))
               .withColumn("start", F.max(F.when(~F.col("joined"), F.col("i"))).over(before)))
    stretches = repeats.groupBy("row", "start").agg(
        F.min("at").alias("from"), F.max("end").alias("end"), F.max("next").alias("final"),
        (F.count(F.lit(1)) % 2 == 1).alias("even"),
        F.max(F.col("joined") & F.col("triple") & ((F.col("i") - F.col("start")) % 2 == 1)).alias("odd"))
    return stretches.groupBy("row").agg(F.collect_list(F.struct(
        F.col("from").alias("start"), F.expr("if(even or odd, end, final)").alias("end"))).alias("chunks"))


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages of two lines or more that occur earlier.

    Earlier is a smaller ``key`` (NULL comes last), or the same document further
    up.  Blank lines go with the line above them.  Lines that are repeated alone
    stay, and so do rows: a document that only repeats others is left with an empty
    text.  A NULL text stays NULL.  Rows with equal key and text are one document, so
    they don't remove each other's lines.  ``n_chars``, if there is such a column, is
    counted again.  Lines with the hash of another line (one in billions) are left
    alone.
    """
    place = F.struct(F.col("row.id").isNull().alias("last"), "row", "at", "next")
    pairs = line_pairs(docs, key, text)
    mixed = F.broadcast(freeze(_mixed_hashes(docs, text), "mixed-hashes"))
    shared = (pairs.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("final"))
              .where("first != final").select("a", "b", "first"))
    for line in ("a", "b"):
        shared = shared.join(mixed, F.col(line) == F.col("hash"), "left_anti")
    found = _repeated_chunks(pairs, shared).withColumnRenamed("row", "found")
    marked = (docs.select(F.struct("*").alias("doc"), row_key(key, text).alias("own"))
              .join(found, same_row("own", "found"), "left")
              .withColumn("lines", F.when(F.col("chunks").isNotNull(), _lines(f"doc.{text}"))))
    # Numbers of lines are subtracted as sets, which takes time in proportion to the lines.
    removed = F.flatten(F.transform("chunks", lambda c: F.sequence(c.start, c.end - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed)
    cut = marked.withColumn("cut", F.when(F.col("chunks").isNotNull(), F.concat_ws(
        "\n", F.transform(kept, lambda i: F.get("lines", i)))))
    changed = {text: F.col("cut"), "n_chars": F.length("cut")}
    return cut.select(*(F.when(F.col("chunks").isNull(), F.col("doc").getField(c)).otherwise(
        changed[c].cast(docs.schema[c].dataType)).alias(c) if c in changed else F.col("doc").getField(c).alias(c)
        for c in docs.columns))
