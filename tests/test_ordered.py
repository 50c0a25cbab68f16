from pyspark.sql import Window
from pyspark.sql import functions as F

from visitflow.operators.ordered import first_by, sequence

ORDER = ["t", "sid"]


def _rows(spark):
    # Made-up visits: one hot key spread over many hour buckets, ties on time
    # broken by sid, NULL values, and a key with a single row.
    rows = []
    for i in range(400):
        rows.append(("hot", (i * 977) % 90000, f"s{i:04d}", None if i % 7 == 0 else float(i % 5)))
    rows += [("a", 10, "x2", 1.0), ("a", 10, "x1", 0.0), ("a", 7200, "x3", None),
             ("b", 5, "y1", 3.0)]
    return spark.createDataFrame(rows, "k string, t long, sid string, v double")


def test_sequence_equals_plain_window(spark):
    df = _rows(spark)
    got = sequence(df, ["k"], ORDER, ["v", "t"], time_col="t", bucket_seconds=3600)
    w = Window.partitionBy("k").orderBy(*ORDER)
    want = df.select("*", F.row_number().over(w).cast("int").alias("rn"),
                     F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"))
    cols = ["k", "t", "sid", "v", "rn", "prev_v", "prev_t"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_first_by_skips_nulls_and_orders_ties(spark):
    df = _rows(spark)
    got = {r.k: r.f for r in df.groupBy("k").agg(first_by("v", ORDER).alias("f")).collect()}
    assert got["a"] == 0.0      # x1 sorts before x2 at the same time
    assert got["b"] == 3.0
    hot = sorted((r.t, r.sid, r.v) for r in df.where("k = 'hot' AND v IS NOT NULL").collect())
    assert got["hot"] == hot[0][2]
