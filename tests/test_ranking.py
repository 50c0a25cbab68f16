"""Places and medians against sorted lists."""

import random
import statistics

from pyspark.sql import functions as F

from visitflow.operators.ranking import group_medians, with_place


def test_places_and_medians(spark):
    rng = random.Random(1)
    groups = ["hot"] * 300 + ["a", "b", None] * 20 + ["single"]
    rows = [(g, rng.choice([None, 1.0, 2.5, rng.random()]), i) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "kind string, x double, place long").withColumnRenamed("place", "id").repartition(5)
    got = {r.id: r.place for r in with_place(df, ["kind"], [F.desc("x"), F.asc("id")]).collect()}
    for kind in set(groups):
        own = sorted((r for r in rows if r[0] == kind), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert [got[r[2]] for r in own] == list(range(1, len(own) + 1))
    medians = {r.kind: (r.x, r.id) for r in group_medians(df, ["kind"], ["x", "id"]).collect()}
    for kind in set(groups):
        own = [r for r in rows if r[0] == kind]
        known = [r[1] for r in own if r[1] is not None]
        assert medians[kind] == (statistics.median(known) if known else None, statistics.median(r[2] for r in own))


def test_no_rows(spark):
    df = spark.createDataFrame([], "kind string, x double")
    assert with_place(df, [], [F.asc("x")]).count() == group_medians(df, ["kind"], ["x"]).count() == 0
