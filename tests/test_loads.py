import pytest
from pyspark.sql import functions as F

from visitflow.functions.numeric import to_number
from visitflow.functions.text import clean_text
from visitflow.plans import loads
from visitflow.sources.exports import EXPORT_COLUMNS, TOTALS_SCHEMA, read_table


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_incremental_load_equals_distinct_rows(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    got = loads.incremental_visit_load(spark, d, files_per_batch=1)
    want = read_table(spark, d, "visits").select(*EXPORT_COLUMNS).distinct()
    _same_multiset(got.select(*EXPORT_COLUMNS), want)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_session_upsert_equals_latest_delivery(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    got = loads.session_table_upsert(spark, d)
    v = read_table(spark, d, "visits")
    rank = F.struct("loaded_at", "visit_start_time", "totals")
    cols = ["full_visitor_id", "visit_id", "visit_number", "visit_start_time", "visit_date",
            "totals", "hits", "loaded_at"]
    want = v.groupBy("session_id").agg(
        F.max_by(F.struct(*cols), rank).alias("r"), F.count(F.lit(1)).alias("deliveries")
    ).select("session_id", *[F.col("r").getField(c).alias(c) for c in cols], "deliveries")
    assert got.columns == want.columns
    _same_multiset(got, want)


def test_channel_stream_equals_batch(spark, odd_dir):
    got = loads.channel_revenue_stream(spark, odd_dir, files_per_batch=1)
    v = read_table(spark, odd_dir, "visits").select(*EXPORT_COLUMNS).distinct()
    rev = F.coalesce(to_number(F.from_json("totals", TOTALS_SCHEMA).getField("transactionRevenue")),
                     F.lit(0.0))
    want = (v.select(F.date_trunc("hour", F.timestamp_seconds("visit_start_time")).alias("hour"),
                     clean_text(F.col("channel_grouping")).alias("channel"), rev.alias("r"))
            .groupBy("hour", "channel")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("r") > 0).alias("buyers"),
                 (F.sum("r") / 1e6).alias("revenue")))
    g = {(r.hour, r.channel): (r.visits, r.buyers, round(r.revenue, 6)) for r in got.collect()}
    w = {(r.hour, r.channel): (r.visits, r.buyers, round(r.revenue, 6)) for r in want.collect()}
    assert g == w


def test_incremental_load_survives_stop_and_restart(spark, odd_dir):
    import tempfile

    from visitflow.streaming import visit_stream as VS

    root = tempfile.mkdtemp(prefix="restart-")
    v = read_table(spark, odd_dir, "visits").select(*EXPORT_COLUMNS)
    mid = v.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.5)")).first()[0]
    early = v.where(F.unix_micros("loaded_at") < mid)
    late = v.where(F.unix_micros("loaded_at") >= mid)
    landing, store, ckpt = f"{root}/files", f"{root}/store", f"{root}/ckpt"
    # First run sees only the early deliveries, then stops.
    loads.land_by_arrival(early, landing)
    VS.run_incremental_load(spark, f"{landing}/m*", store, ckpt, 2)
    first = VS.read_store(spark, store).count()
    # A restart with nothing new changes nothing.
    VS.run_incremental_load(spark, f"{landing}/m*", store, ckpt, 2)
    assert VS.read_store(spark, store).count() == first
    # The later deliveries land in new folders; the next run picks up only them.
    loads.land_by_arrival(late, f"{landing}/late")
    VS.run_incremental_load(spark, f"{landing}/{{m*,late/m*}}", store, ckpt, 3)
    _same_multiset(VS.read_store(spark, store), v.distinct())


def test_rows_that_land_late_are_stored(spark, odd_dir):
    import tempfile

    from visitflow.streaming import visit_stream as VS

    root = tempfile.mkdtemp(prefix="late-")
    v = read_table(spark, odd_dir, "visits").select(*EXPORT_COLUMNS)
    mid = v.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.5)")).first()[0]
    newer = F.unix_micros("loaded_at") >= mid
    moved = v.limit(1).withColumn("loaded_at", F.timestamp_micros(F.unix_micros("loaded_at") + 1))
    v = v.unionByName(moved)  # a row that differs by a microsecond only is another row
    for part, name in ((v.where(newer), "a"), (v.where(~newer), "b"), (v, "c")):
        part.write.parquet(f"{root}/files/{name}")
        VS.run_incremental_load(spark, f"{root}/files/*", f"{root}/store", f"{root}/progress")
    _same_multiset(VS.read_store(spark, f"{root}/store"), v.distinct())


def test_files_of_a_delivery_follow_its_rows(spark, odd_dir, tmp_path):
    v = read_table(spark, odd_dir, "visits").select(*EXPORT_COLUMNS)
    months = v.groupBy(F.date_format("loaded_at", "yyyyMM").alias("m")).count().collect()
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    try:
        loads.land_by_arrival(v, str(tmp_path / "whole"))
        loads.land_by_arrival(v, str(tmp_path / "parts"), rows_per_file=10)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    for r in months:
        assert len(list((tmp_path / f"whole/m{r.m}").glob("*.parquet"))) == 1
        assert len(list((tmp_path / f"parts/m{r.m}").glob("*.parquet"))) <= -(-r["count"] // 10)
    _same_multiset(spark.read.parquet(str(tmp_path / "parts/m*")), v)


def test_a_day_is_stored_in_few_files(spark, sf_dir, tmp_path):
    from visitflow.streaming import visit_stream as VS

    VS.run_incremental_load(spark, f"{sf_dir}/visits.parque*", str(tmp_path / "store"), str(tmp_path / "progress"))
    days = list((tmp_path / "store").glob("batch=*/loaded_day=*"))
    assert len(days) > 100 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)


def test_only_folders_of_given_days_are_read(spark, tmp_path):
    from visitflow.streaming import visit_stream as VS

    store = str(tmp_path / "store")
    assert VS._day_folders(spark, store, [1]) == []
    for batch in (0, 1):
        days = spark.createDataFrame([(1, "a"), (2, "b"), (12, "c"), (None, "d")], "loaded_day long, row_key string")
        days.write.partitionBy("loaded_day").parquet(f"{store}/batch={batch}")
    found = [f.split("store/")[1] for f in VS._day_folders(spark, store, [2, None])]
    assert sorted(found) == [f"batch={b}/loaded_day={d}" for b in (0, 1) for d in ("2", "__HIVE_DEFAULT_PARTITION__")]
