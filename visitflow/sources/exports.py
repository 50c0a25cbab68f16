"""Raw visit exports: declared schema, JSON decoding and flattening.

An export has one row per delivered visit.  Four columns hold JSON objects
(totals, device, geo_network, traffic_source); hits and custom_dimensions
hold Python-literal lists (see ``literal``).  Every JSON leaf is declared as
text so that numbers and booleans survive verbatim whatever their JSON type;
typed columns are derived from that text.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.numeric import to_flag, to_number

EXPORT_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("full_visitor_id", T.StringType()),
    T.StructField("visit_id", T.LongType()),
    T.StructField("visit_number", T.LongType()),
    T.StructField("visit_start_time", T.LongType()),
    T.StructField("visit_date", T.StringType()),
    T.StructField("channel_grouping", T.StringType()),
    T.StructField("totals", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("geo_network", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("custom_dimensions", T.StringType()),
    T.StructField("hits", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]

HISTORY = "history"
SCORING = "scoring"
EXPORT_TABLES = {HISTORY: "visits", SCORING: "scoring_visits"}


def _text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


TOTALS_SCHEMA = _text_struct(
    "visits", "hits", "pageviews", "bounces", "newVisits", "timeOnSite",
    "transactions", "transactionRevenue", "totalTransactionRevenue",
    "sessionQualityDim")
DEVICE_SCHEMA = _text_struct(
    "browser", "browserVersion", "operatingSystem", "isMobile",
    "mobileDeviceModel", "deviceCategory")
GEO_SCHEMA = _text_struct(
    "continent", "subContinent", "country", "region", "metro", "city",
    "cityId", "networkDomain", "latitude", "longitude", "networkLocation")
ADWORDS_SCHEMA = _text_struct(
    "criteriaParameters", "page", "slot", "gclId", "adNetworkType", "isVideoAd")
TRAFFIC_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (
        "source", "medium", "campaign", "keyword", "referralPath", "adContent",
        "isTrueDirect")]
    + [T.StructField("adwordsClickInfo", ADWORDS_SCHEMA)])

JSON_COLUMNS = {
    "totals": TOTALS_SCHEMA,
    "device": DEVICE_SCHEMA,
    "geo_network": GEO_SCHEMA,
    "traffic_source": TRAFFIC_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str, export: str = HISTORY) -> DataFrame:
    """Read one raw export with its declared schema (visitor id stays text)."""
    return (spark.read.schema(EXPORT_SCHEMA)
            .parquet(table_path(data_dir, EXPORT_TABLES[export])))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports stacked, tagged with an ``export`` column."""
    parts = [read_export(spark, data_dir, e).withColumn("export", F.lit(e))
             for e in (HISTORY, SCORING)]
    return parts[0].unionByName(parts[1])


_CSV = {"multiLine": "true", "quote": '"', "escape": '"', "nullValue": "\0", "emptyValue": "", "mode": "FAILFAST"}


def _csv_records(lines: DataFrame) -> DataFrame:
    """The records (``value``) of CSV files, given by lines, without headers.  A line break within quotes
    doesn't end a record; whether a file block starts within quotes follows from the number of quotes before it."""
    def pieces_of(batches):
        """Join the lines of each record, as far as a batch has them.  ``opens`` and ``closes`` tell
        whether a piece has its record's start and end."""
        block, within = None, False
        for batch in (b.slice(at, 500) for b in batches for at in range(0, len(b), 500)):  # rows may be long
            lines = batch.column("value")
            odd = pc.count_substring(lines, '"').to_numpy() % 2 == 1
            header, opens, closes = np.zeros((3, len(batch)), bool)
            for i, (path, start, inside) in enumerate(zip(*(batch.column(c).to_pylist() for c in (*block_key, "inside")))):
                if (path, start) != block:
                    block, within, header[i] = (path, start), inside, start == 0
                opens[i] = not within
                within ^= bool(odd[i])
                closes[i] = not within
            cut = opens.copy()
            cut[0] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(batch))
            records = pa.ListArray.from_arrays(np.append(starts, len(batch)).astype(np.int32), lines.cast(pa.string()))
            found = pa.RecordBatch.from_pydict({
                "value": pc.binary_join(records, "\n"), "opens": opens[starts], "closes": closes[ends - 1],
                **{c: batch.column(c).take(pa.array(starts)) for c in (*block_key, "at")}})
            yield found.filter(pa.array(~header[starts]))

    block_key = ["file_path", "file_block_start"]
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    inside = lines.groupBy(*block_key).agg(F.sum(quotes).alias("n")).select(
        *block_key, (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    pieces = lines.join(F.broadcast(inside), block_key).select(*block_key, "at", "value", "inside").mapInArrow(
        pieces_of, "value string, opens boolean, closes boolean, file_path string, file_block_start long, at long")
    so_far = Window.partitionBy("file_path").orderBy("file_block_start", "at")
    parts = F.sort_array(F.collect_list(F.struct("file_block_start", "at", "value")))
    cut = (pieces.where("not (opens and closes)").withColumn("record", F.count_if("opens").over(so_far))
           .groupBy("file_path", "record").agg(parts.alias("parts")).select(F.array_join("parts.value", "\n").alias("value")))
    return pieces.where("opens and closes").select("value").unionByName(cut)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """A raw export from CSV files (a path or pattern) with its declared schema.

    Columns are found by the header of each file, so files may order them
    differently and have more.  Values with quotes or line breaks are in quotes, and
    quotes in them are doubled; an empty field is NULL without quotes and empty text
    with them.  Large files are read by many tasks, except where a carriage return
    alone ends lines.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.monotonically_increasing_id().alias("at"), "_metadata.file_path", "_metadata.file_block_start")
    headers = (lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
               .groupBy("header").agg(F.collect_list("file_path").alias("files")))
    out = spark.createDataFrame([], EXPORT_SCHEMA)
    for header, files in headers.collect():
        first = header.removesuffix("\r")
        names = next(csv.reader([first.split("\r")[0]]))
        schema = T.StructType([EXPORT_SCHEMA[n] if n in EXPORT_COLUMNS else T.StructField(f"_other{i}", T.StringType())
                               for i, n in enumerate(names)])
        if "\r" in first:
            rows = spark.read.csv([unquote(f) for f in files], schema, header=True, **_CSV)
        else:
            own = lines.join(F.broadcast(spark.createDataFrame([(f,) for f in files], "file_path string")), "file_path")
            record = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
            kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            rows = (_csv_records(own).select(record.alias("value")).where("value != ''")
                    .select(F.from_csv("value", kinds, _CSV).alias("row")).select("row.*"))
        out = out.unionByName(rows.select(*EXPORT_COLUMNS))
    return out


def decode_json(c: Column | str, schema: T.StructType) -> Column:
    return F.from_json(c, schema)


def with_decoded(df: DataFrame) -> DataFrame:
    """Add one struct column per JSON column: ``_totals``, ``_device``, ..."""
    return df.select("*", *[decode_json(F.col(c), s).alias(f"_{c}")
                            for c, s in JSON_COLUMNS.items()])


def row_key(cols: list[str] | None = None) -> Column:
    """A content key of a raw row: equal rows, and only those, share it."""
    cols = cols or EXPORT_COLUMNS
    # JSON holds timestamps to the millisecond only
    values = [F.unix_micros(c).alias(c) if c == "loaded_at" else F.col(c) for c in cols]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def typed_sessions(df: DataFrame) -> DataFrame:
    """Flatten decoded JSON into typed session columns (no cleaning, no fills).

    Keeps the raw columns needed downstream (loaded_at, hits,
    custom_dimensions) next to the flattened ones.
    """
    d = with_decoded(df)
    t, dv, g, ts = (F.col("_totals"), F.col("_device"), F.col("_geo_network"),
                    F.col("_traffic_source"))
    ad = ts.getField("adwordsClickInfo")
    cols = [
        *[F.col(c) for c in df.columns if c not in JSON_COLUMNS],
        F.timestamp_seconds("visit_start_time").alias("visit_time"),
        to_number(t.getField("hits")).alias("totals_hits"),
        to_number(t.getField("pageviews")).alias("totals_pageviews"),
        to_number(t.getField("bounces")).alias("totals_bounces"),
        to_number(t.getField("newVisits")).alias("totals_new_visits"),
        to_number(t.getField("timeOnSite")).alias("totals_time_on_site"),
        to_number(t.getField("transactions")).alias("totals_transactions"),
        to_number(t.getField("transactionRevenue")).alias("totals_transaction_revenue"),
        dv.getField("browser").alias("device_browser"),
        dv.getField("operatingSystem").alias("device_operating_system"),
        to_flag(dv.getField("isMobile")).alias("device_is_mobile"),
        dv.getField("deviceCategory").alias("device_category"),
        g.getField("continent").alias("geo_continent"),
        g.getField("subContinent").alias("geo_sub_continent"),
        g.getField("country").alias("geo_country"),
        g.getField("region").alias("geo_region"),
        g.getField("metro").alias("geo_metro"),
        g.getField("city").alias("geo_city"),
        g.getField("networkDomain").alias("geo_network_domain"),
        ts.getField("source").alias("ts_source"),
        ts.getField("medium").alias("ts_medium"),
        ts.getField("campaign").alias("ts_campaign"),
        ts.getField("keyword").alias("ts_keyword"),
        ts.getField("referralPath").alias("ts_referral_path"),
        ts.getField("adContent").alias("ts_ad_content"),
        to_flag(ts.getField("isTrueDirect")).alias("ts_is_true_direct"),
        to_number(ad.getField("page")).alias("ts_ad_page"),
        ad.getField("slot").alias("ts_ad_slot"),
        ad.getField("adNetworkType").alias("ts_ad_network_type"),
        to_flag(ad.getField("isVideoAd")).alias("ts_ad_is_video_ad"),
    ]
    return d.select(*cols)
