"""What visitors do within a visit: pages in a row, the way to a purchase, products bought together.

Hit lists are reduced to what a report needs before copies of a row are
dropped, so that no hit list is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.numeric import to_number
from visitflow.functions.text import NOT_AVAILABLE, clean_text
from visitflow.operators.lookup import freeze
from visitflow.sources.exports import DEVICE_SCHEMA, read_exports, row_key
from visitflow.sources.literal import literal_to_json

ENTRANCE, EXIT = "(entrance)", "(exit)"
PURCHASE = 6
#: Action types that lead to a purchase, and the column that counts the visits that got there.
FUNNEL = {2: "detail_views", 3: "carts", 5: "checkouts", PURCHASE: "purchases"}

_HITS = ("array<struct<type: string, page: struct<pagePath: string>, eCommerceAction: struct<action_type: string>, "
         "product: array<struct<productSKU: string>>>>")


def _per_visit(spark: SparkSession, data_dir: str, *columns: Column) -> DataFrame:
    """``columns``, made from ``decoded`` hits and the raw columns, of each different row of both exports."""
    rows = read_exports(spark, data_dir).withColumn("decoded", F.from_json(literal_to_json("hits"), _HITS))
    return rows.select(row_key().alias("row"), *columns).dropDuplicates(["row"]).drop("row")


def _action(hit: Column) -> Column:
    return to_number(hit["eCommerceAction"]["action_type"])


def page_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From each page, where visits go next and in which share of cases.

    Visits come from ``(entrance)`` and end in ``(exit)``; a reload leads from a
    page to itself.
    """
    pages = F.transform(F.filter("decoded", lambda h: h["type"] == "PAGE"),
                        lambda h: F.coalesce(h["page"]["pagePath"], F.lit(NOT_AVAILABLE)))
    outside = F.array(F.lit(None).cast("string"))
    raw = (_per_visit(spark, data_dir, pages.alias("pages")).where(F.size("pages") > 0)
           .select(F.explode(F.arrays_zip(F.concat(outside, "pages").alias("a"), F.concat("pages", outside).alias("b"))).alias("s"))
           .groupBy("s.a", "s.b").agg(F.count(F.lit(1)).alias("steps")))

    def named(path: str, end: str) -> Column:
        return F.when(F.col(path).isNull(), end).otherwise(clean_text(F.col(path)))

    steps = freeze(raw.groupBy(named("a", ENTRANCE).alias("from_page"), named("b", EXIT).alias("to_page"))
                   .agg(F.sum("steps").alias("steps")), "page-steps")
    left = steps.groupBy("from_page").agg(F.sum("steps").alias("left"))
    return steps.join(left, "from_page").select(
        "from_page", "to_page", "steps", (F.col("steps") / F.col("left")).alias("share"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and kind of device, how many visits got how far towards a purchase.

    A visit that buys has passed all stages before, whether they were recorded or not.
    """
    stages = F.filter(F.transform("decoded", _action), lambda a: a.isin(*FUNNEL))
    visits = _per_visit(spark, data_dir, clean_text(F.col("channel_grouping")).alias("channel"),
                        clean_text(F.from_json("device", DEVICE_SCHEMA)["deviceCategory"]).alias("device_category"),
                        F.array_max(stages).alias("stage"))
    return (visits.groupBy("channel", "device_category")
            .agg(F.count(F.lit(1)).alias("visits"),
                 *[F.count_if(F.col("stage") >= stage).alias(name) for stage, name in FUNNEL.items()])
            .withColumn("conversion", F.col("purchases") / F.col("visits")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that were bought in one visit, and how much more often than by chance."""
    bought = F.flatten(F.transform(
        F.filter("decoded", lambda h: (_action(h) == PURCHASE) & h["product"].isNotNull()),
        lambda h: F.filter(h["product"]["productSKU"], lambda sku: sku.isNotNull())))
    baskets = freeze(_per_visit(spark, data_dir, F.array_distinct(bought).alias("products"))
                     .where(F.size("products") > 0), "baskets")
    total = baskets.count()
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select("products", F.explode("products").alias("product_a"))
             .select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    confidence = F.col("baskets") / F.col("n_a")
    return (pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "baskets", (F.col("baskets") / F.lit(float(total))).alias("support"),
                    confidence.alias("confidence_ab"), (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
                    (confidence * F.lit(float(total)) / F.col("n_b")).alias("lift")))
