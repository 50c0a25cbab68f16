"""Top landing pages against plain Python over the raw hit lists."""

import ast
import json
from collections import defaultdict

from pyspark.sql import functions as F

from visitflow.functions.text import clean_text
from visitflow.plans import reports
from visitflow.sources.exports import EXPORT_COLUMNS, read_export


def test_copies_count_once(spark, odd_dir):
    pages = defaultdict(list)
    for row in {tuple(r) for r in read_export(spark, odd_dir).collect()}:
        r = dict(zip(EXPORT_COLUMNS, row))
        hits = ast.literal_eval(r["hits"] or "[]")
        if hits:
            totals = json.loads(r["totals"] or "{}")
            pages[(hits[0].get("page") or {}).get("pagePath")].append(
                (float(totals.get("bounces") or 0) == 1, float(totals.get("transactionRevenue") or 0)))
    cleaned = {r.p: r.c for r in spark.createDataFrame([(p,) for p in pages], "p string").select(
        "p", clean_text(F.col("p")).alias("c")).collect()}
    merged = defaultdict(list)
    for page, visits in pages.items():
        merged[cleaned[page]] += visits
    wanted = sorted(((-len(v), p, sum(b for b, _ in v) / len(v), round(sum(r for _, r in v) / 1e6, 6))
                     for p, v in merged.items()))[:20]
    got = reports.top_landing_pages(spark, odd_dir)
    assert [(-r.visits, r.landing_path, r.bounce_share, round(r.revenue, 6)) for r in got.orderBy("rank").collect()] == wanted


def test_hit_lists_are_not_shuffled(spark, odd_dir):
    plan = reports.top_landing_pages(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("hits#" in line for line in moved)
