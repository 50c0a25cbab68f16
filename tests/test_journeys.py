import ast
import json
import math
from collections import Counter
from itertools import combinations, pairwise

import pandas as pd
import pytest

from visitflow.plans import gate, journeys
from visitflow.sources.exports import EXPORT_COLUMNS, read_exports


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def visits(folder):
    rows = pd.concat([pd.read_parquet(f"{folder}/{t}.parquet") for t in ("visits", "scoring_visits")]).drop_duplicates()
    return [(r, ast.literal_eval(r.hits) if r.hits else []) for r in rows.itertuples()]


def action(hit):
    return str((hit.get("eCommerceAction") or {}).get("action_type"))


def cleaned(spark, texts):
    texts = sorted({t for t in texts if t is not None}) + [None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    return {r.t: r.c for r in rows.select("t", journeys.clean_text(rows.t).alias("c")).collect()}


def test_page_flow(spark, folder):
    paths = [[(h.get("page") or {}).get("pagePath") for h in hits if h.get("type") == "PAGE"] for _, hits in visits(folder)]
    names = cleaned(spark, {p for own in paths for p in own})
    want = Counter(step for own in paths if own for step in pairwise(["(entrance)", *map(names.get, own), "(exit)"]))
    left = Counter()
    for (page, _), n in want.items():
        left[page] += n
    got = journeys.page_flow_report(spark, folder).collect()
    assert {(r.from_page, r.to_page): r.steps for r in got} == want and len(got) == len(want)
    assert all(math.isclose(r.share, r.steps / left[r.from_page]) for r in got)


def test_funnel(spark, folder):
    rows = visits(folder)
    device = [json.loads(r.device).get("deviceCategory") for r, _ in rows]
    names = cleaned(spark, {*device, *(r.channel_grouping for r, _ in rows)})
    want = {}
    for (row, hits), kind in zip(rows, device):
        own = want.setdefault((names[row.channel_grouping], names[kind]), [0] * 5)
        far = max([int(action(h)) for h in hits if action(h) in "2356"], default=0)
        for i, stage in enumerate([0, 2, 3, 5, 6]):
            own[i] += far >= stage
    got = journeys.purchase_funnel(spark, folder).collect()
    assert {(r.channel, r.device_category): list(r)[2:7] for r in got} == want
    assert all(math.isclose(r.conversion, r.purchases / r.visits) for r in got)


def test_products_bought_together(spark, folder):
    baskets = [{p["productSKU"] for h in hits if action(h) == "6" for p in h.get("product") or []
                if p.get("productSKU") is not None} for _, hits in visits(folder)]
    baskets = [b for b in baskets if b]
    one = Counter(p for b in baskets for p in b)
    want = Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    got = journeys.products_bought_together(spark, folder).collect()
    assert {(r.product_a, r.product_b): r.baskets for r in got} == want
    for r in got:
        a, b, n = one[r.product_a], one[r.product_b], len(baskets)
        assert list(r)[3:] == pytest.approx([r.baskets / n, r.baskets / a, r.baskets / b, r.baskets * n / a / b])


def test_gate_counts_every_rule(spark, folder):
    got = {(r.export, r.rule): (r["rows"], r.failed) for r in gate.export_quality_gate(spark, folder).collect()}
    assert set(got) == {(e, r) for e in ("history", "scoring") for r in ("json", "lists", "numbers", "session_id", "any")}
    for export, table in (("history", "visits"), ("scoring", "scoring_visits")):
        rows = pd.read_parquet(f"{folder}/{table}.parquet")
        wrong = (rows["session_id"] != rows["full_visitor_id"] + "_" + rows["visit_id"].astype(str)).sum()
        assert got[export, "session_id"] == (len(rows), wrong)


# Deliberately broken values, made up for this test, and the rules that they break.
BROKEN = [
    ({}, []),
    ({"hits": None, "custom_dimensions": "[]", "totals": '{"hits": 3, "pageviews": "2.5", "bounces": null}'}, []),
    ({"totals": "{'hits': 1}"}, ["json"]),
    ({"device": "[]"}, ["json"]),
    ({"geo_network": None, "hits": "[1]"}, ["json", "lists"]),
    ({"custom_dimensions": "{}"}, ["lists"]),
    ({"hits": "[{'a': "}, ["lists"]),
    ({"totals": '{"hits": "many"}'}, ["numbers"]),
    ({"totals": '{"hits": true}', "session_id": "1"}, ["numbers", "session_id"]),
    ({"totals": '{"transactionRevenue": "1e999"}'}, ["numbers"]),
    ({"totals": '{"hits": NaN}'}, ["json"]),
    ({"session_id": None}, ["session_id"]),
]


def test_gate_sets_broken_rows_aside(spark, sf_dir, tmp_path):
    row = pd.read_parquet(f"{sf_dir}/visits.parquet").iloc[0].to_dict()
    rows = pd.DataFrame([row | change | {"visit_number": i} for i, (change, _) in enumerate(BROKEN)])
    rows.to_parquet(tmp_path / "visits.parquet", coerce_timestamps="us")
    rows[:0].astype(rows.dtypes).to_parquet(tmp_path / "scoring_visits.parquet", coerce_timestamps="us")
    exports = read_exports(spark, str(tmp_path))
    written = gate.split_exports(exports, str(tmp_path / "checked"))
    got = {r.visit_number: (r.sound, r.broken_rules) for r in written.collect()}
    assert got == {i: (not rules, rules) for i, (_, rules) in enumerate(BROKEN)}
    assert written.select(*EXPORT_COLUMNS).exceptAll(exports.select(*EXPORT_COLUMNS)).count() == 0
    report = {(r.export, r.rule): (r["rows"], r.failed) for r in gate.export_quality_gate(spark, str(tmp_path)).collect()}
    assert report["history", "any"] == (12, 10) and report["scoring", "any"] == (0, 0)
    assert report["history", "numbers"] == (12, 3)


def test_gate_does_not_gather_long_texts_in_arrow_batches(spark, sf_dir):
    plan = read_exports(spark, sf_dir).select(gate.broken_rules())._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
