import ast
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from oracle import assert_same
from visitflow.operators import vocabulary as V
from visitflow.plans import categories, insights


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_retention_matches_sql(spark, folder):
    assert_same(insights.visitor_retention_cohorts(spark, folder), insights.VISITOR_RETENTION_COHORTS_SQL, folder)


def test_attribution_matches_sql(spark, folder):
    assert_same(insights.channel_attribution(spark, folder), insights.CHANNEL_ATTRIBUTION_SQL, folder)


# Made-up visits of two visitors: start, channel, revenue in dollars.
VISITS = {
    "a": [(100, "Referral", 0), (100, "Display", 0), (100, "Direct", 5), (200_000, "Direct", 7), (200_001, "Social", 0)],
    "b": [(100, "Direct", 3), (101, "Social", 2), (500_000, "Direct", 0), (900_000, "Direct", 1)],
}


def test_attribution_looks_past_direct_visits(spark, sf_dir, tmp_path):
    row = pd.read_parquet(f"{sf_dir}/visits.parquet").iloc[0].to_dict()
    rows = [row | {"full_visitor_id": v, "visit_start_time": at, "channel_grouping": channel,
                   "totals": f'{{"transactionRevenue": "{dollars * 1_000_000}"}}' if dollars else "{}"}
            for v, visits in VISITS.items() for at, channel, dollars in visits]
    pd.DataFrame(rows[:4]).to_parquet(tmp_path / "visits.parquet", coerce_timestamps="us")
    pd.DataFrame(rows[2:]).to_parquet(tmp_path / "scoring_visits.parquet", coerce_timestamps="us")
    got = {r.channel: tuple(r)[1:] for r in insights.channel_attribution(spark, str(tmp_path)).collect()}
    assert got == {"direct": (4, 16.0, 1, 3.0), "referral": (0, 0.0, 2, 12.0), "social": (1, 2.0, 2, 3.0)}


def test_products_match_brute_force(spark, folder):
    rows = pd.concat([pd.read_parquet(f"{folder}/{t}.parquet") for t in ("visits", "scoring_visits")]).drop_duplicates()
    want, names, prices = defaultdict(Counter), defaultdict(set), defaultdict(list)
    for text in rows["hits"].dropna():
        seen = set()
        for hit in ast.literal_eval(text):
            action = str((hit.get("eCommerceAction") or {}).get("action_type"))
            for product in hit.get("product") or []:
                sku = product.get("productSKU")
                if sku is None:
                    continue
                seen.add(sku)
                want[sku]["listed"] += 1
                names[sku].add(product.get("v2ProductName"))
                if action in "123456":
                    want[sku][insights.PRODUCT_ACTIONS[int(action) - 1]] += 1
                if product.get("productPrice") is not None:
                    prices[sku].append(float(product["productPrice"]) / 1e6)
        for sku in seen:
            want[sku]["visits"] += 1
    got = insights.product_performance(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        own = want[r.product_sku]
        assert all(r[c] == own[c] for c in ("visits", "listed", *insights.PRODUCT_ACTIONS))
        assert r.product_name in names[r.product_sku]
        mean = sum(prices[r.product_sku]) / len(prices[r.product_sku]) if prices[r.product_sku] else None
        assert r.mean_price == mean or math.isclose(r.mean_price, mean)


def test_drift_matches_brute_force(spark, folder):
    train = categories.train_category_rows(spark, folder).select(*V.SESSION_ENCODED).toPandas()
    scoring = categories.categorised_rows(insights.typed_export(spark, folder, "scoring")).select(
        *V.SESSION_ENCODED).toPandas()
    vocabulary = defaultdict(set)
    for job in (categories.vocab_topk, categories.fixed_vocabulary):
        for r in job(spark, folder).collect():
            vocabulary[r.column_name].add(r.value)
    got = {r.column_name: r for r in insights.category_drift_report(spark, folder).collect()}
    assert set(got) == set(vocabulary) and len(got) == 20
    for name, own in got.items():
        a, b = train[name], scoring[name]
        x, y = Counter(a), Counter(b)
        assert own.new_values == len(set(y) - set(x))
        assert math.isclose(own.outside_share, sum(v not in vocabulary[name] for v in b) / len(b), abs_tol=1e-9)
        shift = sum(abs(x[v] / len(a) - y[v] / len(b)) for v in {*x, *y}) / 2 if len(a) else None
        assert own.shift == shift or math.isclose(own.shift, shift, abs_tol=1e-9)
