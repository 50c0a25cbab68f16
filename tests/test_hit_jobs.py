"""First-hit jobs against plain Python over the raw hit lists."""

import ast
import datetime as dt
import math

import pandas as pd
import pytest

from visitflow.plans import hits

ORDER = ["visit_start_time", "session_id", "loaded_at"]


def _number(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def _first_hits(folder):
    """Session id, visitor, number of the first hit, its products and their highest price, in visit order."""
    visits = pd.read_parquet(f"{folder}/visits.parquet", columns=["full_visitor_id", *ORDER, "hits"])
    rows = []
    for v in visits.sort_values(ORDER).itertuples():
        found = ast.literal_eval(v.hits) if v.hits else []
        hit = found[0] if found else {}
        prices = [p for x in hit.get("product", []) if (p := _number(x.get("productPrice"))) is not None]
        day = dt.datetime.fromtimestamp(v.visit_start_time, dt.UTC).date()
        if dt.date(2016, 8, 2) <= day <= dt.date(2017, 1, 17):
            rows.append((v.full_visitor_id, _number(hit.get("hitNumber")) or 0.0, len(hit.get("product", [])),
                         max(prices, default=None)))
    return pd.DataFrame(rows, columns=["visitor", "number", "products", "price"]).astype({"price": float})


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_hit_aggregates(spark, folder, request):
    folder = request.getfixturevalue(folder)
    wanted = _first_hits(folder).groupby("visitor").agg(
        number_mean=("number", "mean"), number_max=("number", "max"), products_mean=("products", "mean"),
        products_max=("products", "max"), price_max=("price", "max"))
    got = hits.hit_aggregates(spark, folder).toPandas().set_index("full_visitor_id")
    assert sorted(got.index) == sorted(wanted.index)
    names = dict(number_mean="hit_number_mean", number_max="hit_number_max", products_mean="product_len_mean",
                 products_max="product_len_max", price_max="max_price_max")
    for own, name in names.items():
        for visitor, value in wanted[own].items():
            other = got[name][visitor]
            assert (pd.isna(value) and pd.isna(other)) or math.isclose(value, other), (visitor, name)


def test_hit_lists_are_decoded_once(spark, sf_dir):
    plan = hits.hit_aggregates(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan
