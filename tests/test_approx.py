import math

import pandas as pd
import pytest

from visitflow.plans import categories, reports

from oracle import duck


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_daily_visitors_close_to_exact(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = {r.visit_date: (r.visitors, r.rows) for r in reports.approx_daily_visitors(spark, d).collect()}
    _, exact = duck("""SELECT visit_date, count(DISTINCT full_visitor_id), count(*)
                       FROM (SELECT visit_date, full_visitor_id FROM visits
                             UNION ALL SELECT visit_date, full_visitor_id FROM scoring_visits)
                       GROUP BY visit_date""", d)
    assert set(got) == {r[0] for r in exact}
    for day, visitors, rows in exact:
        assert got[day][1] == rows
        assert abs(got[day][0] - visitors) <= max(1, 0.02 * visitors)


@pytest.mark.parametrize("sf", ["sf0.1"])
def test_revenue_quantiles_rank_within_one_percent(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = {r.channel: r for r in reports.approx_revenue_quantiles(spark, d).collect()}
    _, rows = duck(f"""SELECT channel, rev FROM (
                         SELECT ({categories._clean_sql("channel_grouping")}) AS channel,
                                TRY_CAST(json_extract_string(totals, '$.transactionRevenue') AS DOUBLE)
                                  / 1000000.0 AS rev
                         FROM visits) WHERE rev > 0""", d)
    exact = pd.DataFrame(rows, columns=["channel", "rev"])
    assert set(got) == set(exact.channel)
    for channel, g in exact.groupby("channel"):
        values = sorted(g.rev)
        n = len(values)
        assert got[channel].buying_visits == n
        for q, v in ((0.5, got[channel].p50), (0.9, got[channel].p90), (0.99, got[channel].p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, math.ceil(0.01 * n))
