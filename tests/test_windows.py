"""What window jobs read."""

from visitflow.plans import sessions


def test_window_range_reaches_the_scan_and_hits_are_not_read(spark, sf_dir):
    plan = sessions.visitor_core_stats(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.splitlines() if "FileScan" in x]
    assert scans and all("GreaterThanOrEqual(visit_start_time" in x for x in scans if "visits" in x)
    assert not any("hits:string" in x for x in scans)
