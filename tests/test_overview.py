"""The overview panels agree with the jobs that compute each figure on its own."""

import json

from contrail import jobs


def test_overview_panels_match_their_jobs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.ops_overview(spark, folder).collect()
    panel = {}
    for r in rows:
        panel.setdefault(r.panel, []).append(r)
    kpis = jobs.latest_kpis(spark, folder).first().asDict()
    assert {r.item: r.value for r in panel["kpi"]} == {k: float(v) for k, v in kpis.items()}
    for name, job, key in (("top_airlines", jobs.top_airlines, "airline"),
                           ("busiest_hubs", jobs.busiest_hubs, "nearest_airport"),
                           ("top_countries", jobs.top_countries, "origin_country")):
        want = [(getattr(r, key), float(r.aircraft)) for r in job(spark, folder).collect()]
        got = [(r.item, r.value) for r in sorted(panel[name], key=lambda r: r.rank)]
        assert got == want
    assert {r.item: r.value for r in panel["anomalies"]} == {
        r.rule: float(r.aircraft) for r in jobs.anomaly_counts(spark, folder).collect()}
    as_text = lambda r: repr(sorted((k, v) for k, v in r.items()))
    points = [r.asDict() for r in jobs.map_points(spark, folder).drop("icao24").collect()]
    assert sorted(map(as_text, points)) == sorted(as_text(json.loads(r.detail) | {"layer": r.item}) for r in panel["map"])
    listed = [r.asDict() for r in jobs.flight_listing(spark, folder).collect()]
    assert sorted(map(as_text, listed)) == sorted(as_text(json.loads(r.detail)) for r in panel["flights"])
    assert len(panel.get("alerts", [])) == jobs.active_alerts(spark, folder).count()
    assert len(panel["activity_trend"]) == jobs.activity_trend(spark, folder).count()
