"""The grid nearest-airport join against comparing every pair."""

import random
import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from contrail.functions.geo import great_circle_km
from contrail.operators import nearest
from contrail.operators.nearest import nearest_join, pairs_within

POINTS = "pid long, latitude double, longitude double"
AIRPORTS = "iata string, latitude double, longitude double"


def brute(spark, points, airports):
    """Nearest by rounded km, smallest label, null last, over every pair (small inputs only)."""
    best = {}
    for p in points:
        scored = []
        for a in airports:
            if a[1] is None or a[2] is None:
                continue
            km = spark_km(p[1], p[2], a[1], a[2])
            scored.append((km, a[0] is None, a[0] or ""))
        if scored:
            km, isnull, label = min(scored)
            best[p[0]] = (None if isnull else label, km)
    return best


def spark_km(lat1, lon1, lat2, lon2):
    import math
    p1, p2 = math.radians(lat1), math.radians(lat2)
    c = math.cos(p1) * math.cos(p2) * math.cos(math.radians(lon2) - math.radians(lon1)) + math.sin(p1) * math.sin(p2)
    d = 6371.0 * math.acos(min(1.0, max(-1.0, c)))
    return int(math.floor(d + 0.5))


def run(spark, points, airports, **kw):
    pts = spark.createDataFrame(points, POINTS)
    aps = spark.createDataFrame(airports, AIRPORTS)
    return {r.pid: (r.nearest_airport, r.nearest_airport_km) for r in nearest_join(pts, aps, **kw).collect()}


def test_fixture_distances_and_ties(spark):
    points = [(1, 0.0, 179.5), (2, 0.0, 0.0), (3, 10.0, 10.0)]
    airports = [("ANT", 0.0, -179.5), ("AAA", 0.0, 1.002), ("BBB", 0.0, -0.998),
                ("SLF", 10.0, 10.0), ("NOC", None, 10.0)]
    got = run(spark, points, airports)
    assert got[1] == ("ANT", 111)
    assert got[2] == ("AAA", 111)
    assert got[3] == ("SLF", 0)
    far = run(spark, [(1, 0.0, 0.0)], [("OPP", 0.0, 180.0)])
    assert far[1] == ("OPP", 20015)


def test_no_candidates_gives_no_rows(spark):
    assert run(spark, [(1, 0.0, 0.0)], [("X", None, 1.0)]) == {}


def test_null_label_wins_only_when_strictly_nearer(spark):
    got = run(spark, [(1, 0.0, 0.0), (2, 5.0, 5.0)], [(None, 0.0, 0.0), ("ZZZ", 0.001, 0.0), (None, 5.0, 5.0)])
    assert got[1] == ("ZZZ", 0)
    assert got[2] == (None, 0)


coord = st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False))


@settings(max_examples=8, deadline=None)
@given(st.lists(coord, min_size=1, max_size=40), st.lists(coord, min_size=1, max_size=60),
       st.integers(0, 2 ** 31))
def test_matches_every_pair(spark, pts, aps, seed):
    rnd = random.Random(seed)
    points = [(i, la, lo) for i, (la, lo) in enumerate(pts)]
    # Duplicate a point many times: a heavily repeated point must keep all its rows.
    points += [(1000 + i, pts[0][0], pts[0][1]) for i in range(5)]
    labels = [rnd.choice([None, "AAA", "BBB", "CCC"]) for _ in aps]
    airports = [(labels[i], la, lo) for i, (la, lo) in enumerate(aps)]
    assert run(spark, points, airports) == brute(spark, points, airports)
    assert run(spark, points, airports, per_block=1, growth=2) == brute(spark, points, airports)


def test_shuffle_mode_matches_broadcast(spark):
    rnd = random.Random(3)
    points = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(300)]
    airports = [(f"A{i:03d}", rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(200)]
    assert run(spark, points, airports, broadcast_limit=10) == run(spark, points, airports)


def test_points_near_airports_are_never_grouped(spark, monkeypatch):
    """A table of points held to group them would grow with each task's share of the input."""
    monkeypatch.setattr(nearest, "materialize", lambda df, name: df)
    airports = [(f"A{i:03d}", 10.0 + i // 20, 10.0 + i % 20) for i in range(400)]
    points = [(i, 12.0 + i % 9, 12.0 + i % 11) for i in range(50)]
    found = nearest_join(spark.createDataFrame(points, POINTS), spark.createDataFrame(airports, AIRPORTS))
    assert found.where("nearest_airport_km = 0").count() == 50
    assert not re.search(r"Aggregate \[[^\]]*pid", found._jdf.queryExecution().optimizedPlan().toString())


def test_many_airports_are_not_broadcast_for_a_small_file(spark, monkeypatch):
    monkeypatch.setattr(nearest, "materialize", lambda df, name: df)
    points = spark.createDataFrame([(i, 12.0 + i % 9, 12.0) for i in range(20)], POINTS)
    airports = spark.range(400).selectExpr("cast(id as string) iata", "10D + floor(id / 20) latitude", "10D + id % 20 longitude")
    plan = nearest_join(points, airports, broadcast_limit=10)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [_pkey" in plan and "BroadcastHashJoin [_pkey" not in plan


def test_far_points_and_clustered_airports(spark):
    rnd = random.Random(8)
    points = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(60)] + [(99, 90.0, 0.0), (100, -90.0, 0.0)]
    # Two dense clusters, and a ring at one distance from the poles.
    airports = [(f"A{i:03d}", 40 + rnd.gauss(0, 0.2), 100 * (i % 2) + rnd.gauss(0, 0.2)) for i in range(800)]
    airports += [(f"R{i:02d}", 1.0, 4.0 * i) for i in range(90)]
    assert run(spark, points, airports) == run(spark, points, airports, broadcast_limit=10) == brute(spark, points, airports)


def test_pairs_within_radius_matches_every_pair(spark):
    rnd = random.Random(5)
    points = [(i, rnd.uniform(-2, 2), rnd.uniform(179, 181) - 360 * (i % 2)) for i in range(200)]
    airports = [(f"A{i:02d}", rnd.uniform(-2, 2), rnd.uniform(-180, 180) if i % 3 else 179.9) for i in range(40)]
    pts = spark.createDataFrame(points, POINTS)
    aps = spark.createDataFrame(airports, AIRPORTS)
    got = sorted((r.pid, r.iata) for r in pairs_within(pts, aps, 50).collect())
    want = sorted((p[0], a[0]) for p in points for a in airports if spark_km(p[1], p[2], a[1], a[2]) <= 50)
    assert got == want


def test_distance_expression_matches_python(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    got = [round(r.km) for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()]
    assert got == [111, 20015]
