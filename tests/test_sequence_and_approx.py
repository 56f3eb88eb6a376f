"""Bucketed per-key operators against plain windows; sketch results against their bounds."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators.sequence import carry, carry_both, running_count, runs, with_previous
from contrail.plans import approx, models
from tests.compare import duck


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(11)
    data = []
    for k in range(6):
        t = 0
        # One key holds most rows, as a hot key would.
        for _ in range(400 if k == 0 else 30):
            t += rnd.choice([1, 2, 3, 50])
            data.append((f"k{k}", t, rnd.choice([None, float(rnd.randint(0, 9))]), rnd.random() < 0.3))
    return spark.createDataFrame(data, "key string, t long, v double, flag boolean")


@pytest.mark.parametrize("bucket", [7, 40, 100000])
def test_carry_and_previous_match_windows(spark, rows, bucket):
    w = Window.partitionBy("key").orderBy("t")
    want = rows.select("key", "t",
                       F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("f"),
                       F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("b"),
                       F.lag("t").over(w).alias("p"),
                       F.sum(F.col("flag").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"))
    got = carry(rows, "key", "t", F.col("v"), "f", bucket_seconds=bucket)
    got = carry(got, "key", "t", F.col("v"), "b", forward=False, bucket_seconds=bucket)
    got = with_previous(got, "key", "t", [], out="prev", bucket_seconds=bucket)
    got = running_count(got, "key", "t", F.col("flag"), "n", bucket_seconds=bucket)
    got = got.select("key", "t", "f", "b", F.col("prev.t").alias("p"), "n")
    assert sorted(got.collect()) == sorted(want.collect())
    both = carry_both(rows, "key", "t", F.col("v"), "f", "b", bucket_seconds=bucket).select("key", "t", "f", "b")
    assert sorted(both.collect()) == sorted(want.select("key", "t", "f", "b").collect())


@pytest.mark.parametrize("bucket", [7, 40, 100000])
def test_runs_match_windows(spark, rows, bucket):
    def starts(prev, cur):
        return prev.isNull() | (cur["t"] - prev["t"] > 10) | ~prev["flag"].eqNullSafe(cur["flag"])
    w = Window.partitionBy("key").orderBy("t")
    plain = rows.withColumn("pt", F.lag("t").over(w)).withColumn("pf", F.lag("flag").over(w))
    plain = plain.withColumn("s", F.col("pt").isNull() | (F.col("t") - F.col("pt") > 10)
                             | ~F.col("pf").eqNullSafe(F.col("flag")))
    plain = plain.withColumn("r", F.sum(F.col("s").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = plain.select("key", "t", "pt", "s", "r")
    got = runs(rows, "key", "t", ["flag"], starts, bucket_seconds=bucket).select(
        "key", "t", F.col("prev.t").alias("pt"), F.col("starts").alias("s"), F.col("run").alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.hour_start: r.aircraft_estimate for r in jobs.approx_distinct_aircraft(spark, folder).collect()}
    exact = duck(folder, "SELECT make_timestamp((batch_time - batch_time % 3600) * 1000000) AS h, "
                         "count(DISTINCT icao24) AS n FROM state_vectors GROUP BY 1")
    assert len(got) == len(exact)
    for h, n in zip(exact["h"], exact["n"]):
        assert abs(got[h.to_pydatetime()] - n) <= 0.05 * n


def test_approx_p95_rank_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.batch_time: r.p95_altitude_ft for r in jobs.approx_p95_altitude(spark, folder).collect()}
    vals = duck(folder, "SELECT batch_time, CAST(round(baro_altitude * 3.28084) AS BIGINT) AS a FROM state_vectors "
                        "WHERE baro_altitude IS NOT NULL")
    groups = vals.groupby("batch_time")["a"].apply(np.array).to_dict()
    assert got.keys() == groups.keys()
    for bt, a in groups.items():
        v = got[bt]
        assert v in set(a.tolist())
        assert (a <= v).mean() >= 0.94 and (a < v).mean() <= 0.96


def test_approx_top_prefixes_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.prefix: r.rows_estimate for r in jobs.approx_top_prefixes(spark, folder).collect()}
    exact = duck(folder, "SELECT upper(substr(callsign, 1, 3)) AS p, count(*) AS n FROM state_vectors "
                         "WHERE length(callsign) >= 3 GROUP BY 1")
    total = exact["n"].sum()
    counts = dict(zip(exact["p"], exact["n"]))
    assert {p for p, n in counts.items() if n > 0.02 * total} <= set(got)
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.005 * total and counts[p] >= 0.01 * total


def test_sample_size_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.1"
    n = jobs.latest_snapshot(spark, folder).count()
    got = jobs.map_points_sample(spark, folder)
    m = got.count()
    assert abs(m - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert got.select("icao24").distinct().count() == m


def test_state_scores_match_numpy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    history = jobs.Tables(spark, folder).history()
    scored = models.anomaly_scores(history).collect()
    staged = jobs.marts.staging_normalize(history).where(
        "on_ground IS NOT NULL AND altitude_ft IS NOT NULL AND speed_kts IS NOT NULL "
        "AND vertical_rate_fpm IS NOT NULL").toPandas()
    for r in scored[:40]:
        if None in (r.on_ground, r.altitude_ft, r.speed_kts, r.vertical_rate_fpm):
            assert r.score is None
            continue
        g = staged[staged.on_ground == r.on_ground][models.FEATURES].to_numpy(float)
        d = np.array([r.altitude_ft, r.speed_kts, r.vertical_rate_fpm], float) - g.mean(0)
        want = math.sqrt(max(d @ np.linalg.pinv(np.cov(g.T)) @ d, 0.0))
        assert r.score == pytest.approx(want, rel=1e-6)


def test_clusters_find_separated_regions(spark):
    # Made-up positions around three far-apart centres.
    rnd = random.Random(2)
    centres = [(50.0, 10.0), (-30.0, 150.0), (35.0, -100.0)]
    rows = [(c[0] + rnd.gauss(0, 1), c[1] + rnd.gauss(0, 1), False) for c in centres for _ in range(200)]
    hist = spark.createDataFrame(rows, "latitude double, longitude double, on_ground boolean")
    got = models.position_clusters(hist, k=3).collect()
    assert sorted(r.positions for r in got) == [200, 200, 200]
    for c in centres:
        assert min(abs(r.latitude - c[0]) + abs(r.longitude - c[1]) for r in got) < 1.0


def test_all_frequent_prefixes_are_listed(spark):
    rows = spark.range(2000).selectExpr("concat(char(65 + id % 20), 'BC', id) AS callsign")
    assert sorted(tuple(r) for r in approx.approx_top_prefixes(rows).collect()) == [(f"{chr(65 + i)}BC", 100) for i in range(20)]
