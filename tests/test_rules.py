"""Rounding, unit, percentage, label and threshold rules on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from contrail.functions import codes, units
from contrail.functions.text import callsign_prefix, empty_to_null, strip_to_null
from contrail.plans import dashboard, marts, metrics
from contrail.schemas import HISTORY


def _history(spark, rows):
    """History rows from dicts; unspecified columns are null."""
    names = HISTORY.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], HISTORY)


def test_unit_conversions_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(10.0, 12500.0), (-10.0, None)], "vr double, alt double")
    got = df.select(units.vertical_rate_fpm(F.col("vr")).alias("fpm"),
                    units.altitude_ft(F.col("alt")).alias("ft")).collect()
    assert [(r.fpm, r.ft) for r in got] == [(1969, 41011), (-1969, None)]


@pytest.mark.parametrize("k,n,pct", [(1, 16, 6.3), (23, 2000, 1.2), (0, 5, 0.0), (5, 5, 100.0), (1, 8, 12.5),
                                     (899, 1000, 89.9), (9, 10, 90.0)])
def test_pct_tenths_half_up(spark, k, n, pct):
    assert spark.range(1).select(units.pct_tenths(F.lit(k), F.lit(n)).alias("p")).first().p == pct


def test_strip_and_blank(spark):
    # Made-up padded callsigns: spaces, a tab and a blank value.
    df = spark.createDataFrame([("XAA12 ",), ("\tXB ",), ("   ",), ("",), (None,)], "c string")
    got = [r.s for r in df.select(strip_to_null(F.col("c")).alias("s")).collect()]
    assert got == ["XAA12", "XB", None, None, None]
    kept = [r.s for r in df.select(empty_to_null(F.col("c")).alias("s")).collect()]
    assert kept == ["XAA12 ", "\tXB ", "   ", None, None]


def test_callsign_prefix(spark):
    df = spark.createDataFrame([("xaa9",), ("XA",), (None,), ("",)], "c string")
    assert [r.p for r in df.select(callsign_prefix(F.col("c")).alias("p")).collect()] == ["XAA", None, None, None]


def test_emergency_labels_exact_codes_only(spark):
    df = spark.createDataFrame([("7500",), ("7600",), ("7700",), (" 7700",), ("",), (None,), ("0042",)], "s string")
    got = [r.a for r in df.select(codes.emergency_label(F.col("s")).alias("a")).collect()]
    assert got == ["Hijack (7500)", "Radio failure (7600)", "General emergency (7700)", None, None, None, None]


def test_activity_metrics_rules(spark):
    rows = [
        {"batch_time": 100, "icao24": "a", "on_ground": True, "baro_altitude": 0.0, "squawk": "7700",
         "origin_country": "P", "velocity": 10.0},
        {"batch_time": 100, "icao24": "b", "on_ground": False, "baro_altitude": 30 / 3.28084,
         "origin_country": "P"},
        {"batch_time": 100, "icao24": "c", "on_ground": None, "origin_country": None},
        {"batch_time": 50, "icao24": "a", "on_ground": False},
    ]
    m = metrics.activity_metrics(_history(spark, rows)).first()
    assert (m.batch_time, m.total_aircraft, m.airborne, m.on_ground, m.countries) == (100, 3, 1, 1, 1)
    assert (m.avg_altitude_ft, m.p95_altitude_ft, m.emergencies) == (15, 28, 1)
    assert m.avg_speed_kts == 19


def test_empty_history_gives_no_metrics_or_verdict(spark):
    empty = _history(spark, [])
    assert metrics.activity_metrics(empty).count() == 0
    assert metrics.quality_gate(empty, now=1000).count() == 0
    assert metrics.batch_age(empty, now=1000).count() == 0


@pytest.mark.parametrize("age,cov_k,healthy,problems", [
    (900, 9, True, []),
    (901, 9, False, ["latest batch is 15m old (> 15m)"]),
    (60, 899, False, ["altitude coverage 89.9% (< 90%)"]),
])
def test_quality_gate_is_strict(spark, age, cov_k, healthy, problems):
    n = 10 if cov_k < 10 else 1000
    rows = [{"batch_time": 1000, "icao24": f"{i:06x}", "baro_altitude": 1.0 if i < cov_k else None,
             "time_position": 1000} for i in range(n)]
    g = metrics.quality_gate(_history(spark, rows), now=1000 + age).first()
    assert (g.healthy, list(g.problems)) == (healthy, problems)


def test_batch_age_text(spark):
    a = metrics.batch_age(_history(spark, [{"batch_time": 1000, "icao24": "a"}]), now=1754).first()
    assert (a.age_s, a.age_text) == (754, "12m 34s")


def test_anomaly_rules_inclusive_and_counted(spark):
    rows = [{"batch_time": 1, "icao24": "a", "vertical_rate": -2500 / 196.85, "velocity": 650 / 1.94384},
            {"batch_time": 1, "icao24": "b", "vertical_rate": None, "velocity": None}]
    staged = marts.staging_normalize(_history(spark, rows))
    flags = dashboard.anomaly_flags(staged.withColumn("airline", F.lit(None).cast("string"))
                                    .withColumn("nearest_airport", F.lit(None).cast("string")))
    assert sorted(r.anomaly for r in flags.collect()) == ["Overspeed (≥ 650 kts)", "Steep descent (< -2500 fpm)"]
    counts = {r.rule: r.aircraft for r in dashboard.anomaly_counts(staged).collect()}
    assert counts == {"Steep descent": 1, "Steep climb": 0, "Overspeed": 1, "Extreme altitude": 0}


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([(chr(ord("a") + i),) for i in range(11)], "nearest_airport string")
    got = [r.nearest_airport for r in dashboard.busiest_hubs(df).collect()]
    assert got == [chr(ord("a") + i) for i in range(10)]


def test_latest_snapshot_is_global_maximum(spark):
    rows = [{"batch_time": 10, "icao24": "a"}, {"batch_time": 20, "icao24": "b"}]
    assert [r.icao24 for r in marts.latest_snapshot(_history(spark, rows)).collect()] == ["b"]
