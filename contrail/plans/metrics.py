"""Per-snapshot activity metrics and data-quality figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import codes, units
from contrail.functions.text import empty_to_null
from contrail.plans.marts import latest_snapshot, staging_normalize
from contrail.schemas import ACTIVITY_METRICS_NAMES


def activity_by_snapshot(history: DataFrame) -> DataFrame:
    """The nine activity figures for every snapshot in ``history``.

    One shuffle on ``batch_time`` with partial aggregation. The exact percentile
    keeps the distinct altitudes of a group (whole feet, so bounded by the
    altitude range, not by the row count); ``countries`` is an exact distinct.
    """
    staged = staging_normalize(history)
    p95 = F.percentile(F.col("altitude_ft").cast("double"), F.lit(0.95))
    return (staged.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("total_aircraft"),
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"),
        F.count_if(F.col("on_ground") == F.lit(True)).alias("on_ground"),
        F.count_distinct("origin_country").alias("countries"),
        units.round_whole(F.avg("altitude_ft")).alias("avg_altitude_ft"),
        units.round_half_even_whole(p95).alias("p95_altitude_ft"),
        units.round_whole(F.avg("speed_kts")).alias("avg_speed_kts"),
        F.count_if(codes.is_emergency(F.col("squawk"))).alias("emergencies"),
    ).withColumn("snapshot_ts", units.epoch_to_ts(F.col("batch_time")))
        .select(*ACTIVITY_METRICS_NAMES))


def activity_metrics(history: DataFrame) -> DataFrame:
    """Metrics row of the newest snapshot only (none for empty history)."""
    return activity_by_snapshot(latest_snapshot(history))


def latest_kpis(history: DataFrame) -> DataFrame:
    """Headline figures of the newest snapshot; missing average and emergencies show as 0."""
    m = activity_metrics(history)
    return m.select("total_aircraft", "airborne", "on_ground", "countries",
                    F.coalesce("avg_altitude_ft", F.lit(0).cast("long")).alias("avg_altitude_ft"),
                    F.coalesce("emergencies", F.lit(0).cast("long")).alias("emergencies"))


def activity_trend(history: DataFrame) -> DataFrame:
    """Airborne count and mean altitude per snapshot (no gap filling)."""
    staged = staging_normalize(history)
    return (staged.groupBy("batch_time").agg(
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"),
        units.round_whole(F.avg("altitude_ft")).alias("avg_altitude_ft"))
        .select(units.epoch_to_ts(F.col("batch_time")).alias("snapshot_ts"), "airborne",
                "avg_altitude_ft"))


def quality_by_snapshot(history: DataFrame) -> DataFrame:
    """Row count and the four coverage percentages per snapshot, in one aggregate."""
    n = F.count(F.lit(1))
    fresh = F.col("time_position").isNotNull() & (
        F.col("batch_time") - F.col("time_position") <= F.lit(30))
    agg = history.groupBy("batch_time").agg(
        n.alias("rows"),
        F.count_if(F.col("baro_altitude").isNotNull()).alias("_alt"),
        F.count_if(empty_to_null(F.col("callsign")).isNotNull()).alias("_cs"),
        F.count_if(F.col("squawk").isNotNull()).alias("_sq"),
        F.count_if(fresh).alias("_fresh"))
    return agg.select(
        "batch_time", units.epoch_to_ts(F.col("batch_time")).alias("snapshot_ts"), "rows",
        units.pct_tenths(F.col("_alt"), F.col("rows")).alias("altitude_cov"),
        units.pct_tenths(F.col("_cs"), F.col("rows")).alias("callsign_cov"),
        units.pct_tenths(F.col("_sq"), F.col("rows")).alias("squawk_cov"),
        units.pct_tenths(F.col("_fresh"), F.col("rows")).alias("fresh_pos_pct"))


def field_coverage(history: DataFrame) -> DataFrame:
    return quality_by_snapshot(history).select("batch_time", "snapshot_ts", "rows", "altitude_cov",
                                               "callsign_cov", "squawk_cov")


def position_freshness(history: DataFrame) -> DataFrame:
    return quality_by_snapshot(history).select("batch_time", "fresh_pos_pct")


def quality_trend(history: DataFrame) -> DataFrame:
    return quality_by_snapshot(history).select("batch_time", "snapshot_ts", "altitude_cov",
                                               "fresh_pos_pct", "rows")


def recent_batches(history: DataFrame, min_cov: float = 90.0, n: int = 20) -> DataFrame:
    """The ``n`` newest snapshots with their quality and a below-threshold flag."""
    q = quality_by_snapshot(history).orderBy(F.col("batch_time").desc()).limit(n)
    return q.select("snapshot_ts", "rows", "altitude_cov", "callsign_cov", "squawk_cov",
                    "fresh_pos_pct", (F.col("altitude_cov") < F.lit(min_cov)).alias("below_threshold"))


def batch_age(history: DataFrame, now: int) -> DataFrame:
    """Age of the newest snapshot at epoch second ``now``, also as ``{m}m {s}s``."""
    age = history.agg(F.max("batch_time").alias("bt")).where(F.col("bt").isNotNull()) \
        .select((F.lit(now).cast("long") - F.col("bt")).alias("age_s"))
    m = F.floor(F.col("age_s") / F.lit(60))
    return age.select("age_s", F.format_string("%dm %ds", m, F.col("age_s") - m * 60).alias("age_text"))


def quality_gate(history: DataFrame, now: int, min_cov: float = 90.0, max_age_min: int = 15) -> DataFrame:
    """Health verdict of the newest snapshot: age and altitude coverage, both strict."""
    q = quality_by_snapshot(latest_snapshot(history))
    age = F.lit(now).cast("long") - F.col("batch_time")
    q = q.withColumn("age_s", age)
    too_old = F.when(F.col("age_s") > F.lit(max_age_min * 60), F.format_string(
        "latest batch is %dm old (> %dm)", F.floor(F.col("age_s") / F.lit(60)), F.lit(max_age_min)))
    low_cov = F.when(F.col("altitude_cov") < F.lit(min_cov), F.format_string(
        "altitude coverage %.1f%% (< %s%%)", F.col("altitude_cov"), F.lit(_fmt_threshold(min_cov))))
    problems = F.array_compact(F.array(too_old, low_cov))
    return q.select("batch_time", "age_s", "rows", "altitude_cov", "fresh_pos_pct",
                    (F.size(problems) == 0).alias("healthy"), problems.alias("problems"))


def _fmt_threshold(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def hourly_activity(history: DataFrame) -> DataFrame:
    """Snapshot activity rolled up to UTC hours.

    Two aggregation levels: per snapshot (row count, emergencies), then per hour.
    Distinct aircraft per hour is an exact distinct on ``icao24`` within the hour.
    """
    hour = F.col("batch_time") - F.pmod(F.col("batch_time"), F.lit(3600))
    per_snap = history.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(codes.is_emergency(F.col("squawk"))).alias("em"))
    per_snap = per_snap.withColumn("hour", hour)
    snaps = per_snap.groupBy("hour").agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("n").alias("avg_aircraft"),
        F.max("n").alias("max_aircraft"), F.sum("em").alias("emergency_rows"))
    distinct = (history.select(hour.alias("hour"), "icao24").distinct()
                .groupBy("hour").agg(F.count(F.lit(1)).alias("distinct_aircraft")))
    return snaps.join(distinct, "hour").select(
        F.timestamp_seconds("hour").alias("hour_start"), "snapshots",
        F.col("avg_aircraft").cast("double").alias("avg_aircraft"), "max_aircraft",
        "distinct_aircraft", F.col("emergency_rows").cast("long").alias("emergency_rows"))
