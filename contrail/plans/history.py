"""Analytics over the whole position history: tracks, gaps, arrivals and summaries.

Per-aircraft ordered logic uses the bucketed operators of
``contrail.operators.sequence``; per-snapshot logic aggregates first and then
works on one row per snapshot (a few hundred a day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import codes, units
from contrail.functions.geo import great_circle_km
from contrail.functions.text import callsign_prefix, empty_to_null
from contrail.operators.nearest import nearest_join, pairs_within
from contrail.operators.sizing import broadcast_if_small
from contrail.operators.sequence import carry_both, drop_buckets, runs, with_buckets, with_previous
from contrail.plans.marts import latest_snapshot, staging_normalize, with_airline

# A step between consecutive reports longer than this ends a track (seconds).
TRACK_GAP_S = 900
# Polling interval of the feed (seconds).
POLL_INTERVAL_S = 300


def aircraft_last_seen(history: DataFrame) -> DataFrame:
    """First and last snapshot, row count and last known position per aircraft."""
    last = F.max_by(F.struct("callsign", "longitude", "latitude", "baro_altitude", "on_ground"),
                    F.col("batch_time"))
    return history.groupBy("icao24").agg(
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"), last.alias("_l")).select(
        "icao24", "first_seen", "last_seen", "snapshots", "_l.*")


def _track_break(prev, cur):
    """A row starts a new track when it is the aircraft's first or follows a long gap."""
    return prev.isNull() | (cur["batch_time"] - prev["batch_time"] > F.lit(TRACK_GAP_S))


def _segmented(rows: DataFrame) -> DataFrame:
    """Rows with the previous report (``prev``), ``_break`` and a track number (``seg``).

    Keeps the bucket column so that later per-aircraft steps reuse the shuffle."""
    return runs(with_buckets(rows, "batch_time"), "icao24", "batch_time", ["latitude", "longitude"],
                _track_break, prev_out="prev", run_out="seg", break_out="_break")


def flight_segments(history: DataFrame, exact_stops: bool = False) -> DataFrame:
    """Continuous tracks split at gaps over fifteen minutes, with span and distance.

    With ``exact_stops`` a step between equal positions is 0 km; the formula alone may
    leave a few centimetres of rounding error there."""
    staged = history.select("icao24", "batch_time", "latitude", "longitude",
                            empty_to_null(F.col("callsign")).alias("callsign"),
                            units.altitude_ft(F.col("baro_altitude")).alias("altitude_ft"))
    d = drop_buckets(_segmented(staged))
    step = F.when(~F.col("_break"), great_circle_km(F.col("prev.latitude"), F.col("prev.longitude"),
                                                    F.col("latitude"), F.col("longitude")))
    if exact_stops:
        still = (F.col("prev.latitude") == F.col("latitude")) & (F.col("prev.longitude") == F.col("longitude"))
        step = F.when(still, F.lit(0.0)).otherwise(step)
    return d.groupBy("icao24", "seg").agg(
        F.min("batch_time").alias("segment_start"), F.max("batch_time").alias("segment_end"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by("callsign", F.when(F.col("callsign").isNotNull(), F.col("batch_time"))).alias("callsign"),
        F.max("altitude_ft").alias("max_altitude_ft"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"),
    ).drop("seg")


def segments_by_airline(history: DataFrame, airlines: DataFrame) -> DataFrame:
    """Tracks, hours and distance per airline and UTC day on which the track began."""
    named = with_airline(flight_segments(history, exact_stops=True), airlines)
    day = F.to_date(F.timestamp_seconds("segment_start")).alias("day")
    return named.groupBy(day, F.coalesce("airline", F.lit(codes.OTHER_AIRLINE)).alias("airline")).agg(
        F.count(F.lit(1)).alias("segments"),
        (F.sum(F.col("segment_end") - F.col("segment_start")) / F.lit(3600.0)).alias("hours"),
        F.sum("distance_km").alias("distance_km"))


def stale_positions(history: DataFrame, max_lag_s: int = 30) -> DataFrame:
    """Reports whose position lags the last contact or the snapshot by more than ``max_lag_s``
    or has no time, with the aircraft's numbers of such reports and of all reports.

    The counts are aggregated per aircraft and joined back, so no aircraft's rows meet in one task."""
    rows = history.select("icao24", "batch_time", "time_position", "last_contact")
    lag = F.when(F.col("time_position").isNotNull(),
                 F.greatest(F.col("batch_time") - F.col("time_position"), F.col("last_contact") - F.col("time_position")))
    stale = F.coalesce(lag > F.lit(max_lag_s), F.lit(True))
    counts = rows.groupBy("icao24").agg(F.count_if(stale).alias("aircraft_stale_rows"), F.count(F.lit(1)).alias("aircraft_rows"))
    return rows.where(stale).withColumn("lag_s", lag).join(counts, "icao24").select(
        "icao24", "batch_time", "time_position", "last_contact", "lag_s", "aircraft_stale_rows", "aircraft_rows")


def position_jumps(history: DataFrame, max_kmh: float = 2000.0) -> DataFrame:
    """Consecutive reports of one aircraft implying a ground speed above ``max_kmh``."""
    d = with_previous(history.select("icao24", "batch_time", "latitude", "longitude"), "icao24",
                      "batch_time", ["latitude", "longitude"])
    d = d.where(F.col("prev").isNotNull())
    dist = great_circle_km(F.col("prev.latitude"), F.col("prev.longitude"), F.col("latitude"),
                           F.col("longitude"))
    hours = (F.col("batch_time") - F.col("prev.batch_time")) / F.lit(3600.0)
    d = d.select("icao24", F.col("prev.batch_time").alias("from_batch_time"),
                 F.col("batch_time").alias("to_batch_time"), dist.alias("distance_km"),
                 (dist / hours).alias("implied_kmh"))
    return d.where(F.col("implied_kmh") > F.lit(max_kmh))


def emergency_episodes(history: DataFrame) -> DataFrame:
    """Runs of consecutive reports squawking the same emergency code."""
    def starts(prev, cur):
        em = codes.is_emergency(cur["squawk"])
        return em & (prev.isNull() | ~prev["squawk"].eqNullSafe(cur["squawk"])
                     | (cur["batch_time"] - prev["batch_time"] > F.lit(TRACK_GAP_S)))
    d = runs(history.select("icao24", "batch_time", "squawk"), "icao24", "batch_time", ["squawk"], starts,
             run_out="episode").where(codes.is_emergency(F.col("squawk")))
    return d.groupBy("icao24", "episode", "squawk").agg(
        F.min("batch_time").alias("start_batch_time"), F.max("batch_time").alias("end_batch_time"),
        F.count(F.lit(1)).alias("rows")).select(
        "icao24", "squawk", codes.emergency_label(F.col("squawk")).alias("alert"), "start_batch_time",
        "end_batch_time", "rows")


def altitude_gap_fill(history: DataFrame) -> DataFrame:
    """Missing altitudes of airborne reports, interpolated linearly in time between the
    aircraft's nearest reports with an altitude on the same continuous track."""
    d = _segmented(history.select("icao24", "batch_time", "latitude", "longitude", "baro_altitude",
                                  "on_ground"))
    known = F.when(F.col("baro_altitude").isNotNull(),
                   F.struct(F.col("batch_time").alias("t"), F.col("baro_altitude").alias("a"),
                            F.col("seg").alias("seg")))
    d = drop_buckets(carry_both(d, "icao24", "batch_time", known, "_p", "_q"))
    ok = (F.col("baro_altitude").isNull() & (F.col("on_ground") == F.lit(False))
          & (F.col("_p.seg") == F.col("seg")) & (F.col("_q.seg") == F.col("seg")))
    filled = F.col("_p.a") + (F.col("_q.a") - F.col("_p.a")) * (
        (F.col("batch_time") - F.col("_p.t")).cast("double") / (F.col("_q.t") - F.col("_p.t")))
    return d.where(ok).select("icao24", "batch_time", filled.alias("baro_altitude_filled"))


def snapshot_gaps(history: DataFrame, min_gap_s: int = 450) -> DataFrame:
    """Consecutive stored snapshot times further apart than ``min_gap_s``.

    Works on the distinct snapshot times only (one row per snapshot), so the
    single ordered window here is over a small table.
    """
    snaps = history.select("batch_time").distinct()
    w = Window.orderBy("batch_time")
    pairs = snaps.select(F.lag("batch_time").over(w).alias("gap_start"),
                         F.col("batch_time").alias("gap_end"))
    gap = F.col("gap_end") - F.col("gap_start")
    return pairs.where(gap > F.lit(min_gap_s)).select(
        "gap_start", "gap_end", gap.alias("gap_s"),
        (F.round(gap / F.lit(float(POLL_INTERVAL_S)), 0).cast("long") - 1).alias("missing"))


def snapshot_arrivals(history: DataFrame) -> DataFrame:
    """When each snapshot was stored, rows added by later deliveries, and late arrival."""
    per_write = history.groupBy("batch_time", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    snaps = per_write.groupBy("batch_time").agg(
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"),
        F.sum("n").alias("rows"), F.min_by("n", F.col("ingested_at")).alias("_first_n"))
    newer = Window.orderBy(F.col("batch_time").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_us = F.unix_micros(F.col("first_ingested"))
    return snaps.select(
        "batch_time", "first_ingested", "last_ingested", F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("_first_n")).cast("long").alias("rows_added_later"),
        F.coalesce(F.min("first_ingested").over(newer) < F.col("first_ingested"),
                   F.lit(False)).alias("arrived_late"),
        ((first_us - F.col("batch_time") * F.lit(1_000_000)).cast("long") / F.lit(1_000_000))
        .cast("long").alias("delay_s"))


def snapshot_changes(history: DataFrame) -> DataFrame:
    """Aircraft that appeared in or disappeared from the newest snapshot."""
    b1 = history.select(F.max("batch_time")).scalar()
    b0 = history.where(F.col("batch_time") < b1).select(F.max("batch_time")).scalar()
    two = history.where((F.col("batch_time") == b1) | (F.col("batch_time") == b0)).select(
        "icao24", (F.col("batch_time") == b1).alias("_new"))
    seen = two.groupBy("icao24").agg(F.max(F.col("_new").cast("int")).alias("in1"),
                                     F.max((~F.col("_new")).cast("int")).alias("in0"))
    seen = seen.withColumn("_b1", b1).withColumn("_b0", b0).where(F.col("_b0").isNotNull())
    return seen.where(F.col("in1") != F.col("in0")).select(
        "icao24",
        F.when(F.col("in1") == 1, F.lit("appeared")).otherwise(F.lit("disappeared")).alias("change"),
        F.when(F.col("in1") == 1, F.col("_b1")).otherwise(F.col("_b0")).alias("batch_time"))


def hub_traffic_by_snapshot(history: DataFrame, airports: DataFrame) -> DataFrame:
    rows = history.select("batch_time", "latitude", "longitude", "on_ground")
    near = nearest_join(rows, airports)
    return near.where(F.col("nearest_airport").isNotNull()).groupBy("batch_time", "nearest_airport").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"))


def airline_activity_by_snapshot(history: DataFrame, airlines: DataFrame) -> DataFrame:
    named = with_airline(history.select("batch_time", "callsign", "on_ground"), airlines)
    return named.groupBy("batch_time", F.coalesce("airline", F.lit(codes.OTHER_AIRLINE)).alias("airline")).agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"))


def country_activity_by_snapshot(history: DataFrame) -> DataFrame:
    return history.where(F.col("origin_country").isNotNull()).groupBy("batch_time", "origin_country").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"),
        F.count_if(codes.is_emergency(F.col("squawk"))).alias("emergencies"))


def unmatched_callsign_prefixes(history: DataFrame, airlines: DataFrame) -> DataFrame:
    """Letter prefixes of callsigns that no airline carries, with rows and aircraft."""
    prefix = callsign_prefix(F.col("callsign"))
    rows = history.select(prefix.alias("prefix"), "icao24").where(F.col("prefix").rlike("^[A-Z]{3}$"))
    known = airlines.where(F.col("icao").isNotNull()).select(F.col("icao").alias("prefix")).distinct()
    unmatched = rows.join(broadcast_if_small(known), "prefix", "left_anti")
    return unmatched.groupBy("prefix").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("icao24").alias("aircraft"))


def hub_radius_traffic(history: DataFrame, airports: DataFrame, radius_km: int = 50) -> DataFrame:
    """Per coded airport, current aircraft within ``radius_km`` (rounded km)."""
    current = latest_snapshot(history).select("icao24", "latitude", "longitude", "on_ground")
    coded = airports.where(F.col("iata").isNotNull())
    pairs = pairs_within(current, coded, radius_km)
    return pairs.groupBy("iata").agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct(F.when(F.col("on_ground") == F.lit(False), F.col("icao24"))).alias("airborne"))


def staged_history(history: DataFrame) -> DataFrame:
    return staging_normalize(history)
