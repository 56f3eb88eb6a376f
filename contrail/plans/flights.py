"""Flights, take-offs and landings, read from the changes between air and ground.

An aircraft's reports are cut into runs of one state without long steps. A flight is an
airborne run. The report before it is a take-off and the one after it a landing if it is
on the ground and close in time; where that was is looked up among the coded airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import empty_to_null
from contrail.operators.nearest import nearest_join
from contrail.operators.sequence import drop_buckets, runs, with_buckets
from contrail.plans.history import TRACK_GAP_S
from contrail.plans.marts import with_airline
from contrail.session import materialize


def _near(prev: Column, cur: Column) -> Column:
    return cur["batch_time"] - prev["batch_time"] <= F.lit(TRACK_GAP_S)


def _state_runs(history: DataFrame) -> DataFrame:
    """Reports of a known state with the one before (``prev``, null after a long step) and the number of their run."""
    rows = history.where(F.col("on_ground").isNotNull()).select(
        "icao24", "batch_time", "on_ground", "latitude", "longitude", empty_to_null(F.col("callsign")).alias("callsign"))
    changes = lambda prev, cur: prev.isNull() | ~_near(prev, cur) | (prev["on_ground"] != cur["on_ground"])
    rows = drop_buckets(runs(with_buckets(rows, "batch_time"), "icao24", "batch_time", ["on_ground", "latitude", "longitude"], changes))
    return rows.withColumn("prev", F.when(_near(F.col("prev"), F.struct("batch_time")), F.col("prev")))


def _coded(airports: DataFrame) -> DataFrame:
    return airports.where(F.col("iata").isNotNull())


def flight_log(history: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per flight, with callsign, airline, and the airports of take-off and landing where they were seen.

    A landing report follows its flight's run directly, so both share a number and one
    aggregate makes the flight, however many days it spans.
    """
    landing = F.col("on_ground") & ~F.col("prev.on_ground")
    rows = _state_runs(history).withColumn("flight", F.when(~F.col("on_ground"), F.col("run")).when(landing, F.col("run") - 1))
    air = F.when(~F.col("on_ground"), F.col("batch_time"))
    place = lambda row: F.struct(row["latitude"].alias("latitude"), row["longitude"].alias("longitude"))
    flights = rows.where(F.col("flight").isNotNull()).groupBy("icao24", "flight").agg(
        F.min(air).alias("start_batch_time"), F.max(air).alias("end_batch_time"),
        F.min_by("callsign", F.when(F.col("callsign").isNotNull(), air)).alias("callsign"),
        F.max(F.when(~F.col("on_ground") & F.col("prev.on_ground"), place(F.col("prev")))).alias("origin"),
        F.max(F.when(F.col("on_ground"), F.struct("latitude", "longitude"))).alias("destination")).drop("flight")
    flights = materialize(flights, "flights")

    key = ["icao24", "start_batch_time"]
    ends = F.array(*[F.struct(F.lit(end).alias("end"), F.col(end).alias("at")) for end in ("origin", "destination")])
    ends = flights.select(*key, F.explode(ends).alias("e")).where("e.at IS NOT NULL").select(*key, "e.end", "e.at.latitude", "e.at.longitude")
    found = F.struct(F.col("nearest_airport").alias("iata"), F.col("nearest_airport_km").alias("km"))
    ends = nearest_join(ends, _coded(airports)).groupBy(*key).agg(
        *[F.max(F.when(F.col("end") == end, found)).alias(f"{end}_airport") for end in ("origin", "destination")])
    named = with_airline(flights.drop("origin", "destination"), airlines).join(ends, key, "left")
    return named.select(*key, "end_batch_time", "callsign", "airline", F.col("origin_airport.iata").alias("origin"),
                        F.col("origin_airport.km").alias("origin_km"), F.col("destination_airport.iata").alias("destination"),
                        F.col("destination_airport.km").alias("destination_km"))


def airport_traffic(history: DataFrame, airports: DataFrame, radius_km: int = 50) -> DataFrame:
    """Arrivals and departures per airport and UTC hour.

    Each change between air and ground counts once, for the airport nearest to the report
    on the ground, unless that airport is more than ``radius_km`` away.
    """
    moves = _state_runs(history).where(F.col("prev.on_ground") != F.col("on_ground"))
    at = lambda c: F.when(F.col("on_ground"), F.col(c)).otherwise(F.col(f"prev.{c}")).alias(c)
    hour = F.timestamp_seconds(F.col("batch_time") - F.pmod("batch_time", F.lit(3600))).alias("hour_start")
    moves = nearest_join(moves.select(hour, "on_ground", at("latitude"), at("longitude")), _coded(airports))
    return moves.where(F.col("nearest_airport_km") <= F.lit(radius_km)).groupBy(F.col("nearest_airport").alias("iata"), "hour_start").agg(
        F.count_if("on_ground").alias("arrivals"), F.count_if(~F.col("on_ground")).alias("departures"))
