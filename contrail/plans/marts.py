"""The staged view of history and the current-flights mart.

Everything here is a lazy ``DataFrame -> DataFrame`` function: history in, one
row per aircraft of a snapshot out. The snapshot rule is global: the current
snapshot is the greatest stored ``batch_time``, not each aircraft's latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import codes, text, units
from contrail.operators.nearest import nearest_join
from contrail.operators.sizing import broadcast_if_small
from contrail.schemas import FLIGHTS_CURRENT_NAMES


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the newest stored snapshot (global maximum ``batch_time``).

    The maximum is a scalar subquery, so it is computed by a tiny aggregate over
    one column and the filter on it prunes Parquet row groups by their statistics.
    """
    newest = history.select(F.max("batch_time").alias("bt"))
    return history.where(F.col("batch_time") == newest.scalar())


def snapshot_as_of(history: DataFrame, at: int) -> DataFrame:
    """Rows of the newest snapshot with ``batch_time <= at``; later rows play no part."""
    upto = history.where(F.col("batch_time") <= F.lit(at))
    newest = upto.select(F.max("batch_time").alias("bt"))
    return upto.where(F.col("batch_time") == newest.scalar())


def staging_normalize(history: DataFrame) -> DataFrame:
    """Aviation units and blank-to-null codes, one row per history row."""
    return history.select(
        "icao24",
        text.empty_to_null(F.col("callsign")).alias("callsign"),
        "origin_country", "longitude", "latitude", "baro_altitude",
        units.altitude_ft(F.col("baro_altitude")).alias("altitude_ft"),
        "on_ground", "velocity",
        units.speed_kts(F.col("velocity")).alias("speed_kts"),
        "vertical_rate",
        units.vertical_rate_fpm(F.col("vertical_rate")).alias("vertical_rate_fpm"),
        text.empty_to_null(F.col("squawk")).alias("squawk"),
        "batch_time",
    )


def airline_names(airlines: DataFrame) -> DataFrame:
    """One name per callsign prefix: the smallest non-null name of a repeated prefix."""
    return (airlines.where(F.col("icao").isNotNull())
            .groupBy("icao").agg(F.min("name").alias("airline_name")))


def with_airline(df: DataFrame, airlines: DataFrame, out: str = "airline") -> DataFrame:
    """Left join on the upper-cased first three callsign characters.

    The dimension is at most one row per prefix; it is broadcast after a size
    check, so the position side is not shuffled. Rows are never added or dropped.
    """
    dim = airline_names(airlines)
    key = text.callsign_prefix(text.empty_to_null(F.col("callsign")))
    joined = df.withColumn("_prefix", key).join(
        broadcast_if_small(dim), F.col("_prefix") == F.col("icao"), "left")
    return joined.select(*df.columns, F.col("airline_name").alias(out))


def with_alert(df: DataFrame, out: str = "alert") -> DataFrame:
    return df.withColumn(out, codes.emergency_label(F.col("squawk")))


def build_current(snapshot_rows: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """The mart for the rows of one snapshot: units, airline, alert and nearest airport."""
    staged = staging_normalize(snapshot_rows)
    enriched = with_alert(with_airline(staged, airlines))
    return nearest_join(enriched, airports).select(*FLIGHTS_CURRENT_NAMES)


def flights_current(history: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per aircraft of the newest snapshot, fully enriched."""
    return build_current(latest_snapshot(history), airports, airlines)


def flights_as_of(history: DataFrame, airports: DataFrame, airlines: DataFrame, at: int) -> DataFrame:
    """The current-flights mart as it stood at epoch second ``at``."""
    return build_current(snapshot_as_of(history, at), airports, airlines)


def emergency_labels(history: DataFrame) -> DataFrame:
    return history.select("icao24", "batch_time", "squawk",
                          codes.emergency_label(F.col("squawk")).alias("alert"))


def airline_lookup(history: DataFrame, airlines: DataFrame) -> DataFrame:
    return with_airline(history.select("icao24", "batch_time", "callsign"), airlines)


def nearest_airport_current(history: DataFrame, airports: DataFrame) -> DataFrame:
    rows = latest_snapshot(history).select("icao24", "latitude", "longitude")
    return nearest_join(rows, airports).select("icao24", "nearest_airport", "nearest_airport_km")


def history_nearest_airport(history: DataFrame, airports: DataFrame) -> DataFrame:
    rows = history.select("icao24", "batch_time", "latitude", "longitude")
    return nearest_join(rows, airports).select("icao24", "batch_time", "nearest_airport",
                                               "nearest_airport_km")
