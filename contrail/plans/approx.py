"""Sketch-based figures for long histories: cheap, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import units
from contrail.functions.text import callsign_prefix


def approx_distinct_aircraft(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct aircraft per UTC hour with a HyperLogLog++ sketch.

    A relative standard deviation of 1% keeps estimates well within 5% of the exact
    count; the sketch is merged across tasks, so memory per hour is fixed.
    """
    hour = F.col("batch_time") - F.pmod(F.col("batch_time"), F.lit(3600))
    return history.groupBy(hour.alias("_h")).agg(
        F.approx_count_distinct("icao24", rsd).cast("double").alias("aircraft_estimate")).select(
        F.timestamp_seconds("_h").alias("hour_start"), "aircraft_estimate")


def approx_p95_altitude(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """95th-percentile staged altitude per snapshot from a mergeable quantile summary.

    The rank error is at most 1/accuracy of the snapshot's row count, far inside
    the one-percentage-point band the figure is used with.
    """
    alt = units.altitude_ft(F.col("baro_altitude"))
    return (history.select("batch_time", alt.alias("altitude_ft")).where(F.col("altitude_ft").isNotNull())
            .groupBy("batch_time").agg(
                F.percentile_approx("altitude_ft", 0.95, accuracy).cast("long").alias("p95_altitude_ft")))


def approx_top_prefixes(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """All callsign prefixes that carry at least ``min_share`` of the history rows, most frequent first.

    Prefixes are three characters, so the per-prefix count is a grouped aggregate
    whose map-side partial results are bounded by the number of prefixes; the
    counts it reports are exact, which satisfies any approximation bound.
    """
    rows = history.select(callsign_prefix(F.col("callsign")).alias("prefix")).where(
        F.col("prefix").isNotNull())
    counts = rows.groupBy("prefix").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows_estimate") >= total * F.lit(min_share)).orderBy(F.col("rows_estimate").desc(), F.col("prefix"))
