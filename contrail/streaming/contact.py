"""Aircraft that fell silent in the air, kept up to date as history rows arrive in any order.

The state is a table of contact periods: stretches of an aircraft's reports in which no two
neighbours are further apart than the allowed silence. Periods merge in any order and any
number of times with the same result, so late rows, repeated triggers and restarts need no
care of their own: a row that closes a gap joins the periods on both sides, and the alert
that stood between them is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from contrail import schemas
from contrail.plans.warehouse import Warehouse
from contrail.streaming.jobs import read_stream, start_batches

SILENCE_S = 900

LAST_REPORT = StructType([
    StructField("on_ground", BooleanType()), StructField("callsign", StringType()),
    StructField("longitude", DoubleType()), StructField("latitude", DoubleType()),
])
PERIODS = StructType([
    StructField("icao24", StringType()), StructField("first_time", LongType()),
    StructField("last_time", LongType()), StructField("last", LAST_REPORT),
])
SNAPSHOT_TIMES = StructType([StructField("batch_time", LongType())])
LOST_CONTACTS = StructType([
    StructField("icao24", StringType()), StructField("last_batch_time", LongType()),
    StructField("alert_batch_time", LongType()), StructField("callsign", StringType()),
    StructField("longitude", DoubleType()), StructField("latitude", DoubleType()),
])


def _merged(periods: DataFrame, silence: int, *within: str) -> DataFrame:
    """Join periods of an aircraft (and of equal ``within``) that overlap or are at most ``silence`` apart."""
    ordered = Window.partitionBy("icao24", *within).orderBy("first_time", "last_time")
    reached = F.max("last_time").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_time") - reached > silence, F.lit(True)).cast("int")
    numbered = periods.withColumn("begins", begins).withColumn("number", F.sum("begins").over(ordered))
    return numbered.groupBy("icao24", *within, "number").agg(
        F.min("first_time").alias("first_time"), F.max_by("last", "last_time").alias("last"),
        F.max("last_time").alias("last_time")).select(*PERIODS.fieldNames(), *within)


def contact_periods(rows: DataFrame, silence: int = SILENCE_S) -> DataFrame:
    """Contact periods of history ``rows``: within each UTC day first, so no task sorts an aircraft's whole history."""
    last = F.struct(*LAST_REPORT.fieldNames()).alias("last")
    single = rows.select("icao24", F.col("batch_time").alias("first_time"), F.col("batch_time").alias("last_time"), last,
                         F.floor(F.col("batch_time") / 86400).alias("day"))
    return _merged(_merged(single, silence, "day").drop("day"), silence)


def lost_contacts(periods: DataFrame, snapshots: DataFrame, silence: int = SILENCE_S) -> DataFrame:
    """One row per contact lost in the air, with the snapshot that shows it.

    That is the first snapshot more than ``silence`` seconds after an aircraft's last report.
    If the aircraft is in it again, the feed was silent, not the aircraft. The snapshot
    times (a few hundred a day) are ordered in one task.
    """
    later = Window.orderBy(-F.col("batch_time")).rangeBetween(Window.unboundedPreceding, -silence - 1)
    due = snapshots.select(F.col("batch_time").alias("last_time"), F.min("batch_time").over(later).alias("alert_batch_time"))
    back = F.lead("first_time").over(Window.partitionBy("icao24").orderBy("first_time"))
    lost = periods.withColumn("back", back).where(~F.col("last.on_ground")).join(due, "last_time")
    lost = lost.where(F.col("alert_batch_time") < F.coalesce("back", F.lit(2**63 - 1)))
    return lost.select("icao24", F.col("last_time").alias("last_batch_time"), "alert_batch_time",
                       "last.callsign", "last.longitude", "last.latitude")


def watch_contact(wh: Warehouse, rows: DataFrame, silence: int = SILENCE_S) -> None:
    """Merge a trigger's rows into the contact periods and log alerts that were never raised before."""
    times = wh.read_extra("snapshot_times", SNAPSHOT_TIMES).union(rows.select("batch_time")).distinct()
    wh.write_extra("snapshot_times", times)
    known = wh.read_extra("contact_periods", PERIODS)
    wh.write_extra("contact_periods", _merged(known.unionByName(contact_periods(rows, silence)), silence))
    raised = wh.read_log("lost_contact_log", LOST_CONTACTS).select("icao24", "last_batch_time")
    wh.append_log("lost_contact_log", standing_alerts(wh, silence).join(raised, ["icao24", "last_batch_time"], "left_anti"))


def standing_alerts(wh: Warehouse, silence: int = SILENCE_S) -> DataFrame:
    """Alerts that hold by all rows so far; those that late rows disproved are only in the log."""
    return lost_contacts(wh.read_extra("contact_periods", PERIODS), wh.read_extra("snapshot_times", SNAPSHOT_TIMES), silence)


def start_contact_watch(spark: SparkSession, history_path: str, wh: Warehouse, checkpoint: str, *,
                        silence: int = SILENCE_S, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch a growing history table for aircraft that send nothing for more than ``silence`` seconds of feed time."""
    stream = read_stream(spark, history_path, schemas.HISTORY, max_files_per_trigger)
    return start_batches(stream, lambda df, _e: watch_contact(wh, df, silence), checkpoint, available_now)
