"""Streaming ingest and stream watchers.

Every job reads a folder (or file pattern) of Parquet files as a file stream and
processes each trigger with ``foreachBatch`` against the warehouse. Each batch
function is idempotent: history appends are insert-if-absent, metrics and merged
tables are rewritten from stored data, and alert logs are appended only for keys
not logged yet. A trigger replayed after a failure, or the whole stream restarted
from its checkpoint, therefore changes nothing that is already stored, and the
result does not depend on how the input is cut into triggers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail import schemas
from contrail.functions import codes, units
from contrail.plans.warehouse import Warehouse
from contrail.sources import landing


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one ``*.parquet`` file.

    A single file is given to the source as a one-name glob (``dir/{name}``), so the
    stream lists it like a folder's contents and picks up nothing else.
    """
    reader = spark.readStream.schema(schema)
    path = path.rstrip("/")
    if path.endswith(".parquet") and "/" in path:
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_batches(stream: DataFrame, fn, checkpoint: str, available_now: bool = True,
                  interval: str = "300 seconds", output_mode: str = "append") -> StreamingQuery:
    """Start a checkpointed stream that hands each trigger's rows to ``fn``."""
    writer = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# -- ingest of landed documents ------------------------------------------------

def load_next(wh: Warehouse, landed: DataFrame, n: int, then: Callable[[DataFrame], None] | None = None) -> None:
    """Load the ``n`` documents that landed first among those not loaded yet.

    A file stream brings files in the order of their modification times, which need not
    be that of delivery. So a trigger only says how many documents to take; which ones
    follows from ``landed_at``. All triggers together take every document, and one that is
    repeated after a failure goes on where it stopped. Only names and times are compared.
    """
    waiting = landed.select("landed_at", "file_name").join(wh.loaded_files().select("file_name"), "file_name", "left_anti")
    if waiting.count() > n:
        landed = landed.join(waiting.orderBy("landed_at", "file_name").limit(n).select("file_name"), "file_name", "left_semi")
    wh.load_files(landed, then)


def start_ingest(spark: SparkSession, path: str, wh: Warehouse, checkpoint: str, *,
                 backfill: bool = False, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep history, the current mart and metrics up to date as documents land.

    Metrics: insert-once rows for the trigger's snapshot times, or with ``backfill`` an
    upsert of every snapshot time that the trigger delivered usable rows for, recomputed
    over all stored rows of that snapshot.
    """
    def update(offered: DataFrame) -> None:
        wh.refresh_current()
        (wh.upsert_metrics if backfill else wh.append_metrics)(offered.select("batch_time").distinct())

    def load(df: DataFrame, _epoch: int) -> None:
        load_next(wh, spark.read.schema(schemas.SNAPSHOT_DOCS).parquet(path), df.count(), update)

    stream = read_stream(spark, path, schemas.SNAPSHOT_DOCS, max_files_per_trigger)
    return start_batches(stream, load, checkpoint, available_now)


def start_folder_load(spark: SparkSession, folder: str, arrivals: str, wh: Warehouse, checkpoint: str, *,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the positions of a landing folder's files to history as they land; ``arrivals`` is a Parquet table."""
    def load(df: DataFrame, _epoch: int) -> None:
        listed = spark.read.schema(schemas.ARRIVALS).parquet(arrivals)
        load_next(wh, landing.landed_files(spark, folder, listed), df.count())

    reader = spark.readStream.format("binaryFile").schema(landing.FILES).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_batches(reader.load(folder), load, checkpoint, available_now)


# -- watchers over the history table ----------------------------------------------

LATEST_COLUMNS = [f.name for f in schemas.LATEST_STATE.fields]


def merge_latest_state(wh: Warehouse, rows: DataFrame, table: str = "latest_state") -> None:
    """Upsert each aircraft's newest row: a row replaces the stored one only if its
    batch_time is greater, so late snapshots never overwrite newer positions."""
    newest = F.max_by(F.struct(*[F.col(c) for c in LATEST_COLUMNS]), F.col("batch_time"))
    stored = wh.read_extra(table, schemas.LATEST_STATE)
    both = stored.unionByName(rows.select(*LATEST_COLUMNS))
    merged = both.groupBy("icao24").agg(newest.alias("_r")).select("_r.*")
    wh.write_extra(table, merged)


def start_latest_state(spark: SparkSession, history_path: str, wh: Warehouse, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = read_stream(spark, history_path, schemas.HISTORY, max_files_per_trigger)
    return start_batches(stream, lambda df, _e: merge_latest_state(wh, df), checkpoint, available_now)


ALERTS = schemas.StructType([
    schemas.StructField("icao24", schemas.StringType()), schemas.StructField("squawk", schemas.StringType()),
    schemas.StructField("alert", schemas.StringType()),
    schemas.StructField("first_ingested_at", schemas.TimestampType()),
    schemas.StructField("first_batch_time", schemas.LongType()),
])


def record_alerts(wh: Warehouse, rows: DataFrame, table: str = "emergency_alerts",
                  log: str = "emergency_alert_log") -> None:
    """Emit one alert per new (aircraft, emergency code) and keep each pair's earliest
    report. The log gets a pair once; the table holds the minima seen so far."""
    em = rows.where(codes.is_emergency(F.col("squawk"))).groupBy("icao24", "squawk").agg(
        F.min("ingested_at").alias("first_ingested_at"), F.min("batch_time").alias("first_batch_time"))
    em = em.withColumn("alert", codes.emergency_label(F.col("squawk"))).select(*ALERTS.fieldNames())
    stored = wh.read_extra(table, ALERTS)
    merged = stored.unionByName(em).groupBy("icao24", "squawk", "alert").agg(
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.min("first_batch_time").alias("first_batch_time")).select(*ALERTS.fieldNames())
    logged = wh.read_log(log, ALERTS).select("icao24", "squawk")
    new = em.join(logged, ["icao24", "squawk"], "left_anti")
    wh.append_log(log, new)
    wh.write_extra(table, merged)


def start_emergency_alerts(spark: SparkSession, history_path: str, wh: Warehouse, checkpoint: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = read_stream(spark, history_path, schemas.HISTORY, max_files_per_trigger)
    return start_batches(stream, lambda df, _e: record_alerts(wh, df), checkpoint, available_now)


QUALITY_STATE = schemas.StructType([
    schemas.StructField("batch_time", schemas.LongType()), schemas.StructField("rows", schemas.LongType()),
    schemas.StructField("with_altitude", schemas.LongType()),
])


def update_quality(wh: Warehouse, updated: DataFrame, table: str = "snapshot_quality") -> None:
    """Upsert per-snapshot running totals emitted by the streaming aggregation."""
    stored = wh.read_extra(table, QUALITY_STATE)
    kept = stored.join(updated.select("batch_time"), "batch_time", "left_anti")
    wh.write_extra(table, kept.unionByName(updated.select(*QUALITY_STATE.fieldNames())))


def start_quality_watch(spark: SparkSession, history_path: str, wh: Warehouse, checkpoint: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-snapshot row and altitude counts kept as streaming aggregation state.

    The state is one row per snapshot time (a few hundred a day) in the
    checkpointed state store; each trigger emits the snapshots it changed.
    """
    stream = read_stream(spark, history_path, schemas.HISTORY, max_files_per_trigger)
    totals = stream.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("baro_altitude").isNotNull()).alias("with_altitude"))
    return start_batches(totals, lambda df, _e: update_quality(wh, df), checkpoint, available_now,
                         output_mode="update")


def low_coverage(wh: Warehouse, min_cov: float = 90.0, table: str = "snapshot_quality") -> DataFrame:
    q = wh.read_extra(table, QUALITY_STATE)
    cov = units.pct_tenths(F.col("with_altitude"), F.col("rows"))
    return q.select("batch_time", "rows", cov.alias("altitude_cov")).where(F.col("altitude_cov") < F.lit(min_cov))
