"""Runnable jobs: each takes a session and the folder holding the stored tables.

A folder holds ``state_vectors``, ``snapshot_docs``, ``airports`` and ``airlines``
as ``<name>.parquet``. Each job returns a DataFrame. Most are lazy; jobs that write do so when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.catalog import Tables
from contrail.plans.warehouse import LATE_COLUMNS, Warehouse
from contrail.schemas import DAILY_REPORT, ELT_REPORT, HISTORY_NAMES, POSITION_NAMES
from contrail.session import scratch_path
from contrail.plans import approx, dashboard, dimensions, flights, history, marts, metrics, models
from contrail.sources import landing, snapshots
from contrail.streaming import contact
from contrail.streaming import jobs as streams

# Moments used when a job is run without an explicit clock: the replay moment of
# ``flights_as_of`` and the "now" of the age and health checks (epoch seconds).
DEFAULT_AS_OF = 1793620800
DEFAULT_NOW = 1793664600


def _current(t: Tables) -> DataFrame:
    return marts.flights_current(t.history(), t.airports(), t.airlines())


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return marts.latest_snapshot(Tables(spark, folder).history())


def staging_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return marts.staging_normalize(Tables(spark, folder).history())


def emergency_label(spark: SparkSession, folder: str) -> DataFrame:
    return marts.emergency_labels(Tables(spark, folder).history())


def airline_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marts.airline_lookup(t.history(), t.airlines())


def nearest_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marts.nearest_airport_current(t.history(), t.airports())


def flights_current(spark: SparkSession, folder: str) -> DataFrame:
    return _current(Tables(spark, folder))


def flights_as_of(spark: SparkSession, folder: str, at: int = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return marts.flights_as_of(t.history(), t.airports(), t.airlines(), at)


def history_nearest_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marts.history_nearest_airport(t.history(), t.airports())


def flight_listing(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.flight_listing(_current(Tables(spark, folder)))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.map_points(_current(Tables(spark, folder)))


def active_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.active_alerts(_current(Tables(spark, folder)))


def top_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Needs no distances: a mart row exists for every aircraft once any airport has coordinates."""
    t = Tables(spark, folder)
    placed = t.airports().where("latitude is not null and longitude is not null").limit(1).select(F.lit(1).alias("_any"))
    rows = marts.latest_snapshot(t.history()).select("callsign").join(F.broadcast(placed), F.lit(True), "left_semi")
    return dashboard.top_airlines(marts.with_airline(rows, t.airlines()))


def busiest_hubs(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.busiest_hubs(_current(Tables(spark, folder)))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_countries(marts.latest_snapshot(Tables(spark, folder).history()))


def anomaly_flags(spark: SparkSession, folder: str, thresholds: dict | None = None) -> DataFrame:
    return dashboard.anomaly_flags(_current(Tables(spark, folder)), thresholds)


def anomaly_counts(spark: SparkSession, folder: str, thresholds: dict | None = None) -> DataFrame:
    history = Tables(spark, folder).history()
    return dashboard.anomaly_counts(marts.staging_normalize(marts.latest_snapshot(history)), thresholds)


def anomaly_history(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.anomaly_history(Tables(spark, folder).history())


def anomaly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.anomaly_trend(Tables(spark, folder).history())


def anomaly_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.threshold_sweep(Tables(spark, folder).history())


def traffic_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.traffic_density_grid(Tables(spark, folder).history())


def map_points_sample(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.map_points_sample(Tables(spark, folder).history())


def activity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.activity_metrics(Tables(spark, folder).history())


def metrics_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.activity_by_snapshot(Tables(spark, folder).history())


def latest_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.latest_kpis(Tables(spark, folder).history())


def activity_trend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.activity_trend(Tables(spark, folder).history())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.quality_by_snapshot(Tables(spark, folder).history())


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.field_coverage(Tables(spark, folder).history())


def position_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.position_freshness(Tables(spark, folder).history())


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.quality_trend(Tables(spark, folder).history())


def recent_batches(spark: SparkSession, folder: str, min_cov: float = 90.0) -> DataFrame:
    return metrics.recent_batches(Tables(spark, folder).history(), min_cov)


def batch_age(spark: SparkSession, folder: str, now: int = DEFAULT_NOW) -> DataFrame:
    return metrics.batch_age(Tables(spark, folder).history(), now)


def quality_gate(spark: SparkSession, folder: str, now: int = DEFAULT_NOW, min_cov: float = 90.0, max_age_min: int = 15) -> DataFrame:
    return metrics.quality_gate(Tables(spark, folder).history(), now, min_cov, max_age_min)


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hourly_activity(Tables(spark, folder).history())


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.snapshot_scan(Tables(spark, folder).snapshot_docs())


def state_decode(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.state_decode(Tables(spark, folder).snapshot_docs())


def position_filter(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.position_filter(snapshots.state_decode(Tables(spark, folder).snapshot_docs()))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.first_per_key(Tables(spark, folder).snapshot_docs())


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.decode_quarantine(Tables(spark, folder).snapshot_docs())


def delivery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return snapshots.delivery_conflicts(t.snapshot_docs(), t.history())


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.landing_inventory(Tables(spark, folder).snapshot_docs())


# -- warehouse jobs ----------------------------------------------------------------
# The folder's ``state_vectors`` is attached read-only as the existing history. ``root``
# names a lasting warehouse that later runs go on with; without it, a run works in a new
# one below the session's checkpoint folder.

def open_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> tuple[Tables, Warehouse]:
    t = Tables(spark, folder)
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"), [t.path("state_vectors")])
    wh.init(t.airports(), t.airlines())
    return t, wh


def _without_stamp(df: DataFrame) -> DataFrame:
    return df.select(*POSITION_NAMES)


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    t, wh = open_warehouse(spark, folder)
    wh.init(t.airports(), t.airlines())
    counts = [wh.history().select(F.lit("state_vectors").alias("table_name"))]
    counts += [wh.read(name).select(F.lit(name).alias("table_name"))
               for name in ("airports", "airlines", "flights_current", "activity_metrics")]
    names = spark.createDataFrame([(n,) for n in ("state_vectors", "airports", "airlines",
                                                  "flights_current", "activity_metrics")],
                                  "table_name string")
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    tally = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(tally, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"))


def seed_load(spark: SparkSession, folder: str) -> DataFrame:
    t, wh = open_warehouse(spark, folder)
    wh.load_seed("airports", t.airports())
    wh.load_seed("airlines", t.airlines())
    airports = wh.read("airports").select(
        F.lit("airports").alias("dim"), F.col("iata").alias("code"), "name", "country", "latitude",
        "longitude")
    airlines = wh.read("airlines").select(
        F.lit("airlines").alias("dim"), F.col("icao").alias("code"), "name",
        F.lit(None).cast("string").alias("country"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"))
    return airports.unionByName(airlines)


def schema_evolve(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = open_warehouse(spark, folder)
    for table, fields in LATE_COLUMNS.items():
        wh.add_columns(table, fields)
    return wh.history().select(*HISTORY_NAMES)


def history_append(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t, wh = open_warehouse(spark, folder, root)
    wh.load_snapshots(t.snapshot_docs())
    return _without_stamp(wh.history())


def snapshot_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t, wh = open_warehouse(spark, folder, root)
    return _without_stamp(wh.load_snapshots(t.snapshot_docs()))


def mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = open_warehouse(spark, folder)
    return wh.refresh_current()


def metrics_append(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = open_warehouse(spark, folder)
    wh.append_metrics(wh.history().select("batch_time"))
    return wh.read("activity_metrics")


def marts_transform(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = open_warehouse(spark, folder)
    current = wh.refresh_current()
    wh.append_metrics()
    return current


def elt_cycle(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t, wh = open_warehouse(spark, folder, root)
    report = wh.cycle(t.snapshot_docs())
    return spark.createDataFrame([report], ELT_REPORT)


def daily_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A cycle for each day of landed documents on one warehouse, and what each day left."""
    t, wh = open_warehouse(spark, folder, root)
    return spark.createDataFrame(wh.daily_cycles(t.snapshot_docs()), DAILY_REPORT)


def landing_folder_load(spark: SparkSession, folder: str, files: str, arrivals: DataFrame, root: str | None = None) -> DataFrame:
    """Load the files of a landing folder that aren't loaded yet; returns what became of every file so far.

    ``files`` is the landing folder and ``arrivals`` its list of files (see ``contrail.sources.landing``)."""
    _, wh = open_warehouse(spark, folder, root)
    wh.load_files(landing.landed_files(spark, files, arrivals))
    return wh.loaded_files().select("file_name", "rows_offered", "rows_inserted")


# -- history analytics -------------------------------------------------------------

def aircraft_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return history.aircraft_last_seen(Tables(spark, folder).history())


def flight_segments(spark: SparkSession, folder: str) -> DataFrame:
    return history.flight_segments(Tables(spark, folder).history())


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    return history.position_jumps(Tables(spark, folder).history())


def emergency_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return history.emergency_episodes(Tables(spark, folder).history())


def altitude_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return history.altitude_gap_fill(Tables(spark, folder).history())


def flight_segments_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.segments_by_airline(t.history(), t.airlines())


def flight_log(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return flights.flight_log(t.history(), t.airports(), t.airlines())


def airport_traffic_history(spark: SparkSession, folder: str, radius_km: int = 50) -> DataFrame:
    t = Tables(spark, folder)
    return flights.airport_traffic(t.history(), t.airports(), radius_km)


def stale_positions(spark: SparkSession, folder: str, max_lag_s: int = 30) -> DataFrame:
    return history.stale_positions(Tables(spark, folder).history(), max_lag_s)


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_gaps(Tables(spark, folder).history())


def snapshot_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_arrivals(Tables(spark, folder).history())


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_changes(Tables(spark, folder).history())


def hub_traffic_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.hub_traffic_by_snapshot(t.history(), t.airports())


def airline_activity_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.airline_activity_by_snapshot(t.history(), t.airlines())


def country_activity_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return history.country_activity_by_snapshot(Tables(spark, folder).history())


def unmatched_callsign_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.unmatched_callsign_prefixes(t.history(), t.airlines())


def hub_radius_traffic(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.hub_radius_traffic(t.history(), t.airports())


def seed_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dimensions.seed_validation(t.airports(), t.airlines())


# -- approximate and learned -------------------------------------------------------

def approx_distinct_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_aircraft(Tables(spark, folder).history())


def approx_p95_altitude(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_p95_altitude(Tables(spark, folder).history())


def approx_top_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_prefixes(Tables(spark, folder).history())


def anomaly_scoring_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.anomaly_scores(Tables(spark, folder).history())


def position_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.position_clusters(t.history(), t.airports())


def ops_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The overview panels, from the current mart materialized once."""
    from contrail.session import materialize
    t = Tables(spark, folder)
    current = materialize(_current(t), "flights-current")
    return dashboard.ops_overview(current, t.history())


# -- streaming ---------------------------------------------------------------------
# Each job streams the folder's table file to completion (available-now trigger)
# into a new warehouse and returns the table the stream maintains.

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t, wh = open_warehouse(spark, folder, root)
    _run(streams.start_ingest(spark, t.path("snapshot_docs"), wh, scratch_path(spark, "stream-ckpt")))
    return _without_stamp(wh.history())


def stream_activity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t, wh = open_warehouse(spark, folder)
    _run(streams.start_ingest(spark, t.path("snapshot_docs"), wh, scratch_path(spark, "stream-ckpt"),
                              backfill=True))
    return wh.read("activity_metrics")


def latest_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    t, wh = open_warehouse(spark, folder)
    _run(streams.start_latest_state(spark, t.path("state_vectors"), wh, scratch_path(spark, "stream-ckpt")))
    return wh.read_extra("latest_state", streams.schemas.LATEST_STATE)


def emergency_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    t, wh = open_warehouse(spark, folder)
    _run(streams.start_emergency_alerts(spark, t.path("state_vectors"), wh,
                                        scratch_path(spark, "stream-ckpt")))
    return wh.read_extra("emergency_alerts", streams.ALERTS)


def stream_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t, wh = open_warehouse(spark, folder)
    _run(streams.start_quality_watch(spark, t.path("state_vectors"), wh, scratch_path(spark, "stream-ckpt")))
    return streams.low_coverage(wh)


def lost_contact_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft lost in the air: silent for more than 15 minutes of feed time, with their last known position."""
    t, wh = open_warehouse(spark, folder)
    _run(contact.start_contact_watch(spark, t.path("state_vectors"), wh, scratch_path(spark, "stream-ckpt")))
    return contact.standing_alerts(wh)
