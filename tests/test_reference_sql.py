"""Every job whose result SQL can state, compared with that SQL run in DuckDB."""

import os

import pytest

from contrail import jobs
from contrail.plans import reference_sql as sql
from tests.compare import assert_same, duck

CASES = {
    "latest_snapshot": (jobs.latest_snapshot, sql.LATEST_SNAPSHOT),
    "staging_normalize": (jobs.staging_normalize, sql.STAGING_NORMALIZE),
    "emergency_label": (jobs.emergency_label, sql.EMERGENCY_LABEL),
    "airline_lookup": (jobs.airline_lookup, sql.AIRLINE_LOOKUP),
    "nearest_airport": (jobs.nearest_airport, sql.NEAREST_AIRPORT),
    "history_nearest_airport": (jobs.history_nearest_airport, sql.HISTORY_NEAREST_AIRPORT),
    "flights_current": (jobs.flights_current, sql.FLIGHTS_CURRENT),
    "flights_as_of": (jobs.flights_as_of, sql.FLIGHTS_AS_OF),
    "flight_listing": (jobs.flight_listing, sql.FLIGHT_LISTING),
    "active_alerts": (jobs.active_alerts, sql.ACTIVE_ALERTS),
    "map_points": (jobs.map_points, sql.MAP_POINTS),
    "anomaly_flags": (jobs.anomaly_flags, sql.ANOMALY_FLAGS),
    "anomaly_counts": (jobs.anomaly_counts, sql.ANOMALY_COUNTS),
    "anomaly_history": (jobs.anomaly_history, sql.ANOMALY_HISTORY),
    "anomaly_trend": (jobs.anomaly_trend, sql.ANOMALY_TREND),
    "top_airlines": (jobs.top_airlines, sql.TOP_AIRLINES),
    "busiest_hubs": (jobs.busiest_hubs, sql.BUSIEST_HUBS),
    "top_countries": (jobs.top_countries, sql.TOP_COUNTRIES),
    "traffic_density_grid": (jobs.traffic_density_grid, sql.TRAFFIC_DENSITY_GRID),
    "activity_metrics": (jobs.activity_metrics, sql.ACTIVITY_METRICS),
    "metrics_backfill": (jobs.metrics_backfill, sql.METRICS_BACKFILL),
    "latest_kpis": (jobs.latest_kpis, sql.LATEST_KPIS),
    "activity_trend": (jobs.activity_trend, sql.ACTIVITY_TREND),
    "quality_report": (jobs.quality_report, sql.QUALITY_REPORT),
    "field_coverage": (jobs.field_coverage, sql.FIELD_COVERAGE),
    "position_freshness": (jobs.position_freshness, sql.POSITION_FRESHNESS),
    "quality_trend": (jobs.quality_trend, sql.QUALITY_TREND),
    "recent_batches": (jobs.recent_batches, sql.RECENT_BATCHES),
    "batch_age": (jobs.batch_age, sql.BATCH_AGE),
    "quality_gate": (jobs.quality_gate, sql.QUALITY_GATE),
    "hourly_activity": (jobs.hourly_activity, sql.HOURLY_ACTIVITY),
    "aircraft_last_seen": (jobs.aircraft_last_seen, sql.AIRCRAFT_LAST_SEEN),
    "flight_segments": (jobs.flight_segments, sql.FLIGHT_SEGMENTS),
    "position_jumps": (jobs.position_jumps, sql.POSITION_JUMPS),
    "emergency_episodes": (jobs.emergency_episodes, sql.EMERGENCY_EPISODES),
    "altitude_gap_fill": (jobs.altitude_gap_fill, sql.ALTITUDE_GAP_FILL),
    "flight_segments_by_airline": (jobs.flight_segments_by_airline, sql.FLIGHT_SEGMENTS_BY_AIRLINE),
    "flight_log": (jobs.flight_log, sql.FLIGHT_LOG),
    "airport_traffic_history": (jobs.airport_traffic_history, sql.AIRPORT_TRAFFIC_HISTORY),
    "stale_positions": (jobs.stale_positions, sql.STALE_POSITIONS),
    "anomaly_threshold_sweep": (jobs.anomaly_threshold_sweep, sql.ANOMALY_THRESHOLD_SWEEP),
    "delivery_conflicts": (jobs.delivery_conflicts, sql.DELIVERY_CONFLICTS),
    "snapshot_gaps": (jobs.snapshot_gaps, sql.SNAPSHOT_GAPS),
    "snapshot_arrivals": (jobs.snapshot_arrivals, sql.SNAPSHOT_ARRIVALS),
    "snapshot_changes": (jobs.snapshot_changes, sql.SNAPSHOT_CHANGES),
    "hub_traffic_by_snapshot": (jobs.hub_traffic_by_snapshot, sql.HUB_TRAFFIC_BY_SNAPSHOT),
    "airline_activity_by_snapshot": (jobs.airline_activity_by_snapshot, sql.AIRLINE_ACTIVITY_BY_SNAPSHOT),
    "country_activity_by_snapshot": (jobs.country_activity_by_snapshot, sql.COUNTRY_ACTIVITY_BY_SNAPSHOT),
    "unmatched_callsign_prefixes": (jobs.unmatched_callsign_prefixes, sql.UNMATCHED_CALLSIGN_PREFIXES),
    "hub_radius_traffic": (jobs.hub_radius_traffic, sql.HUB_RADIUS_TRAFFIC),
    "seed_validation": (jobs.seed_validation, sql.SEED_VALIDATION),
    "schema_evolve": (jobs.schema_evolve, sql.SCHEMA_EVOLVE),
    "seed_load": (jobs.seed_load, sql.SEED_LOAD),
    "warehouse_init": (jobs.warehouse_init, sql.WAREHOUSE_INIT),
    "mart_refresh": (jobs.mart_refresh, sql.MART_REFRESH),
    "marts_transform": (jobs.marts_transform, sql.MARTS_TRANSFORM),
    "metrics_append": (jobs.metrics_append, sql.METRICS_APPEND),
    "latest_state_merge": (jobs.latest_state_merge, sql.LATEST_STATE_MERGE),
    "emergency_alert_stream": (jobs.emergency_alert_stream, sql.EMERGENCY_ALERT_STREAM),
    "stream_quality_alerts": (jobs.stream_quality_alerts, sql.STREAM_QUALITY_ALERTS),
    "lost_contact_stream": (jobs.lost_contact_stream, sql.LOST_CONTACT_STREAM),
    "state_decode": (jobs.state_decode, sql.STATE_DECODE),
    "position_filter": (jobs.position_filter, sql.POSITION_FILTER),
    "first_per_key": (jobs.first_per_key, sql.FIRST_PER_KEY),
    "snapshot_load": (jobs.snapshot_load, sql.SNAPSHOT_LOAD),
    "history_append": (jobs.history_append, sql.HISTORY_APPEND),
    "decode_quarantine": (jobs.decode_quarantine, sql.DECODE_QUARANTINE),
    "landing_inventory": (jobs.landing_inventory, sql.LANDING_INVENTORY),
    "stream_ingest": (jobs.stream_ingest, sql.STREAM_INGEST),
    "stream_activity_metrics": (jobs.stream_activity_metrics, sql.STREAM_ACTIVITY_METRICS),
    "elt_cycle": (jobs.elt_cycle, sql.ELT_CYCLE),
}
ORDERED = {"top_airlines", "busiest_hubs", "top_countries", "recent_batches"}
FOLDERS = os.environ.get("CONTRAIL_TEST_FOLDERS", "sf0.001,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, folder):
    job, query = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path, query), ordered=name in ORDERED)
