"""Streams: results independent of trigger sizes, and restarts that change nothing."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail import jobs, schemas
from contrail.catalog import Tables
from contrail.plans import metrics
from contrail.plans.warehouse import Warehouse
from contrail.session import scratch_path
from contrail.streaming import contact
from contrail.streaming import jobs as streams


def _split(table, path, parts, order):
    """Write a table as ``parts`` files in ``order``, with increasing modification times."""
    rows = table.sort_by(order)
    os.makedirs(path, exist_ok=True)
    step = max(1, -(-rows.num_rows // parts))
    for i in range(parts):
        f = os.path.join(path, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * step, step), f)
        os.utime(f, (1_000_000 + i, 1_000_000 + i))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture
def folder(data_root):
    return f"{data_root}/odd"


def test_ingest_stream_equals_batch_and_restarts_cleanly(spark, folder, tmp_path):
    landing = str(tmp_path / "landing")
    docs = pq.read_table(f"{folder}/snapshot_docs.parquet").sort_by("landed_at")
    _split(docs.slice(0, docs.num_rows - 5), landing, 6, "landed_at")
    t = Tables(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "wh-stream"), [t.path("state_vectors")])
    wh.init(t.airports(), t.airlines())
    ckpt = scratch_path(spark, "ckpt")
    _run(streams.start_ingest(spark, landing, wh, ckpt, max_files_per_trigger=1))
    # Restart with nothing new: nothing changes.
    before = wh.history().count()
    _run(streams.start_ingest(spark, landing, wh, ckpt, max_files_per_trigger=1))
    assert wh.history().count() == before
    # The last documents land later; the restarted stream picks up only them.
    last = os.path.join(landing, "part-999.parquet")
    pq.write_table(docs.slice(docs.num_rows - 5, 5), last)
    _run(streams.start_ingest(spark, landing, wh, ckpt, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in wh.history().select(*schemas.POSITION_NAMES).collect())
    want = sorted(tuple(r) for r in jobs.history_append(spark, folder).collect())
    assert got == want
    newest = wh.history().agg(F.max("batch_time")).first()[0]
    assert {r.batch_time for r in wh.read("flights_current").select("batch_time").distinct().collect()} == {newest}


def test_backfill_metrics_cover_every_delivered_snapshot(spark, folder, tmp_path):
    landing = str(tmp_path / "landing")
    _split(pq.read_table(f"{folder}/snapshot_docs.parquet"), landing, 4, "landed_at")
    t = Tables(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "wh-backfill"), [t.path("state_vectors")])
    wh.init(t.airports(), t.airlines())
    _run(streams.start_ingest(spark, landing, wh, scratch_path(spark, "ckpt"), backfill=True,
                              max_files_per_trigger=1))
    got = sorted(tuple(r) for r in wh.read("activity_metrics").collect())
    delivered = jobs.snapshots.offered_rows(t.snapshot_docs()).select("batch_time").distinct()
    want = metrics.activity_by_snapshot(wh.history().join(delivered, "batch_time", "left_semi"))
    assert got == sorted(tuple(r) for r in want.collect())
    assert got == sorted(tuple(r) for r in jobs.stream_activity_metrics(spark, folder).collect())


def test_history_watchers_do_not_depend_on_triggers(spark, folder, tmp_path):
    hist = str(tmp_path / "history")
    _split(pq.read_table(f"{folder}/state_vectors.parquet"), hist, 5, "ingested_at")
    wh = Warehouse(spark, scratch_path(spark, "wh-watch"), [])
    for start in (streams.start_latest_state, streams.start_emergency_alerts, streams.start_quality_watch):
        ckpt = scratch_path(spark, "ckpt")
        _run(start(spark, hist, wh, ckpt, max_files_per_trigger=1))
        _run(start(spark, hist, wh, ckpt, max_files_per_trigger=1))
    latest = sorted(tuple(r) for r in wh.read_extra("latest_state", schemas.LATEST_STATE).collect())
    assert latest == sorted(tuple(r) for r in jobs.latest_state_merge(spark, folder).collect())
    alerts = sorted(tuple(r) for r in wh.read_extra("emergency_alerts", streams.ALERTS).collect())
    assert alerts == sorted(tuple(r) for r in jobs.emergency_alert_stream(spark, folder).collect())
    log = wh.read_log("emergency_alert_log", streams.ALERTS)
    assert log.count() == log.select("icao24", "squawk").distinct().count() == len(alerts)
    low = sorted(tuple(r) for r in streams.low_coverage(wh).collect())
    assert low == sorted(tuple(r) for r in jobs.stream_quality_alerts(spark, folder).collect())


def test_lost_contacts_do_not_depend_on_arrival(spark, folder, tmp_path):
    hist = str(tmp_path / "history")
    _split(pq.read_table(f"{folder}/state_vectors.parquet"), hist, 5, [("icao24", "descending"), ("batch_time", "descending")])
    wh = Warehouse(spark, scratch_path(spark, "wh-contact"), [])
    for ckpt in (scratch_path(spark, "ckpt"), scratch_path(spark, "ckpt")):
        _run(contact.start_contact_watch(spark, hist, wh, ckpt, max_files_per_trigger=1))
    got = sorted(map(str, contact.standing_alerts(wh).collect()))
    assert got and got == sorted(map(str, jobs.lost_contact_stream(spark, folder).collect()))


def test_late_reports_withdraw_and_raise_alerts(spark):
    """Made-up reports: (aircraft, time, on the ground)."""
    wh = Warehouse(spark, scratch_path(spark, "wh-late"), [])

    def arrive(*rows):
        table = spark.createDataFrame([(i, t, g, "c", 1.0, 2.0) for i, t, g in rows],
                                      "icao24 string, batch_time bigint, on_ground boolean, callsign string, longitude double, latitude double")
        contact.watch_contact(wh, table)
        return sorted((x.icao24, x.last_batch_time, x.alert_batch_time) for x in contact.standing_alerts(wh).collect())

    assert arrive(("a", 0, False), ("b", 0, True), ("c", 0, None), ("d", 0, False)) == []
    assert arrive(("b", 900, True)) == []
    # The feed was silent until 3000: whoever is there again was not lost.
    assert arrive(("a", 3000, False)) == [("d", 0, 3000)]
    # A late snapshot shows that others were sending meanwhile.
    assert arrive(("b", 1000, True)) == [("a", 0, 1000), ("d", 0, 1000)]
    # A late report of the aircraft itself closes the gap.
    assert arrive(("a", 800, False), ("a", 800, False)) == [("d", 0, 1000)]
    logged = wh.read_log("lost_contact_log", contact.LOST_CONTACTS).collect()
    assert sorted((x.icao24, x.last_batch_time) for x in logged) == [("a", 0), ("d", 0)]
