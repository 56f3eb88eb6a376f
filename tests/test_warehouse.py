"""Warehouse writes: idempotent loads, insert-once metrics, versioned marts, late columns, seeds."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail import jobs, schemas
from contrail.catalog import Tables
from contrail.plans.warehouse import LATE_COLUMNS, Warehouse
from contrail.session import scratch_path
from tests import brute


@pytest.fixture
def folder(data_root):
    return f"{data_root}/odd"


def _open(spark, folder):
    t = Tables(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "wh-test"), [t.path("state_vectors")])
    wh.init(t.airports(), t.airlines())
    return t, wh


def test_load_twice_equals_load_once(spark, folder):
    t, wh = _open(spark, folder)
    first = wh.load_snapshots(t.snapshot_docs()).count()
    after_first = wh.history().count()
    second = wh.load_snapshots(t.snapshot_docs()).count()
    assert first > 0 and second == 0
    assert wh.history().count() == after_first
    keys = wh.history().groupBy("icao24", "batch_time").count().where("count > 1").count()
    assert keys == 0
    assert wh.history().where(F.col("ingested_at").isNull()).count() == 0


def test_empty_input_is_a_no_op(spark, folder):
    t, wh = _open(spark, folder)
    before = wh.history().count()
    assert wh.load_snapshots(t.snapshot_docs().limit(0)).count() == 0
    assert wh.history().count() == before


def test_cycle_report_and_rerun(spark, folder):
    t, wh = _open(spark, folder)
    report = wh.cycle(t.snapshot_docs())
    docs = brute.docs(folder)
    parsed = [brute.parse(d["body"]) for d in docs]
    stored = brute.stored_keys(folder)
    new_keys = [k for k in brute.winners(folder) if k not in stored]
    newest = max([k[1] for k in stored] + [k[1] for k in new_keys])
    assert report == {
        "docs_read": len(docs),
        "docs_rejected": sum(p[0] in ("invalid_json", "missing_time") for p in parsed),
        "states_seen": sum(len(p[2]) for p in parsed if p[0] == "ok"),
        "rows_offered": len(brute.offered(folder)),
        "rows_inserted": len(new_keys),
        "newest_batch_time": newest,
        "current_aircraft": sum(1 for k in list(stored) + new_keys if k[1] == newest),
    }
    metrics_before = sorted(wh.read("activity_metrics").collect())
    mart_before = sorted(wh.read("flights_current").collect())
    again = wh.cycle(t.snapshot_docs())
    assert again["rows_inserted"] == 0
    assert sorted(wh.read("activity_metrics").collect()) == metrics_before
    assert sorted(wh.read("flights_current").collect()) == mart_before
    q = wh.read("quarantine")
    assert q.count() == q.select("file_name", "pos", "reason").distinct().count()


def test_metrics_are_insert_once(spark, folder):
    t, wh = _open(spark, folder)
    assert wh.append_metrics(wh.history().select("batch_time")) > 0
    stored = sorted(wh.read("activity_metrics").collect())
    assert wh.append_metrics(wh.history().select("batch_time")) == 0
    assert sorted(wh.read("activity_metrics").collect()) == stored


def test_mart_refresh_replaces_whole_versions(spark, folder):
    t, wh = _open(spark, folder)
    a = sorted(wh.refresh_current().collect())
    b = sorted(wh.refresh_current().collect())
    assert a == b and len(a) > 0


def test_seeds_load_only_into_empty_dimensions(spark, folder):
    t, wh = _open(spark, folder)
    n = wh.read("airports").count()
    assert n == t.airports().count()
    assert wh.load_seed("airports", t.airports()) is False
    assert wh.read("airports").count() == n


def test_late_columns_read_as_null_and_add_is_idempotent(spark, tmp_path):
    # A made-up history file written before the squawk column existed.
    old = pa.table({"batch_time": pa.array([1, 2], pa.int64()), "icao24": ["a", "b"],
                    "latitude": [1.0, 2.0], "longitude": [3.0, 4.0],
                    "ingested_at": pa.array([0, 0], pa.timestamp("us", tz="UTC"))})
    pq.write_table(old, tmp_path / "state_vectors.parquet")
    wh = Warehouse(spark, scratch_path(spark, "wh-late"), [str(tmp_path / "state_vectors.parquet")])
    wh.create_missing()
    assert wh.add_columns("activity_metrics", LATE_COLUMNS["activity_metrics"]) == []
    rows = wh.history().select("icao24", "squawk").collect()
    assert sorted((r.icao24, r.squawk) for r in rows) == [("a", None), ("b", None)]
    assert wh.history().columns == schemas.HISTORY_NAMES


def test_warehouse_init_counts(spark, folder):
    got = {r.table_name: r.row_count for r in jobs.warehouse_init(spark, folder).collect()}
    t = Tables(spark, folder)
    assert got == {"state_vectors": t.history().count(), "airports": t.airports().count(),
                   "airlines": t.airlines().count(), "flights_current": 0, "activity_metrics": 0}


def test_csv_seeds_load_typed(spark, tmp_path):
    from contrail.sources.seeds import airlines_csv, airports_csv
    # Made-up seed rows: a null code, a repeated code and a non-ASCII name.
    (tmp_path / "airports.csv").write_text(
        "iata,name,country,latitude,longitude\nAAA,Alpha Field,Nowhere,1.5,2.5\n,Ünnamed Strip,Nowhere,,3.0\n"
        "AAA,Alpha Two,Elsewhere,-4.0,179.9\n", encoding="utf-8")
    (tmp_path / "airlines.csv").write_text("icao,name\nXAA,Example Air \nXAB,\n", encoding="utf-8")
    wh = Warehouse(spark, scratch_path(spark, "wh-csv"), [])
    wh.init(airports_csv(spark, str(tmp_path / "airports.csv")), airlines_csv(spark, str(tmp_path / "airlines.csv")))
    ap = {tuple(r) for r in wh.read("airports").collect()}
    assert ap == {("AAA", "Alpha Field", "Nowhere", 1.5, 2.5), (None, "Ünnamed Strip", "Nowhere", None, 3.0),
                  ("AAA", "Alpha Two", "Elsewhere", -4.0, 179.9)}
    assert sorted(tuple(r) for r in wh.read("airlines").collect()) == [("XAA", "Example Air "), ("XAB", None)]
    assert dict(zip(wh.read("airports").schema.fieldNames(), [f.dataType.simpleString() for f in
                                                             wh.read("airports").schema.fields])) == {
        "iata": "string", "name": "string", "country": "string", "latitude": "double", "longitude": "double"}
