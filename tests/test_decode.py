"""Decoding and loading of landed documents against the plain-Python rules."""

import json

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.functions import units
from contrail.schemas import POSITION_NAMES
from contrail.sources import snapshots
from tests import brute

FOLDERS = ["sf0.001", "odd"]
DECODED = ["file_name", "pos", "batch_time"] + [n for _, n, _ in brute.SLOTS]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_scan(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r.file_name, r.pos): (r.batch_time, None if r.state is None else json.loads(r.state))
           for r in jobs.snapshot_scan(spark, path).collect()}
    want = {}
    for d in brute.docs(path):
        status, t, states = brute.parse(d["body"])
        if status == "ok":
            for pos, s in enumerate(states):
                want[(d["file_name"], pos)] = (t, s)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1]) if isinstance(want[k][1], float) else got[k][1] == want[k][1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_state_decode(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = _rows(jobs.state_decode(spark, path), DECODED)
    want = sorted(tuple(r[c] for c in DECODED) for r in brute.decoded_rows(path))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_position_filter(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = _rows(jobs.position_filter(spark, path), DECODED)
    want = sorted(tuple(r[c] for c in DECODED) for r in brute.decoded_rows(path)
                  if r["latitude"] is not None and r["longitude"] is not None)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_per_key(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = _rows(jobs.first_per_key(spark, path), DECODED)
    want = sorted(tuple(r[c] for c in DECODED) for r in brute.winners(path).values())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_quarantine(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = _rows(jobs.decode_quarantine(spark, path), ["file_name", "pos", "reason"])
    want = []
    for d in brute.docs(path):
        status, t, states = brute.parse(d["body"])
        if status in ("invalid_json", "missing_time"):
            want.append((d["file_name"], None, status))
        elif status == "ok":
            for pos, s in enumerate(states):
                if not isinstance(s, list):
                    want.append((d["file_name"], pos, "null_state"))
                elif brute.decode_state(s)["icao24"] is None:
                    want.append((d["file_name"], pos, "missing_icao24"))
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_inventory(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    cols = ["file_name", "status", "batch_time", "states", "usable", "duplicate_keys"]
    got = _rows(jobs.landing_inventory(spark, path), cols)
    want = []
    for d in brute.docs(path):
        status, t, states = brute.parse(d["body"])
        n = usable = dup = 0
        if status == "ok":
            n = len(states)
            seen = set()
            for s in states:
                if isinstance(s, list):
                    r = brute.decode_state(s)
                    if r["icao24"] is not None and r["latitude"] is not None and r["longitude"] is not None:
                        usable += 1
                        dup += r["icao24"] in seen
                        seen.add(r["icao24"])
        want.append((d["file_name"], status, t, n, usable, dup))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_load_inserts_only_new_keys(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    stored = brute.stored_keys(path)
    want = sorted(tuple(r[c] for c in POSITION_NAMES) for k, r in brute.winners(path).items() if k not in stored)
    got = _rows(jobs.snapshot_load(spark, path), POSITION_NAMES)
    assert got == want


STATE = '[["abc123", 7700.0, 1200]]'
# Documents made up for the test, with the status that each must get.
BODIES = [
    (f'{{"time": 100, "states": {STATE}}}', "ok"), (f'{{"time": 100, "states": {STATE}}} \n', "ok"),
    (f'{{"time": 100, "states": {STATE}}} more', "invalid_json"), (f'{{"time": 100, "states": {STATE}}}]', "invalid_json"),
    (f'{{"time": 100, "states": {STATE}}}, {{"time": 5}}', "invalid_json"), (f'{{"time": 100, "states": {STATE}}}] {{}}', "invalid_json"),
    (f'{{"time": 1, "time": 100, "states": {STATE}, "x": {{"a": 1, "a": 2}}}}', "ok"),
    (f'{{"time": 100.0, "states": {STATE}}}', "missing_time"), (f'{{"time": 1e2, "states": {STATE}}}', "missing_time"),
    (f'{{"time": 99999999999999999999, "states": {STATE}}}', "missing_time"), (f'{{"time": "100", "states": {STATE}}}', "missing_time"),
    (f'{{"time": true, "states": {STATE}}}', "missing_time"), (f'{{"states": {STATE}}}', "missing_time"),
    ('{"time": 100, "states": 5}', "no_states"), ('{"time": 100, "states": []}', "no_states"), ('{"time": 100}', "no_states"),
    ("{'time': 100, 'states': []}", "invalid_json"), ("""{"time": 100, 'states': [['a1']]}""", "invalid_json"),
    ('{"time": 100, "states": [[1', "invalid_json"), ("", "invalid_json"), ("5", "missing_time"), ("[1, 2]", "missing_time"), ("null", "missing_time"),
]


def _landed(spark, bodies):
    rows = [(str(i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, body string").withColumn("landed_at", F.current_timestamp())


def test_document_status(spark):
    found = snapshots.parse_documents(_landed(spark, [b for b, _ in BODIES])).collect()
    assert {BODIES[int(x.file_name)][0]: x.status for x in found} == dict(BODIES)
    assert all(x.batch_time == (100 if x.status in ("ok", "no_states") else None) for x in found)


def test_numbers_are_decoded_as_written(spark):
    body = '{"time": 100, "states": [["a", 7700.0, 1200, 12.99999999999, -12.99999999999, 1, 2, 1e30, 0, null, null, null, 0, 0, 7700.0], [5, 1.5]]}'
    first, second = snapshots.state_decode(_landed(spark, [body])).orderBy("pos").collect()
    assert (first.callsign, first.origin_country, first.squawk) == ("7700.0", "1200", "7700.0")
    assert (first.time_position, first.last_contact) == (12, -12)
    assert (second.icao24, second.callsign) == ("5", "1.5")


def test_large_document(spark):
    states = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(400_000)), lambda i: F.concat(
        F.lit('["a'), i, F.lit('", "' + "padding " * 45 + '"]'))), ",")
    body = F.concat(F.lit('{"time": 7, "states": ['), states, F.lit("]}"))
    docs = spark.range(1).select(F.lit("f").alias("file_name"), F.current_timestamp().alias("landed_at"), body.alias("body"))
    found = snapshots.parse_documents(docs).select("status", F.size("states").alias("n")).first()
    assert tuple(found) == ("ok", 400_000)


def test_numbers_out_of_range_become_null(spark):
    row = spark.range(1).select(units.altitude_ft(F.lit(1e30)).alias("far"), units.altitude_ft(F.lit(100.0)).alias("near")).first()
    assert tuple(row) == (None, 328)
