"""Merging small files and removing leftovers while tables are read."""

import pytest

from contrail import schemas, storage
from contrail.catalog import Tables
from contrail.plans.warehouse import Warehouse
from contrail.session import scratch_path


def _rows(df):
    return sorted(map(repr, df.select(*schemas.HISTORY_NAMES).collect()))


@pytest.fixture
def filled(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    wh = Warehouse(spark, scratch_path(spark, "wh-cleanup"))
    wh.init(t.airports(), t.airlines())
    docs = t.snapshot_docs()
    middle = docs.selectExpr("percentile(unix_seconds(landed_at), 0.5)").first()[0]
    for half in ("<=", ">"):
        wh.load_files(docs.where(f"unix_seconds(landed_at) {half} {middle}"))
    return wh


def test_clean_up_changes_no_row_and_later_loads_go_on(spark, filled, data_root):
    wh, before = filled, _rows(filled.history())
    begun = wh.history()
    report = {r.day: r for r in wh.merge_small_files().collect()}
    assert sum(r.rows for r in report.values()) == len(before) and any(r.files_before > r.files_after for r in report.values())
    assert all(r.files_after <= r.files_before for r in report.values())
    assert _rows(wh.history()) == before == _rows(begun)
    again = wh.merge_small_files().collect()
    assert {r.day: r.rows for r in again} == {d: r.rows for d, r in report.items()} and _rows(wh.history()) == before

    # Stored keys stay known, and new rows of a merged day are added to it.
    docs = Tables(spark, f"{data_root}/odd").snapshot_docs()
    assert wh.load_snapshots(docs).count() == 0 and _rows(wh.history()) == before
    day = wh.newest_rows().first().batch_time
    late = spark.createDataFrame([("late", None, f'{{"time": {day}, "states": [["abc123", null, "X", 1, 1, 2.0, 3.0]]}}')], schemas.SNAPSHOT_DOCS)
    assert wh.load_snapshots(late).count() == 1 and wh.history().count() == len(before) + 1


def test_only_replaced_versions_and_finished_loads_go(spark, filled):
    wh = filled
    old = wh.write_version("airlines", wh.read("airlines"))
    names = sorted(map(repr, wh.read("airlines").collect()))
    new = wh.write_version("airlines", wh.read("airlines"))
    assert not wh.remove_leftovers()
    gone = wh.remove_leftovers(grace_s=0)
    assert old in gone and new not in gone and not storage.exists(spark, old)
    assert sorted(map(repr, wh.read("airlines").collect())) == names
    # A warehouse opened anew has made nothing yet, so it removes nothing.
    wh.write_version("airlines", wh.read("airlines"))
    assert Warehouse(spark, wh.root).remove_leftovers(grace_s=0) == []
