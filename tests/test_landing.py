"""Landing folders and streams whose files are not in the order of delivery."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from contrail import jobs, schemas
from contrail.catalog import Tables
from contrail.plans.warehouse import Warehouse
from contrail.session import scratch_path
from contrail.sources import landing, snapshots
from contrail.streaming import jobs as streams
from tests import brute


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def expected(folder):
    """Rows offered and inserted for each file."""
    stored, offered = brute.stored_keys(folder), Counter(r["file_name"] for r in brute.offered(folder))
    inserted = Counter(r["file_name"] for key, r in brute.winners(folder).items() if key not in stored)
    return {d["file_name"]: (offered[d["file_name"]], inserted[d["file_name"]]) for d in brute.docs(folder)}


@pytest.fixture(scope="module")
def files(spark, folder, tmp_path_factory):
    """A landing folder whose newest delivery has the oldest file, and the path of its arrivals."""
    path, rows = tmp_path_factory.mktemp("landing"), []
    docs = Tables(spark, folder).snapshot_docs().orderBy("landed_at", ascending=False).collect()
    for i, doc in enumerate(docs):
        (path / "docs" / str(i % 3)).mkdir(parents=True, exist_ok=True)
        file = path / "docs" / str(i % 3) / f"{i}.json"
        file.write_text(doc.body, encoding="utf-8")
        os.utime(file, (1_000_000 + i, 1_000_000 + i))
        rows.append((file.name, doc.file_name, doc.landed_at))
    spark.createDataFrame(rows, schemas.ARRIVALS).write.parquet(str(path / "arrivals"))
    return str(path / "docs"), str(path / "arrivals")


def _warehouse(spark, folder):
    t = Tables(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "wh-landing"), [t.path("state_vectors")])
    wh.init(t.airports(), t.airlines())
    return wh


def _files_of(wh):
    rows = wh.loaded_files().collect()
    assert len(rows) == len({r.file_name for r in rows})
    return {r.file_name: (r.rows_offered, r.rows_inserted) for r in rows}


def _history(df):
    return sorted(tuple(r) for r in df.select(*schemas.POSITION_NAMES).collect())


def test_every_file_is_accounted_for_and_loaded_once(spark, folder, files, expected):
    arrivals, root = spark.read.parquet(files[1]), scratch_path(spark, "wh-landing")
    for _ in range(2):
        found = jobs.landing_folder_load(spark, folder, files[0], arrivals, root).collect()
        assert {r.file_name: (r.rows_offered, r.rows_inserted) for r in found} == expected and len(found) == len(expected)
    t = Tables(spark, folder)
    assert _history(Warehouse(spark, root, [t.path("state_vectors")]).history()) == _history(jobs.history_append(spark, folder))


@pytest.mark.parametrize("size", [7, 40])
def test_a_stream_of_files_equals_one_load(spark, folder, files, expected, size):
    wh, checkpoint = _warehouse(spark, folder), scratch_path(spark, "ckpt")
    for _ in range(2):
        query = streams.start_folder_load(spark, *files, wh, checkpoint, max_files_per_trigger=size)
        query.awaitTermination()
    assert _files_of(wh) == expected
    assert _history(wh.history()) == _history(jobs.history_append(spark, folder))


def test_ingest_follows_delivery_and_not_file_times(spark, folder, tmp_path):
    docs = pq.read_table(f"{folder}/snapshot_docs.parquet").sort_by([("landed_at", "descending")])
    for i in range(5):
        size = -(-docs.num_rows // 5)
        pq.write_table(docs.slice(i * size, size), tmp_path / f"{i}.parquet")
        os.utime(tmp_path / f"{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    wh = _warehouse(spark, folder)
    streams.start_ingest(spark, str(tmp_path), wh, scratch_path(spark, "ckpt"), max_files_per_trigger=2).awaitTermination()
    assert _history(wh.history()) == _history(jobs.history_append(spark, folder))


def test_a_failed_load_is_completed_and_counted_by_the_next(spark, folder, files, expected):
    wh = _warehouse(spark, folder)
    docs = landing.landed_files(spark, files[0], spark.read.parquet(files[1]))

    def fail(offered):
        raise RuntimeError("made up for this test")

    for step in ("_store", None):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
            if step:
                patch.setattr(wh, step, fail)
            wh.load_files(docs, fail)
        assert not _files_of(wh)
    wh.load_files(docs)
    assert _files_of(wh) == expected
    assert _history(wh.history()) == _history(jobs.history_append(spark, folder))


def test_empty_and_unlisted_files(spark, tmp_path):
    (tmp_path / "a.json").write_text("")
    (tmp_path / "b.json").write_text('{"time": 5, "states": []}\n')
    (tmp_path / "c.json").write_text("not listed yet")
    arrivals = spark.createDataFrame([("a.json", "A", None), ("b.json", "B", None), ("d.json", "D", None)], schemas.ARRIVALS)
    docs = snapshots.parse_documents(landing.landed_files(spark, str(tmp_path), arrivals))
    assert {r.file_name: r.status for r in docs.collect()} == {"A": "invalid_json", "B": "no_states", "D": "invalid_json"}


def test_days_are_ingested_one_after_the_other(spark, folder):
    root = scratch_path(spark, "wh-days")
    days = jobs.daily_ingest(spark, folder, root).collect()
    docs, stored = brute.docs(folder), {k: None for k in brute.stored_keys(folder)}
    first = {key: r["landed_at"].date() for key, r in brute.winners(folder).items() if key not in stored}
    metrics = {}
    for day in days:
        stored |= {key: None for key, date in first.items() if date == day.landing_day}
        newest = max(k[1] for k in stored)
        current = sum(k[1] == newest for k in stored)
        metrics.setdefault(newest, current)
        assert tuple(day) == (day.landing_day, sum(d["landed_at"].date() == day.landing_day for d in docs), list(first.values()).count(day.landing_day),
                              newest, current, len(metrics), metrics[newest])
    assert [d.landing_day for d in days] == sorted({d["landed_at"].date() for d in docs})
    again = jobs.daily_ingest(spark, folder, root).collect()
    assert [d.rows_inserted for d in again] == [0] * len(days) and again[-1].metrics_rows == days[-1].metrics_rows
