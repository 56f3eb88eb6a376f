"""The path-based warehouse: history, marts, metrics, dimensions and quarantine.

Layout below a root folder (any Hadoop file system):

- ``state_vectors/``: the append-only position history (Parquet, partitioned by UTC day
  ``batch_day``, each day sorted by ``batch_time``). Existing
  history elsewhere can be *attached* read-only; reads see both.
- ``flights_current/``, ``activity_metrics/``, ``airports/``, ``airlines/``: small
  tables replaced whole. Each write goes to a new ``version-<stamp>-<id>`` folder
  and readers take the newest version whose write has committed (``_SUCCESS``),
  so a reader sees the old table or the new one, never none or a mix.
- ``loaded_files/``: what became of each file of a landing folder (append-only), and
  ``_loads/``: the rows that each of these loads added.
- ``quarantine/``: rejected documents and states with the reason (append-only).
- ``_schemas/<table>.json``: the declared schema of each table. Adding a late
  column updates this file only; files written before it read the column as null.

Writes happen in the order history, mart, metrics. The mart and the metrics are
derived from stored history, not from the rows just inserted, so rerunning a
cycle after a failure repairs all three. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from contrail import schemas, storage
from contrail.plans import marts, metrics
from contrail.session import checkpoint_dir, materialize, scratch_path
from contrail.sources import snapshots

VERSIONED = ("flights_current", "activity_metrics", "airports", "airlines")
DECLARED = {
    "state_vectors": schemas.HISTORY,
    "flights_current": schemas.FLIGHTS_CURRENT,
    "activity_metrics": schemas.ACTIVITY_METRICS,
    "airports": schemas.AIRPORTS,
    "airlines": schemas.AIRLINES,
    "quarantine": StructType(schemas.QUARANTINE.fields + [StructField("quarantined_at",
                                                                      schemas.TimestampType())]),
}
# Seconds per UTC day, the partition unit of stored history.
DAY = 86400
# Columns added after the first release; older files lack them.
LATE_COLUMNS = {
    "state_vectors": [StructField("squawk", schemas.StringType())],
    "activity_metrics": [StructField("emergencies", schemas.LongType())],
}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, attached_history: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attached_history = list(attached_history or [])
        # Folders made through this object, with the time: the only ones that ``clean_up`` removes.
        self._made: dict[str, float] = {}

    # -- schemas ---------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _schema_file(self, table: str) -> str:
        return f"{self.root}/_schemas/{table}.json"

    def schema(self, table: str) -> StructType:
        stored = storage.read_json(self.spark, self._schema_file(table))
        return StructType.fromJson(stored) if stored else DECLARED[table]

    def add_columns(self, table: str, fields: list[StructField]) -> list[str]:
        """Add columns missing from a table's schema; never rewrites rows. Idempotent."""
        current = self.schema(table)
        missing = [f for f in fields if f.name not in current.fieldNames()]
        if missing:
            current = StructType(current.fields + missing)
            storage.write_text(self.spark, self._schema_file(table), json.dumps(current.jsonValue()))
        return [f.name for f in missing]

    # -- reads -----------------------------------------------------------------
    def _current_version(self, table: str) -> str | None:
        versions = [v for v in storage.list_dirs(self.spark, self.path(table)) if v.startswith("version-")]
        for v in reversed(versions):
            if storage.exists(self.spark, f"{self.path(table)}/{v}/_SUCCESS"):
                return f"{self.path(table)}/{v}"
        return None

    def exists(self, table: str) -> bool:
        if table in VERSIONED:
            return self._current_version(table) is not None
        return storage.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        schema = self.schema(table)
        location = self._current_version(table) if table in VERSIONED else (
            self.path(table) if storage.exists(self.spark, self.path(table)) else None)
        if location is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(location)

    def history(self, days: tuple[int, int] | None = None) -> DataFrame:
        """All stored positions: attached history plus rows appended here.

        Rows appended here are stored in ``batch_day`` partitions (UTC days of
        ``batch_time``). With ``days = (first, last)`` only those days are read:
        partition pruning for the rows stored here, Parquet statistics on
        ``batch_time`` for attached history.
        """
        schema = self.schema("state_vectors")
        names = schema.fieldNames()
        parts = []
        for p in self.attached_history:
            d = self.spark.read.schema(schema).parquet(p)
            if days is not None:
                d = d.where(F.col("batch_time").between(days[0] * DAY, (days[1] + 1) * DAY - 1))
            parts.append(d)
        own = self._own()
        if own is not None:
            if days is not None:
                own = own.where(F.col("batch_day").between(days[0], days[1]))
            parts.append(own.select(*names))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _parts(self) -> list[dict]:
        """Folders of the rows stored here; days ``merged`` into a later folder no longer count in an earlier one."""
        return storage.read_json(self.spark, self._schema_file("_history_parts")) or [{"folder": "state_vectors", "merged": []}]

    def _own(self) -> DataFrame | None:
        """Rows stored here with their ``batch_day``, None before the table exists."""
        if not storage.exists(self.spark, self.path("state_vectors")):
            return None
        schema, rows = StructType(self.schema("state_vectors").fields + [StructField("batch_day", LongType())]), []
        for part in self._parts():
            stored = self.spark.read.schema(schema).parquet(self.path(part["folder"]))
            rows.append(stored.where(~F.col("batch_day").isin(part["merged"])) if part["merged"] else stored)
        return reduce(DataFrame.unionByName, rows)

    def newest_rows(self) -> DataFrame:
        """Rows of the newest stored snapshot, reading one day of the rows stored here.

        The newest day comes from the partition values, then the newest snapshot
        within that day; attached history contributes its own maximum."""
        schema = self.schema("state_vectors")
        newest = []
        for p in self.attached_history:
            newest.append(self.spark.read.schema(schema).parquet(p).agg(F.max("batch_time")).first()[0])
        own = self._own()
        if own is not None:
            day = own.select(F.max("batch_day")).first()[0]
            if day is not None:
                newest.append(own.where(F.col("batch_day") == day).agg(F.max("batch_time")).first()[0])
        newest = [b for b in newest if b is not None]
        if not newest:
            return self.spark.createDataFrame([], schema)
        bt = max(newest)
        return self.history(days=(bt // DAY, bt // DAY)).where(F.col("batch_time") == F.lit(bt))

    # -- writes ----------------------------------------------------------------
    def write_version(self, table: str, df: DataFrame) -> str:
        """Replace a small table: write a new version; it becomes visible when committed."""
        stamp = f"{int(time.time() * 1000):015d}"
        target = f"{self.path(table)}/version-{stamp}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema(table).fieldNames()).write.mode("errorifexists").parquet(target)
        self._made[target] = time.time()
        return target

    def create_missing(self) -> list[str]:
        """Create every missing table empty with its declared schema."""
        made = []
        for table in ("flights_current", "activity_metrics", "airports", "airlines"):
            if not self.exists(table):
                self.write_version(table, self.spark.createDataFrame([], self.schema(table)))
                made.append(table)
        if not storage.exists(self.spark, self.path("state_vectors")):
            empty = self.spark.createDataFrame([], StructType(
                self.schema("state_vectors").fields + [StructField("batch_day", LongType())]))
            empty.write.partitionBy("batch_day").parquet(self.path("state_vectors"))
            made.append("state_vectors")
        if not storage.exists(self.spark, self.path("quarantine")):
            self.spark.createDataFrame([], self.schema("quarantine")).write.parquet(self.path("quarantine"))
            made.append("quarantine")
        for table in DECLARED:
            if storage.read_json(self.spark, self._schema_file(table)) is None:
                storage.write_text(self.spark, self._schema_file(table),
                                   json.dumps(DECLARED[table].jsonValue()))
        return made

    def load_seed(self, table: str, seed: DataFrame) -> bool:
        """Load a dimension from its seed only when the dimension is empty."""
        if self.exists(table) and not self.read(table).isEmpty():
            return False
        typed = seed.select(*[F.col(f.name).cast(f.dataType) for f in self.schema(table).fields])
        self.write_version(table, typed)
        return True

    def init(self, airports_seed: DataFrame, airlines_seed: DataFrame) -> None:
        """Create missing tables, add late columns, load seeds into empty dimensions."""
        self.create_missing()
        for table, fields in LATE_COLUMNS.items():
            self.add_columns(table, fields)
        self.load_seed("airports", airports_seed)
        self.load_seed("airlines", airlines_seed)

    def quarantine(self, docs: DataFrame, decoded: DataFrame | None = None) -> int:
        """Record rejected documents and states not recorded before."""
        decoded = snapshots.decode_all(docs) if decoded is None else decoded
        rejected = snapshots.document_rejects(docs).unionByName(snapshots.state_rejects(decoded))
        stored = self.read("quarantine").select("file_name", "pos", "reason")
        same = ((rejected["file_name"] == stored["file_name"]) & rejected["pos"].eqNullSafe(stored["pos"])
                & (rejected["reason"] == stored["reason"]))
        new = rejected.join(stored, same, "left_anti") \
            if storage.exists(self.spark, self.path("quarantine")) else rejected
        new = materialize(new.withColumn("quarantined_at", F.current_timestamp()), "quarantine-new")
        n = new.count()
        if n:
            new.write.mode("append").parquet(self.path("quarantine"))
        return n

    def _absent(self, rows: DataFrame) -> DataFrame:
        """``rows`` (stored somewhere) without those whose key history has.

        Only the key columns of stored history within the range of ``batch_time`` are
        read, which partitions and Parquet statistics prune."""
        lo, hi = rows.agg(F.min("batch_time"), F.max("batch_time")).first()
        if lo is None:
            return rows
        stored = self.history(days=(lo // DAY, hi // DAY)).where(F.col("batch_time").between(lo, hi))
        return rows.join(stored.select("icao24", "batch_time"), ["icao24", "batch_time"], "left_anti")

    def _store(self, new: DataFrame) -> None:
        """Append rows to their days. Rebalancing keeps a day in few files, but splits a large one over several tasks."""
        if not new.isEmpty():
            day = F.floor(F.col("batch_time") / F.lit(DAY)).cast("long")
            new = new.select(*self.schema("state_vectors").fieldNames(), day.alias("batch_day"))
            (new.hint("rebalance", "batch_day").sortWithinPartitions("batch_day", "batch_time")
             .write.mode("append").partitionBy("batch_day").parquet(self.path(self._parts()[-1]["folder"])))

    def _new_rows(self, offered: DataFrame, path: str) -> DataFrame:
        """Rows that history takes from ``offered``, each with its file, written to ``path`` before history changes."""
        winners = materialize(snapshots.first_delivered(offered), "winners")
        new = self._absent(winners).withColumn("ingested_at", F.current_timestamp())
        new = new.select(*self.schema("state_vectors").fieldNames(), "file_name")
        new.write.parquet(path)
        return self.spark.read.schema(new.schema).parquet(path)

    def append_history(self, offered: DataFrame) -> DataFrame:
        """Insert-if-absent on (icao24, batch_time): stored rows win, then first delivery.

        ``offered`` holds decoded, positioned rows with a key plus ``landed_at``,
        ``file_name`` and ``pos``. Returns the inserted rows (with ``ingested_at``).
        """
        new = self._new_rows(offered, scratch_path(self.spark, "history-new"))
        self._store(new)
        return new.select(*self.schema("state_vectors").fieldNames())

    # -- loads that account for every file ---------------------------------------
    def loaded_files(self) -> DataFrame:
        """Files that earlier loads have finished with."""
        return self.read_log("loaded_files", schemas.LOADED_FILES)

    def load_files(self, docs: DataFrame, then: Callable[[DataFrame], None] | None = None) -> None:
        """Load documents whose files aren't noted as loaded, and note them with their numbers of rows.

        ``then`` gets the offered rows once history is complete, to update what depends
        on it. Files are noted last, so a load that fails is taken up by the next one. The
        rows it was adding are written down beforehand in a plan: the next load completes
        them and counts them for the files that they came from.
        """
        docs = docs.join(self.loaded_files().select("file_name"), "file_name", "left_anti")
        decoded = materialize(snapshots.decode_all(docs), "decoded")
        offered = snapshots.offered_from(decoded)
        self.quarantine(docs, decoded)

        plan, taken = f"{self.root}/_loads/unfinished.json", StructType(
            self.schema("state_vectors").fields + [StructField("file_name", schemas.StringType())])
        parts = storage.read_json(self.spark, plan) or []
        for part in parts:
            self._store(self._absent(self.spark.read.schema(taken).parquet(part)))
        parts.append(f"{self.root}/_loads/{uuid.uuid4().hex}")
        new = self._new_rows(offered, parts[-1])
        self._made[parts[-1]] = time.time()
        storage.write_text(self.spark, plan, json.dumps(parts))
        self._store(new)
        if then:
            then(offered)

        inserted = self.spark.read.schema(taken).parquet(*parts).groupBy("file_name").agg(F.count("*").alias("rows_inserted"))
        counts = offered.groupBy("file_name").agg(F.count("*").alias("rows_offered")).join(inserted, "file_name", "left")
        noted = docs.select("file_name", "landed_at").join(counts, "file_name", "left").na.fill(0)
        self.append_log("loaded_files", materialize(noted.select(*schemas.LOADED_FILES.fieldNames()), "loaded-files"))
        storage.write_text(self.spark, plan, "[]")

    # -- clean-up ----------------------------------------------------------------
    def _files_by_day(self) -> DataFrame:
        rows = self._own().select("batch_day", F.input_file_name().alias("file"))
        return rows.groupBy("batch_day").agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))

    def merge_small_files(self) -> DataFrame:
        """Rewrite each day that has several files into as few as its size needs; returns files before and after.

        The merged days go to a new folder. One small file says which folder counts for which
        day, and it is replaced whole, so a reader sees the old files of a day or the new
        ones. The old ones stay for readers that have begun; nothing new refers to them.
        """
        before = materialize(self._files_by_day(), "files-before")
        days = [r.batch_day for r in before.where("files > 1").select("batch_day").collect()]
        if days:
            folder, parts = f"state_vectors-{uuid.uuid4().hex[:12]}", self._parts()
            rows = self._own().where(F.col("batch_day").isin(days))
            (rows.hint("rebalance", "batch_day").sortWithinPartitions("batch_day", "batch_time")
             .write.partitionBy("batch_day").parquet(self.path(folder)))
            parts = [p | {"merged": sorted({*p["merged"], *days})} for p in parts] + [{"folder": folder, "merged": []}]
            storage.write_text(self.spark, self._schema_file("_history_parts"), json.dumps(parts))
        after = self._files_by_day().withColumnRenamed("files", "files_after")
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("batch_day").cast("int"))
        return after.join(before.select("batch_day", F.col("files").alias("files_before")), "batch_day").select(
            day.alias("day"), "rows", "files_before", "files_after")

    def remove_leftovers(self, grace_s: int = 3600) -> list[str]:
        """Remove replaced versions of tables and the row lists of finished loads, if they were made through this object.

        What is younger than ``grace_s`` seconds stays, because readers may still use it."""
        unfinished = storage.read_json(self.spark, f"{self.root}/_loads/unfinished.json") or []
        current = {self._current_version(path.rsplit("/", 2)[1]) for path in self._made if "/version-" in path}
        gone = [path for path, made in self._made.items() if path not in current and path not in unfinished and time.time() - made >= grace_s]
        for path in gone:
            storage.remove(self.spark, path)
            del self._made[path]
        return gone

    def refresh_current(self) -> DataFrame:
        """Rebuild the current-flights mart from stored history and dimensions."""
        current = marts.build_current(self.newest_rows(), self.read("airports"), self.read("airlines"))
        self.write_version("flights_current", current)
        return self.read("flights_current")

    def append_metrics(self, batch_times: DataFrame | None = None) -> int:
        """Insert-once metrics rows: for ``batch_times`` (default: the newest snapshot)
        that have no stored row, computed over all stored rows of that snapshot."""
        if batch_times is None:
            rows = self.newest_rows()
        else:
            rows = self.history().join(batch_times.select("batch_time").distinct(), "batch_time", "left_semi")
        stored = self.read("activity_metrics")
        new = metrics.activity_by_snapshot(rows).join(stored.select("batch_time"), "batch_time",
                                                      "left_anti")
        checkpoint_dir(self.spark)
        new = materialize(new, "metrics-new")
        n = new.count()
        if n:
            self.write_version("activity_metrics", stored.unionByName(new))
        return n

    def upsert_metrics(self, batch_times: DataFrame) -> int:
        """Recompute metrics rows of ``batch_times`` over all their stored rows, replacing old ones."""
        keys = batch_times.select("batch_time").distinct()
        fresh = metrics.activity_by_snapshot(self.history().join(keys, "batch_time", "left_semi"))
        checkpoint_dir(self.spark)
        fresh = materialize(fresh, "metrics-fresh")
        n = fresh.count()
        if n:
            kept = self.read("activity_metrics").join(fresh.select("batch_time"), "batch_time", "left_anti")
            self.write_version("activity_metrics", kept.unionByName(fresh))
        return n

    # -- tables kept by stream watchers ---------------------------------------
    def read_extra(self, table: str, schema: StructType) -> DataFrame:
        """A versioned table outside the core set (e.g. a stream's merged state)."""
        location = self._current_version(table)
        if location is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(location)

    def write_extra(self, table: str, df: DataFrame) -> str:
        stamp = f"{int(time.time() * 1000):015d}"
        target = f"{self.path(table)}/version-{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        return target

    def read_log(self, table: str, schema: StructType) -> DataFrame:
        """An append-only log table (a plain folder of files); empty if never written."""
        if not storage.exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def append_log(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def load_snapshots(self, docs: DataFrame) -> DataFrame:
        """Extract and load: quarantine rejects, append new positions; returns inserted rows.

        Documents are parsed and decoded once (materialized by a checkpoint); the
        rejects and the offered rows are both read from that."""
        checkpoint_dir(self.spark)
        decoded = materialize(snapshots.decode_all(docs), "decoded")
        self.quarantine(docs, decoded)
        return self.append_history(snapshots.offered_from(decoded))

    def cycle(self, docs: DataFrame) -> dict:
        """One replay-safe ingest cycle: history, then mart, then the newest metrics row."""
        checkpoint_dir(self.spark)
        decoded = materialize(snapshots.decode_all(docs), "decoded")
        docs_stats = snapshots.parse_documents(docs).agg(
            F.count(F.lit(1)).alias("docs_read"),
            F.count_if(F.col("status").isin("invalid_json", "missing_time")).alias("docs_rejected")).first()
        offered = snapshots.offered_from(decoded)
        rows_offered = offered.count()
        self.quarantine(docs, decoded)
        inserted = self.append_history(offered).count()
        self.refresh_current()
        self.append_metrics()
        newest_rows = self.newest_rows()
        current = newest_rows.count()
        newest = newest_rows.agg(F.max("batch_time")).first()[0] if current else None
        return {
            "docs_read": int(docs_stats["docs_read"]), "docs_rejected": int(docs_stats["docs_rejected"]),
            "states_seen": int(decoded.count()), "rows_offered": int(rows_offered),
            "rows_inserted": int(inserted), "newest_batch_time": newest, "current_aircraft": int(current),
        }

    def daily_cycles(self, docs: DataFrame) -> list[dict]:
        """One cycle for the documents of each UTC date on which some landed, in order, with the state that each leaves."""
        day, out = F.to_date("landed_at"), []
        for (date,) in docs.select(day.alias("day")).distinct().orderBy("day").collect():
            report = self.cycle(docs.where(day == F.lit(date)))
            stored = self.read("activity_metrics")
            newest = stored.where(F.col("batch_time") == F.lit(report["newest_batch_time"])).select("total_aircraft").first()
            out.append({"landing_day": date, "metrics_rows": stored.count(), "metrics_aircraft": newest and newest[0],
                        **{k: report[k] for k in ("docs_read", "rows_inserted", "newest_batch_time", "current_aircraft")}})
        return out
