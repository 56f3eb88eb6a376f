"""Ordered per-key computations that stay bounded when one key is huge.

Consecutive-row logic (previous row, last non-null value, numbered runs) needs
each key's rows in order. A plain window partitioned by the key puts every row of
the key into one task. Here rows are windowed per (key, time bucket) instead, and
what crosses a bucket boundary is carried by a small per-(key, bucket) summary:
its first and last rows and counts, windowed per key over buckets. The summary has
one row per key and bucket, so even a key holding a third of all rows is split
across as many tasks as it has buckets. The summary is joined back on
(key, bucket), the partitioning the rows already have.

The bucket column (``_bucket``) is added once by ``with_buckets`` and kept by
every operator, so chained operators share one shuffle of the rows; call
``drop_buckets`` at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
BUCKET = "_bucket"


def with_buckets(df: DataFrame, order: str, bucket_seconds: int = DAY) -> DataFrame:
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(bucket_seconds)))


def drop_buckets(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET)


def carry(df: DataFrame, key: str, order: str, value: Column, out: str, *, forward: bool = True,
          bucket_seconds: int = DAY) -> DataFrame:
    """Add ``out``: ``value`` of the nearest row of the same key strictly before
    (``forward``) or strictly after the row, skipping rows where ``value`` is null."""
    added = BUCKET not in df.columns
    d = with_buckets(df, order, bucket_seconds).withColumn("_v", value)
    w = Window.partitionBy(key, BUCKET).orderBy(order)
    if forward:
        local = F.last("_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        edge = F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(order)))
        wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        across = F.last("_edge", ignorenulls=True).over(wb)
    else:
        local = F.first("_v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
        edge = F.min_by("_v", F.when(F.col("_v").isNotNull(), F.col(order)))
        wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(1, Window.unboundedFollowing)
        across = F.first("_edge", ignorenulls=True).over(wb)
    d = d.withColumn("_local", local)
    edges = (d.groupBy(key, BUCKET).agg(edge.alias("_edge"))
             .select(key, BUCKET, across.alias("_across")))
    d = d.join(edges, [key, BUCKET], "left")
    d = d.withColumn(out, F.coalesce("_local", "_across")).drop("_v", "_local", "_across")
    return drop_buckets(d) if added else d


def carry_both(df: DataFrame, key: str, order: str, value: Column, before: str, after: str, *,
               bucket_seconds: int = DAY) -> DataFrame:
    """``carry`` in both directions in one pass: ``before`` is the nearest earlier and
    ``after`` the nearest later non-null ``value`` of the same key."""
    added = BUCKET not in df.columns
    d = with_buckets(df, order, bucket_seconds).withColumn("_v", value)
    w = Window.partitionBy(key, BUCKET).orderBy(order)
    d = d.withColumn("_lb", F.last("_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    d = d.withColumn("_la", F.first("_v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)))
    known = F.when(F.col("_v").isNotNull(), F.col(order))
    wb = Window.partitionBy(key).orderBy(BUCKET)
    edges = d.groupBy(key, BUCKET).agg(F.max_by("_v", known).alias("_tail"), F.min_by("_v", known).alias("_head"))
    edges = edges.select(
        key, BUCKET,
        F.last("_tail", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_xb"),
        F.first("_head", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias("_xa"))
    d = d.join(edges, [key, BUCKET], "left")
    d = d.withColumn(before, F.coalesce("_lb", "_xb")).withColumn(after, F.coalesce("_la", "_xa"))
    d = d.drop("_v", "_lb", "_la", "_xb", "_xa")
    return drop_buckets(d) if added else d


def with_previous(df: DataFrame, key: str, order: str, cols: list[str], out: str = "prev",
                  bucket_seconds: int = DAY) -> DataFrame:
    """Add ``out``: a struct of ``order`` and ``cols`` from the preceding row of the key."""
    value = F.struct(*[F.col(c) for c in [order] + cols])
    return carry(df, key, order, value, out, forward=True, bucket_seconds=bucket_seconds)


def running_count(df: DataFrame, key: str, order: str, flag: Column, out: str,
                  bucket_seconds: int = DAY) -> DataFrame:
    """Add ``out``: the number of rows of the key up to and including this one where
    ``flag`` holds. Used to number runs, e.g. a new segment at every break."""
    added = BUCKET not in df.columns
    d = with_buckets(df, order, bucket_seconds).withColumn(
        "_f", F.coalesce(flag.cast("long"), F.lit(0).cast("long")))
    w = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum("_f").over(w))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (d.groupBy(key, BUCKET).agg(F.sum("_f").alias("_t"))
               .select(key, BUCKET, F.coalesce(F.sum("_t").over(wb), F.lit(0)).alias("_offset")))
    d = d.join(offsets, [key, BUCKET], "left")
    d = d.withColumn(out, (F.col("_local") + F.col("_offset")).cast("long")).drop("_f", "_local", "_offset")
    return drop_buckets(d) if added else d


def runs(df: DataFrame, key: str, order: str, cols: list[str],
         starts: Callable[[Column, Column], Column], prev_out: str = "prev", run_out: str = "run",
         break_out: str = "starts", bucket_seconds: int = DAY) -> DataFrame:
    """Number the runs of each key's ordered rows in one pass.

    ``starts(prev, cur)`` says whether the row ``cur`` starts a new run after the
    row ``prev`` (null for the key's first row); both are structs of ``order`` and
    ``cols``. Adds ``prev_out`` (the preceding row), ``break_out`` (whether the row
    starts a run) and ``run_out`` (the run's number, counted from 1 for a key's
    first run when it starts one).

    Within a bucket the previous row and the running count come from windows; for
    a bucket's first row the previous row is the last row of the key's preceding
    bucket, and the count is offset by the starts of all earlier buckets, both
    taken from a per-(key, bucket) summary.
    """
    added = BUCKET not in df.columns
    d = with_buckets(df, order, bucket_seconds)
    row = F.struct(*[F.col(c) for c in [order] + cols])
    w = Window.partitionBy(key, BUCKET).orderBy(order)
    d = d.withColumn("_row", row).withColumn("_lprev", F.lag("_row").over(w))
    inner = F.col("_lprev").isNotNull() & F.coalesce(starts(F.col("_lprev"), F.col("_row")), F.lit(False))
    d = d.withColumn("_inner", inner.cast("long"))
    d = d.withColumn("_ilocal", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = d.groupBy(key, BUCKET).agg(
        F.min_by("_row", F.col(order)).alias("_first"), F.max_by("_row", F.col(order)).alias("_last"),
        F.sum("_inner").alias("_inner_n"))
    wb = Window.partitionBy(key).orderBy(BUCKET)
    summary = summary.withColumn("_tail", F.lag("_last").over(wb))
    first_starts = F.coalesce(starts(F.col("_tail"), F.col("_first")), F.lit(False)).cast("long")
    summary = summary.withColumn("_fstart", first_starts).withColumn(
        "_offset", F.coalesce(F.sum(F.col("_fstart") + F.col("_inner_n")).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summary = summary.select(key, BUCKET, "_tail", "_fstart", "_offset")
    d = d.join(summary, [key, BUCKET], "left")
    first_row = F.col("_lprev").isNull()
    d = d.withColumn(prev_out, F.when(first_row, F.col("_tail")).otherwise(F.col("_lprev")))
    d = d.withColumn(break_out, F.when(first_row, F.col("_fstart") == 1).otherwise(F.col("_inner") == 1))
    d = d.withColumn(run_out, (F.col("_offset") + F.col("_fstart") + F.col("_ilocal")).cast("long"))
    d = d.drop("_row", "_lprev", "_inner", "_ilocal", "_tail", "_fstart", "_offset")
    return drop_buckets(d) if added else d
