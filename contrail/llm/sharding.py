"""Sharding by balanced label propagation: linked documents gather in the same shard.

Documents that share a value (here: the same text) are linked. Shards start at random.
In each round, every linked document looks where most of its links are and wants to
move there. Rounds alternate between two kinds of quotas: shards with room admit as many
as they have room for, or pairs of shards exchange equal numbers. Small groups move as a whole,
and leave a full shard if another one has room for them. Documents without
links don't move: in the end they fill the shards up, so that all get equal numbers
without cutting a link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import row_key, stored

SHARDS = 8
MAX_ROUNDS = 12
# Share of its quota that a shard must have free to attract documents; else the next best one does.
LEAST_ROOM = 0.1
# Groups above this share of a quota move document by document.
LARGE_GROUP = 0.02
# Documents are ranked in parts of about this many.
PART_ROWS = 50_000
SEED = 41


def _chance(*key: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *key), 12) + 0.5) / float(1 << 52)


def _moves(cells: DataFrame, quota: int, shards: int, exchange: bool) -> DataFrame:
    """Where the members of each cell (link, shard, n) want to go, and the share of them that may: link, shard, to, share."""
    sizes = dict(map(tuple, cells.groupBy("shard").agg(F.sum("n")).collect()))
    room = {s: quota - sizes.get(s, 0) for s in range(shards)}
    open_shards = [s for s in room if exchange or room[s] > quota * LEAST_ROOM]
    free = F.get(F.array(*[F.lit(max(0, room[s])).cast("bigint") for s in room]), F.col("best.shard"))

    # Equal counts are ordered by a hash, so that all members of a link agree on one shard.
    pull = F.struct(F.col("n").alias("n"), F.xxhash64("link", "shard").alias("tie"), F.col("shard").alias("shard"))
    groups = cells.groupBy("link").agg(F.max(F.when(F.col("shard").isin(open_shards), pull)).alias("best"),
                                       F.sum("n").alias("members"), F.count("*").alias("parts")).where("parts > 1")
    if open_shards:
        # A group that lies in full shards only may gather in any other.
        other = F.get(F.array(*map(F.lit, open_shards)), F.pmod(F.xxhash64("link"), F.lit(len(open_shards))).cast("int"))
        nowhere = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("tie"), other.alias("shard"))
        groups = groups.withColumn("best", F.coalesce("best", nowhere))
    moves = cells.withColumn("here", pull).join(groups, "link").where("shard != best.shard")
    moves = moves.where(F.col("best") > F.col("here") if exchange else (F.col("best") > F.col("here")) | (F.col("members") <= free))
    moves = stored(moves.select("link", "shard", F.col("best.shard").alias("to"), "n"), "wanted-moves")
    flows = moves.groupBy("shard", "to").agg(F.sum("n").alias("wanted"))
    if exchange:
        back = flows.select(F.col("to").alias("shard"), F.col("shard").alias("to"), F.col("wanted").alias("back"))
        shares = flows.join(back, ["shard", "to"]).select("shard", "to", F.least(F.lit(1.0), F.col("back") / F.col("wanted")).alias("share"))
    else:
        into = flows.groupBy("to").agg(F.sum("wanted").alias("wanted"))
        left = F.get(F.array(*[F.lit(max(0, room[s])) for s in room]), F.col("to"))
        into = into.select("to", F.least(F.lit(1.0), left / F.col("wanted")).alias("share"))
        shares = flows.select("shard", "to").join(into, "to")
    return moves.join(F.broadcast(shares), ["shard", "to"]).select("link", "shard", "to", "share")


def propagate(linked: DataFrame, quota: int, shards: int) -> DataFrame:
    """Move linked documents (id, hash, link, large, shard) towards their links until two rounds in a row join hardly any more.

    ``large`` tells whether the link's documents move one by one instead of together.
    """
    joined, cuts = [], []
    for turn in range(MAX_ROUNDS + 1):
        cells = stored(linked.groupBy("link", "shard").agg(F.count("*").alias("n")), "link-counts")
        # Links within shards: pairs of linked documents that are in the same one.
        inside, parts = cells.agg(F.sum(F.col("n").cast("double") * F.col("n")), F.count("*")).first()
        joined.append(inside or 0.0)
        cuts.append(parts)
        if turn == MAX_ROUNDS or turn > 1 and joined[-1] <= joined[-3] * 1.0001 and cuts[-1] >= cuts[-3]:
            return linked
        moves = stored(_moves(cells, quota, shards, exchange=turn % 2 == 1), "moves")
        who = F.when(F.col("large"), F.col("hash")).otherwise(F.col("link"))
        goes = F.coalesce(_chance(F.lit(turn), who) < F.col("share"), F.lit(False))
        linked = linked.join(moves, ["link", "shard"], "left").withColumn("shard", F.when(goes, F.col("to")).otherwise(F.col("shard")))
        linked = stored(linked.select("id", "hash", "link", "large", "shard"), "labels")


def _ranked(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` with ``rank``: 0, 1, ... within each shard, in order of their hashes, those of large groups last.

    Rows are ranked within parts, and the parts are placed by their sizes, so no task sees a whole shard.
    """
    rows = rows.withColumn("part", F.floor((_chance(F.col("hash")) + F.col("large").cast("int")) * parts).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    sizes = sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("hash", "id")) - 1
    return rows.withColumn("inside", inside).join(sizes, ["shard", "part"]).withColumn("rank", F.col("offset") + F.col("inside"))


def _seated(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Final ``shard`` and ``slot`` of ranked rows.

    Rows below their shard's limit keep it, so what is too much comes from large groups first. The others, among them all rows without links
    (in an extra shard with no seats), are numbered through and take the free seats in order.
    """
    counts = dict(map(tuple, rows.groupBy("shard").count().collect()))
    limits = [total // shards + (s < total % shards) for s in range(shards)] + [0]
    waiting, seats = F.lit(None).cast("bigint"), []
    queued = taken = 0
    for s, limit in enumerate(limits):
        have = counts.get(s, 0)
        waiting = F.when((F.col("shard") == s) & (F.col("rank") >= limit), F.col("rank") + (queued - limit)).otherwise(waiting)
        queued += max(0, have - limit)
        if have < limit:
            seats.append((taken, s, have))
            taken += limit - have
    shard, slot = F.col("shard"), F.col("rank")
    for first, s, have in seats:
        sits = F.col("waiting") >= first
        shard, slot = F.when(sits, F.lit(s)).otherwise(shard), F.when(sits, F.col("waiting") + (have - first)).otherwise(slot)
    return rows.withColumn("waiting", waiting).withColumns({"shard": shard.cast("int"), "slot": slot.cast("bigint")})


def assign_shards(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS,
                  number: Column | None = None) -> DataFrame:
    """Shard and slot of every row of ``docs``: shards differ by one row at most, equal texts stay together.

    Rows with the same text are linked; null and empty texts have no links. A group of
    copies is cut where it exceeds what a shard may hold, and other groups may be where
    hardly any row is without links or a dozen rounds don't bring them together. Slots number the rows of
    a shard from 0 without gaps. Repeated rows get slots of their own.
    Returns ``row`` (see ``row_key``), ``doc_id``, ``size`` (bytes of the text plus 1),
    ``text_crc32`` (of the UTF-8 bytes; 0 for a null text), ``shard``, ``slot``, and ``id``:
    ``number`` if given, a different whole number for each row of ``docs``.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    slim = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"),
                       F.when(F.length(text) > 0, F.xxhash64(text, F.length(text))).alias("link"),
                       (F.octet_length(data) + 1).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"),
                       *([] if number is None else [number.alias("id")]))
    slim = stored(slim.withColumns({"id": F.monotonically_increasing_id() if number is None else F.col("id"), "hash": F.xxhash64("row")}), "documents")
    total = slim.count()

    groups = slim.where("link is not null").groupBy("link").agg(F.count("*").alias("n")).where("n > 1")
    groups = groups.select("link", (F.col("n") > total // shards * LARGE_GROUP).alias("large"))
    start = F.floor(_chance(F.lit(-1), F.col("hash")) * shards).cast("int").alias("shard")
    linked = stored(slim.join(stored(groups, "linked-texts"), "link").select("id", "hash", "link", "large", start), "labels")
    linked = propagate(linked, total // shards, shards).select("id", "shard", "large")

    rows = slim.join(linked, "id", "left").withColumns({
        "shard": F.coalesce("shard", F.lit(shards)), "large": F.coalesce("large", F.lit(False))})
    rows = stored(_ranked(rows, 1 + total // PART_ROWS), "ranked")
    return _seated(rows, total, shards).select("row", "doc_id", "size", "text_crc32", "shard", "slot", "id")


def sharded_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """All rows and columns of ``docs`` with their ``shard`` and ``slot``, which replace columns of these names.

    Rows are numbered in a stored copy first, since repeated ones could not be told apart otherwise.
    """
    packed = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("id")), "numbered")
    placed = assign_shards(packed, f"doc.{doc_id}", f"doc.{text}", shards, F.col("id")).select("id", "shard", "slot")
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in ("shard", "slot")]
    return packed.join(placed, "id").select(*kept, "shard", "slot")
