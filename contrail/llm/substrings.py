"""Suffix-array dedup: remove every string of a given number of bytes that starts in two places.

Equal strings are brought together first. Each window of 400 bytes is stood for by the core
of 100 bytes in it that has the lowest hash, so equal windows have equal cores, at the same
place. Neighbouring windows with one core form a site, and sites with equal cores a group.
Sites with equal bytes are merged, and what they hold is repeated. If a group has different
sites, their bytes go into one text, and the repeated windows are read from its suffix array.

The common prefixes of neighbouring suffixes are found on the Burrows-Wheeler transform:
intervals of suffixes that start alike are extended backwards by one byte at a time, all of one
length before any longer one. The first interval that ends at a place tells the common prefix there.
The search stops at 400 bytes; places that no interval has reached by then have longer ones.

A group with very many different sites is divided by longer cores. A window holds either the
bytes before its core or those after it, up to half of what lies outside the core, so each
division halves what can differ, until cores are whole windows and all sites of a group are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.tables import row_key, stored

LENGTH = 400

# Longer texts are read in pieces that start so many bytes apart.
PIECE = 1 << 20

# Different sites from which on a group is divided, and bytes of groups that are sorted together.
MOST_SITES, POOL_BYTES = 2048, 1 << 20

# Ends each site in a text of many; no UTF-8 text contains it.
END = 0xFF

SITE = "array<struct<core: bigint, bytes: bigint, at: int, start: int, stop: int>>"

_BASE = 0x9E3779B97F4A7C15
_OF_BYTE = words.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
# Low bits of a hash that give way to its position when the lowest is sought.
_PLACE = np.uint64((1 << 22) - 1)


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base of the string hashes, and of its inverse."""
    return tuple(np.cumprod(np.full(n, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def _sites(pieces: pa.Array, length: int) -> pa.Array:
    """Sites of each piece: hashes of core and bytes, where the core is, and the first and last window that it stands for."""
    core, width = length // 4, length - length // 4 + 1
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    powers, inverse = _powers(max(words.CHUNK_BYTES, PIECE + length))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_OF_BYTE[data] * powers[: len(data)], dtype=np.uint64)])
    string = lambda start, end: words.mix((sums[end] - sums[start]) * inverse[start])

    start = np.arange(max(len(data) - core + 1, 0))
    cores = string(start, start + core)
    key = cores & ~_PLACE | start.astype(np.uint64)
    whole = np.arange(len(key)) + length <= np.repeat(bounds[1:], np.diff(bounds))[: len(key)]
    at = (words.lowest(key, whole, width) & _PLACE).astype(np.int64)
    new = whole & np.concatenate([[True], ~whole[:-1] | (at[1:] != at[:-1])])[: len(key)]
    last = whole & np.concatenate([~whole[1:] | (at[1:] != at[:-1]), [True]])[: len(key)]
    start, stop = np.flatnonzero(new), np.flatnonzero(last)
    at = at[start]
    same = words.mix(string(start, stop + length) + (at - start).astype(np.uint64))
    text = np.searchsorted(bounds, start, "right") - 1
    own = bounds[text]
    columns = [pa.array(x.view(np.int64)) for x in (cores[at], same)] + [pa.array((x - own).astype(np.int32)) for x in (at, start, stop)]
    return words.lists(pa.StructArray.from_arrays(columns, ["core", "bytes", "at", "start", "stop"]), text, len(pieces))


def _first_sites(docs: DataFrame, length: int) -> DataFrame:
    """All sites of the texts, with positions in the whole text."""
    def find(pieces: pa.Array) -> pa.Array:
        return words.by_chunk(pieces.cast(pa.binary()), lambda part: _sites(part, length))

    begins = F.explode(F.sequence(F.lit(0), F.greatest(F.octet_length("text") - 1, F.lit(0)), F.lit(PIECE)))
    pieces = docs.select("row", "text", begins.alias("begin"))
    piece = F.substring("text", F.col("begin") + 1, F.lit(PIECE + length - 1))
    sites = pieces.select("row", "begin", F.explode(F.arrow_udf(find, SITE)(piece)).alias("s"))
    moved = [(F.col("begin") + F.col(f"s.{x}")).alias(x) for x in ("at", "start", "stop")]
    return sites.select("row", "s.core", "s.bytes", *moved)


def _longer_cores(sites: DataFrame, more: int, core: int, length: int) -> DataFrame:
    """Sites in ``row`` and ``text`` with cores that are ``more`` bytes longer, to the left where a window has the room."""
    left, last = F.col("at") - more, F.octet_length("text") - length
    halves = F.array(*[F.struct(at.alias("at"), start.alias("start"), stop.alias("stop")) for at, start, stop in (
        (left, F.lit(0), F.least(last, left)), (F.col("at"), F.greatest(F.lit(0), left + 1), last))])
    sites = sites.select("row", "text", F.explode(halves).alias("s")).select("row", "text", "s.*").where("start <= stop")
    string = lambda start, size: F.substring("text", F.col(start) + 1, size)
    return sites.select("row", F.xxhash64(string("at", F.lit(core + more))).alias("core"),
                        F.xxhash64(string("start", F.col("stop") - F.col("start") + length), F.col("at") - F.col("start")).alias("bytes"),
                        "at", "start", "stop")


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of a cyclic text in the order of their first ``depth`` bytes."""
    have = min(8, depth)
    rank = np.zeros(len(text), np.uint64)
    for i in range(have):
        rank = rank << np.uint64(8) | np.roll(text, -i)
    while True:
        order = np.argsort(rank)
        if have == depth:
            return order
        ordered = rank[order]
        rank = np.zeros(len(text), np.int64)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        more = min(have, depth - have)
        rank = rank * len(text) + np.roll(rank, -more)
        have += more


class ByteIndex:
    """Counts of every byte value before any place of a text, as one bit vector for each binary digit."""

    def __init__(self, text: np.ndarray) -> None:
        self.ones, values = [], text
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])[:256]
        for digit in range(7, -1, -1):
            bits = values >> digit & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits, dtype=np.int32)]))
            values = np.concatenate([values[bits == 0], values[bits == 1]])
        self.place = np.zeros(256, np.int64)
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        self.place[values[starts]] = starts

    def extend(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of suffixes that begin with one byte more, for every byte that precedes some suffix of an interval."""
        value = np.zeros(len(start), np.int64)
        for ones in self.ones:
            a, b, zeros = ones[start], ones[end], len(ones) - 1 - ones[-1]
            start, end = np.concatenate([start - a, zeros + a]), np.concatenate([end - b, zeros + b])
            value = np.concatenate([2 * value, 2 * value + 1])
            some = start < end
            start, end, value = start[some], end[some], value[some]
        shift = self.before[value] - self.place[value]
        return start + shift, end + shift


def long_prefixes(transform: np.ndarray, length: int) -> np.ndarray:
    """Places in the suffix order whose suffix shares ``length`` bytes or more with the one before."""
    index, n = ByteIndex(transform), len(transform)
    open_places = np.ones(n + 1, bool)
    open_places[[0, n]] = False
    start, end = np.array([0]), np.array([n])
    for _ in range(length):
        start, end = index.extend(start, end)
        new = open_places[end]
        start, end = start[new], end[new]
        open_places[end] = False
        if not len(start):
            break
    return np.flatnonzero(open_places)


def repeated_parts(sites: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sites that hold a repeated window, and the bytes from the first such window to the end of the last."""
    offsets = np.frombuffer(sites.buffers()[1], np.int32)[sites.offset : sites.offset + len(sites) + 1].astype(np.int64)
    sizes = np.diff(offsets)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(sizes.sum() + len(sites), END, np.uint8)
    text[np.arange(sizes.sum()) + np.repeat(np.arange(len(sites)), sizes)] = np.frombuffer(sites.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    order = suffix_order(text, length)
    found = long_prefixes(text[order - 1], length)
    windows = np.unique(np.concatenate([order[found], order[found - 1]]))
    site = np.searchsorted(begins, windows, "right") - 1
    inside = windows + length <= begins[site] + sizes[site]
    windows, site = windows[inside], site[inside]
    which, first = np.unique(site, return_index=True)
    last = np.append(first, len(site))[1:] - 1
    return which, windows[first] - begins[which], windows[last] - begins[which] + length


def _pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of sites, as many at a time as reach ``POOL_BYTES``."""
    waiting = None
    for batch in batches:
        waiting = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])])
        cores = waiting.column("core").to_numpy()
        total = np.cumsum(pc.binary_length(waiting.column("content")).to_numpy(), dtype=np.int64)
        at = done = 0
        for end in (np.flatnonzero(cores[1:] != cores[:-1]) + 1).tolist():
            if total[end - 1] - done >= POOL_BYTES:
                yield waiting.slice(at, end - at)
                at, done = end, total[end - 1]
        waiting = waiting.slice(at)
    if waiting:
        yield waiting


def _compare(sites: DataFrame, length: int) -> DataFrame:
    """Repeated part of each of some different sites (``core``, ``bytes``, ``content``)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _pools(batches):
            which, first, end = repeated_parts(pool.column("content").combine_chunks().cast(pa.binary()), length)
            found = pool.select(["core", "bytes"]).take(pa.array(which))
            found = found.append_column("first", pa.array(first, pa.int32())).append_column("end", pa.array(end, pa.int32()))
            yield from found.to_batches()

    return sites.select("core", "bytes", "content").repartition("core").sortWithinPartitions("core").mapInArrow(compare, "core bigint, bytes bigint, first int, end int")


def _repeated_spans(sites: DataFrame, texts: DataFrame, core: int, length: int) -> DataFrame:
    """Spans of bytes that repeated windows cover, as ``row``, ``start`` and ``end``; they may overlap.

    Tables of cores are stored before they are joined, so that Spark can split frequent cores over tasks.
    """
    often = stored(sites.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeated-cores")
    sites = stored(sites.join(often, "core"), "sites")
    kinds = stored(sites.groupBy("core", "bytes").agg(F.count("*").alias("n"), F.min(F.struct("row", "at", "start", "stop")).alias("one")), "site-kinds")
    groups = stored(kinds.groupBy("core").agg(F.count("*").alias("different")).where("different > 1"), "mixed-cores")

    size = F.col("one.stop") - F.col("one.start") + length
    found = kinds.where("n > 1").select("core", "bytes", F.lit(0).alias("first"), size.alias("end"))
    mixed = kinds.join(groups, "core").select("core", "bytes", "different", "one.row", (F.col("one.at") - F.col("one.start")).alias("at"),
                                              F.col("one.start").alias("start"), size.alias("size"))
    mixed = stored(mixed.join(texts, "row").select("core", "bytes", "different", "at", F.substring("text", F.col("start") + 1, F.col("size")).alias("content")),
                   "mixed-sites")
    found = found.union(_compare(mixed.where(F.col("different") <= MOST_SITES), length))

    many = mixed.where(F.col("different") > MOST_SITES).select(F.struct("core", "bytes").alias("row"), "at", F.col("content").alias("text"))
    if not many.isEmpty():
        more = (length - core + 1) // 2
        parts = _repeated_spans(stored(_longer_cores(many, more, core, length), "longer-cores"), many.select("row", "text"), core + more, length)
        found = found.union(parts.select("row.core", "row.bytes", "start", "end"))
    found = stored(found, "repeated-parts")
    return sites.join(found, ["core", "bytes"]).select("row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("end")).alias("end"))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, with the number of bytes and of unbroken runs removed."""
    out = []
    for text, parts in zip(texts, spans.to_pylist()):
        text, left, at, runs = text.as_py(), [], 0, 0
        for part in sorted(parts or (), key=lambda p: p["start"]):
            if part["start"] > at or not runs:
                left.append(text[at : part["start"]])
                runs += 1
            at = max(at, part["end"])
        kept = b"".join([*left, (text or b"")[at:]])
        out.append({"n_removed": len(text or b"") - len(kept), "n_spans": runs, "kept": kept})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_substrings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` UTF-8 bytes (4 or more) that starts in two places.

    The two places may be in one document and may overlap, but no string runs from one document
    into the next. All occurrences go, and strings are judged on the input. A null text counts as
    empty; texts shorter than ``length`` lose nothing. Repeated rows are repeated text, so both lose it.
    Returns ``row`` (see ``row_key``), ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken runs
    removed) and ``kept``, which is binary because a cut may fall inside a character.
    """
    filled = F.coalesce(F.col(text), F.lit("")).cast("binary")
    docs = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), filled.alias("text"))
    spans = _repeated_spans(stored(_first_sites(docs, length), "all-sites"), docs.select("row", "text"), length // 4, length)
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    cut = F.arrow_udf(_without, "struct<n_removed: bigint, n_spans: bigint, kept: binary>")
    out = docs.join(spans, "row", "left").withColumn("cut", cut(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"))
    return out.select("row", "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
                      F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.col("cut.kept")).alias("kept"))
