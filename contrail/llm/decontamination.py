"""Benchmark decontamination by winnowing.

A window of ten words is hashed in overlapping grams of five; its fingerprint is the
lowest of their hashes. Equal windows have equal fingerprints, so every shared span of
ten words or more is found by joining fingerprints, of which long texts have far fewer
than windows. Matches are then extended to the whole window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.tables import row_key, stored

WINDOW = 10
GRAM = 5
# A bit table of the benchmark's fingerprints drops most others before the join. Its size is fixed.
FILTER_BITS = 22

_WINDOWS = "array<struct<mark: bigint, window: bigint, start: int, length: int>>"
_WINDOW_TYPE = pa.struct([("mark", pa.int64()), ("window", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])


def _filtered(marks: np.ndarray, bits: np.ndarray | None) -> np.ndarray:
    if bits is None:
        return np.ones(len(marks), bool)
    at = (marks >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _windows(found: words.Words, lengths: list[int], bits: np.ndarray | None, own_length: bool) -> pa.Array:
    """Per text its windows of the given lengths whose fingerprint passes the filter.

    own_length: only windows of ``min(words, WINDOW)`` words, as for benchmark items.
    """
    hashes, n_words, parts = found.hashes(), np.diff(found.first), []
    small = words.grams(hashes, GRAM)
    for length in lengths:
        ok = words.whole(found.text, length)
        if own_length:
            ok &= np.minimum(n_words, WINDOW)[found.text] == length
        window = words.mix(words.grams(hashes, length) + np.uint64(length))
        mark = words.lowest(small, ok, WINDOW - GRAM + 1) if length == WINDOW else window
        at = np.flatnonzero(ok & _filtered(mark, bits))
        parts.append((found.text[at], mark[at], window[at], at - found.first[found.text[at]], np.full(len(at), length)))
    text, *columns = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(text, kind="stable")
    values = [pa.array(x[order].view(np.int64) if x.dtype == np.uint64 else x[order].astype(np.int32)) for x in columns]
    return words.lists(pa.StructArray.from_arrays(values, fields=list(_WINDOW_TYPE)), text[order], len(n_words))


def _scan(text: Column, lengths: list[int], bits: np.ndarray | None = None, own_length: bool = False) -> Column:
    def scan_part(texts: pa.Array) -> pa.Array:
        found = words.split(texts, words.ALPHANUMERIC, lower=True)
        counts = pa.array(np.diff(found.first), pa.int64())
        return pa.StructArray.from_arrays([counts, _windows(found, lengths, bits, own_length)], ["n_words", "windows"])

    @F.arrow_udf(f"struct<n_words: bigint, windows: {_WINDOWS}>")
    def scan(texts: pa.Array) -> pa.Array:
        return words.by_chunk(texts, scan_part)

    return scan(text)


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """The bit table: at most ``2 ** FILTER_BITS`` small numbers reach the driver, however large the benchmark."""
    places = windows.select(F.shiftrightunsigned("mark", 64 - FILTER_BITS).cast("int").alias("at")).distinct().toArrow()
    table = np.zeros(1 << FILTER_BITS, bool)
    table[places.column("at").to_numpy()] = True
    return np.packbits(table, bitorder="little")


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per row of ``docs``: words, words inside benchmark windows, and the items they come from.

    Words are runs of letters and digits, compared without ASCII case. A window is ten
    consecutive words of an item, or all words of a shorter one; a document word is hit
    if it lies in any occurrence of a window. Items and documents that are null or have
    no words match nothing; items with a null id count as hits, but are not listed.
    Returns ``row`` (see ``row_key``), ``doc_id``, ``n_words``, ``n_hit`` and ``items``, the
    sorted ids as strings.
    """
    tests = items.select(F.col(item_id).cast("string").alias("item"),
                         F.explode(_scan(F.col(item_text), list(range(1, WINDOW + 1)), own_length=True).windows).alias("w"))
    tests = stored(tests.select("item", "w.mark", "w.window", "w.length").distinct(), "benchmark-windows")
    lengths = sorted(r[0] for r in tests.select("length").distinct().collect())
    found = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"),
                        _scan(F.col(text), lengths or [WINDOW], _filter_bits(tests)).alias("s"))
    found = stored(found.select("row", "doc_id", "s.*"), "fingerprints")

    known = tests.groupBy("mark", "window").agg(F.collect_set("item").alias("items"))
    hits = found.where(F.size("windows") > 0).select("row", F.explode("windows").alias("w"))
    hits = hits.select("row", "w.*").join(known, ["mark", "window"])
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda s, x: F.struct((s.n + F.greatest(F.lit(0), x.end - F.greatest(s.to, x.start))).alias("n"),
                              F.greatest(s.to, x.end).alias("to")))
    by_row = hits.groupBy("row").agg(spans.alias("spans"), F.collect_set("items").alias("items"))
    by_row = by_row.select("row", covered.n.cast("bigint").alias("n_hit"),
                           F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return found.join(by_row, "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that share no window with a benchmark item."""
    hit = find_contamination(docs, items, doc_id, text).where("n_hit > 0").select("row").distinct()
    packed = docs.select(F.struct("*").alias("doc"), row_key(doc_id, text).alias("row"))
    return packed.join(hit, "row", "left_anti").select("doc.*")
