"""Substring dedup: remove every passage of a given number of words that occurs twice.

Windows are compared in two steps. A window can only be repeated if a shorter window that
stands for it is repeated as well, so windows of about half the length are counted first,
and only long ones whose stand-in was found twice are counted themselves. One short window
stands for many long ones: the one with the lowest hash among all that a long window holds.
Equal long windows choose alike, and a text has only a few chosen ones per long window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.tables import row_key, stored

WINDOW = 35


def _levels(window: int) -> tuple[int, int]:
    """Length of the short windows, and how many of them a long window holds."""
    short = (window + 1) // 2
    return short, window - short + 1


def _short_windows(text: Column, window: int) -> Column:
    """Hashes of the short windows that stand for some long window, one for each place."""
    short, held = _levels(window)

    def choose(texts: pa.Array) -> pa.Array:
        found = words.split(texts, words.NOT_BLANK)
        grams = words.grams(found.hashes(), short)
        lows = words.lowest(grams, words.whole(found.text, window), held)
        at = np.flatnonzero(words.winnowed(grams, lows, held))
        return words.lists(pa.array(grams[at].view(np.int64)), found.text[at], len(texts))

    @F.arrow_udf("array<bigint>")
    def chosen(texts: pa.Array) -> pa.Array:
        return words.by_chunk(texts, choose)

    return chosen(text)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of an array of lists, and the list of each."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


def _long_windows(text: Column, repeated: Column, window: int) -> Column:
    """Hash and first word of the long windows whose short stand-in is among ``repeated``."""
    short, held = _levels(window)
    kind = pa.struct([("window", pa.int64()), ("start", pa.int32())])

    def extend(texts: pa.Array, marks: pa.Array) -> pa.Array:
        found = words.split(texts, words.NOT_BLANK)
        hashes = found.hashes()
        lows = words.lowest(words.grams(hashes, short), words.whole(found.text, window), held)
        own = words.mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
        values, of = _flat(marks)
        at = np.flatnonzero((lows > 0) & np.isin(lows ^ own[found.text], values.view(np.uint64) ^ own[of]))
        columns = [words.grams(hashes, window)[at].view(np.int64), (at - found.first[found.text[at]]).astype(np.int32)]
        return words.lists(pa.StructArray.from_arrays([pa.array(x) for x in columns], fields=list(kind)),
                           found.text[at], len(texts))

    @F.arrow_udf("array<struct<window: bigint, start: int>>")
    def extended(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return words.by_chunk(texts, extend, marks)

    return extended(text, repeated)


def _without(text: Column, starts: Column, window: int) -> Column:
    """Number of words, number removed, and the words left, joined by single spaces."""
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        found = words.split(texts, words.NOT_BLANK)
        values, of = _flat(marks)
        marked = np.zeros(len(found.text), bool)
        marked[found.first[of] + values] = True
        gone = words.covered(marked, window)
        removed = np.bincount(found.text[gone], minlength=len(texts))
        raw, left = found.data.tobytes(), []
        for t, (a, b) in enumerate(zip(found.first, found.first[1:])):
            if removed[t] or b == a:
                keep = np.flatnonzero(~gone[a:b]) + a
                left.append(b" ".join([raw[i:j] for i, j in zip(found.start[keep].tolist(), found.end[keep].tolist())]))
            else:
                left.append(b" ".join(raw[found.bounds[t] : found.bounds[t + 1]].split()))
        columns = [pa.array(np.diff(found.first), pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_text: string>")
    def remaining(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return words.by_chunk(texts, cut, marks)

    return remaining(text, starts)


def _twice(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Values of ``column`` that two rows or more hold, stored so that a later join on them can split frequent ones."""
    counts = rows.groupBy(column).agg(F.count("*").alias("n"))
    return stored(counts.where("n > 1").select(column), name)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words found in two places or more.

    Words are runs without blanks, compared unchanged; the two places may be in one
    document and may overlap. All occurrences go, and windows are judged on the input.
    A null or empty text, or one shorter than a window, loses nothing unless empty anyway.
    Repeated rows are repeated text, so both lose it.
    Returns ``row`` (see ``row_key``), ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.
    """
    docs = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    short = docs.select("row", F.explode(_short_windows(F.col("text"), window)).alias("mark"))
    short = stored(short, "short-windows")
    marks = short.join(_twice(short, "mark", "repeated-short"), "mark").groupBy("row").agg(F.collect_set("mark").alias("marks"))

    long = docs.join(marks, "row").select("row", F.explode(_long_windows(F.col("text"), F.col("marks"), window)).alias("w"))
    long = stored(long.select("row", "w.*"), "long-windows")
    starts = long.join(_twice(long, "window", "repeated-long"), "window").groupBy("row").agg(F.collect_set("start").alias("starts"))

    out = docs.join(starts, "row", "left").select("row", "doc_id", _without(F.col("text"), F.col("starts"), window).alias("left"))
    return out.select("row", "doc_id", "left.*")
