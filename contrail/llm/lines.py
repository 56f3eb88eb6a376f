"""Line dedup: drop lines that many documents repeat, and keep the rest in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import row_key, stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column) -> Column:
    return F.transform(_lines(F.translate(text, _UPPER, _LOWER)), lambda line: F.btrim(line, F.lit(_BLANKS)))


def _hashed(lines: DataFrame, min_chars: int) -> DataFrame:
    """``lines`` with a 128-bit hash in place of ``key``, without those of short keys."""
    lines = lines.where(F.length("key") >= min_chars)
    return lines.withColumns({"h1": F.xxhash64("key"), "h2": F.xxhash64(F.lit(1), "key")}).drop("key")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines whose key is in at least ``min_documents`` documents, except in the last of them.

    A line's key is the line without blanks at its ends and with A-Z in lower case; keys
    shorter than ``min_chars`` characters never count. The document with the greatest id
    keeps its lines (rows that repeat that id all do; a null id is the smallest). A null
    or empty text is one empty line. Every row counts as a document, also one that
    repeats another.
    Returns ``row`` (see ``row_key``), ``doc_id``, ``n_lines`` before dropping, ``n_dropped``, ``kept_text``.

    Lines are counted by hash with partial sums, so a line that every document has is
    no burden. The hashes of dropped lines are stored before they are joined, which
    lets adaptive execution split a frequent one over many tasks.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    once = _hashed(docs.select("doc_id", F.explode(F.array_distinct(_keys(F.col("text")))).alias("key")), min_chars)
    common = once.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    common = stored(common.where(F.col("n") >= min_documents).drop("n"), "common-lines")

    lines = docs.select(row_key().alias("row"), "doc_id", F.posexplode(_keys(F.col("text"))).alias("at", "key"))
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    dropped = _hashed(lines, min_chars).join(common, ["h1", "h2"]).where(elsewhere)
    dropped = dropped.groupBy("row").agg(F.collect_set("at").alias("dropped"))

    split = docs.select(row_key().alias("row"), "doc_id", "text").join(dropped, "row", "left")
    split = split.select("row", "doc_id", _lines(F.col("text")).alias("lines"), "dropped")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i)))
    return split.select("row", "doc_id", F.size("lines").cast("bigint").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
                        F.array_join(kept, "\n").alias("kept_text"))
