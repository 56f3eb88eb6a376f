"""Corpus jobs over a folder of Parquet tables: ``(spark, folder)`` in, one DataFrame out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (compression, decontamination, importance, lines, mixing, repeats, search, secrets, sharding, substrings,
                          token_files)
from contrail.llm import near_duplicates as near


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def target_examples(labels: DataFrame) -> DataFrame:
    """Ids of labelled documents of good quality that aren't toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document: shards of equal numbers of rows that keep equal texts together."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its smallest doc_id, and which document stays."""
    return near.near_duplicates(_table(spark, folder, "documents")).drop("row")


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts, compression ratio and quality verdict of every document."""
    return compression.judge_compression(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def importance_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Log weight of every document under target against raw text, and whether resampling draws it."""
    examples = target_examples(_table(spark, folder, "labels"))
    return importance.weigh_documents(_table(spark, folder, "documents"), examples).drop("row")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document shares with benchmark items in windows of ten, and a digest of the items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes from every document, and the shards they go to."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("row")


def token_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document as token ids, and read place, length and checksum of each back from the files.

    tokenizer: a byte-level BPE file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_tokens(token_files.write_tokens(_table(spark, folder, "documents"), tokenizer))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after dropping those that many documents share."""
    found = lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the plain patterns and all spans as kind:start:end."""
    found = secrets.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s.kind.isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *map(count, secrets.BASE_KINDS), F.sha2(_digest(base), 256).alias("base_sha256"),
                        _digest(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document before and after removing passages of 35 words that occur twice."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document before and after removing strings of 400 bytes that occur twice."""
    found = substrings.remove_substrings(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
