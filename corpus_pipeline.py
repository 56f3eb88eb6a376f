"""A training corpus from raw documents, stage by stage.

Low-quality documents go, then near-duplicates but one of each group, then documents
that contain benchmark text. The rest is mixed by source weights and dealt to shards.

    spark-submit corpus_pipeline.py /data/tables /data/corpus
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import decontamination, importance, jobs, mixing, near_duplicates, sharding
from contrail.llm.tables import stored


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling draws, with the labelled good ones as target."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return importance.select_documents(docs, jobs.target_examples(labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document of the mix with its shard and slot; copies of a document have a row each."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``; each result is stored before the next stage reads it.

    The result has the columns of ``documents``, ``shard`` and ``slot``. Texts that are null or have
    no words are never selected; rows equal in id and text count as copies, of which one stays.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
