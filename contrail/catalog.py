"""Reading the stored tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas


class Tables:
    """The four tables of one folder: ``<folder>/<name>.parquet``.

    Every read passes the declared schema, so no type is inferred and columns that
    older files lack (``squawk`` was added late) read as null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def history(self) -> DataFrame:
        return self.read("state_vectors", schemas.HISTORY)

    def snapshot_docs(self) -> DataFrame:
        return self.read("snapshot_docs", schemas.SNAPSHOT_DOCS)

    def airports(self) -> DataFrame:
        return self.read("airports", schemas.AIRPORTS)

    def airlines(self) -> DataFrame:
        return self.read("airlines", schemas.AIRLINES)
