"""Reading seed dimension files (headed UTF-8 CSV) with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas


def read_seed_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A headed CSV seed read with a declared schema: no type is inferred, and a value
    that does not fit its column's type reads as null instead of failing the load."""
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8").csv(path))


def airports_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_seed_csv(spark, path, schemas.AIRPORTS)


def airlines_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_seed_csv(spark, path, schemas.AIRLINES)
