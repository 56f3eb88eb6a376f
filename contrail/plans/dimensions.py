"""Checks of the airport and airline seeds before they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import strip_to_null


def seed_validation(airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per (dim, code, issue) with the number of offending rows.

    Issues: missing_code (null or blank; reported with a null code),
    duplicate_code (a code on several rows), missing_coordinates (airports only)
    and missing_name (null or blank). A row may count under several issues. Each
    issue is a grouped count with partial aggregation; seeds are scanned once each.
    """
    both = airports.select(F.lit("airports").alias("dim"), F.col("iata").alias("code"), "name",
                           (F.col("latitude").isNull() | F.col("longitude").isNull()).alias("_nocoord")) \
        .unionByName(airlines.select(F.lit("airlines").alias("dim"), F.col("icao").alias("code"), "name",
                                     F.lit(False).alias("_nocoord")))
    missing_code = strip_to_null(F.col("code")).isNull()
    missing_name = strip_to_null(F.col("name")).isNull()
    issues = F.array_compact(F.array(
        F.when(missing_code, F.struct(F.lit(None).cast("string").alias("code"), F.lit("missing_code").alias("issue"))),
        F.when(F.col("code").isNotNull(), F.struct(F.col("code").alias("code"), F.lit("duplicate_code").alias("issue"))),
        F.when(F.col("_nocoord"), F.struct(F.col("code").alias("code"), F.lit("missing_coordinates").alias("issue"))),
        F.when(missing_name, F.struct(F.col("code").alias("code"), F.lit("missing_name").alias("issue")))))
    tagged = both.select("dim", F.explode(issues).alias("_i")).select("dim", "_i.code", "_i.issue")
    counts = tagged.groupBy("dim", "code", "issue").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("issue") != "duplicate_code") | (F.col("rows") > 1))
