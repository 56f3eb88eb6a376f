"""Learned views of traffic: unusual flight states and traffic regions."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.geo import unit_vector
from contrail.operators.nearest import nearest_join
from contrail.plans.marts import latest_snapshot, staging_normalize

FEATURES = ["altitude_ft", "speed_kts", "vertical_rate_fpm"]


def fit_state_model(history: DataFrame) -> DataFrame:
    """Mean and covariance of (altitude, speed, climb rate) per ground state.

    One aggregate over all staged history with complete features; the result is
    two rows (airborne, on ground) of nine moments each.
    """
    staged = staging_normalize(history).where(
        F.col("on_ground").isNotNull() & F.col(FEATURES[0]).isNotNull()
        & F.col(FEATURES[1]).isNotNull() & F.col(FEATURES[2]).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(f).alias(f"mean_{f}") for f in FEATURES]
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"cov_{a}_{b}"))
    return staged.groupBy("on_ground").agg(*aggs)


def _inverse_terms(model_row) -> dict:
    """Inverse covariance entries of one fitted row (a 3 x 3 matrix)."""
    k = len(FEATURES)
    cov = np.zeros((k, k))
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            x, y = (a, b) if i <= j else (b, a)
            cov[i, j] = model_row[f"cov_{x}_{y}"] or 0.0
    inv = np.linalg.pinv(cov)
    return {(i, j): float(inv[i, j]) for i in range(k) for j in range(k)}


def anomaly_scores(history: DataFrame, current: DataFrame | None = None,
                   threshold: float = 4.03) -> DataFrame:
    """Score each current aircraft by its Mahalanobis distance from typical states.

    The model is fitted on all history for the aircraft's ground state (airborne or
    grounded). ``unusual`` marks distances above ``threshold`` (about the 99.9%
    point of a chi distribution with three degrees of freedom). The fitted model
    is two rows of moments; only those reach the driver to invert 3 x 3 matrices,
    and scoring is a column expression over the current rows.
    """
    model = fit_state_model(history).collect()
    current = staging_normalize(latest_snapshot(history)) if current is None else current
    score = None
    for row in model:
        inv = _inverse_terms(row)
        dev = [F.col(f) - F.lit(row[f"mean_{f}"]) for f in FEATURES]
        quad = None
        for i in range(len(FEATURES)):
            for j in range(len(FEATURES)):
                term = dev[i] * dev[j] * F.lit(inv[(i, j)])
                quad = term if quad is None else quad + term
        expr = F.when(quad.isNotNull(), F.sqrt(F.greatest(quad, F.lit(0.0))))
        cond = F.col("on_ground") == F.lit(row["on_ground"])
        score = F.when(cond, expr) if score is None else score.when(cond, expr)
    if score is None:
        score = F.lit(None).cast("double")
    return current.select("icao24", "callsign", "on_ground", *FEATURES, score.alias("score")).withColumn(
        "unusual", F.coalesce(F.col("score") > F.lit(threshold), F.lit(False)))


def position_clusters(history: DataFrame, airports: DataFrame | None = None, k: int = 20,
                      seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Traffic regions from k-means over airborne positions on the unit sphere.

    Positions are clustered as 3-D unit vectors (so the antimeridian and the poles
    need no care) with Spark ML's distributed k-means (k-means|| start, Lloyd
    iterations as Spark jobs). Each region reports its centre, size and, when
    airports are given, the nearest seed airport and its distance, which shows
    where the seed has no hub.
    """
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    pts = history.where(F.col("on_ground") == F.lit(False)).select(
        x.alias("x"), y.alias("y"), z.alias("z"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    fitted = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                    predictionCol="cluster").fit(vec)
    assigned = fitted.transform(vec)
    regions = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("positions"), F.avg("x").alias("cx"), F.avg("y").alias("cy"),
        F.avg("z").alias("cz"))
    regions = regions.select(
        "cluster", "positions",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("latitude"),
        F.degrees(F.atan2("cy", F.col("cx"))).alias("longitude"))
    if airports is not None:
        regions = nearest_join(regions, airports, how="left")
    return regions
