"""Keep the first whole row of each key under an ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (which must make it unique).

    Implemented as a minimum over a struct of the ordering columns and the whole
    row, so the aggregation runs partially before the shuffle (each task sends at
    most one row per key) and no group is ever sorted or collected; a key held by
    a third of the rows costs no more than any other.
    """
    cols = df.columns
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), order_struct)
    return df.groupBy(*keys).agg(best.alias("_row")).select("_row.*")

