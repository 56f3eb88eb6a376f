"""Top-k by count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k_counts(df: DataFrame, key: str, k: int = 10, count_name: str = "aircraft",
                 drop_null: bool = True) -> DataFrame:
    """The ``k`` most frequent keys: count descending, then key ascending.

    The count is a partial-then-final aggregate; the ranking is a
    ``TakeOrderedAndProject`` over one row per key, never a global sort of rows.
    """
    if drop_null:
        df = df.where(F.col(key).isNotNull())
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
