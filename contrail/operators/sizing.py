"""Broadcast a dimension only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows up to which a join side is broadcast; above it the join shuffles.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit_rows`` rows, else ``df`` as is.

    The count is a small job over the dimension alone; above the limit the join
    is planned as a shuffle join, with adaptive execution splitting skewed keys.
    """
    return F.broadcast(df) if df.limit(limit_rows + 1).count() <= limit_rows else df
