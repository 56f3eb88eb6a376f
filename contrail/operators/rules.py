"""Tag rows with every threshold rule they break, and count rule matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_rules(df: DataFrame, rules: list[tuple[str, Column]], label_col: str = "anomaly") -> DataFrame:
    """One row per (rule, row) that matches, in one scan of ``df``.

    Equivalent to a UNION ALL of one filter per rule, but each row is read once:
    the labels of the matching rules are collected in an array and exploded.
    """
    labels = F.array_compact(F.array(*[F.when(pred, F.lit(label)) for label, pred in rules]))
    return df.select(F.explode(labels).alias(label_col), *df.columns)


def count_rules(df: DataFrame, rules: list[tuple[str, Column]], group: list[str] | None = None,
                name_col: str = "rule", count_col: str = "aircraft") -> DataFrame:
    """Matching rows per rule (zeros included), optionally per group.

    All rules are counted in one aggregate, then unpivoted to one row per rule.
    """
    group = group or []
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_r{i}") for i, (_, pred) in enumerate(rules)]
    wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(name).alias(name_col), F.col(f"_r{i}").alias(count_col))
                      for i, (name, _) in enumerate(rules)])
    return wide.select(*group, F.inline(pairs))
