"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Used to attach per-group results back to rows when a NULL key is a group
    of its own.  The right side's key columns are dropped.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def scalar(df: DataFrame, *cols: str) -> F.Column:
    """A one-row aggregate as a scalar subquery column, evaluated once per query."""
    if len(cols) == 1:
        return df.select(cols[0]).scalar()
    return df.select(F.struct(*cols).alias("_s")).scalar()


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two sides share, keeping one copy of each."""
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("the two tables share no column name")
    return left.join(right, shared, how)
