"""Row numbers and neighbouring rows over an ordering, without a huge group in one task.

A window partitioned by a key sends every row of a key to one task.  That is
one shuffle and right for groups that a task can sort, but a key holding a
third of the data becomes a third of the job.  So groups are counted first, and
only larger ones go another way: their rows are range-partitioned on (group,
order) - Spark samples the bounds, so a large group is split over many
partitions - and the partitions are stitched together with per-partition
counts, which are tiny.

That sorted data is checkpointed to the session's checkpoint folder first:
partition ids and in-partition positions are then stable, even if an
executor is lost and tasks are re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.operators.joins import join_null_safe
from tillframe.storage import checkpoint_root

GROUP_ROWS = 2_000_000  # rows of a group that one task sorts
_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def _by_size(df: DataFrame, group: list[str], group_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows of groups of up to ``group_rows`` rows, and those of larger groups if there are any."""
    checkpoint_root(df.sparkSession)
    # At most one row for every ``group_rows`` rows of the table.
    large = df.groupBy(*group).count().where(F.col("count") > group_rows).select(*group).checkpoint()
    if large.isEmpty():
        return df, None
    return join_null_safe(df, large, group, "left_anti"), join_null_safe(df, large, group, "left_semi")


def _in_group(order: list[Column], group: list[str]):
    return Window.partitionBy(*group).orderBy(*order)


def number_rows(df: DataFrame, order: list[Column], group: list[str] | None = None,
                name: str = "row_number", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ``order`` within each group of ``group``, or over all rows.

    NULL group values form one group.  Rows equal in every ordering key are
    numbered in an arbitrary order.
    """
    if not group:
        return _number_split(df, order, [], name)
    small, large = _by_size(df, group, group_rows)
    numbered = small.withColumn(name, F.row_number().over(_in_group(order, group)).cast("long"))
    return numbered if large is None else numbered.unionByName(_number_split(large, order, group, name))


def _number_split(df: DataFrame, order: list[Column], group: list[str], name: str) -> DataFrame:
    """Number rows where a group can be larger than a task should hold."""
    checkpoint_root(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Equal rows may go to different partitions too.
    mixed = df.withColumn("_tie", F.rand(1))
    stable = mixed.repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys).drop("_tie").checkpoint()
    pid = F.spark_partition_id()
    indexed = stable.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POSITION_BITS)).alias("_idx"),
    )
    if not group:
        counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        # One row per partition: its size is bounded by the partition count.
        offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
        out = indexed.join(F.broadcast(offsets), "_pid")
        number = F.col("_before") + F.col("_idx") + 1
    else:
        stats = indexed.groupBy("_pid", *group).agg(
            F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
        before = (Window.partitionBy(*group).orderBy("_pid")
                  .rowsBetween(Window.unboundedPreceding, -1))
        stats = stats.select("_pid", *group, "_first",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
        out = join_null_safe(indexed, stats, ["_pid", *group])
        number = F.col("_before") + F.col("_idx") - F.col("_first") + 1
    return out.withColumn(name, number).drop("_pid", "_idx", "_first", "_before")


def with_neighbours(df: DataFrame, order: list[Column], group: list[str],
                    value_cols: dict[str, tuple[str, int]], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add columns taken from the row ``k`` places away in ``order`` within a group.

    ``value_cols`` maps an output name to ``(source column, offset)``; offset
    -1 is the previous row and +1 the next.  Rows of groups too large for a
    task are numbered and matched on (group, number) instead.
    """
    small, large = _by_size(df, group, group_rows)
    out = small.withColumns({name: F.lead(src, offset).over(_in_group(order, group))
                             for name, (src, offset) in value_cols.items()})
    if large is None:
        return out
    numbered = matched = _number_split(large, order, group, "_rn")
    for name, (src, offset) in value_cols.items():
        shifted = numbered.select(*group, (F.col("_rn") - offset).alias("_rn"), F.col(src).alias(name))
        matched = join_null_safe(matched, shifted, [*group, "_rn"], "left")
    return out.unionByName(matched.drop("_rn"))
