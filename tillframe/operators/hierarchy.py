"""Paths through a tree stored as an adjacency list (id, parent id, name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hierarchy_paths(spark: SparkSession, nodes: DataFrame, work_dir: str, id_col: str = "id",
                    parent_col: str = "parent_id", name_col: str = "name", sep: str = " > ") -> DataFrame:
    """``id, name, depth, path`` of every node reachable from a root (NULL parent).

    Each node holds the part of its path found so far and the node it goes on
    from.  A round puts the part of that node in front, so parts double in
    length, and a tree with 10,000 levels takes 14 rounds.  Every round is
    written to ``work_dir`` before the next starts, which cuts the lineage.
    Paths that have reached a root are not written again.

    Orphans and cycles never reach a root, so they do not appear.  Of rows
    with the same id one counts: a root, or else the smallest parent and name.
    """
    root = work_dir.rstrip("/")
    row = F.struct(F.col(parent_col).alias("up"), F.col(name_col).alias("name"))
    first = nodes.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(row).alias("row"))
    parts = first.select("id", "row.name", F.lit(0).alias("depth"), F.col("row.name").alias("path"), "row.up")
    number = 0
    while True:
        parts.where("up IS NULL").drop("up").write.mode("overwrite").parquet(f"{root}/done/round={number}")
        if spark.read.parquet(f"{root}/done/round={number}").isEmpty():
            break  # where no path got done in a round, none will
        parts.where("up IS NOT NULL").write.mode("overwrite").parquet(f"{root}/open/{number}")
        going_on = spark.read.parquet(f"{root}/open/{number}")
        done = spark.read.parquet(f"{root}/done").select("id", "depth", "path", F.lit(None).cast(going_on.schema["up"].dataType).alias("up"))
        above = done.unionByName(going_on.drop("name")).select(
            F.col("id").alias("up"), F.col("depth").alias("_depth"), F.col("path").alias("_path"), F.col("up").alias("_up"))
        parts = going_on.join(above, "up").select(
            "id", "name", (F.col("depth") + F.col("_depth") + 1).alias("depth"),
            F.concat("_path", F.lit(sep), "path").alias("path"), F.col("_up").alias("up"))
        number += 1
    return spark.read.parquet(f"{root}/done").select("id", "name", F.col("depth").cast("int"), "path")
