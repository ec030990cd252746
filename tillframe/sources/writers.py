"""Writers for stored tables.

All writers go through Spark's file committers, so a failed job publishes no
partial files and rerunning a write is safe.  Replacing an existing table in
place removes its old files before the new ones are written; where a failure
must leave the old rows readable, use :func:`checked_write` (rows checked
first), :func:`overwrite_partitions` (partitions swapped at commit) or
:func:`publish_table` (a new version switched in the catalog).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.sources.tables import path_missing


def validate(df: DataFrame) -> None:
    """Evaluate every row and column of ``df`` without writing anything.

    Strict cleansing raises inside expressions; running them first through the
    ``noop`` sink makes a bad value fail the job before any table is touched.
    """
    df.write.format("noop").mode("overwrite").save()


def path_exists(spark, path: str) -> bool:
    """Whether anything is stored at ``path`` (file contents are not read)."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except Exception as exc:
        if path_missing(exc):
            return False
        raise


def checked_write(df: DataFrame, write, path: str | None = None) -> None:
    """Run ``write(df)`` so that a failing row never costs the stored table.

    A write to a new ``path`` needs no check: Spark's committer publishes
    files only when the whole job succeeds.  Replacing an existing table
    removes the old files first, so then every row is evaluated before
    writing; ``df`` is persisted meanwhile and the write reuses the checked
    rows (lost cached blocks are recomputed from lineage).
    """
    if path is not None and not path_exists(df.sparkSession, path):
        write(df)
        return
    df.persist()
    try:
        validate(df)
        write(df)
    finally:
        df.unpersist()


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create the table at ``path`` or replace all of its rows."""
    df.write.mode("overwrite").format(fmt).save(path)


def spread_by(df: DataFrame, col: str) -> DataFrame:
    """Cluster rows by ``col`` before a partitioned write, without skew.

    The rebalance hint hash-partitions on ``col`` so each task writes few
    partition folders; adaptive execution then splits a value holding a large
    share of the rows over several tasks and merges small partitions, with
    no sampling pass over the input.
    """
    return df.hint("rebalance", col)


def write_partitioned(df: DataFrame, path: str, col: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path``, one folder per value of ``col``.

    NULL values land in Spark's default partition folder and read back as NULL.
    """
    (spread_by(df, col).write.mode("overwrite").partitionBy(col)
     .format(fmt).save(path))


def overwrite_partitions(df: DataFrame, path: str, col: str, fmt: str = "parquet",
                         spread: bool = True) -> None:
    """Replace only the ``col`` partitions that have rows in ``df``.

    Other partitions stay exactly as they were.  Spark stages the new files and
    swaps the touched partitions at job commit, so a failed job changes nothing.
    ``spread=False`` writes ``df`` as it is partitioned, for inputs that must
    not be evaluated twice (range partitioning samples its input first).
    """
    ((spread_by(df, col) if spread else df).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(col).format(fmt).save(path))


def partition_path(path: str, col: str, value: str) -> str:
    """Folder of one partition value of a ``partitionBy`` table."""
    return f"{path.rstrip('/')}/{col}={value}"


def empty_partition(spark, path: str, col: str, value: str, schema, fmt: str = "parquet") -> None:
    """Make one partition of a table hold no rows, leaving the others alone."""
    data_schema = [f for f in schema.fields if f.name != col]
    from pyspark.sql.types import StructType
    empty = spark.createDataFrame([], StructType(data_schema))
    empty.write.mode("overwrite").format(fmt).save(partition_path(path, col, value))


def publish_table(spark, df: DataFrame, version_root: str, table: str,
                  unique_key: list[str] | None = None) -> str:
    """Write ``df`` as a new version and switch table ``table`` to it.

    The rows are written once, to a fresh folder under ``version_root``; only
    when that write has committed (and, with ``unique_key``, the stored rows
    proved unique on the key) does the catalog entry move to the new folder,
    in one metadata step.  Readers of ``table`` therefore see the old rows or
    the new rows, never a mix, and a refresh that fails leaves the old rows.
    """
    location = f"{version_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    if unique_key:
        stored = spark.read.parquet(location)
        dupes = stored.groupBy(*unique_key).count().filter(F.col("count") > 1)
        if dupes.limit(1).count() > 0:
            raise ValueError(f"{table}: key {unique_key} would not be unique; table left unchanged")
    _point_table(spark, table, location)
    return table


def _point_table(spark, table: str, location: str) -> None:
    quoted = "`" + table.replace("`", "``") + "`"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")


def publish_tables(spark, tables: dict[str, DataFrame], version_root: str, release: str) -> None:
    """Write several tables as one new version, which readers find through the catalog entry ``release``.

    The entry names a small table with the path of each table.  It moves in
    one step after everything is written, so :func:`read_release` gives tables
    of one version, never a mix.
    """
    location = f"{version_root.rstrip('/')}/{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{location}/{name}")
    contents = spark.createDataFrame([(name, f"{location}/{name}") for name in tables], "name string, path string")
    contents.write.parquet(f"{location}/release")
    _point_table(spark, release, f"{location}/release")


def read_release(spark, release: str) -> dict[str, DataFrame]:
    """All tables of the version that ``release`` stands for now, by name."""
    return {r["name"]: spark.read.parquet(r["path"]) for r in spark.table(release).collect()}


def replace_partitions(spark, df: DataFrame, path: str, col: str, values: list[str],
                       fmt: str = "parquet") -> None:
    """Replace the ``col`` partitions named in ``values`` with ``df``'s rows for them.

    Partitions not named stay untouched.  A named value without rows in
    ``df`` has its partition emptied.
    """
    chosen = df.filter(F.col(col).isin(*values))
    present = {r[0] for r in chosen.select(col).distinct().collect()}
    overwrite_partitions(chosen, path, col, fmt)
    for value in values:
        if value not in present:
            empty_partition(spark, path, col, value, df.schema, fmt)
