"""Following landing folders that are delivered again.

A stream of new files never looks back at files it has read.  Here every run
compares the files that lie in the landing area with those of the last run, by
path, size and time of change, and replaces the silver rows of each folder
where anything differs.  Silver is partitioned by landing folder, so unchanged
folders are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe.plans.layers import silver_sales
from tillframe.schemas import RAW_SALES, SILVER_SALES
from tillframe.sources import writers
from tillframe.sources.files import CSV_READ
from tillframe.sources.tables import path_missing, read_partitioned

SILVER_BY_FOLDER = T.StructType([*SILVER_SALES.fields, T.StructField("ds", T.StringType())])
_SEEN = T.StructType([T.StructField("file", T.StringType()), T.StructField("changed", T.TimestampType()),
                      T.StructField("size", T.LongType()), T.StructField("ds", T.StringType())])


def _folder(path: str) -> Column:
    """The folder that holds a file, without the column name of a partitioned layout.

    Cut out by its separators: searching every row's path by a pattern takes far longer than reading the row.
    """
    return F.substring_index(F.substring_index(F.substring_index(path, "/", -2), "/", 1), "=", -1)


def _or_none(spark: SparkSession, read, schema: T.StructType) -> DataFrame:
    try:
        return read()
    except Exception as exc:
        if not path_missing(exc):
            raise
        return spark.createDataFrame([], schema)


def _landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """The CSV files below ``landing`` as they are now; their contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").load(landing))
    return files.select(F.col("path").alias("file"), F.col("modificationTime").alias("changed"),
                        F.col("length").alias("size"), _folder("path").alias("ds"))


def sync_landed_sales(spark: SparkSession, landing: str, silver: str, seen: str, strict: bool = True) -> list[str]:
    """Bring silver sales in line with the landed folders; returns the folders that had changed.

    ``seen`` stores which files silver was made from.  It is written after
    silver, so a run that is cut short is repeated for the same folders by the
    next one, without losing or doubling rows.  A folder without rows, or one
    that is gone, leaves none in silver.
    """
    files = _or_none(spark, lambda: _landed_files(spark, landing), _SEEN)
    known = _or_none(spark, lambda: read_partitioned(spark, seen, _SEEN), _SEEN)
    # One name for each changed folder passes through the Spark driver.
    changed = sorted(r.ds for r in files.subtract(known).union(known.subtract(files)).select("ds").distinct().collect())
    if not changed:
        return []
    current = files.where(F.col("ds").isin(changed))
    folders = [r[0] for r in current.select(F.regexp_replace("file", r"/[^/]+$", "")).distinct().collect()]
    if folders:
        landed = (spark.read.schema(RAW_SALES).options(**CSV_READ).option("recursiveFileLookup", True)
                  .option("pathGlobFilter", "*.csv").csv(folders)
                  .withColumn("ds", _folder("_metadata.file_path")))
        cleaned = silver_sales(landed, strict, keep=["ds"])
    else:
        cleaned = spark.createDataFrame([], SILVER_BY_FOLDER)
    writers.replace_partitions(spark, cleaned, silver, "ds", changed)
    writers.replace_partitions(spark, current, seen, "ds", changed)
    return changed


def read_synced_sales(spark: SparkSession, silver: str) -> DataFrame:
    """Silver sales with their landing folder ``ds``."""
    return read_partitioned(spark, silver, SILVER_BY_FOLDER)
