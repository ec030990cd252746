"""Reading landed files: every file under a prefix, or only the newest snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe.sources.files import CSV_READ

# The folder holding a file: the last path component before the file name.
_FOLDER = r"/([^/]+)/[^/]+$"


def read_landed(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "csv",
                options: dict | None = None) -> DataFrame:
    """Every file below ``root`` as one table, with ``source_file`` and ``landing_dir``.

    The file path comes from the scan's hidden ``_metadata`` column, so
    lineage costs no extra pass.
    """
    opts = dict(CSV_READ) if fmt == "csv" else {}
    opts.update(options or {})
    df = (spark.read.schema(schema).options(**opts).option("recursiveFileLookup", True)
          .format(fmt).load(root))
    path = F.col("_metadata.file_path")
    return df.select("*", path.alias("source_file"),
                     F.regexp_extract(path, _FOLDER, 1).alias("landing_dir"))


def newest_snapshot_dirs(spark: SparkSession, root: str, folder_date) -> list[str]:
    """Names of the sub-folders of ``root`` with the latest date, of which there can be several.

    ``folder_date`` maps a folder-name column to a date column (NULL for
    names that are not dates).  Only file paths are listed - file contents
    are not read - and the names found are returned to the Spark driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select(F.regexp_extract("path", _FOLDER, 1).alias("dir")).distinct())
    dated = files.withColumn("_date", folder_date(F.col("dir"))).filter(F.col("_date").isNotNull())
    newest = dated.groupBy("_date").agg(F.array_sort(F.collect_set("dir")).alias("dirs")).orderBy(F.desc("_date")).first()
    if newest is None:
        raise ValueError(f"no folder under {root} is named by a date")
    return newest["dirs"]


def read_newest_snapshot(spark: SparkSession, root: str, schema: T.StructType, folder_date,
                         fmt: str = "csv", options: dict | None = None) -> DataFrame:
    """Rows of the newest snapshot only, with ``dump_dir`` set to the name of their folder."""
    opts = dict(CSV_READ) if fmt == "csv" else {}
    opts.update(options or {})
    paths = [f"{root.rstrip('/')}/{d}" for d in newest_snapshot_dirs(spark, root, folder_date)]
    return (spark.read.schema(schema).options(**opts).format(fmt).load(paths)
            .withColumn("dump_dir", F.regexp_extract("_metadata.file_path", _FOLDER, 1)))
