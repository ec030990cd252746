"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables of one folder, in the order named."""
    return [read_table(spark, root, n) for n in names]


def read_partitioned(spark: SparkSession, path: str, schema, columns: list[str] | None = None) -> DataFrame:
    """Read a ``partitionBy`` table with partition columns typed by ``schema``.

    Without a schema Spark guesses partition column types from folder names
    (``2022-05`` stays text, ``2022-05-01`` becomes a date); the declared
    schema makes the type explicit.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def path_missing(exc: Exception) -> bool:
    """Whether a read failed only because its path does not exist yet."""
    from pyspark.errors import AnalysisException
    return isinstance(exc, AnalysisException) and "PATH_NOT_FOUND" in str(exc)


def path_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if path_missing(exc):
            return None
        raise
