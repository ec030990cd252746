"""Converting folders of raw JSON page files to Avro and CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe.schemas import FEED_RECORD, FEED_RECORD_AVRO
from tillframe.sources.writers import path_exists, validate

# Spark's built-in Avro source, named by class: the short name "avro" needs
# the separate spark-avro package on the class path.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# CSV as the shop's tools write it: header line, quotes doubled inside quoted
# fields, text kept exactly (no trimming).  On read an unquoted empty field is
# NULL and a quoted one is empty text.
CSV_WRITE = dict(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                 ignoreTrailingWhiteSpace=False)
CSV_READ = dict(CSV_WRITE, nullValue="\u0001NULL\u0001", emptyValue="", multiLine=True, mode="FAILFAST")


def read_json_pages(spark: SparkSession, path: str, schema: T.StructType = FEED_RECORD) -> DataFrame:
    """Records of every ``*.json`` file under ``path``; each file holds a JSON array.

    Files with other extensions are skipped.  A record that is not valid
    JSON, or whose field does not fit its type, fails the job.
    """
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return (spark.read.schema(nullable).option("multiLine", True).option("mode", "FAILFAST")
            .option("pathGlobFilter", "*.json").option("recursiveFileLookup", True).json(path))


def required_fields_missing(df: DataFrame, schema: T.StructType = FEED_RECORD) -> Column:
    """True for a row lacking a field the schema requires."""
    cond = F.lit(False)
    for f in schema.fields:
        if not f.nullable:
            cond = cond | F.col(f.name).isNull()
    return cond


def check_required(df: DataFrame, schema: T.StructType = FEED_RECORD) -> DataFrame:
    """``df`` with a failing expression on any row that lacks a required field."""
    bad = required_fields_missing(df, schema)
    return df.withColumn("_check", F.when(bad, F.raise_error(F.lit("record lacks a required field")))
                         ).drop("_check")


def write_avro(df: DataFrame, path: str, avro_schema: str = FEED_RECORD_AVRO) -> None:
    """Replace ``path`` with uncompressed Avro files under a fixed record schema.

    A NULL in a required field fails the job.
    """
    (df.write.mode("overwrite").format(AVRO_FORMAT).option("avroSchema", avro_schema)
     .option("compression", "uncompressed").save(path))


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with CSV files with a header line and no index column."""
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header under a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def json_to_avro(spark: SparkSession, src: str, dst: str) -> None:
    """Convert the JSON page files of ``src`` to Avro at ``dst``.

    A bad record fails the job.  Where something is stored at ``dst``, every
    record is checked first, so that a failure leaves it as it was; a new
    destination gets its files only when all are written.
    """
    records = read_json_pages(spark, src)
    if path_exists(spark, dst):
        validate(check_required(records))
    write_avro(records, dst)


def json_to_csv(spark: SparkSession, src: str, dst: str) -> None:
    """Convert the JSON page files of ``src`` to CSV with a header at ``dst``."""
    write_csv(read_json_pages(spark, src), dst)
