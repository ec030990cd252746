"""Jobs that store the sales table in partitioned and clustered layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe import schemas
from tillframe.operators import layout
from tillframe.sources import writers
from tillframe.sources.tables import read_partitioned, read_table
from tillframe.storage import new_run_dir

# Monthly ranges of the range-partitioned sales table.
FIRST_MONTH, LAST_MONTH = "2021-01", "2022-12"
# Product lists of the list-partitioned sales table.
PRODUCT_LISTS = {
    "office": ["Notebook A5", "Ballpoint pen blue", "Desk lamp", "Keyboard", "Wireless mouse"],
    "outdoor": ["Yoga mat", "Running shoes", "Rain jacket", "Backpack 30L", "Umbrella", "Sunglasses"],
}
READ_RANGE = ("2022-03-15", "2022-04-20")
PURCHASE_COLUMNS = schemas.PURCHASES.fieldNames()


def _with(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(name, T.StringType())])


def write_month_partitions(df: DataFrame, path: str) -> None:
    """Store sales with one partition per monthly range, and ``other``."""
    labelled = df.withColumn("part_month", layout.month_range_label(
        F.col("purchase_date"), FIRST_MONTH, LAST_MONTH))
    writers.write_partitioned(labelled, path, "part_month")


def sales_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales stored in half-open monthly ranges, read back with their labels."""
    path = new_run_dir(spark, "sales_by_month")
    write_month_partitions(read_table(spark, data_dir, "purchases"), path)
    return read_partitioned(spark, path, _with(schemas.PURCHASES, "part_month"))


def sales_product_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales stored by product list, read back with their labels."""
    path = new_run_dir(spark, "sales_by_list")
    labelled = read_table(spark, data_dir, "purchases").withColumn(
        "part_list", layout.list_label(F.col("product"), PRODUCT_LISTS))
    writers.write_partitioned(labelled, path, "part_list")
    return read_partitioned(spark, path, _with(schemas.PURCHASES, "part_list"))


def read_sales_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of a date range, read from the month-partitioned table."""
    path = new_run_dir(spark, "sales_by_month")
    write_month_partitions(read_table(spark, data_dir, "purchases"), path)
    stored = read_partitioned(spark, path, _with(schemas.PURCHASES, "part_month"))
    return layout.read_month_range(stored, "purchase_date", "part_month", *READ_RANGE).select(
        *PURCHASE_COLUMNS)


def cluster_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the sales table clustered by client and date; read it back."""
    path = new_run_dir(spark, "sales_clustered")
    clustered = layout.cluster(read_table(spark, data_dir, "purchases"), ["client", "purchase_date"])
    (clustered.write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#client", "true")
     .parquet(path))
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), compared with the jobs by the tests.

SALES_MONTH_PARTITIONS_SQL = """
SELECT *, CASE WHEN purchase_date >= DATE '2021-01-01' AND purchase_date < DATE '2023-01-01'
               THEN strftime(purchase_date, '%Y-%m') ELSE 'other' END AS part_month
FROM purchases
"""

SALES_PRODUCT_PARTITIONS_SQL = f"""
SELECT *, CASE WHEN product IN ({', '.join(repr(p) for p in PRODUCT_LISTS['office'])}) THEN 'office'
               WHEN product IN ({', '.join(repr(p) for p in PRODUCT_LISTS['outdoor'])}) THEN 'outdoor'
               ELSE 'other' END AS part_list
FROM purchases
"""

READ_SALES_RANGE_SQL = f"""
SELECT * FROM purchases WHERE purchase_date BETWEEN DATE '{READ_RANGE[0]}' AND DATE '{READ_RANGE[1]}'
"""

CLUSTER_PURCHASES_SQL = "SELECT * FROM purchases"
