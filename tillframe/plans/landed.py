"""From landed files to the shop's silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe import schemas
from tillframe.plans import layers
from tillframe.sources.landing import read_landed


def gold_sales(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Silver sales with their buyer's state and birth date.

    A sale comes once for each different pair of the two that the gold
    ``profiles`` hold for its client, or once with NULLs if they hold none.
    """
    people = profiles.select("client_id", "state", "birth_date").distinct()
    return sales.join(people, "client_id", "left").select(
        "client_id", "purchase_date", "product_name", "price", "state", "birth_date")


def landed_to_gold(spark: SparkSession, landing_root: str, out_root: str) -> DataFrame:
    """Build all silver and gold tables below ``out_root`` from landed files alone.

    ``landing_root`` holds folders of CSV files with a header in ``sales`` and
    ``customers``, and JSON lines in ``profiles``.  Customer folders are named by
    their date, as ``2022-08-1`` or ``dump_dir=2022-08-1``.  Gold tables are
    written only after every silver table succeeded; running again replaces all
    tables with the same rows.  Returns the stored gold sales.
    """
    sales = read_landed(spark, f"{landing_root}/sales", schemas.RAW_SALES)
    dumps = read_landed(spark, f"{landing_root}/customers", schemas.RAW_CUSTOMERS).withColumn(
        "dump_dir", F.regexp_replace("landing_dir", "^[^=]*=", ""))
    profiles = read_landed(spark, f"{landing_root}/profiles", schemas.RAW_PROFILES, "json", {"mode": "FAILFAST"})
    silver, gold = f"{out_root}/silver", f"{out_root}/gold"
    layers.write_silver_sales(sales, f"{silver}/sales")
    layers.write_replacing(layers.silver_customers(dumps), f"{silver}/customers")
    layers.write_replacing(layers.silver_user_profiles(profiles), f"{silver}/user_profiles")
    filled = layers.gold_profiles_filled(spark.read.parquet(f"{silver}/customers"),
                                         spark.read.parquet(f"{silver}/user_profiles"))
    layers.write_replacing(filled, f"{gold}/user_profiles_filled")
    stored_sales = spark.read.schema(schemas.SILVER_SALES).parquet(f"{silver}/sales")
    layers.write_replacing(gold_sales(stored_sales, spark.read.parquet(f"{gold}/user_profiles_filled")),
                           f"{gold}/sales")
    return spark.read.parquet(f"{gold}/sales")
