"""Erasing people who ask to be forgotten from every layer of the shop's data.

Requests name emails.  The customer dumps lead from emails to customer ids, and
ids lead to sales, which stay without the id.  Each raw table is stored in
partitions, and only partitions that hold a person's rows are written again:
Spark stages the new files and removes the old ones at commit, so no stored
file keeps the erased rows and a failed job changes nothing.

The lines that link emails to ids go last.  A run that is cut short can
therefore be started again with the same requests and finds everything left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe import schemas
from tillframe.functions.cleaning import strict_bigint
from tillframe.plans import layers
from tillframe.sources import writers
from tillframe.sources.tables import read_partitioned

PROFILE_PARTS = 64
_HIT = "_to_forget"


def _stored(schema: T.StructType, part: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(part, T.StringType())])


# Folder, partition column and schema of each raw table.
BRONZE = {
    "raw_sales": ("bronze/sales", "ds", _stored(schemas.RAW_SALES, "ds")),
    "customer_dumps": ("bronze/customers", "dump_dir", _stored(schemas.RAW_CUSTOMERS, "dump_dir")),
    "user_profiles": ("bronze/user_profiles", "email_part", _stored(schemas.RAW_PROFILES, "email_part")),
}


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    folder, _, schema = BRONZE[table]
    return read_partitioned(spark, f"{root}/{folder}", schema)


def store_layers(spark: SparkSession, raw_sales: DataFrame, dumps: DataFrame, profiles: DataFrame, root: str) -> None:
    """Store the raw tables in partitions, and the silver and gold tables made from them."""
    part = F.pmod(F.xxhash64(F.lower("email")), F.lit(PROFILE_PARTS)).cast("string")
    for table, df in (("raw_sales", raw_sales), ("customer_dumps", dumps),
                      ("user_profiles", profiles.withColumn("email_part", part))):
        folder, col, schema = BRONZE[table]
        writers.write_partitioned(df.select(*schema.fieldNames()), f"{root}/{folder}", col)
    layers.run_layers(spark, *(_read(spark, root, t) for t in BRONZE), root)


def _flag(df: DataFrame, value: Column, keys: DataFrame) -> DataFrame:
    """Mark the rows whose ``value`` is one of ``keys`` (one column of distinct values); earlier marks stay."""
    found = keys.select(F.col(keys.columns[0]).alias("_key"), F.lit(True).alias("_found"))
    marked = df.withColumn("_value", value).join(found, F.col("_value") == F.col("_key"), "left")
    earlier = F.col(_HIT) if _HIT in df.columns else F.lit(False)
    return marked.withColumn(_HIT, earlier | F.col("_found").isNotNull()).drop("_value", "_key", "_found")


def _rewrite(marked: DataFrame, path: str, part: str, changes: dict[str, Column] | None = None) -> tuple[int, int]:
    """Drop the marked rows of a stored table, or change them; how many there were, and all rows before.

    Only partitions with marked rows are written.  One count for each
    partition passes through the Spark driver.
    """
    counts = marked.groupBy(part).agg(F.count_if(F.col(_HIT)), F.count(F.lit(1))).collect()
    touched = [value for value, hits, _ in counts if hits]
    if touched:
        chosen = marked.where(F.col(part).isin([v for v in touched if v is not None])
                              | (F.col(part).isNull() if None in touched else F.lit(False)))
        if changes:
            new = chosen.withColumns({c: F.when(F.col(_HIT), v).otherwise(F.col(c)) for c, v in changes.items()})
        else:
            new = chosen.where(~F.col(_HIT))
        new = new.drop(_HIT)
        writers.overwrite_partitions(new, path, part)
        for value, hits, rows in counts:
            if not changes and hits == rows:
                writers.empty_partition(marked.sparkSession, path, part, value, new.schema)
    return sum(hits for _, hits, _ in counts), sum(rows for *_, rows in counts)


def forget_people(spark: SparkSession, root: str, emails: DataFrame) -> DataFrame:
    """Erase the people with these emails from the tables that :func:`store_layers` stored at ``root``.

    ``emails`` has one column; letter case and repeats don't matter, nulls match
    nobody.  Profiles with a requested email go, and so do customer lines with
    a requested email or with an id that ever stood beside one.  Sales of
    those ids stay without the id.  Returns one row for each raw table:
    ``table_name, rows_removed, rows_anonymised, rows_kept``; a second run with
    the same requests removes and anonymises nothing.
    """
    root = root.rstrip("/")
    people = emails.select(F.lower(emails.columns[0]).alias("email")).where("email IS NOT NULL").distinct()
    customers = _read(spark, root, "customer_dumps")
    ids = (customers.join(people.withColumnRenamed("email", "_email"), F.lower("Email") == F.col("_email"), "left_semi")
           .select(strict_bigint("Id", False).alias("id")).where("id IS NOT NULL").distinct())

    sales = _flag(_read(spark, root, "raw_sales"), strict_bigint("CustomerId", False), ids)
    hidden, all_sales = _rewrite(sales, f"{root}/bronze/sales", "ds", {"CustomerId": F.lit(None).cast("string")})
    silver = read_partitioned(spark, f"{root}/silver/sales", schemas.SILVER_SALES)
    _rewrite(_flag(silver, F.col("client_id"), ids), f"{root}/silver/sales", "purchase_date",
             {"client_id": F.lit(None).cast("long")})

    profiles = _flag(_read(spark, root, "user_profiles"), F.lower("email"), people)
    gone_profiles, all_profiles = _rewrite(profiles, f"{root}/bronze/user_profiles", "email_part")

    # Lines known by their id alone go first, then those that link an email to an id.
    by_email = _flag(customers, F.lower("Email"), people).withColumnRenamed(_HIT, "_by_email")
    id_alone = _flag(by_email, strict_bigint("Id", False), ids).withColumn(_HIT, F.col(_HIT) & ~F.col("_by_email"))
    gone_alone, all_customers = _rewrite(id_alone.drop("_by_email"), f"{root}/bronze/customers", "dump_dir")
    linking = _flag(_read(spark, root, "customer_dumps"), F.lower("Email"), people)
    gone_linking, _ = _rewrite(linking, f"{root}/bronze/customers", "dump_dir")

    dumps, kept_profiles = _read(spark, root, "customer_dumps"), _read(spark, root, "user_profiles")
    layers.write_people(spark, dumps, kept_profiles, root)
    gone_customers = gone_alone + gone_linking
    return spark.createDataFrame(
        [("raw_sales", 0, hidden, all_sales), ("customer_dumps", gone_customers, 0, all_customers - gone_customers),
         ("user_profiles", gone_profiles, 0, all_profiles - gone_profiles)],
        "table_name string, rows_removed long, rows_anonymised long, rows_kept long")
