"""Raw -> bronze -> silver -> gold flow of the retail shop, and its questions.

Bronze keeps the landed text; silver is typed and renamed; gold joins the
shop's customers to the profile feed.  The flagship question counts TV sales
per buyer state for an age band.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.cleaning import (
    clean_price, parse_dirty_date, split_full_name, strict_bigint,
)
from tillframe.functions.dates import age_years
from tillframe.sources import writers


def silver_sales(raw: DataFrame, strict: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Typed sales: ``client_id, purchase_date, product_name, price``, and the columns ``keep`` as they are.

    One row per raw line; nothing is dropped or de-duplicated.
    """
    return raw.select(
        strict_bigint("CustomerId", strict).alias("client_id"),
        parse_dirty_date("PurchaseDate", strict).alias("purchase_date"),
        F.col("Product").alias("product_name"),
        clean_price("Price", strict).alias("price"),
        *(keep or []),
    )


def parse_dump_date(dump_dir: F.Column) -> F.Column:
    """Date of a dump folder named year-month-day, padded or not; NULL otherwise."""
    shaped = dump_dir.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(shaped, F.try_to_date(dump_dir, "yyyy-M-d"))


def newest_dump(dumps: DataFrame, dir_col: str = "dump_dir") -> DataFrame:
    """Rows of the newest cumulative dump, chosen by date, not by folder text.

    Folder names that are not dates are ignored; when no folder is a date the
    job fails.  The newest date is a one-row aggregate broadcast to the scan,
    so no value passes through the Spark driver.
    """
    dated = dumps.withColumn("_dump_date", parse_dump_date(F.col(dir_col)))
    newest = dated.agg(F.max("_dump_date").alias("_newest")).select(
        F.coalesce(F.col("_newest"),
                   F.raise_error(F.lit("no dump folder is named by a date")).cast("date"))
        .alias("_newest"))
    return (dated.join(F.broadcast(newest), F.col("_dump_date") == F.col("_newest"))
            .drop("_dump_date", "_newest"))


def silver_customers(dumps: DataFrame, strict: bool = True) -> DataFrame:
    """Typed customers of the newest dump, repeated lines kept."""
    return newest_dump(dumps).select(
        strict_bigint("Id", strict).alias("client_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("Email").alias("email"),
        parse_dirty_date("RegistrationDate", strict).alias("registration_date"),
        F.col("State").alias("state"),
    )


CUSTOMER_FIELDS = ["Id", "FirstName", "LastName", "Email", "RegistrationDate", "State"]


def customer_history(dumps: DataFrame) -> DataFrame:
    """Every version of a customer's data with ``valid_from`` and ``valid_to``.

    A version holds from the first dump that has it to the first that has it
    no more (NULL while the newest dump has it).  One that vanishes and
    returns has a row for each time.
    """
    lines = (dumps.select(*CUSTOMER_FIELDS, parse_dump_date(F.col("dump_dir")).alias("_day"))
             .where("_day IS NOT NULL").distinct())
    # One row per dump, so this window stays small.
    by_day = Window.orderBy("_day")
    days = lines.select("_day").distinct().select(
        "_day", F.lead("_day").over(by_day).alias("_next"), F.row_number().over(by_day).alias("_dump"))
    since = F.col("_dump") - F.row_number().over(Window.partitionBy(*CUSTOMER_FIELDS).orderBy("_dump"))
    return (lines.join(days, "_day").withColumn("_run", since).groupBy(*CUSTOMER_FIELDS, "_run")
            .agg(F.min("_day").alias("valid_from"), F.max_by("_next", "_dump").alias("valid_to")).drop("_run"))


def silver_user_profiles(profiles: DataFrame, strict: bool = True) -> DataFrame:
    """Profiles with the full name split into first and last name."""
    first, last = split_full_name("full_name", strict)
    birth = F.col("birth_date")
    parsed = F.when(birth.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                    F.try_to_date(birth, "yyyy-MM-dd"))
    if strict:
        parsed = F.when(birth.isNotNull() & parsed.isNull(),
                        F.raise_error(F.concat(F.lit("not a valid birth date: "), birth))
                        ).otherwise(parsed)
    return profiles.select(
        "email",
        first.alias("first_name"),
        last.alias("last_name"),
        "phone_number",
        parsed.cast("date").alias("birth_date"),
        "state",
    )


GOLD_COLUMNS = ["client_id", "email", "registration_date", "first_name", "last_name",
                "birth_date", "state", "phone_number"]


def gold_user_profiles(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers matched to profiles on exact email; unmatched customers drop out.

    Id, email and registration date come from the customer; names, birth date,
    state and phone from the profile.  Repeated rows on either side multiply.
    """
    c = customers.select("client_id", "email", "registration_date")
    p = profiles.select("email", "first_name", "last_name", "birth_date", "state",
                        "phone_number")
    return c.join(p, on="email", how="inner").select(*GOLD_COLUMNS)


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (F.trim(c) == "")


def gold_profiles_filled(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every customer kept; blank names and state filled from the profile."""
    c = customers.alias("c")
    p = profiles.alias("p")
    joined = c.join(p, F.col("c.email") == F.col("p.email"), "left")

    def fill(name: str) -> F.Column:
        return F.when(_blank(F.col(f"c.{name}")), F.col(f"p.{name}")).otherwise(
            F.col(f"c.{name}")).alias(name)

    return joined.select(
        F.col("c.client_id").alias("client_id"),
        F.col("c.email").alias("email"),
        F.col("c.registration_date").alias("registration_date"),
        fill("first_name"), fill("last_name"), fill("state"),
        F.col("p.phone_number").alias("phone_number"),
        F.col("p.birth_date").alias("birth_date"),
    )


def _as_date(value: str | dt.date) -> F.Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def buyer_sales_counts(sales: DataFrame, gold: DataFrame, first_day, last_day,
                       as_of, keys: list[str], min_age: int | None = None,
                       max_age: int | None = None, product: str | None = None) -> DataFrame:
    """Count (sale, buyer) pairs per ``keys`` over gold buyers.

    Sales are counted per client (and product) before the join, so a client
    with a large share of all sales becomes one row and cannot skew the join.
    ``keys`` may name ``state``, ``product_name`` and ``age``.
    """
    s = sales.filter(F.col("purchase_date").between(_as_date(first_day), _as_date(last_day)))
    if product is not None:
        s = s.filter(F.col("product_name") == F.lit(product))
    sale_keys = ["client_id"] + (["product_name"] if "product_name" in keys else [])
    per_client = (s.filter(F.col("client_id").isNotNull())
                  .groupBy(*sale_keys).agg(F.count(F.lit(1)).alias("_sales")))
    buyers = gold.select("client_id", "state",
                         age_years(F.col("birth_date"), _as_date(as_of)).cast("int").alias("age"))
    if min_age is not None:
        buyers = buyers.filter(F.col("age") >= min_age)
    if max_age is not None:
        buyers = buyers.filter(F.col("age") <= max_age)
    return (per_client.join(buyers, "client_id")
            .groupBy(*keys).agg(F.sum("_sales").cast("bigint").alias("sales_count")))


def sales_by_state(sales: DataFrame, gold: DataFrame, product: str = "TV",
                   first_day="2022-09-01", last_day="2022-09-11",
                   min_age: int = 20, max_age: int = 30,
                   as_of="2022-12-31") -> DataFrame:
    """``state, sales_count`` of one product's sales in a date range for an age band."""
    return buyer_sales_counts(sales, gold, first_day, last_day, as_of, ["state"],
                              min_age, max_age, product)


def top_rows_by(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the column's maximum; ties all stay.

    The maximum is a one-row aggregate, broadcast to the rows.
    """
    best = df.agg(F.max(col).alias("_best"))
    return (df.join(F.broadcast(best), F.col(col) == F.col("_best"))
            .drop("_best"))


def top_state(sales: DataFrame, gold: DataFrame, **params) -> DataFrame:
    """The state (or tied states) with the most sales for the flagship question."""
    return top_rows_by(sales_by_state(sales, gold, **params), "sales_count")


def state_product_age_sales(sales: DataFrame, gold: DataFrame,
                            first_day="2022-09-01", last_day="2022-09-30",
                            as_of="2022-12-31") -> DataFrame:
    """Sale counts per buyer state, product and age, for every product and age."""
    return buyer_sales_counts(sales, gold, first_day, last_day, as_of,
                              ["state", "product_name", "age"]).select(
        "state", "product_name", "age", "sales_count")


def daily_product_sales(sales: DataFrame) -> DataFrame:
    """Gold daily summary: per purchase date and product, sales, revenue and distinct buyers.

    Distinct buyers are counted from (date, product, client) groups first, so
    a client with many lines on one day is a single row before the count.
    """
    per_buyer = sales.groupBy("purchase_date", "product_name", "client_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_revenue"))
    return per_buyer.groupBy("purchase_date", "product_name").agg(
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum("_revenue").alias("revenue"),
        F.count("client_id").alias("buyers"))


def late_arrivals(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Per landing day, how many lines landed after their purchase day and by how much.

    A line is late when its parsed purchase date lies before the day it
    landed.  Lines with no readable date count as lines but never as late.
    """
    dated = raw.select("ds", parse_dirty_date("PurchaseDate", strict).alias("_d"))
    lag = F.datediff(F.to_date("ds"), F.col("_d"))
    return dated.groupBy("ds").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > 0).alias("late_lines"),
        F.max(F.when(lag > 0, lag)).alias("max_days_late"))


def write_silver_sales(raw: DataFrame, path: str, strict: bool = True) -> None:
    """Clean raw sales and replace the silver table, partitioned by purchase date.

    A bad date, id or price fails the run without touching a stored table:
    a new table is only published when its write succeeds, and an existing
    one is replaced only after every row was checked.
    """
    silver = silver_sales(raw, strict)
    if strict:
        writers.checked_write(silver, lambda df: writers.write_partitioned(df, path, "purchase_date"), path)
    else:
        writers.write_partitioned(silver, path, "purchase_date")


def write_replacing(df: DataFrame, path: str, strict: bool = True) -> None:
    """Check every row of ``df``, then replace the table at ``path`` with it."""
    if strict:
        writers.checked_write(df, lambda checked: writers.replace_table(checked, path), path)
    else:
        writers.replace_table(df, path)


def run_layers(spark, raw_sales: DataFrame, dumps: DataFrame, profiles: DataFrame,
               out_root: str, strict: bool = True) -> DataFrame:
    """Run the whole layered flow and return the stored gold table.

    Silver sales, customers and profiles are written first; enrichment starts
    only after customers and profiles succeeded, so a failure earlier leaves
    the gold table as it was.  Every write replaces its table, so a rerun gives
    the same tables.
    """
    root = out_root.rstrip("/")
    write_silver_sales(raw_sales, f"{root}/silver/sales", strict)
    return write_people(spark, dumps, profiles, root, strict)


def write_people(spark, dumps: DataFrame, profiles: DataFrame, root: str, strict: bool = True) -> DataFrame:
    """Replace the silver customers and profiles and the gold table made from them; return the latter."""
    write_replacing(silver_customers(dumps, strict), f"{root}/silver/customers", strict)
    write_replacing(silver_user_profiles(profiles, strict), f"{root}/silver/user_profiles", strict)
    customers = spark.read.parquet(f"{root}/silver/customers")
    stored_profiles = spark.read.parquet(f"{root}/silver/user_profiles")
    writers.replace_table(gold_user_profiles(customers, stored_profiles),
                          f"{root}/gold/user_profiles_enriched")
    return spark.read.parquet(f"{root}/gold/user_profiles_enriched")
