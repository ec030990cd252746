"""The film-rental reporting warehouse: dimension tables around one fact row per rental."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.dates import utc_date


def customer_dimension(rental_customer: DataFrame, address: DataFrame) -> DataFrame:
    """Customers with the city and country they live in."""
    places = address.select("address_id", "city", "country")
    return rental_customer.join(places, "address_id", "left").select(
        "customer_id", "first_name", "last_name", "city", F.col("country").alias("customer_country"))


def store_dimension(store: DataFrame, address: DataFrame, staff: DataFrame) -> DataFrame:
    """Stores, named by city and country, with their manager's full name."""
    places = address.select("address_id", F.concat("city", F.lit(","), "country").alias("store"))
    managers = staff.select(F.col("staff_id").alias("manager_staff_id"),
                            F.concat("first_name", F.lit(" "), "last_name").alias("manager"))
    return (store.join(places, "address_id", "left").join(managers, "manager_staff_id", "left")
            .select("store_id", "store", "manager"))


def day_dimension(rental: DataFrame) -> DataFrame:
    """Every calendar day from the first rental to the last rental or return."""
    bounds = rental.agg(F.min(utc_date("rental_date")).alias("first"),
                        F.greatest(F.max(utc_date("rental_date")), F.max(utc_date("return_date"))).alias("last"))
    return (bounds.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
            .select("day", F.year("day").alias("year"), F.month("day").alias("month"),
                    F.weekday("day").alias("weekday")))


def rental_facts(rental: DataFrame, payment: DataFrame, inventory: DataFrame,
                 customers: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per rental with its days, copy, places, people and the money paid for it.

    ``customers`` and ``stores`` are the dimension tables.  A rental stays when a
    row on the way is missing; the columns that need that row are NULL.
    """
    paid = payment.groupBy("rental_id").agg(F.sum("amount").cast("decimal(18,2)").alias("_paid"))
    return (rental.join(paid, "rental_id", "left")
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "left")
            .join(customers.select("customer_id", "customer_country"), "customer_id", "left")
            .join(stores, "store_id", "left")
            .select("rental_id", utc_date("rental_date").alias("rental_day"), utc_date("return_date").alias("return_day"),
                    "customer_id", "customer_country", "film_id", F.col("store_id").cast("int").alias("store_id"),
                    "store", "manager", "staff_id",
                    F.coalesce("_paid", F.lit(0)).cast("decimal(18,2)").alias("amount_paid")))


def write_warehouse(tables: dict[str, DataFrame], root: str) -> str:
    """Write the dimension tables, the facts and the payments without a rental below ``root``.

    ``tables`` holds the rental database by table name.  Returns the folder of the facts.
    """
    spark = tables["rental"].sparkSession
    dimensions = {
        "films": tables["film"].select("film_id", "title", "release_year", "length", "rating"),
        "customers": customer_dimension(tables["rental_customer"], tables["address"]),
        "stores": store_dimension(tables["store"], tables["address"], tables["staff"]),
        "staff": tables["staff"].select("staff_id", "first_name", "last_name", "store_id", "active"),
        "days": day_dimension(tables["rental"]),
    }
    for name, rows in dimensions.items():
        rows.write.parquet(f"{root}/{name}")
    facts = rental_facts(tables["rental"], tables["payment"], tables["inventory"],
                         spark.read.parquet(f"{root}/customers"), spark.read.parquet(f"{root}/stores"))
    facts.write.parquet(f"{root}/rentals")
    tables["payment"].join(tables["rental"], "rental_id", "left_anti").write.parquet(f"{root}/payments_without_rental")
    return f"{root}/rentals"
