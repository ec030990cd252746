"""Data-quality and maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.operators import maintenance, quality
from tillframe.plans.layers import newest_dump
from tillframe.sources import writers
from tillframe.sources.tables import read_table
from tillframe.storage import new_run_dir

PURGE_CUTOFF = "2022-01-01"
# Films released before this year are candidates for deletion.
OLD_FILM_YEAR = 1970
PURCHASE_COLUMNS = ["client", "purchase_date", "product", "price"]


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every declared rule of the rental tables."""
    tables = {t: read_table(spark, data_dir, t) for t in quality.RENTAL_NOT_NULL}
    return quality.constraint_report(tables)


def film_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose rating or release year is outside the allowed values."""
    return quality.film_domain_violations(read_table(spark, data_dir, "film"))


def purchase_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows missing a field a purchase record requires."""
    return quality.missing_fields(read_table(spark, data_dir, "purchases"), PURCHASE_COLUMNS)


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on more than one line of the newest dump."""
    return quality.repeated_values(newest_dump(read_table(spark, data_dir, "customer_dumps")), "Id")


def films_still_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete old films from a stored film table, save those that other tables refer to; return these."""
    root = new_run_dir(spark, "films_still_referenced")
    film = read_table(spark, data_dir, "film")
    doomed = film.filter(F.col("release_year") < OLD_FILM_YEAR)
    maintenance.references(doomed, "film_id", {
        "in_inventory": read_table(spark, data_dir, "inventory"),
        "in_film_actor": read_table(spark, data_dir, "film_actor"),
        "in_film_category": read_table(spark, data_dir, "film_category"),
    }).write.parquet(f"{root}/blocked")
    blocked = spark.read.parquet(f"{root}/blocked")
    maintenance.delete_free(film, doomed, "film_id", blocked).write.parquet(f"{root}/film")
    return blocked


def purge_old_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales table, delete sales before the cutoff, and read the table back."""
    root = new_run_dir(spark, "purge_old_sales")
    table = f"sales_{root.rsplit('-', 1)[-1]}"
    purchases = read_table(spark, data_dir, "purchases")
    writers.publish_table(spark, purchases, f"{root}/loaded", table)
    kept = maintenance.purge_before(spark.table(table), "purchase_date", PURGE_CUTOFF)
    writers.publish_table(spark, kept, f"{root}/purged", table)
    # The version written above still holds the deleted rows: empty it.
    writers.replace_table(purchases.limit(0), f"{root}/loaded")
    return spark.table(table)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), compared with the jobs by the tests.

def _constraint_report_sql() -> str:
    parts = []
    for table, cols in quality.RENTAL_NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null({c})' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}")
    for d in quality.RENTAL_DOMAINS:
        if d.values is not None:
            bad = f"{d.column} NOT IN ({', '.join(repr(v) for v in d.values)})"
        else:
            bad = f"{d.column} NOT BETWEEN {d.low} AND {d.high}"
        parts.append(f"SELECT '{d.table}', 'domain({d.column})', "
                     f"count(*) FILTER (WHERE {d.column} IS NOT NULL AND {bad}) FROM {d.table}")
    keys = [("primary_key", t, k) for t, k in quality.RENTAL_PRIMARY_KEYS.items()]
    keys += [("unique", t, k) for t, ks in quality.RENTAL_UNIQUE_KEYS.items() for k in ks]
    for kind, table, key in keys:
        cols = ", ".join(key)
        not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(f"SELECT '{table}', '{kind}({','.join(key)})', coalesce(sum(n), 0) FROM "
                     f"(SELECT count(*) AS n FROM {table} WHERE {not_null} GROUP BY {cols} HAVING count(*) > 1)")
    for fk in quality.RENTAL_FOREIGN_KEYS:
        parts.append(f"SELECT '{fk.table}', 'foreign_key({fk.column})', count(*) FROM {fk.table} c "
                     f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_REPORT_SQL = _constraint_report_sql()

FILM_DOMAIN_VIOLATIONS_SQL = """
SELECT film_id, 'rating' AS rule FROM film
WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION ALL
SELECT film_id, 'release_year' FROM film WHERE release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155
"""

PURCHASE_RECORD_VIOLATIONS_SQL = """
SELECT *, list_filter([CASE WHEN client IS NULL THEN 'client' END,
                       CASE WHEN purchase_date IS NULL THEN 'purchase_date' END,
                       CASE WHEN product IS NULL THEN 'product' END,
                       CASE WHEN price IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS missing
FROM purchases WHERE client IS NULL OR purchase_date IS NULL OR product IS NULL OR price IS NULL
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(dump_dir, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN make_date(CAST(split_part(dump_dir, '-', 1) AS INTEGER),
                                CAST(split_part(dump_dir, '-', 2) AS INTEGER),
                                CAST(split_part(dump_dir, '-', 3) AS INTEGER)) END AS dump_date
  FROM customer_dumps)
SELECT Id, count(*) AS copies FROM dated
WHERE dump_date = (SELECT max(dump_date) FROM dated) AND Id IS NOT NULL
GROUP BY Id HAVING count(*) > 1
"""

FILMS_STILL_REFERENCED_SQL = """
SELECT * FROM (
  SELECT film_id,
         EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id) AS in_inventory,
         EXISTS (SELECT 1 FROM film_actor a WHERE a.film_id = f.film_id) AS in_film_actor,
         EXISTS (SELECT 1 FROM film_category c WHERE c.film_id = f.film_id) AS in_film_category
  FROM film f WHERE release_year < 1970)
WHERE in_inventory OR in_film_actor OR in_film_category
"""

PURGE_OLD_SALES_SQL = f"""
SELECT * FROM purchases WHERE purchase_date IS NULL OR purchase_date >= DATE '{PURGE_CUTOFF}'
"""
