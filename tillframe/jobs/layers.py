"""Jobs of the retail shop's layered flow and its business questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillframe import schemas
from tillframe.plans import layers
from tillframe.sources.tables import read_table
from tillframe.storage import new_run_dir

# Parameters of the shop's business question: TV buyers aged 20 to 30 in the
# first days of September 2022, ages counted at the end of 2022.
QUESTION = dict(product="TV", first_day="2022-09-01", last_day="2022-09-11",
                min_age=20, max_age=30, as_of="2022-12-31")


def _silver_inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "raw_sales"),
            read_table(spark, data_dir, "customer_dumps"),
            read_table(spark, data_dir, "user_profiles"))


def _read_silver_sales(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(schemas.SILVER_SALES).parquet(path)
            .select(*schemas.SILVER_SALES.fieldNames()))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw sales line into typed silver sales, stored by purchase date."""
    path = new_run_dir(spark, "silver_sales")
    layers.write_silver_sales(read_table(spark, data_dir, "raw_sales"), path)
    return _read_silver_sales(spark, path)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the newest cumulative customer dump and store it as silver customers."""
    path = new_run_dir(spark, "silver_customers")
    layers.write_replacing(layers.silver_customers(read_table(spark, data_dir, "customer_dumps")), path)
    return spark.read.parquet(path)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the daily customer dumps into a stored history of every customer's data."""
    path = new_run_dir(spark, "customer_history")
    layers.write_replacing(layers.customer_history(read_table(spark, data_dir, "customer_dumps")), path)
    return spark.read.parquet(path)


def silver_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split profile names and store the profiles as silver."""
    path = new_run_dir(spark, "silver_user_profiles")
    layers.write_replacing(layers.silver_user_profiles(read_table(spark, data_dir, "user_profiles")), path)
    return spark.read.parquet(path)


def _silver_frames(spark: SparkSession, data_dir: str):
    raw, dumps, profiles = _silver_inputs(spark, data_dir)
    return (layers.silver_sales(raw), layers.silver_customers(dumps),
            layers.silver_user_profiles(profiles))


def gold_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich silver customers with matching profiles and store the gold table."""
    _, customers, profiles = _silver_frames(spark, data_dir)
    path = new_run_dir(spark, "gold_user_profiles") + "/user_profiles_enriched"
    layers.write_replacing(layers.gold_user_profiles(customers, profiles), path)
    return spark.read.parquet(path)


def gold_profiles_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every customer and fill blank names and state from the profile."""
    _, customers, profiles = _silver_frames(spark, data_dir)
    path = new_run_dir(spark, "gold_profiles_filled") + "/user_profiles_filled"
    layers.write_replacing(layers.gold_profiles_filled(customers, profiles), path)
    return spark.read.parquet(path)


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw sales, customer dumps and profiles through silver to gold."""
    raw, dumps, profiles = _silver_inputs(spark, data_dir)
    return layers.run_layers(spark, raw, dumps, profiles, new_run_dir(spark, "raw_to_gold"))


def _question_inputs(spark: SparkSession, data_dir: str):
    sales, customers, profiles = _silver_frames(spark, data_dir)
    return sales, layers.gold_user_profiles(customers, profiles)


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """TV sales of early September 2022 to buyers aged 20 to 30, per buyer state."""
    sales, gold = _question_inputs(spark, data_dir)
    return layers.sales_by_state(sales, gold, **QUESTION)


def top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state (ties kept) with the most such TV sales."""
    sales, gold = _question_inputs(spark, data_dir)
    return layers.top_state(sales, gold, **QUESTION)


def state_product_age_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """September 2022 sale counts per buyer state, product and age."""
    sales, gold = _question_inputs(spark, data_dir)
    return layers.state_product_age_sales(sales, gold, "2022-09-01", "2022-09-30", "2022-12-31")


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily summary of silver sales per purchase date and product."""
    return layers.daily_product_sales(layers.silver_sales(read_table(spark, data_dir, "raw_sales")))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, the sales lines that arrived after their purchase day."""
    return layers.late_arrivals(read_table(spark, data_dir, "raw_sales"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the same tables, registered as views; the tests compare.

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _dirty_date_sql(col: str) -> str:
    def part(sep: str, i: int) -> str:
        return f"CAST(split_part({col}, '{sep}', {i}) AS INTEGER)"
    return f"""CASE
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[A-Za-z]{{3}}-[0-9]{{1,2}}')
        THEN make_date({part('-', 1)}, list_position({_MONTHS}, lower(split_part({col}, '-', 2))), {part('-', 3)})
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        THEN make_date({part('-', 1)}, {part('-', 2)}, {part('-', 3)})
      WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
        THEN make_date({part('/', 1)}, {part('/', 2)}, {part('/', 3)})
    END"""


SILVER_SALES_SQL = f"""
SELECT CAST(CustomerId AS BIGINT) AS client_id,
       {_dirty_date_sql('PurchaseDate')} AS purchase_date,
       Product AS product_name,
       CAST(regexp_replace(Price, '[^0-9.]', '', 'g') AS DOUBLE) AS price
FROM raw_sales
"""

SILVER_CUSTOMERS_SQL = f"""
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(dump_dir, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                 THEN make_date(CAST(split_part(dump_dir, '-', 1) AS INTEGER),
                                CAST(split_part(dump_dir, '-', 2) AS INTEGER),
                                CAST(split_part(dump_dir, '-', 3) AS INTEGER)) END AS dump_date
  FROM customer_dumps)
SELECT CAST(Id AS BIGINT) AS client_id, FirstName AS first_name, LastName AS last_name,
       Email AS email, {_dirty_date_sql('RegistrationDate')} AS registration_date, State AS state
FROM dated WHERE dump_date = (SELECT max(dump_date) FROM dated)
"""

CUSTOMER_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT Id, FirstName, LastName, Email, RegistrationDate, State,
         make_date(CAST(split_part(dump_dir, '-', 1) AS INTEGER), CAST(split_part(dump_dir, '-', 2) AS INTEGER),
                   CAST(split_part(dump_dir, '-', 3) AS INTEGER)) AS day
  FROM customer_dumps WHERE regexp_full_match(dump_dir, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')),
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day, row_number() OVER (ORDER BY day) AS k
         FROM (SELECT DISTINCT day FROM d)),
runs AS (SELECT d.*, k, k - row_number() OVER (PARTITION BY Id, FirstName, LastName, Email, RegistrationDate, State
                                              ORDER BY k) AS run FROM d JOIN days USING (day)),
v AS (SELECT Id, FirstName, LastName, Email, RegistrationDate, State, run, min(day) AS valid_from, max(k) AS last
      FROM runs GROUP BY ALL)
SELECT Id, FirstName, LastName, Email, RegistrationDate, State, valid_from, next_day AS valid_to
FROM v JOIN days ON days.k = v.last
"""

SILVER_USER_PROFILES_SQL = """
SELECT email, split_part(full_name, ' ', 1) AS first_name, split_part(full_name, ' ', 2) AS last_name,
       phone_number, CAST(birth_date AS DATE) AS birth_date, state
FROM user_profiles
"""

GOLD_USER_PROFILES_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}), p AS ({SILVER_USER_PROFILES_SQL})
SELECT c.client_id, c.email, c.registration_date, p.first_name, p.last_name, p.birth_date,
       p.state, p.phone_number
FROM c JOIN p ON c.email = p.email
"""

RAW_TO_GOLD_SQL = GOLD_USER_PROFILES_SQL

GOLD_PROFILES_FILLED_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}), p AS ({SILVER_USER_PROFILES_SQL})
SELECT c.client_id, c.email, c.registration_date,
       CASE WHEN c.first_name IS NULL OR trim(c.first_name) = '' THEN p.first_name ELSE c.first_name END AS first_name,
       CASE WHEN c.last_name IS NULL OR trim(c.last_name) = '' THEN p.last_name ELSE c.last_name END AS last_name,
       CASE WHEN c.state IS NULL OR trim(c.state) = '' THEN p.state ELSE c.state END AS state,
       p.phone_number, p.birth_date
FROM c LEFT JOIN p ON c.email = p.email
"""

SALES_BY_STATE_SQL = f"""
WITH s AS ({SILVER_SALES_SQL}), g AS ({GOLD_USER_PROFILES_SQL})
SELECT g.state, count(*) AS sales_count
FROM s JOIN g ON s.client_id = g.client_id
WHERE s.product_name = 'TV' AND s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-11'
  AND 2022 - year(g.birth_date) BETWEEN 20 AND 30
GROUP BY g.state
"""

TOP_STATE_SQL = f"""
WITH r AS ({SALES_BY_STATE_SQL})
SELECT state, sales_count FROM r WHERE sales_count = (SELECT max(sales_count) FROM r)
"""

STATE_PRODUCT_AGE_SALES_SQL = f"""
WITH s AS ({SILVER_SALES_SQL}), g AS ({GOLD_USER_PROFILES_SQL})
SELECT g.state, s.product_name, CAST(2022 - year(g.birth_date) AS INTEGER) AS age, count(*) AS sales_count
FROM s JOIN g ON s.client_id = g.client_id
WHERE s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-30'
GROUP BY ALL
"""

DAILY_PRODUCT_SALES_SQL = f"""
WITH s AS ({SILVER_SALES_SQL})
SELECT purchase_date, product_name, count(*) AS sales_count, sum(price) AS revenue,
       count(DISTINCT client_id) AS buyers
FROM s GROUP BY purchase_date, product_name
"""

LATE_ARRIVALS_SQL = f"""
WITH s AS (SELECT ds, {_dirty_date_sql('PurchaseDate')} AS d FROM raw_sales)
SELECT ds, count(*) AS lines,
       count(*) FILTER (WHERE CAST(ds AS DATE) - d > 0) AS late_lines,
       CAST(max(CASE WHEN CAST(ds AS DATE) - d > 0 THEN CAST(ds AS DATE) - d END) AS INTEGER) AS max_days_late
FROM s GROUP BY ds
"""
