"""Jobs over the film-rental tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.operators import rental as ops
from tillframe.operators.recommend import recommend_films
from tillframe.plans import warehouse
from tillframe.sources import writers
from tillframe.sources.tables import read_table
from tillframe.storage import new_run_dir

# Parameters of the standing reports.
LATE_RENTALS_AS_OF = "2022-09-01"
BALANCE_AS_OF = "2022-07-01 00:00:00"
REWARDS = dict(min_count=7, min_amount="20.00", as_of="2022-08-15")
RECOMMEND_AS_OF = "2022-08-01 00:00:00"
FEATURED_CATEGORY = "Children"
STOCK_DAYS = ("2022-01-01", "2022-08-31")


class _Tables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._dir, name)


def rental_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reporting warehouse and return its facts, one row per rental."""
    names = ["film", "inventory", "rental", "payment", "rental_customer", "address", "store", "staff"]
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return spark.read.parquet(warehouse.write_warehouse(tables, new_run_dir(spark, "rental_warehouse")))


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for every customer that they have not rented yet."""
    t = _Tables(spark, data_dir)
    return recommend_films(t.rental, t.inventory, RECOMMEND_AS_OF)


def films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of films in each category, largest first."""
    t = _Tables(spark, data_dir)
    return ops.films_per_category(t.film_category, t.category)


def top_actors_by_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten actors whose films were rented most."""
    t = _Tables(spark, data_dir)
    return ops.top_actors_by_rentals(t.rental, t.inventory, t.film_actor, t.actor)


def top_actor_films_by_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten actor-and-film pairs whose film was rented most."""
    t = _Tables(spark, data_dir)
    return ops.top_actor_films_by_rentals(t.rental, t.inventory, t.film_actor, t.actor)


def top_category_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category with the largest payment total."""
    t = _Tables(spark, data_dir)
    return ops.top_category_by_revenue(t.payment, t.rental, t.inventory, t.film_category, t.category)


def films_not_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with no copy in inventory."""
    t = _Tables(spark, data_dir)
    return ops.films_not_in_inventory(t.film, t.inventory)


def top_actors_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three actors in the most Children films."""
    t = _Tables(spark, data_dir)
    return ops.top_actors_in_category(t.actor, t.film_actor, t.film_category, t.category,
                                      FEATURED_CATEGORY)


def late_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five open rentals by title begun before the report day."""
    t = _Tables(spark, data_dir)
    return ops.late_rentals(t.rental, t.inventory, t.film, LATE_RENTALS_AS_OF)


def actor_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, their films listed by category."""
    t = _Tables(spark, data_dir)
    return ops.actor_info(t.actor, t.film_actor, t.film_category, t.category, t.film)


def film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film catalogue with cast, one row per film and category."""
    t = _Tables(spark, data_dir)
    return ops.film_list(t.film, t.film_category, t.category, t.film_actor, t.actor)


def film_list_capitalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film catalogue with re-cased cast names."""
    t = _Tables(spark, data_dir)
    return ops.film_list(t.film, t.film_category, t.category, t.film_actor, t.actor, capitalized=True)


def sales_by_film_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment money per film category, largest first."""
    t = _Tables(spark, data_dir)
    return ops.sales_by_film_category(t.payment, t.rental, t.inventory, t.film, t.film_category, t.category)


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment money per film category and month."""
    t = _Tables(spark, data_dir)
    return ops.category_revenue_by_month(t.payment, t.rental, t.inventory, t.film, t.film_category,
                                         t.category)


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment money per store owning the rented copy."""
    t = _Tables(spark, data_dir)
    return ops.sales_by_store(t.payment, t.rental, t.inventory)


def refresh_rental_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored per-category sales summary and read it back."""
    t = _Tables(spark, data_dir)
    summary = ops.sales_by_film_category(t.payment, t.rental, t.inventory, t.film, t.film_category,
                                         t.category)
    table = writers.publish_table(spark, summary, new_run_dir(spark, "rental_by_category"),
                                  "rental_by_category", unique_key=["category"])
    return spark.table(table)


def inventory_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each copy is in the store now."""
    t = _Tables(spark, data_dir)
    return ops.inventory_in_stock(t.inventory, t.rental)


def inventory_held_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer holding each copy, if any."""
    t = _Tables(spark, data_dir)
    return ops.inventory_held_by_customer(t.inventory, t.rental)


def film_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies available now, by film and store."""
    t = _Tables(spark, data_dir)
    return ops.film_in_stock(t.inventory, t.rental)


def film_not_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies rented out now, by film and store."""
    t = _Tables(spark, data_dir)
    return ops.film_not_in_stock(t.inventory, t.rental)


def customer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's balance at the report time."""
    t = _Tables(spark, data_dir)
    return ops.customer_balance(t.rental, t.inventory, t.film, t.payment, BALANCE_AS_OF)


def rewards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers over both monthly payment limits."""
    return ops.rewards_report(_Tables(spark, data_dir).payment, **REWARDS)


def overdue_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned rentals kept longer than allowed."""
    t = _Tables(spark, data_dir)
    return ops.overdue_rentals(t.rental, t.inventory, t.film)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that point at no rental."""
    t = _Tables(spark, data_dir)
    return ops.orphan_payments(t.payment, t.rental)


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory of the rental customers."""
    t = _Tables(spark, data_dir)
    return ops.customer_list(t.rental_customer, t.address)


def staff_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory of the staff."""
    t = _Tables(spark, data_dir)
    return ops.staff_list(t.staff, t.address)


def sold_out_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and store, the days on which every copy was out, to decide where to buy more."""
    t = _Tables(spark, data_dir)
    return ops.sold_out_days(t.inventory, t.rental, *STOCK_DAYS)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rental customer: first and last rental, counts and home store."""
    t = _Tables(spark, data_dir)
    return ops.customer_activity(t.rental, t.inventory)


def staff_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff member: rentals handled and payments taken."""
    t = _Tables(spark, data_dir)
    return ops.staff_activity(t.rental, t.payment)


def payment_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store payments with one partition per UTC month and read them back."""
    path = new_run_dir(spark, "payment_by_month")
    writers.write_partitioned(ops.with_pay_month(_Tables(spark, data_dir).payment), path, "pay_month")
    cols = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "pay_month"]
    return (spark.read.option("basePath", path).option("partitionColumnTypeInference.enabled", "false")
            .parquet(path).withColumn("pay_month", F.col("pay_month").cast("string")).select(*cols))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), compared with the jobs by the tests.

_PER_FILM = """pf AS (SELECT i.film_id, count(*) AS n FROM rental r
                   JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id)"""

FILMS_PER_CATEGORY_SQL = """
SELECT fc.category_id, c.name, count(*) AS film_count
FROM film_category fc JOIN category c ON c.category_id = fc.category_id
GROUP BY fc.category_id, c.name ORDER BY film_count DESC
"""

TOP_ACTORS_BY_RENTALS_SQL = f"""
WITH {_PER_FILM}
SELECT a.actor_id, a.first_name, a.last_name, CAST(sum(pf.n) AS BIGINT) AS rental_count
FROM film_actor fa JOIN pf ON pf.film_id = fa.film_id JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY ALL ORDER BY rental_count DESC, a.actor_id LIMIT 10
"""

TOP_ACTOR_FILMS_BY_RENTALS_SQL = f"""
WITH {_PER_FILM}
SELECT a.actor_id, a.first_name, a.last_name, fa.film_id, pf.n AS rental_count
FROM film_actor fa JOIN pf ON pf.film_id = fa.film_id JOIN actor a ON a.actor_id = fa.actor_id
ORDER BY rental_count DESC, fa.film_id, a.actor_id LIMIT 10
"""

_CREDITED = """payment p JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN category c ON c.category_id = fc.category_id"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
SELECT c.category_id, c.name, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_payment
FROM {_CREDITED}
GROUP BY c.category_id, c.name ORDER BY total_payment DESC, c.category_id LIMIT 1
"""

SALES_BY_FILM_CATEGORY_SQL = f"""
SELECT c.name AS category, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM {_CREDITED} JOIN film f ON f.film_id = i.film_id
GROUP BY c.name ORDER BY total_sales DESC
"""

REFRESH_RENTAL_BY_CATEGORY_SQL = SALES_BY_FILM_CATEGORY_SQL

CATEGORY_REVENUE_BY_MONTH_SQL = f"""
SELECT c.name AS category, strftime(p.payment_date AT TIME ZONE 'UTC', '%Y-%m') AS pay_month,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM {_CREDITED} JOIN film f ON f.film_id = i.film_id
GROUP BY ALL
"""

SALES_BY_STORE_SQL = """
SELECT i.store_id, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM payment p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.store_id
"""

FILMS_NOT_IN_INVENTORY_SQL = """
SELECT film_id, title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""

TOP_ACTORS_IN_CATEGORY_SQL = f"""
SELECT a.actor_id, a.first_name, a.last_name, count(DISTINCT fa.film_id) AS film_count
FROM film_actor fa JOIN film_category fc ON fc.film_id = fa.film_id
JOIN category c ON c.category_id = fc.category_id AND c.name = '{FEATURED_CATEGORY}'
JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY ALL ORDER BY film_count DESC, a.actor_id LIMIT 3
"""

LATE_RENTALS_SQL = f"""
SELECT r.rental_id, r.customer_id, f.title
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NULL AND r.rental_date < TIMESTAMPTZ '{LATE_RENTALS_AS_OF} 00:00:00+00'
ORDER BY f.title, r.rental_id LIMIT 5
"""

ACTOR_INFO_SQL = """
WITH e AS (
  SELECT fa.actor_id, c.name || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS entry
  FROM film_actor fa JOIN film f ON f.film_id = fa.film_id
  JOIN film_category fc ON fc.film_id = fa.film_id JOIN category c ON c.category_id = fc.category_id
  GROUP BY fa.actor_id, c.category_id, c.name),
i AS (SELECT actor_id, string_agg(DISTINCT entry, ', ' ORDER BY entry) AS film_info FROM e GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN i ON i.actor_id = a.actor_id
"""


def _film_list_sql(name_expr: str) -> str:
    return f"""
WITH ac AS (SELECT fa.film_id, string_agg({name_expr}, ', ' ORDER BY {name_expr}) AS actors
            FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id GROUP BY fa.film_id),
ct AS (SELECT DISTINCT fc.film_id, c.name AS category
       FROM film_category fc JOIN category c ON c.category_id = fc.category_id)
SELECT f.film_id AS fid, f.title, f.description, ct.category, f.rental_rate AS price, f.length,
       f.rating, ac.actors
FROM film f JOIN ct ON ct.film_id = f.film_id JOIN ac ON ac.film_id = f.film_id
"""


FILM_LIST_SQL = _film_list_sql("a.first_name || ' ' || a.last_name")
FILM_LIST_CAPITALIZED_SQL = _film_list_sql(
    "upper(left(a.first_name, 1)) || lower(substr(a.first_name, 2)) || "
    "upper(left(a.last_name, 1)) || lower(substr(a.last_name, 2))")

INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id,
       NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""

INVENTORY_HELD_BY_CUSTOMER_SQL = """
SELECT i.inventory_id,
       (SELECT min(customer_id) FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS customer_id
FROM inventory i
"""

FILM_IN_STOCK_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""

FILM_NOT_IN_STOCK_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory i
WHERE EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""

_UTC_DAYS = ("(CAST(r.return_date AT TIME ZONE 'UTC' AS DATE) - "
             "CAST(r.rental_date AT TIME ZONE 'UTC' AS DATE))")

CUSTOMER_BALANCE_SQL = f"""
WITH ch AS (
  SELECT r.customer_id, sum(f.rental_rate + greatest(coalesce({_UTC_DAYS} - f.rental_duration, 0), 0)) AS c
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMPTZ '{BALANCE_AS_OF}+00' GROUP BY r.customer_id),
pd AS (SELECT customer_id, sum(amount) AS p FROM payment
       WHERE payment_date <= TIMESTAMPTZ '{BALANCE_AS_OF}+00' GROUP BY customer_id),
cu AS (SELECT customer_id FROM rental UNION SELECT customer_id FROM payment)
SELECT cu.customer_id, CAST(coalesce(ch.c, 0) - coalesce(pd.p, 0) AS DECIMAL(18,2)) AS balance
FROM cu LEFT JOIN ch ON ch.customer_id = cu.customer_id LEFT JOIN pd ON pd.customer_id = cu.customer_id
"""

REWARDS_REPORT_SQL = """
SELECT customer_id, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM payment
WHERE CAST(payment_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2022-05-01' AND DATE '2022-05-31'
GROUP BY customer_id HAVING count(*) > 7 AND sum(amount) > 20.00
"""

OVERDUE_RENTALS_SQL = f"""
SELECT * FROM (
  SELECT r.rental_id, r.customer_id, f.film_id, CAST({_UTC_DAYS} - f.rental_duration AS INTEGER) AS days_late
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NOT NULL)
WHERE days_late > 0
"""

ORPHAN_PAYMENTS_SQL = """
SELECT p.* FROM payment p WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""

PAYMENT_MONTH_PARTITIONS_SQL = """
SELECT *, strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS pay_month FROM payment
"""

CUSTOMER_LIST_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, a.address, a.postal_code, a.phone, a.city, a.country,
       CASE WHEN c.activebool THEN 'active' ELSE '' END AS notes, c.store_id
FROM rental_customer c LEFT JOIN address a ON a.address_id = c.address_id
"""

STAFF_LIST_SQL = """
SELECT s.staff_id, s.first_name || ' ' || s.last_name AS name, a.address, a.postal_code, a.phone, a.city, a.country,
       s.store_id
FROM staff s LEFT JOIN address a ON a.address_id = s.address_id
"""

SOLD_OUT_DAYS_SQL = f"""
WITH nights AS (SELECT CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS night
                FROM range(DATE '{STOCK_DAYS[0]}' + 1, DATE '{STOCK_DAYS[1]}' + 2, INTERVAL 1 DAY) t(d)),
o AS (SELECT DISTINCT r.inventory_id, night FROM rental r
      JOIN nights ON r.rental_date < night AND (r.return_date IS NULL OR r.return_date > night)),
per_night AS (SELECT i.film_id, i.store_id, night, count(*) AS n FROM o JOIN inventory i USING (inventory_id) GROUP BY ALL),
copies AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL)
SELECT c.film_id, c.store_id, c.copies, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS copy_days_out,
       count(*) FILTER (WHERE p.n = c.copies) AS sold_out_days
FROM copies c LEFT JOIN per_night p ON p.film_id = c.film_id AND p.store_id = c.store_id
GROUP BY c.film_id, c.store_id, c.copies
"""

CUSTOMER_ACTIVITY_SQL = """
WITH per_store AS (
  SELECT r.customer_id, i.store_id, count(*) AS n
  FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY r.customer_id, i.store_id),
home AS (
  SELECT customer_id, store_id AS home_store FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, store_id) AS k
    FROM per_store WHERE store_id IS NOT NULL) WHERE k = 1)
SELECT r.customer_id, min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental,
       count(*) AS rentals, count(*) FILTER (WHERE r.return_date IS NULL) AS open_rentals,
       any_value(h.home_store) AS home_store
FROM rental r LEFT JOIN home h ON h.customer_id = r.customer_id
GROUP BY r.customer_id
"""

STAFF_ACTIVITY_SQL = """
WITH r AS (SELECT staff_id, count(*) AS rentals FROM rental GROUP BY staff_id),
p AS (SELECT staff_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS payment_total
      FROM payment GROUP BY staff_id)
SELECT coalesce(r.staff_id, p.staff_id) AS staff_id, coalesce(r.rentals, 0) AS rentals,
       coalesce(p.payments, 0) AS payments, coalesce(p.payment_total, 0) AS payment_total
FROM r FULL JOIN p ON r.staff_id = p.staff_id
"""

RENTAL_WAREHOUSE_SQL = """
SELECT r.rental_id, CAST(r.rental_date AT TIME ZONE 'UTC' AS DATE) AS rental_day,
       CAST(r.return_date AT TIME ZONE 'UTC' AS DATE) AS return_day, r.customer_id, ca.country AS customer_country,
       i.film_id, i.store_id, sa.city || ',' || sa.country AS store, m.first_name || ' ' || m.last_name AS manager,
       r.staff_id, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS amount_paid
FROM rental r
LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM payment GROUP BY rental_id) p ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN rental_customer c ON c.customer_id = r.customer_id
LEFT JOIN address ca ON ca.address_id = c.address_id
LEFT JOIN store s ON s.store_id = i.store_id
LEFT JOIN address sa ON sa.address_id = s.address_id
LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
"""
