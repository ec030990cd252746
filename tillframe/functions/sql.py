"""The shop's lookups as SQL functions, for analysts who work in SQL.

Each function is a set-based query over temporary views; calling it for one
key filters the same plan the DataFrame jobs run for all keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SQL_FUNCTIONS = {
    "total_sales_for_client": """
        CREATE OR REPLACE TEMPORARY FUNCTION total_sales_for_client(name STRING)
        RETURNS BIGINT
        RETURN (SELECT CAST(sum(price) AS BIGINT) FROM purchases WHERE client = name)""",
    "film_in_stock": """
        CREATE OR REPLACE TEMPORARY FUNCTION film_in_stock(p_film_id BIGINT, p_store_id INT)
        RETURNS TABLE (inventory_id BIGINT)
        RETURN SELECT i.inventory_id FROM inventory i
               WHERE i.film_id = p_film_id AND i.store_id = p_store_id
                 AND NOT EXISTS (SELECT 1 FROM rental r
                                 WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)""",
    "film_not_in_stock": """
        CREATE OR REPLACE TEMPORARY FUNCTION film_not_in_stock(p_film_id BIGINT, p_store_id INT)
        RETURNS TABLE (inventory_id BIGINT)
        RETURN SELECT i.inventory_id FROM inventory i
               WHERE i.film_id = p_film_id AND i.store_id = p_store_id
                 AND EXISTS (SELECT 1 FROM rental r
                             WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)""",
    "inventory_in_stock": """
        CREATE OR REPLACE TEMPORARY FUNCTION inventory_in_stock(p_inventory_id BIGINT)
        RETURNS BOOLEAN
        RETURN NOT EXISTS (SELECT 1 FROM rental r
                           WHERE r.inventory_id = p_inventory_id AND r.return_date IS NULL)""",
    "inventory_held_by_customer": """
        CREATE OR REPLACE TEMPORARY FUNCTION inventory_held_by_customer(p_inventory_id BIGINT)
        RETURNS BIGINT
        RETURN (SELECT min(customer_id) FROM rental r
                WHERE r.inventory_id = p_inventory_id AND r.return_date IS NULL)""",
}

# Calendar day of a timestamp in UTC, whatever the session zone.
_UTC_DAY = "date_from_unix_date(CAST(floor(unix_seconds({ts}) / 86400) AS INT))"

SQL_FUNCTIONS["get_customer_balance"] = f"""
        CREATE OR REPLACE TEMPORARY FUNCTION get_customer_balance(p_customer_id BIGINT, p_as_of TIMESTAMP)
        RETURNS DECIMAL(18,2)
        RETURN CAST(
          coalesce((SELECT sum(f.rental_rate + greatest(coalesce(
                      datediff({_UTC_DAY.format(ts="r.return_date")}, {_UTC_DAY.format(ts="r.rental_date")})
                      - f.rental_duration, 0), 0))
                    FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
                    JOIN film f ON f.film_id = i.film_id
                    WHERE r.customer_id = p_customer_id AND r.rental_date <= p_as_of), 0)
          - coalesce((SELECT sum(p.amount) FROM payment p
                      WHERE p.customer_id = p_customer_id AND p.payment_date <= p_as_of), 0)
          AS DECIMAL(18,2))"""

SQL_FUNCTIONS["rewards_report"] = f"""
        CREATE OR REPLACE TEMPORARY FUNCTION rewards_report(
            min_count INT, min_amount DECIMAL(18,2), as_of DATE, months_back INT DEFAULT 3)
        RETURNS TABLE (customer_id BIGINT, payment_count BIGINT, total_amount DECIMAL(18,2))
        RETURN SELECT p.customer_id, count(*), CAST(sum(p.amount) AS DECIMAL(18,2))
               FROM payment p
               WHERE CASE WHEN min_count <= 0 OR min_amount <= 0
                          THEN raise_error('min_count and min_amount must be greater than zero')
                          ELSE true END
                 AND {_UTC_DAY.format(ts="p.payment_date")}
                     BETWEEN trunc(add_months(as_of, -months_back), 'MM')
                         AND last_day(add_months(as_of, -months_back))
               GROUP BY p.customer_id
               HAVING count(*) > min_count AND sum(p.amount) > min_amount"""

REQUIRED_VIEWS = ["purchases", "inventory", "rental", "film", "payment"]


def register_sql_functions(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register ``tables`` as temporary views and create the SQL functions over them."""
    missing = [v for v in REQUIRED_VIEWS if v not in tables]
    if missing:
        raise ValueError(f"tables needed by the SQL functions are missing: {missing}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)
