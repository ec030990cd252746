"""Jobs over the flat sales table ``purchases``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import sales as ops
from tillframe.sources.tables import read_table

# The client looked up by the single-client total.
CLIENT_NAME = "Maren Olvik"


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def sales_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total purchase price per client."""
    return ops.sales_by_client(_purchases(spark, data_dir))


def valid_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of each client's valid purchases."""
    return ops.valid_sales_summary(_purchases(spark, data_dir))


def above_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases priced above the mean of all purchases."""
    return ops.above_average(_purchases(spark, data_dir))


def above_product_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases priced above their product's mean."""
    return ops.above_group_average(_purchases(spark, data_dir), "product")


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's purchases on their earliest purchase date."""
    return ops.first_purchases(_purchases(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean price per product, largest total first."""
    return ops.product_summary(_purchases(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client spend over the first quarter of 2022."""
    return ops.period_summary(_purchases(spark, data_dir), "2022-01-01", "2022-03-31")


def clients_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose total purchase price exceeds 1000."""
    return ops.clients_over(_purchases(spark, data_dir), 1000)


def total_sales_for_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """One named client's total purchase price."""
    return ops.total_for_client(_purchases(spark, data_dir), CLIENT_NAME)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per client plus a grand total."""
    return ops.sales_rollup(_purchases(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every subset of client and product."""
    return ops.sales_cube(_purchases(spark, data_dir))


def sales_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by client, by product and overall."""
    return ops.sales_grouping_sets(_purchases(spark, data_dir))


def co_purchase_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day, the number of ordered purchase pairs between different clients."""
    return ops.co_purchase_pair_counts(_purchases(spark, data_dir))


def client_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, distinct products bought and not bought."""
    return ops.client_product_coverage(_purchases(spark, data_dir))


def client_total_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its client's total spend."""
    return ops.with_client_totals(_purchases(spark, data_dir))


def client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its client's total, mean and count."""
    return ops.with_client_stats(_purchases(spark, data_dir))


def neighbour_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the client's previous and next price."""
    return ops.neighbour_prices(_purchases(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the days since the client's previous one."""
    return ops.purchase_gaps(_purchases(spark, data_dir))


def purchase_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's purchases numbered newest first."""
    return ops.purchase_row_number(_purchases(spark, data_dir))


def purchase_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's purchases ranked by date, newest first."""
    return ops.purchase_ranks(_purchases(spark, data_dir))


def number_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with a gap-free id in date order."""
    return ops.number_purchases(_purchases(spark, data_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), compared with the jobs by the tests.

SALES_BY_CLIENT_SQL = """
SELECT client, CAST(sum(price) AS BIGINT) AS total_sales FROM purchases GROUP BY client
"""

VALID_SALES_SUMMARY_SQL = """
SELECT client, count(*) AS total_purchases, CAST(sum(price) AS BIGINT) AS total_spent
FROM purchases WHERE price > 0 AND client IS NOT NULL AND product IS NOT NULL GROUP BY client
"""

ABOVE_AVERAGE_SALES_SQL = """
SELECT * FROM purchases WHERE price > (SELECT avg(price) FROM purchases)
"""

ABOVE_PRODUCT_AVERAGE_SQL = """
SELECT p.* FROM purchases p
JOIN (SELECT product, avg(price) AS m FROM purchases GROUP BY product) a ON p.product = a.product
WHERE p.price > a.m
"""

FIRST_PURCHASES_SQL = """
SELECT p.client, p.purchase_date FROM purchases p
JOIN (SELECT client, min(purchase_date) AS d FROM purchases WHERE client IS NOT NULL GROUP BY client) f
  ON p.client = f.client AND p.purchase_date = f.d
"""

PRODUCT_SUMMARY_SQL = """
SELECT product, CAST(sum(price) AS BIGINT) AS total_sales, avg(price) AS average_price
FROM purchases GROUP BY product ORDER BY total_sales DESC NULLS LAST
"""

PERIOD_SUMMARY_SQL = """
SELECT client, CAST(sum(price) AS BIGINT) AS total_spent, avg(price) AS average_spent
FROM purchases WHERE purchase_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31' GROUP BY client
"""

CLIENTS_OVER_THRESHOLD_SQL = """
SELECT client, CAST(sum(price) AS BIGINT) AS total_sales FROM purchases
GROUP BY client HAVING sum(price) > 1000
"""

TOTAL_SALES_FOR_CLIENT_SQL = f"""
SELECT '{CLIENT_NAME}' AS client, CAST(sum(price) AS BIGINT) AS total_sales
FROM purchases WHERE client = '{CLIENT_NAME}'
"""

SALES_ROLLUP_SQL = """
SELECT client, CAST(grouping(client) AS INTEGER) AS level, CAST(sum(price) AS BIGINT) AS total_sales
FROM purchases GROUP BY ROLLUP (client)
"""

SALES_CUBE_SQL = """
SELECT client, product, CAST(grouping(client, product) AS INTEGER) AS level,
       CAST(sum(price) AS BIGINT) AS total_sales
FROM purchases GROUP BY CUBE (client, product)
"""

SALES_GROUPING_SETS_SQL = """
SELECT client, product, CAST(grouping(client, product) AS INTEGER) AS level,
       CAST(sum(price) AS BIGINT) AS total_sales
FROM purchases GROUP BY GROUPING SETS ((client), (product), ())
"""

# Brute force: every ordered pair of purchases is formed and counted.
CO_PURCHASE_PAIR_COUNTS_SQL = """
SELECT a.product, a.purchase_date, count(DISTINCT a.client) AS buyers, count(*) AS pair_count
FROM purchases a JOIN purchases b
  ON a.product = b.product AND a.purchase_date = b.purchase_date AND a.client <> b.client
GROUP BY a.product, a.purchase_date
"""

# Brute force: the full grid of clients and products is built and counted.
CLIENT_PRODUCT_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT client FROM purchases),
p AS (SELECT DISTINCT product FROM purchases),
b AS (SELECT DISTINCT client, product, 1 AS bought FROM purchases),
grid AS (SELECT c.client, coalesce(b.bought, 0) AS bought FROM c CROSS JOIN p
         LEFT JOIN b ON b.client IS NOT DISTINCT FROM c.client AND b.product IS NOT DISTINCT FROM p.product)
SELECT client, CAST(sum(bought) AS BIGINT) AS products_bought,
       CAST(count(*) - sum(bought) AS BIGINT) AS products_not_bought
FROM grid GROUP BY client
"""

CLIENT_TOTAL_PER_ROW_SQL = """
SELECT *, CAST(sum(price) OVER (PARTITION BY client) AS BIGINT) AS client_total FROM purchases
"""

CLIENT_STATS_SQL = """
SELECT *, CAST(sum(price) OVER w AS BIGINT) AS total_spent_by_client,
       avg(price) OVER w AS average_spent_by_client,
       count(*) OVER w AS number_of_purchases_by_client
FROM purchases WINDOW w AS (PARTITION BY client)
"""

_CHRONOLOGICAL = ("PARTITION BY client ORDER BY purchase_date ASC NULLS LAST, "
                  "product ASC NULLS LAST, price ASC NULLS LAST")

NEIGHBOUR_PRICES_SQL = f"""
SELECT *, lag(price) OVER ({_CHRONOLOGICAL}) AS previous_price,
       lead(price) OVER ({_CHRONOLOGICAL}) AS next_price
FROM purchases
"""

PURCHASE_GAPS_SQL = f"""
SELECT *, CAST(purchase_date - previous_date AS INTEGER) AS days_since FROM (
  SELECT *, lag(purchase_date) OVER ({_CHRONOLOGICAL}) AS previous_date FROM purchases)
"""

PURCHASE_ROW_NUMBER_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY client ORDER BY purchase_date DESC NULLS FIRST,
       product ASC NULLS LAST, price ASC NULLS LAST) AS INTEGER) AS purchase_number
FROM purchases
"""

PURCHASE_RANKS_SQL = """
SELECT *, CAST(rank() OVER w AS INTEGER) AS price_rank, CAST(dense_rank() OVER w AS INTEGER) AS price_dense_rank
FROM purchases WINDOW w AS (PARTITION BY client ORDER BY purchase_date DESC NULLS FIRST)
"""

NUMBER_PURCHASES_SQL = """
SELECT row_number() OVER (ORDER BY purchase_date ASC NULLS LAST, client ASC NULLS LAST,
       product ASC NULLS LAST, price ASC NULLS LAST) AS sale_id, *
FROM purchases
"""
