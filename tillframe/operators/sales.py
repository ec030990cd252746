"""Analytics over the flat sales table ``client, purchase_date, product, price``.

Conventions: a NULL client or product is a group of its own unless a
question says otherwise; sums skip NULL prices and are NULL when a group has
none; repeated rows count every time.

Per-group results that must appear on every row (a client's total on each
purchase) are computed with a grouped aggregate - partial aggregation on the
map side, so a client holding a large share of the rows is reduced before the
shuffle - and joined back, rather than with a window over each whole client.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillframe.operators.joins import join_null_safe, scalar
from tillframe.operators.sequence import number_rows, with_neighbours

PURCHASE_COLUMNS = ["client", "purchase_date", "product", "price"]


def _d(value) -> F.Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def totals_by(df: DataFrame, keys: list[str], name: str = "total_sales") -> DataFrame:
    """Sum of prices per group of ``keys``."""
    return df.groupBy(*keys).agg(F.sum("price").cast("bigint").alias(name))


def sales_by_client(df: DataFrame) -> DataFrame:
    """``client, total_sales``."""
    return totals_by(df, ["client"])


def clients_over(df: DataFrame, threshold: int = 1000) -> DataFrame:
    """Clients whose total is strictly above ``threshold``."""
    return sales_by_client(df).filter(F.col("total_sales") > threshold)


def total_for_client(df: DataFrame, name: str) -> DataFrame:
    """One row: the named client's total, NULL when unknown or without prices."""
    return (df.filter(F.col("client") == F.lit(name))
            .agg(F.sum("price").cast("bigint").alias("total_sales"))
            .select(F.lit(name).alias("client"), "total_sales"))


def valid_sales_summary(df: DataFrame) -> DataFrame:
    """Count and total of purchases with a positive price, a client and a product."""
    kept = df.filter((F.col("price") > 0) & F.col("client").isNotNull() & F.col("product").isNotNull())
    return kept.groupBy("client").agg(F.count(F.lit(1)).alias("total_purchases"),
                                      F.sum("price").cast("bigint").alias("total_spent"))


def product_summary(df: DataFrame) -> DataFrame:
    """``product, total_sales, average_price``, largest total first."""
    return (df.groupBy("product")
            .agg(F.sum("price").cast("bigint").alias("total_sales"),
                 F.avg("price").alias("average_price"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("product").asc_nulls_last()))


def period_summary(df: DataFrame, first_day="2022-01-01", last_day="2022-03-31") -> DataFrame:
    """Per client, total and mean spend over an inclusive date range."""
    kept = df.filter(F.col("purchase_date").between(_d(first_day), _d(last_day)))
    return kept.groupBy("client").agg(F.sum("price").cast("bigint").alias("total_spent"),
                                      F.avg("price").alias("average_spent"))


def above_average(df: DataFrame) -> DataFrame:
    """Purchases priced strictly above the mean of all prices.

    The mean is compared exactly: ``price * count > sum`` in decimal
    arithmetic, so no rounding of the mean can flip a borderline row.
    """
    stats = df.agg(F.sum("price").cast("decimal(38,0)").alias("t"),
                   F.count("price").cast("decimal(38,0)").alias("n"))
    s = scalar(stats, "t", "n")
    return df.filter(F.col("price").cast("decimal(20,0)") * s["n"] > s["t"])


def above_group_average(df: DataFrame, key: str = "product") -> DataFrame:
    """Purchases priced strictly above the mean price of their own ``key``."""
    stats = (df.filter(F.col(key).isNotNull())
             .groupBy(key).agg(F.sum("price").cast("decimal(38,0)").alias("_t"),
                               F.count("price").cast("decimal(38,0)").alias("_n")))
    return (df.join(stats, key)
            .filter(F.col("price").cast("decimal(20,0)") * F.col("_n") > F.col("_t"))
            .select(*df.columns))


def first_purchases(df: DataFrame) -> DataFrame:
    """``client, purchase_date`` of every purchase on the client's earliest date."""
    dated = df.filter(F.col("client").isNotNull() & F.col("purchase_date").isNotNull())
    first = dated.groupBy("client").agg(F.min("purchase_date").alias("purchase_date"))
    return dated.join(first, ["client", "purchase_date"], "left_semi").select("client", "purchase_date")


def _rollup_levels(base: DataFrame, sets: list[list[str]], dims: list[str]) -> DataFrame:
    """Re-aggregate a pre-aggregated ``_s`` column over grouping sets of ``dims``.

    Each set gives rows with the other dimensions NULL and ``level`` the
    bit mask of the dimensions left out (first dimension is the high bit).
    """
    parts = []
    for keep in sets:
        level = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in keep)
        agg = base.groupBy(*keep).agg(F.sum("_s").cast("bigint").alias("total_sales"))
        parts.append(agg.select(*[F.col(d) if d in keep else F.lit(None).cast("string").alias(d)
                                  for d in dims],
                                F.lit(level).alias("level"), "total_sales"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_rollup(df: DataFrame) -> DataFrame:
    """Totals per client (level 0) and a grand total (level 1, always present)."""
    base = df.groupBy("client").agg(F.sum("price").alias("_s"))
    return _rollup_levels(base, [["client"], []], ["client"])


def sales_cube(df: DataFrame) -> DataFrame:
    """Totals for every subset of client and product, with a ``level`` bit mask.

    Rows are first reduced to one per (client, product); the coarser levels
    re-aggregate that small table instead of expanding every input row.
    """
    base = df.groupBy("client", "product").agg(F.sum("price").alias("_s"))
    return _rollup_levels(base, [["client", "product"], ["client"], ["product"], []],
                          ["client", "product"])


def sales_grouping_sets(df: DataFrame) -> DataFrame:
    """Totals by client (level 1), by product (level 2) and overall (level 3)."""
    base = df.groupBy("client", "product").agg(F.sum("price").alias("_s"))
    return _rollup_levels(base, [["client"], ["product"], []], ["client", "product"])


def co_purchase_pair_counts(df: DataFrame) -> DataFrame:
    """Per product and date, how many ordered pairs of purchases have different clients.

    The count is (sum of n)^2 - sum of n^2 over the clients' purchase counts n,
    computed with two aggregations, so it stays linear in the input however
    many clients share a product on one day.
    """
    kept = df.filter(F.col("client").isNotNull() & F.col("product").isNotNull()
                     & F.col("purchase_date").isNotNull())
    # Squares of counts soon exceed 64 bits.
    per_client = kept.groupBy("product", "purchase_date", "client").agg(
        F.count(F.lit(1)).cast("decimal(19,0)").alias("_n"))
    total = F.sum("_n").cast("decimal(19,0)")
    return (per_client.groupBy("product", "purchase_date")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 (total * total - F.sum(F.col("_n") * F.col("_n"))).cast("decimal(38,0)").alias("pair_count"))
            .filter(F.col("pair_count") > 0))


def client_product_coverage(df: DataFrame) -> DataFrame:
    """Per client, how many distinct products they bought and how many they did not.

    Answers what the full client-by-product grid is used for without
    building it: the grid has clients times products rows, this has one row
    per client.  NULL clients and products count as values, as in the grid.
    """
    pairs = df.select("client", "product").distinct()
    products = scalar(df.agg(F.count_distinct(F.col("product")).alias("n"),
                             F.max(F.col("product").isNull().cast("int")).alias("has_null")),
                      "n", "has_null")
    all_products = products["n"] + F.coalesce(products["has_null"], F.lit(0))
    return (pairs.groupBy("client").agg(F.count(F.lit(1)).alias("products_bought"))
            .select("client", "products_bought",
                    (all_products - F.col("products_bought")).cast("bigint").alias("products_not_bought")))


def with_client_totals(df: DataFrame) -> DataFrame:
    """Every purchase with ``client_total``, the client's sum of prices."""
    totals = df.groupBy("client").agg(F.sum("price").cast("bigint").alias("client_total"))
    return join_null_safe(df, totals, ["client"]).select(*PURCHASE_COLUMNS, "client_total")


def with_client_stats(df: DataFrame) -> DataFrame:
    """Every purchase with the client's total, mean price and purchase count."""
    stats = df.groupBy("client").agg(
        F.sum("price").cast("bigint").alias("total_spent_by_client"),
        F.avg("price").alias("average_spent_by_client"),
        F.count(F.lit(1)).alias("number_of_purchases_by_client"))
    return join_null_safe(df, stats, ["client"]).select(
        *PURCHASE_COLUMNS, "total_spent_by_client", "average_spent_by_client",
        "number_of_purchases_by_client")


# The order of a client's purchases used by the neighbour and gap reports.
def _chronological():
    return [F.col("purchase_date").asc_nulls_last(), F.col("product").asc_nulls_last(),
            F.col("price").asc_nulls_last()]


def neighbour_prices(df: DataFrame) -> DataFrame:
    """Each purchase with the client's previous and next purchase price."""
    out = with_neighbours(df, _chronological(), ["client"],
                          {"previous_price": ("price", -1), "next_price": ("price", 1)})
    return out.select(*PURCHASE_COLUMNS, "previous_price", "next_price")


def purchase_gaps(df: DataFrame) -> DataFrame:
    """Each purchase with the client's previous purchase date and the days since."""
    out = with_neighbours(df, _chronological(), ["client"], {"previous_date": ("purchase_date", -1)})
    return out.select(*PURCHASE_COLUMNS, "previous_date",
                      F.datediff("purchase_date", "previous_date").alias("days_since"))


def purchase_row_number(df: DataFrame) -> DataFrame:
    """Number each client's purchases from newest to oldest."""
    order = [F.col("purchase_date").desc_nulls_first(), F.col("product").asc_nulls_last(),
             F.col("price").asc_nulls_last()]
    out = number_rows(df, order, ["client"], "purchase_number")
    return out.select(*PURCHASE_COLUMNS, F.col("purchase_number").cast("int"))


def purchase_ranks(df: DataFrame) -> DataFrame:
    """Rank each client's purchases by date, newest first, with and without gaps.

    Rows are counted per (client, date) first; the window then runs over at
    most one row per client and calendar day, however many purchases a
    client has.
    """
    per_day = df.groupBy("client", "purchase_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("client").orderBy(F.col("purchase_date").desc_nulls_first())
    ranked = per_day.select(
        "client", "purchase_date",
        (F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias("price_rank"),
        F.row_number().over(w).cast("int").alias("price_dense_rank"))
    return join_null_safe(df, ranked, ["client", "purchase_date"]).select(
        *PURCHASE_COLUMNS, "price_rank", "price_dense_rank")


def number_purchases(df: DataFrame) -> DataFrame:
    """Every sale with ``sale_id`` 1..n in date, client, product, price order."""
    order = [F.col(c).asc_nulls_last() for c in PURCHASE_COLUMNS[1:2] + ["client", "product", "price"]]
    out = number_rows(df, order, None, "sale_id")
    return out.select(F.col("sale_id").cast("bigint"), *PURCHASE_COLUMNS)
