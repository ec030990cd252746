"""Invariants that hold between queries, whatever the data."""

from pyspark.sql import functions as F

from tillframe.jobs import rental, sales


def _total(df, level=None):
    if level is not None:
        df = df.filter(F.col("level") == level)
    return df.agg(F.sum("total_sales")).first()[0]


def test_subtotals_add_up_to_the_grand_total(spark, odd):
    cube = sales.sales_cube(spark, odd)
    grand = _total(cube, 3)
    assert _total(cube, 0) == _total(cube, 1) == _total(cube, 2) == grand
    rollup = sales.sales_rollup(spark, odd)
    assert _total(rollup, 0) == _total(rollup, 1) == grand
    sets = sales.sales_grouping_sets(spark, odd)
    assert _total(sets, 1) == _total(sets, 2) == _total(sets, 3) == grand
    assert _total(sales.sales_by_client(spark, odd)) == grand


def test_monthly_category_revenue_adds_up(spark, odd):
    monthly = (rental.category_revenue_by_month(spark, odd).groupBy("category")
               .agg(F.sum("total_sales").alias("t")))
    overall = rental.sales_by_film_category(spark, odd)
    got = {r.category: r.t for r in monthly.collect()}
    assert got == {r.category: r.total_sales for r in overall.collect()}


def test_rental_summary_counts_agree(spark, odd):
    activity = rental.customer_activity(spark, odd).agg(F.sum("rentals"), F.sum("open_rentals")).first()
    rentals = spark.read.parquet(odd + "/rental.parquet")
    assert activity[0] == rentals.count()
    assert activity[1] == rentals.filter(F.col("return_date").isNull()).count()
    staff = rental.staff_activity(spark, odd).agg(F.sum("rentals")).first()[0]
    assert staff == rentals.count()
