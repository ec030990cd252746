import pytest

from tests.compare import assert_same_rows
from tillframe.jobs import rental as jobs

JOBS = ["films_per_category", "top_actors_by_rentals", "top_actor_films_by_rentals",
        "top_category_by_revenue", "films_not_in_inventory", "top_actors_in_category",
        "late_rentals", "actor_info", "film_list", "film_list_capitalized",
        "sales_by_film_category", "category_revenue_by_month", "sales_by_store",
        "refresh_rental_by_category", "inventory_in_stock", "inventory_held_by_customer",
        "film_in_stock", "film_not_in_stock", "customer_balance", "rewards_report",
        "overdue_rentals", "orphan_payments", "payment_month_partitions",
        "customer_activity", "staff_activity", "customer_list", "staff_list", "sold_out_days",
        "rental_warehouse"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rental_jobs_match_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_" + folder)
    assert_same_rows(getattr(jobs, name)(spark, data), con, getattr(jobs, name.upper() + "_SQL"))


def test_stock_splits_inventory(spark, sf001):
    inside = jobs.film_in_stock(spark, sf001)
    out = jobs.film_not_in_stock(spark, sf001)
    inv = spark.read.parquet(sf001 + "/inventory.parquet")
    assert inside.count() + out.count() == inv.count()
    assert inside.join(out, "inventory_id").count() == 0


def test_refresh_replaces_and_rejects_duplicate_keys(spark):
    from tillframe.sources.writers import publish_table
    import tempfile
    root = tempfile.mkdtemp(prefix="tillframe-publish-")
    first = spark.createDataFrame([("A", 1)], "category string, n int")
    publish_table(spark, first, root, "t_publish", ["category"])
    second = spark.createDataFrame([("B", 2)], "category string, n int")
    publish_table(spark, second, root, "t_publish", ["category"])
    assert [r.category for r in spark.table("t_publish").collect()] == ["B"]
    bad = spark.createDataFrame([("C", 1), ("C", 2)], "category string, n int")
    with pytest.raises(ValueError):
        publish_table(spark, bad, root, "t_publish", ["category"])
    assert [r.category for r in spark.table("t_publish").collect()] == ["B"]


def test_rewards_rejects_non_positive_limits(spark, sf001):
    from tillframe.operators.rental import rewards_report
    pay = spark.read.parquet(sf001 + "/payment.parquet")
    with pytest.raises(ValueError):
        rewards_report(pay, min_count=0)
