"""Results must not depend on the session time zone: dates are taken in UTC."""

import pytest

from tests.compare import assert_same_rows
from tillframe.jobs import catalogue, rental


@pytest.mark.parametrize("module,name", [
    (rental, "customer_balance"), (rental, "payment_month_partitions"),
    (rental, "category_revenue_by_month"), (rental, "overdue_rentals"), (rental, "late_rentals"),
    (rental, "rewards_report"), (catalogue, "film_export_reload"),
])
def test_queries_ignore_session_time_zone(spark, sf001, duck_sf001, module, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same_rows(getattr(module, name)(spark, sf001), duck_sf001, getattr(module, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
