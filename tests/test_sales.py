import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tillframe.jobs import sales as jobs
from tillframe.operators import sales as ops

JOBS = ["sales_by_client", "valid_sales_summary", "above_average_sales", "above_product_average",
        "first_purchases", "product_summary", "period_summary", "clients_over_threshold",
        "total_sales_for_client", "sales_rollup", "sales_cube", "sales_grouping_sets",
        "co_purchase_pair_counts", "client_product_coverage", "client_total_per_row", "client_stats", "neighbour_prices",
        "purchase_gaps", "purchase_row_number", "purchase_ranks", "number_purchases"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sales_jobs_match_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_" + folder)
    assert_same_rows(getattr(jobs, name)(spark, data), con, getattr(jobs, name.upper() + "_SQL"))


SCHEMA = "client string, purchase_date date, product string, price int"


def test_ranks_with_ties(spark):
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    df = spark.createDataFrame([("a", d2, "x", 1), ("a", d2, "y", 2), ("a", d1, "z", 3)], SCHEMA)
    got = sorted((r.product, r.price_rank, r.price_dense_rank) for r in ops.purchase_ranks(df).collect())
    assert got == [("x", 1, 1), ("y", 1, 1), ("z", 3, 2)]


def test_rollup_grand_total_on_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert [(r.client, r.level, r.total_sales) for r in ops.sales_rollup(df).collect()] == [(None, 1, None)]


def test_numbering_splits_one_large_group(spark):
    # One client holds most rows; numbers must still be 1..n without gaps.
    rows = [("hot", dt.date(2022, 1, 1 + i % 28), f"p{i % 7}", i) for i in range(3000)]
    rows += [(f"c{i}", dt.date(2022, 2, 1), "q", i) for i in range(50)] + [(None, None, None, None)] * 3
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    out = ops.purchase_row_number(df).collect()
    by_client = {}
    for r in out:
        by_client.setdefault(r.client, []).append(r.purchase_number)
    assert sorted(by_client["hot"]) == list(range(1, 3001))
    assert sorted(by_client[None]) == [1, 2, 3]
    ids = sorted(r.sale_id for r in ops.number_purchases(df).collect())
    assert ids == list(range(1, len(rows) + 1))
