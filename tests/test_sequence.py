"""Row numbers and neighbours, with groups of any size, against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from tillframe.operators.sequence import number_rows, with_neighbours


def order():
    return [F.col("day").asc_nulls_last(), F.col("price").asc_nulls_last()]


@pytest.fixture(scope="module")
def rows():
    """Made-up purchases: a client with half of them, most of these equal, and clients without a name."""
    pick = random.Random(3)
    return [(pick.choice(["hot", "hot", "hot", None, "a", "b", "c"]), pick.choice([None, 1, 1, 1, 1, 2, 3]), pick.choice([None, 5, 5, 6]))
            for _ in range(3000)]


def in_order(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    last = float("inf")
    return {g: sorted(some, key=lambda r: tuple(last if v is None else v for v in r[1:])) for g, some in groups.items()}


@pytest.mark.parametrize("group_rows", [10**6, 1000, 1])
def test_groups_of_any_size(spark, rows, group_rows):
    df = spark.createDataFrame(rows, "client string, day int, price int").repartition(5)
    wanted = {(g, n): row for g, some in in_order(rows).items() for n, row in enumerate(some, 1)}
    numbered = number_rows(df, order(), ["client"], "n", group_rows).collect()
    assert len(numbered) == len(rows) and {(r.client, r.n): (r.client, r.day, r.price) for r in numbered} == wanted
    found = with_neighbours(df, order(), ["client"], {"before": ("price", -1), "after": ("day", 1)}, group_rows).collect()
    expected = [(*row, wanted.get((g, n - 1), (0, 0, None))[2], wanted.get((g, n + 1), (0, None))[1]) for (g, n), row in wanted.items()]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_equal_rows_are_split_over_tasks(spark):
    df = spark.range(20_000).select(F.lit("x").alias("client"), F.lit(1).alias("day"), F.lit(2).alias("price"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, order(), ["client"], "n", 100)
        sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
        assert sorted(r.n for r in numbered.collect()) == list(range(1, 20_001))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) < 10_000
