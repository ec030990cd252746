"""A client holding a large share of the rows is split across tasks, not gathered in one."""

import datetime as dt

import pytest

from tillframe.operators import sales

# Thresholds scaled down so that a few tens of thousands of rows count as skewed,
# and broadcasts off so that the join must shuffle both sides.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    # Made-up purchases: one client holds a third of the rows.
    rows = [("hot", dt.date(2022, 1, 1 + i % 28), f"p{i % 5}", i % 100) for i in range(60000)]
    rows += [(f"c{i}", dt.date(2022, 2, 1 + i % 28), "q", i % 50) for i in range(120000)]
    df = spark.createDataFrame(rows, "client string, purchase_date date, product string, price int")
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield df.repartition(16)
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("op", [sales.with_client_totals, sales.with_client_stats])
def test_join_back_of_client_totals_splits_the_hot_client(skewed, op):
    out = op(skewed)
    rows = out.collect()
    assert len(rows) == 180000
    assert {r.client_total if hasattr(r, "client_total") else r.total_spent_by_client
            for r in rows if r.client == "hot"} == {sum(i % 100 for i in range(60000))}
    final_plan = out._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final_plan and "SortMergeJoin(skew=true)" in final_plan
