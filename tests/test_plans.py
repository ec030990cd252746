"""Physical-plan checks: pruning, pushdown, no Python in the hot path, bounded broadcasts."""

import pytest

from tillframe.jobs import layers, rental, sales
from tillframe.operators import layout


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sales.sales_by_client, sales.client_stats, sales.purchase_ranks,
                                 sales.sales_cube, rental.customer_balance, rental.film_list,
                                 layers.sales_by_state])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(sales.sales_by_client(spark, sf001))
    schema_line = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "client" in schema_line and "price" in schema_line
    assert "product" not in schema_line and "purchase_date" not in schema_line


def test_date_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(sales.period_summary(spark, sf001))
    assert "PushedFilters" in plan and "purchase_date" in plan.split("PushedFilters")[1].split("]")[0]


def _operators_below(tree: str, marker: str) -> list[str]:
    lines = tree.splitlines()
    at = next(i for i, line in enumerate(lines) if marker in line)
    names = []
    for line in lines[at + 1:]:
        stripped = line.lstrip(" :+-")
        names.append(stripped.split(" ")[0])
    return names


def test_flagship_aggregates_sales_before_the_join(spark, sf001):
    tree = layers.sales_by_state(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below_join = _operators_below(tree, "Join ")
    assert "Aggregate" in below_join


def test_ranks_window_runs_over_per_day_counts(spark, sf001):
    tree = sales.purchase_ranks(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below = [op for op in _operators_below(tree, "Window ") if op not in ("Project", "Filter")]
    assert below[0] == "Aggregate"


def test_no_job_plans_a_cross_product_or_python(spark, sf001):
    from tillframe.jobs.registry import all_jobs
    for name, job in sorted(all_jobs().items()):
        plan = plan_of(job(spark, sf001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, f"{name} plans {bad}"


def test_clustering_turns_a_text_into_a_number_once_for_each_row(spark):
    rows = spark.createDataFrame([("b", 1), ("a", 2), (None, 3)], "client string, price int")
    tree = layout.cluster(rows, ["client", "price"])._jdf.queryExecution().optimizedPlan().toString()
    assert tree.count("conv(") == 1
