"""Plan shape of every report: no Python evaluation, no pairwise joins."""

import pytest

from tallyhub import jobs
from tallyhub.result_sql import result_sql_names

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]
REPORTS = [n for n in result_sql_names() if not n.startswith("stream_")] + [
    "approx_distinct_customers_per_territory", "approx_distinct_passengers_per_airline",
    "approx_bag_weight_quantiles", "approx_order_value_median", "approx_top_products",
]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_pairwise_join(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["top_products_per_year", "worst_product_per_day", "territory_summary"])
def test_top_k_reports_limit_groups_early(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.airline_punctuality_summary(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<airline_id:string,schedule_time:int,actual_time:int>" in plan
