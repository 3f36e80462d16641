"""Reports on what was ordered: companions of a product and parts to buy, worked out by hand."""

import datetime as dt

import pytest

from tallyhub.operators.hierarchy import CycleError
from tallyhub.plans.bom import material_requirements
from tallyhub.plans.sales import products_ordered_together

LINES = "sales_order_id long, line_no int, product_id long, order_qty int"
EDGES = "assembly_id long, component_id long, per_assembly_qty double, end_date timestamp"


@pytest.fixture()
def headers(spark):
    rows = [(1, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 1, 31)), (3, dt.datetime(2024, 2, 1)), (4, dt.datetime(2024, 2, 2))]
    return spark.createDataFrame(rows, "sales_order_id long, order_date timestamp")


def test_companions_count_orders_and_keep_ties(spark, headers):
    # Order 1 holds product 10 on two lines, one of them delivered twice; order 9 has no header.
    lines = [(1, 1, 10, 1), (1, 1, 10, 1), (1, 2, 10, 5), (1, 3, 20, 1), (2, 1, 10, 1), (2, 2, 20, 1), (2, 3, 30, 0),
             (3, 1, 10, 1), (3, 2, 40, 1), (4, 1, 50, 1), (9, 1, 10, 1), (9, 2, 50, 1)]
    got = products_ordered_together(spark.createDataFrame(lines, LINES), headers, k=1).collect()
    assert sorted(map(tuple, got)) == [
        (10, 20, 2, 2 / 3, 1), (20, 10, 2, 1.0, 1), (30, 10, 1, 1.0, 1), (30, 20, 1, 1.0, 1), (40, 10, 1, 1.0, 1)]


def test_requirements_add_up_over_paths_and_months(spark, headers):
    # 1 holds two 2s and three 3s, a 2 holds four 3s and, on two rows, one and one 4; 3, 4 and 5 are bought.
    old = dt.datetime(2020, 1, 1)
    edges = [(1, 2, 2.0, None), (1, 3, 3.0, None), (2, 3, 4.0, None), (2, 4, 1.0, None), (2, 4, 1.0, None), (3, 9, 1.0, old), (None, 1, 1.0, None)]
    lines = [(1, 1, 1, 1), (1, 1, 1, 1), (2, 1, 1, 1), (2, 2, 3, 7), (3, 1, 2, 10), (3, 2, 5, 2), (4, 1, 1, 0), (9, 1, 1, 1)]
    got = material_requirements(spark.createDataFrame(lines, LINES), headers, spark.createDataFrame(edges, EDGES)).collect()
    assert sorted(map(tuple, got)) == [
        (2024, 1, 3, 2 * 11 + 7.0), (2024, 1, 4, 2 * 4.0), (2024, 2, 3, 40.0), (2024, 2, 4, 20.0), (2024, 2, 5, 2.0)]


def test_requirements_fail_only_on_a_cycle_below_an_ordered_product(spark, headers):
    edges = spark.createDataFrame([(1, 2, 1.0, None), (7, 8, 1.0, None), (8, 7, 1.0, None)], EDGES)
    assert material_requirements(spark.createDataFrame([(1, 1, 1, 1)], LINES), headers, edges, max_level=5).count() == 1
    with pytest.raises(CycleError):
        material_requirements(spark.createDataFrame([(1, 1, 8, 1)], LINES), headers, edges, max_level=5)


def test_no_orders(spark, headers):
    none = spark.createDataFrame([], LINES)
    assert products_ordered_together(none, headers).collect() == []
    assert material_requirements(none, headers, spark.createDataFrame([], EDGES)).collect() == []
