"""Plan shapes that carry the design, and properties of whole reports."""

from __future__ import annotations

import pytest
from compare import table_folder
from pyspark.sql import functions as F

from linesight.plans import orders, people, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def folder():
    return table_folder("sf0.01")


def test_range_lookup_is_a_hash_join_and_prunes_the_scan(spark, folder):
    report = orders.revenue_by(orders.located_orders(spark, folder), "province")
    plan = _plan(report)
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<line:string>" in _formatted(spark, report)


def test_top_k_takes_ordered(spark, folder):
    assert "TakeOrderedAndProject" in _plan(orders.top_users_by_revenue(spark, folder))


@pytest.mark.parametrize("report", [
    orders.city_revenue, orders.geomean_by_category,
    words.word_count, people.people_sort,
])
def test_reports_run_without_python(spark, folder, report):
    plan = _plan(report(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_province_totals_add_up_to_the_grand_total(spark, folder):
    by_province = orders.province_revenue(spark, folder).agg(F.sum("total")).first()[0]
    assert by_province == orders.total_revenue(spark, folder).first()[0]


def test_partition_count_changes_nothing(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in orders.top_cities(spark, folder).collect()))
            results.append(sorted(tuple(r) for r in words.word_count_ascending(spark, folder).collect()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
