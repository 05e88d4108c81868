"""Physical plan checks for the pipeline jobs.

No job evaluates Python per row or per batch, and no job gathers
input-sized data into one task: every shuffle to a single partition must
carry rows that an aggregate has already reduced (one-row totals, one row
per partition).
"""

from __future__ import annotations

import os

import pytest

from panelworks import jobs

JOBS = [
    "silver_cases", "silver_vaccination", "silver_life_expectancy", "cases_yearly", "vaccination_yearly",
    "gold_country_year", "quality_metrics", "quality_report", "source_coverage", "forward_fill_vaccination",
    "flatten_indicator_feed", "sort_gold_rows", "latest_life_expectancy", "missing_area_keys",
    "null_counts_per_column", "duplicate_key_counts", "zero_case_areas",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "InPandas", "PythonUDF", "MapInArrow")
AGGREGATES = ("HashAggregateExec", "SortAggregateExec", "ObjectHashAggregateExec")


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _name(node) -> str:
    return node.getClass().getSimpleName()


def _unwrapped(node):
    """The operator inside code-generation wrappers."""
    while _name(node) in ("WholeStageCodegenExec", "InputAdapter"):
        node = node.child()
    return node


@pytest.fixture()
def static_plans(spark):
    """Plans with their exchanges in place: adaptive execution adds them only at run time."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_single_task_gather(spark, data_root, static_plans, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        assert not any(p in _name(node) for p in PYTHON_NODES), _name(node)
        if _name(node) == "ShuffleExchangeExec" and "SinglePartition" in node.outputPartitioning().toString():
            assert _name(_unwrapped(node.child())) in AGGREGATES, node.toString()


def test_plan_walk_sees_the_final_gather(spark, data_root, static_plans):
    """The walk reaches the exchanges: the metrics' one-row totals gather to one partition."""
    df = jobs.quality_metrics(spark, os.path.join(data_root, "sf0.001"))
    gathers = [
        node for node in _nodes(df._jdf.queryExecution().executedPlan())
        if _name(node) == "ShuffleExchangeExec" and "SinglePartition" in node.outputPartitioning().toString()
    ]
    assert gathers
