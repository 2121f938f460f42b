"""Physical plans: built-in expressions only, pruned scans, no whole-table single-task windows."""

import re

import pytest

from shoplens.plans import marts, monitoring, profiles, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    (marts, "enriched_lines"), (marts, "sales_fact"), (marts, "customer_dimension"), (marts, "daily_sales_kpi"),
    (marts, "cohort_retention"), (marts, "conversion_funnel"), (marts, "rfm_segments"), (marts, "abc_analysis"),
    (marts, "sales_dynamics"), (marts, "ltv_features"), (marts, "customer_360"),
    (marts, "order_total_reconciliation"), (quality, "run_suite"), (profiles, "profile_columns"),
    (profiles, "profile_numeric"), (monitoring, "failure_alerts"), (monitoring, "staleness_alerts"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, sf_dir, module, name):
    plan = _plan(getattr(module, name)(spark, sf_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(marts.customer_dimension(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan) or re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert schemas
    for schema in schemas:
        assert "status" not in schema and "loaded_at" not in schema


def test_not_null_filter_reaches_the_scan(spark, sf_dir):
    df = marts.orphan_order_lines(spark, sf_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "DataFilters: [isnotnull(order_id" in text


@pytest.mark.parametrize("name", ["rfm_scores", "cumulative_share"])
def test_global_order_without_whole_table_window(spark, sf_dir, name):
    plan = _plan(getattr(marts, name)(spark, sf_dir))
    assert "ntile" not in plan and "row_number" not in plan
    # the only single-partition windows sum one row per sort partition before being broadcast
    for line in plan.splitlines():
        if "Window [" in line and "SinglePartition" in line:
            assert "_part" in line


def test_enriched_lines_reads_no_product_names(spark, sf_dir):
    plan = _plan(marts.enriched_lines(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "products.parquet" in line]
    assert scans and all("product_name" not in line for line in scans)
