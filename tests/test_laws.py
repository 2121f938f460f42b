"""Laws that hold on any input: checked on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from shoplens.plans import marts


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_retention_is_full_in_the_cohort_month(spark, request, data):
    base = request.getfixturevalue(data)
    own_month = marts.cohort_retention(spark, base).where(F.col("order_month") == F.col("cohort_month"))
    assert own_month.count() > 0
    assert own_month.where(F.col("retention_rate") != 100.0).count() == 0


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_order_facts_and_daily_kpis_carry_the_same_revenue(spark, request, data):
    base = request.getfixturevalue(data)
    facts = marts.sales_fact(spark, base).agg(F.sum("total_revenue")).first()[0]
    daily = marts.daily_sales_kpi(spark, base).agg(F.sum("revenue")).first()[0]
    assert facts == daily


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_abc_classes_follow_the_share(spark, request, data):
    base = request.getfixturevalue(data)
    rows = marts.abc_analysis(spark, base).collect()
    order = {"A": 0, "B": 1, "C": 2}
    ranked = sorted((r for r in rows if r["cumulative_percent"] is not None), key=lambda r: r["cumulative_percent"])
    classes = [order[r["abc_class"]] for r in ranked]
    assert classes == sorted(classes)
    assert all(r["abc_class"] == "C" for r in rows if r["cumulative_percent"] is None)
