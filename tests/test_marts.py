"""Each mart equals its SQL statement on the regular and the odd tables."""

import pytest

from shoplens.plans import marts, marts_sql
from tests.oracle import assert_same, duck

MARTS = [
    "stage_orders", "stage_order_items", "stage_products", "stage_events", "stage_customers",
    "order_lines_joined", "enriched_lines", "sales_fact", "customer_dimension", "daily_sales_kpi",
    "daily_sales_kpi_per_order", "category_monthly_revenue", "customer_cohorts", "cohort_sizes",
    "cohort_retention", "funnel_steps", "conversion_funnel", "rfm_metrics", "rfm_scores", "rfm_segments",
    "rfm_segments_recent_high", "segment_summary", "product_revenue", "cumulative_share", "abc_analysis",
    "abc_class_summary", "monthly_revenue", "sales_dynamics", "sales_dynamics_calendar", "customer_recency",
    "ltv_features", "ltv_features_unwrapped", "customer_360", "order_total_reconciliation",
    "orphan_order_lines", "revenue_by_country_monthly", "products_bought_together", "web_sessions",
    "feature_drift",
]
ORDERED = {"cohort_retention", "daily_sales_kpi", "daily_sales_kpi_per_order", "sales_dynamics",
           "sales_dynamics_calendar"}


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_sql(spark, request, name, data):
    base = request.getfixturevalue(data)
    df = getattr(marts, name)(spark, base)
    sql = getattr(marts_sql, name.upper() + "_SQL")
    assert_same(df, duck(base), sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["cohort_retention", "ltv_features", "daily_sales_kpi", "sales_dynamics_calendar"])
def test_results_do_not_depend_on_session_time_zone(spark, sf_dir, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = getattr(marts, name)(spark, sf_dir)
        assert_same(df, duck(sf_dir), getattr(marts_sql, name.upper() + "_SQL"), ordered=name in ORDERED)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
