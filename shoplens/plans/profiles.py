"""Profiles of raw tables and of the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import profiling, sales, staging
from shoplens.sources import read_raw

LINE_MEASURES = ["quantity", "unit_price", "total_price"]


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of the raw order headers."""
    return profiling.profile_table(read_raw(spark, base_dir, "shop_orders"))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile of the customer master."""
    return profiling.profile_columns(read_raw(spark, base_dir, "shop_customers"))


def profile_columns_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile of the clickstream with approximate distinct counts."""
    return profiling.profile_columns(read_raw(spark, base_dir, "web_events"), exact=False)


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric statistics of order-line quantities and prices."""
    return profiling.profile_numeric(read_raw(spark, base_dir, "order_lines"), LINE_MEASURES)


def profile_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric statistics of order lines with approximate quantiles."""
    return profiling.profile_numeric(read_raw(spark, base_dir, "order_lines"), LINE_MEASURES, exact=False)


def profile_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty equal-width bins of order header amounts."""
    return profiling.profile_histogram(read_raw(spark, base_dir, "shop_orders"), "total_amount", 50)


def profile_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common, smallest and largest customer countries."""
    return profiling.profile_values(read_raw(spark, base_dir, "shop_customers"), "country", 10)


def profile_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson and Spearman correlations of order-line measures."""
    return profiling.profile_correlations(read_raw(spark, base_dir, "order_lines"), LINE_MEASURES)


def profile_cramers_v(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association of event type and page in the clickstream."""
    return profiling.profile_cramers_v(read_raw(spark, base_dir, "web_events"), "event_type", "page")


def profile_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warnings on order-line columns."""
    return profiling.profile_warnings(read_raw(spark, base_dir, "order_lines"))


def dimension_profile(dimension: DataFrame) -> DataFrame:
    """The numeric profile of a customer dimension's order count and value."""
    measures = dimension.select(
        F.col("total_orders").cast("double").alias("total_orders"),
        F.col("lifetime_value").cast("double").alias("lifetime_value"),
    )
    return profiling.profile_numeric(measures, ["total_orders", "lifetime_value"])


def customer_dimension_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric profile of the customer dimension's order count and value."""
    orders = staging.stage_orders(read_raw(spark, base_dir, "shop_orders"))
    return dimension_profile(sales.customer_dimension(orders))
