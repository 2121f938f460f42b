"""Quality checks, suites and the gate, run on raw tables as loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import quality, staging
from shoplens.session import shared_dir
from shoplens.sources import read_raw

ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled")
ORDERS_SUITE = "orders_expectations"


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniqueness of order ids in the raw order headers."""
    return quality.check_unique(read_raw(spark, base_dir, "shop_orders"), "order_id", 1.0)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of raw order headers that name a customer."""
    return quality.check_not_null(read_raw(spark, base_dir, "shop_orders"), "customer_id", 0.99)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of raw order statuses among the four known values."""
    return quality.check_accepted_values(
        read_raw(spark, base_dir, "shop_orders"), "status", ORDER_STATUSES, 0.95
    )


def failing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order rows whose order id repeats."""
    return quality.failing_rows(
        read_raw(spark, base_dir, "shop_orders"), quality.CheckSpec("unique", "order_id")
    )


def _suite_inputs(spark: SparkSession, base_dir: str, suite: str | None = None):
    specs = quality.specs_from_table(read_raw(spark, base_dir, "check_specs"))
    if suite is not None:
        specs = [s for s in specs if s.suite == suite]
    tables = {name: read_raw(spark, base_dir, name) for name in sorted({s.table_name for s in specs})}
    return tables, specs


def run_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configured check on the raw table it names."""
    tables, specs = _suite_inputs(spark, base_dir)
    return quality.run_suite(tables, specs)


def suite_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks evaluated and passed per suite, and the suite verdict."""
    return quality.suite_statistics(run_suite(spark, base_dir))


def gate_orders(spark: SparkSession, base_dir: str, publish_dir: str) -> DataFrame:
    """Gate raw orders with their suite; on success write the staged orders.

    Raises :class:`~shoplens.operators.quality.QualityGateError` and writes
    nothing when the suite fails.
    """
    tables, specs = _suite_inputs(spark, base_dir, ORDERS_SUITE)
    summary = quality.quality_gate(tables, specs, ORDERS_SUITE)
    staging.stage_orders(tables["shop_orders"]).write.mode("overwrite").parquet(f"{publish_dir}/stage_orders")
    return summary


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders suite summary; staged orders are published only when it passes."""
    import uuid

    target = f"{shared_dir(spark)}/quality_gate-{uuid.uuid4().hex}"
    try:
        return gate_orders(spark, base_dir, target)
    except quality.QualityGateError as failure:
        return failure.summary


def quality_results_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results of runs r1, r2 and a retried r1 kept in one run-partitioned table."""
    import uuid

    from shoplens.sources import append_results

    target = f"{shared_dir(spark)}/quality_results-{uuid.uuid4().hex}"
    results = run_suite(spark, base_dir)
    for run_id in ("r1", "r2", "r1"):
        append_results(results, target, run_id)
    stored = spark.read.parquet(target)
    return stored.select("run_id", *[c for c in stored.columns if c != "run_id"]).withColumn(
        "run_id", F.col("run_id").cast("string")
    )
