"""The nightly sales refresh and the marketing marts refresh as single Spark applications."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplens.functions import ntz
from shoplens.operators import cohorts, features, funnel, growth, products, quality, sales, segments, staging
from shoplens.operators.mart_rules import MartRules, MartTestError, rule_results
from shoplens.plans.history import DIMENSION_COLUMNS, HistoryStore
from shoplens.plans.profiles import dimension_profile
from shoplens.session import shared_dir
from shoplens.sources import publish_tables, read_raw
from shoplens.sources.sinks import current_paths, remove_own

PUBLISHED = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
ORDERS_SUITE = "orders_expectations"
AS_OF = "2026-01-01"
# the columns that identify a row of each mart; they are checked before readers see a new version
SALES_KEYS = {
    "sales_fact": ["order_id", "customer_id", "order_date"],
    "customer_dimension": ["customer_id"],
    "daily_sales_kpi": ["sales_day"],
}
MARKETING_KEYS = {
    "cohort_retention": ["cohort_month", "order_month"],
    "rfm_segments": ["customer_id"],
    "abc_analysis": ["product_id"],
    "sales_dynamics": ["month"],
    "ltv_features": ["customer_id"],
}


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    # one count per published table, read back from what was written
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, PUBLISHED)


def run_daily_sales_refresh(spark: SparkSession, base_dir: str, root: str, run_ts=None,
                            schema: str | None = None) -> DataFrame:
    """Gate raw orders, then publish the sales marts, merge the dimension history and profile it.

    On a failed gate the suite summary is recorded under ``root`` and the
    :class:`~shoplens.operators.quality.QualityGateError` propagates; no mart,
    history or profile is written or replaced. A mart that repeats a key stops the run too, before any
    mart is replaced. Returns one row per published mart with its row count. With ``schema``, the marts
    are also views in that schema.
    """
    started = time.time()
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    raw_orders = read_raw(spark, base_dir, "shop_orders")
    specs = [s for s in quality.specs_from_table(read_raw(spark, base_dir, "check_specs")) if s.suite == ORDERS_SUITE]
    try:
        quality.quality_gate({"shop_orders": raw_orders}, specs, ORDERS_SUITE)
    except quality.QualityGateError as failure:
        failure.summary.withColumn("run_ts", ntz(run_ts)).write.mode("append").parquet(f"{root}/gate_results")
        _record_run(spark, root, run_ts, started, "failed")
        raise
    orders = staging.stage_orders(raw_orders)
    items = staging.stage_order_items(read_raw(spark, base_dir, "order_lines"))
    lines = sales.order_lines(orders, items)
    dimension = sales.customer_dimension(orders)
    marts = {
        "sales_fact": sales.sales_fact(lines),
        "customer_dimension": dimension,
        "daily_sales_kpi": sales.daily_sales(lines),
    }
    paths = publish_tables(spark, marts, f"{root}/marts", SALES_KEYS, schema)
    published_dim = spark.read.parquet(paths["customer_dimension"])
    store = HistoryStore(spark, f"{root}/customer_history")
    source = published_dim.where(F.col("customer_id").isNotNull() & F.col("last_order_date").isNotNull())
    store.merge(source, "last_order_date", DIMENSION_COLUMNS, run_ts, run_ts.isoformat())
    dimension_profile(published_dim).write.mode("overwrite").parquet(f"{root}/profiles/customer_dimension_profile")
    _record_run(spark, root, run_ts, started, "success")
    return _row_counts(spark, paths)


def _record_run(spark: SparkSession, root: str, run_ts, started: float, state: str) -> None:
    """Append this run's duration and outcome to the run metrics table."""
    finished = time.time()
    row = [("daily_sales_refresh", run_ts.isoformat(), dt.datetime.fromtimestamp(started, dt.timezone.utc)
            .replace(tzinfo=None), dt.datetime.fromtimestamp(finished, dt.timezone.utc).replace(tzinfo=None),
            float(finished - started), state)]
    schema = ("dag_id string, run_id string, started_at timestamp_ntz, finished_at timestamp_ntz, "
              "duration_s double, state string")
    spark.createDataFrame(row, schema).write.mode("append").parquet(f"{root}/run_metrics")


def daily_sales_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refresh's published tables; no rows when the gate stops the run."""
    root = f"{shared_dir(spark)}/daily_sales_refresh-{uuid.uuid4().hex}"
    try:
        return run_daily_sales_refresh(spark, base_dir, root)
    except quality.QualityGateError:
        return spark.createDataFrame([], PUBLISHED)


def build_marketing_marts(spark: SparkSession, base_dir: str, work_dir: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """The six marketing, product and feature marts over one shared enriched-lines table.

    The enriched lines are written once below ``work_dir`` and read back, so
    the four marts that need them share one join instead of repeating it.
    """
    orders = staging.stage_orders(read_raw(spark, base_dir, "shop_orders"))
    items = staging.stage_order_items(read_raw(spark, base_dir, "order_lines"))
    catalogue = staging.stage_products(read_raw(spark, base_dir, "products"))
    events = staging.stage_events(read_raw(spark, base_dir, "web_events"))
    enriched_path = f"{work_dir}/enriched_lines"
    sales.enriched_lines(items, catalogue, orders).write.mode("overwrite").parquet(enriched_path)
    enriched = spark.read.parquet(enriched_path)
    shares = products.cumulative_share(products.product_revenue(enriched))
    return {
        "cohort_retention": cohorts.cohort_retention(orders),
        "conversion_funnel": funnel.conversion_funnel(funnel.funnel_steps(events)),
        "rfm_segments": segments.rfm_segments(segments.rfm_scores(segments.rfm_metrics(enriched))),
        "abc_analysis": products.abc_analysis(shares),
        "sales_dynamics": growth.sales_dynamics(growth.monthly_revenue(enriched)),
        "ltv_features": features.ltv_features(enriched, orders, as_of),
    }


def run_marketing_marts_refresh(spark: SparkSession, base_dir: str, root: str, schema: str | None = None) -> DataFrame:
    """Build and publish the six marts together; readers switch only when all are written and checked.

    With ``schema``, the marts are also views in that schema.
    """
    work = f"{root}/work-{uuid.uuid4().hex}"
    marts = build_marketing_marts(spark, base_dir, work)
    paths = publish_tables(spark, marts, f"{root}/marts", MARKETING_KEYS, schema)
    remove_own(spark, work)
    return _row_counts(spark, paths)


def marketing_marts_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the six marketing marts published together."""
    return run_marketing_marts_refresh(spark, base_dir, f"{shared_dir(spark)}/marketing_marts-{uuid.uuid4().hex}")


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a published mart below ``root``."""
    paths = current_paths(spark, f"{root}/marts")
    if name not in paths:
        raise FileNotFoundError(f"no {name} published below {root}")
    return spark.read.parquet(paths[name])


SCHEMAS = {
    **dict.fromkeys(["sales_fact", "customer_dimension", "daily_sales_kpi", "cohort_retention", "conversion_funnel",
                     "rfm_segments", "abc_analysis", "sales_dynamics"], "analytics"),
    "ltv_features": "ml_features",
}
ACCEPTED = {
    "rfm_segments": {"segment": (*(rule[0] for rule in segments.SEGMENT_RULES), segments.OTHER_SEGMENT)},
    "abc_analysis": {"abc_class": ("A", "B", "C")},
}
MART_RULES = {name: MartRules(tuple(key), ACCEPTED.get(name, {})) for name, key in {**SALES_KEYS, **MARKETING_KEYS}.items()}
TEST_REPORT = "schema_name string, table_name string, test string, rows long, failures long"


def publish_tested(spark: SparkSession, marts: dict[str, DataFrame], root: str, schemas: dict[str, str],
                   rules: dict[str, MartRules]) -> DataFrame:
    """Write marts, test them, and only then make all current and readable as ``schema.name`` together.

    Returns one row per mart and test. A repeated key or a value that is not accepted raises an error
    that lists what failed, and the marts published before stay as they were. Missing keys are only reported.
    """
    report = []

    def accept(written: dict[str, DataFrame]) -> None:
        for name, rule in rules.items():
            report.extend((schemas[name], name, *result) for result in rule_results(written[name], rule))
        failed = [f"{schema}.{name}: {n} of {rows} rows fail {test}"
                  for schema, name, test, rows, n in report if n and test != "not_null"]
        if failed:
            raise MartTestError("; ".join(failed))

    publish_tables(spark, marts, root, schema=schemas, accept=accept)
    return spark.createDataFrame(report, TEST_REPORT)


def run_tested_marts_refresh(spark: SparkSession, base_dir: str, root: str, schemas: dict[str, str] = SCHEMAS) -> DataFrame:
    """Build all nine marts, and publish them below ``root`` and in the catalog if they pass their tests."""
    work = f"{root}/work-{uuid.uuid4().hex}"
    orders = staging.stage_orders(read_raw(spark, base_dir, "shop_orders"))
    lines = sales.order_lines(orders, staging.stage_order_items(read_raw(spark, base_dir, "order_lines")))
    marts = {
        "sales_fact": sales.sales_fact(lines),
        "customer_dimension": sales.customer_dimension(orders),
        "daily_sales_kpi": sales.daily_sales(lines),
        **build_marketing_marts(spark, base_dir, work),
    }
    try:
        return publish_tested(spark, marts, f"{root}/marts", schemas, MART_RULES)
    finally:
        remove_own(spark, work)


def mart_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test results of all nine marts, which are then readable in the schemas analytics and ml_features."""
    return run_tested_marts_refresh(spark, base_dir, f"{shared_dir(spark)}/tested_marts-{uuid.uuid4().hex}")
