"""Sources and sinks: declared schemas, views, catalog tables, run-partitioned results."""

import pytest
from pyspark.sql import functions as F

from shoplens.sources import append_results, publish_table, publish_view, read_raw
from shoplens.sources.tables import RAW_SCHEMAS, conform


def test_read_raw_uses_declared_schema(spark, sf_dir):
    for name, schema in RAW_SCHEMAS.items():
        assert read_raw(spark, sf_dir, name).schema == schema


def test_conform_rejects_missing_and_narrowing(spark):
    df = spark.createDataFrame([(1, "a")], "attempt_id int, dag_id string")
    with pytest.raises(ValueError, match="missing"):
        conform(df, RAW_SCHEMAS["task_runs"], "task_runs")
    products = spark.createDataFrame([("p", "n", "c", "1.5")], "product_id string, product_name string, "
                                                              "category string, price string")
    with pytest.raises(TypeError, match="price"):
        conform(products, RAW_SCHEMAS["products"], "products")
    widened = conform(spark.createDataFrame([("p", "n", "c", 2)], "product_id string, product_name string, "
                                                                  "category string, price int"),
                      RAW_SCHEMAS["products"], "products")
    assert widened.first()["price"] == 2.0


def test_view_and_catalog_table(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    publish_view(df, "small_view")
    assert spark.sql("SELECT SUM(v) FROM small_view").first()[0] == 3
    name = publish_table(df, "marts_test", "small", partition_by=["k"])
    publish_table(df.where("k = 'a'"), "marts_test", "small", partition_by=["k"])
    assert spark.table(name).count() == 1


def test_results_partitioned_by_run(spark, tmp_path):
    target = str(tmp_path / "results")
    df = spark.createDataFrame([(1, True), (2, False)], "check_id bigint, success boolean")
    append_results(df, target, "r1")
    append_results(df.where("check_id = 1"), target, "r2")
    append_results(df.where("check_id = 2"), target, "r1")
    got = sorted((r["run_id"], r["check_id"]) for r in spark.read.parquet(target).select(
        F.col("run_id").cast("string"), "check_id").collect())
    assert got == [("r1", 2), ("r2", 1)]


def test_publish_is_all_or_none(spark, tmp_path):
    from pyspark.errors import PySparkException

    from shoplens.sources import publish_tables
    from shoplens.sources.sinks import current_paths

    root = str(tmp_path / "marts")
    good = spark.createDataFrame([(1,)], "v int")
    publish_tables(spark, {"a": good, "b": good}, root)
    before = current_paths(spark, root)
    # a table whose computation fails halfway through the refresh
    failing = good.select(F.raise_error(F.lit("made-up failure for the test")).alias("v"))
    with pytest.raises(PySparkException):
        publish_tables(spark, {"a": good, "b": failing}, root)
    assert current_paths(spark, root) == before
    assert spark.read.parquet(before["b"]).count() == 1
