"""Checks, suites and the gate against SQL and a pandas brute force."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.plans import quality as qplans
from shoplens.plans import quality_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["check_unique", "check_not_null", "check_accepted_values", "failing_rows"])
def test_check_matches_sql(spark, request, name, data):
    base = request.getfixturevalue(data)
    assert_same(getattr(qplans, name)(spark, base), duck(base), getattr(quality_sql, name.upper() + "_SQL"))


def _brute(pdf: pd.DataFrame, spec) -> tuple:
    col = pdf[spec.column_name]
    n = len(col)
    missing = int(col.isna().sum())
    nonnull = col.dropna()
    if spec.check_type == "not_null":
        unexpected, considered = missing, n
    elif spec.check_type == "unique":
        counts = nonnull.value_counts()
        unexpected, considered = int(counts[counts > 1].sum()), n - missing
    else:
        unexpected, considered = int((~nonnull.isin(list(spec.value_set))).sum()), n - missing
    success = True if considered == 0 else (1.0 - unexpected / considered >= spec.mostly)
    return n, missing, unexpected, success


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_run_suite_matches_brute_force(spark, request, data):
    base = request.getfixturevalue(data)
    got = {r["check_id"]: r for r in qplans.run_suite(spark, base).collect()}
    specs = quality.specs_from_table(spark.read.parquet(f"{base}/check_specs.parquet"))
    assert len(got) == len(specs)
    for spec in specs:
        pdf = pd.read_parquet(f"{base}/{spec.table_name}.parquet", columns=[spec.column_name])
        row = got[spec.check_id]
        assert (row["element_count"], row["missing_count"], row["unexpected_count"], row["success"]) == _brute(
            pdf, spec
        ), spec
        assert row["check_name"] == spec.check_type and row["suite"] == spec.suite


def test_small_unique_check(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "v string")
    strict = quality.check_unique(df, "v", 1.0).first()
    assert (strict["element_count"], strict["missing_count"], strict["unexpected_count"]) == (5, 1, 2)
    assert strict["unexpected_percent"] == 50.0 and strict["success"] is False
    assert quality.check_unique(df, "v", 0.5).first()["success"] is True


def test_empty_check_passes(spark):
    df = spark.createDataFrame([], "v string")
    for result in (quality.check_unique(df, "v"), quality.check_not_null(df, "v"),
                   quality.check_accepted_values(df, "v", ["x"])):
        row = result.first()
        assert row["element_count"] == 0 and row["success"] is True and row["unexpected_percent"] is None


def test_suite_statistics_and_gate(spark, sf_dir, tmp_path):
    stats = {r["suite"]: r for r in qplans.suite_statistics(spark, sf_dir).collect()}
    assert stats["orders_expectations"]["success"] is False
    with pytest.raises(quality.QualityGateError) as failure:
        qplans.gate_orders(spark, sf_dir, str(tmp_path / "out"))
    assert "unique(order_id)" in str(failure.value)
    assert not (tmp_path / "out").exists()
    summary = failure.value.summary.first()
    assert summary["evaluated"] == stats["orders_expectations"]["evaluated"]


def test_gate_publishes_when_suite_passes(spark, tmp_path):
    good = spark.createDataFrame([("o1", "c1", "pending"), ("o2", "c2", "shipped")],
                                 "order_id string, customer_id string, status string")
    specs = [quality.CheckSpec("unique", "order_id", 1.0, None, 1, "s", "t"),
             quality.CheckSpec("accepted_values", "status", 1.0, ("pending", "shipped"), 2, "s", "t")]
    summary = quality.quality_gate({"t": good}, specs, "s").first()
    assert summary["success"] is True and summary["evaluated"] == 2
    bad = good.union(spark.createDataFrame([("o1", "c3", "lost")], good.schema))
    with pytest.raises(quality.QualityGateError):
        quality.quality_gate({"t": bad}, specs, "s")
    assert quality.failing_rows(bad, specs[0]).where(F.col("order_id") == "o1").count() == 2
