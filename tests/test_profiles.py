"""Profiles equal their SQL statement; approximate ones stay within their bounds."""

import pandas as pd
import pytest

from shoplens.operators import profiling
from shoplens.plans import profiles, profiles_sql
from tests.oracle import assert_same, duck

EXACT = ["profile_table", "profile_columns", "profile_numeric", "customer_dimension_profile",
         "profile_histogram", "profile_values", "profile_correlations", "profile_cramers_v", "profile_warnings"]


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", EXACT)
def test_profile_matches_sql(spark, request, name, data):
    base = request.getfixturevalue(data)
    df = getattr(profiles, name)(spark, base)
    assert_same(df, duck(base), getattr(profiles_sql, name.upper() + "_SQL"))


def test_approx_quantiles_within_rank_bound(spark, odd_dir):
    got = {r["column_name"]: r for r in profiles.profile_numeric_approx(spark, odd_dir).collect()}
    exact = {r["column_name"]: r for r in profiles.profile_numeric(spark, odd_dir).collect()}
    pdf = pd.read_parquet(f"{odd_dir}/order_lines.parquet", columns=profiles.LINE_MEASURES)
    for name in profiles.LINE_MEASURES:
        values = pdf[name].dropna().astype(float)
        n = len(values)
        for key, p in profiling.QUANTILES:
            q = got[name][key]
            assert (values == q).any()
            below_or_equal = (values <= q).sum()
            below = (values < q).sum()
            target = n * p
            assert below - 0.01 * n <= target <= below_or_equal + 0.01 * n
        for key in ("n", "sum", "zeros", "negatives"):
            assert got[name][key] == exact[name][key]


def test_approx_columns_close_to_exact(spark, odd_dir):
    approx = {r["column_name"]: r for r in profiles.profile_columns_approx(spark, odd_dir).collect()}
    exact = {r["column_name"]: r for r in
             profiling.profile_columns(spark.read.parquet(f"{odd_dir}/web_events.parquet")).collect()}
    for name, row in exact.items():
        assert abs(approx[name]["distinct"] - row["distinct"]) <= max(0.05 * row["distinct"], 0)
        assert approx[name]["min_value"] == row["min_value"] and approx[name]["n"] == row["n"]


def test_warnings_match_brute_force(spark, odd_dir):
    got = {(r["column_name"], r["warning"]) for r in profiles.profile_warnings(spark, odd_dir).collect()}
    pdf = pd.read_parquet(f"{odd_dir}/order_lines.parquet")
    rows = len(pdf)
    expected = set()
    for c in pdf.columns:
        col = pdf[c]
        distinct = col.dropna().nunique()
        if distinct == 1:
            expected.add((c, "constant"))
        if distinct == rows:
            expected.add((c, "unique"))
        if col.isna().sum() / rows >= 0.05:
            expected.add((c, "missing"))
        if c in ("quantity", "unit_price", "total_price"):
            x = col.dropna().astype(float)
            if (x == 0).sum() / rows >= 0.10:
                expected.add((c, "zeros"))
            if abs(x.skew()) > 20:
                expected.add((c, "skewed"))
    assert got == expected


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    rows = profiling.profile_histogram(df, "x").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["n"]) for r in rows] == [(1, 3.0, 3.0, 2)]
    assert profiling.profile_histogram(df.where("x is null"), "x").count() == 0


def test_totals_ranks_and_quantiles_of_frequent_and_large_values(spark):
    rows = [(2**53 - 1, 1.0, None), (-(2**53) + 4, 2.0, None), (10**13 + 1, 2.0, None), (0, 3.0, None)]
    df = spark.createDataFrame(rows, "n long, x double, empty int")
    found = {r["column_name"]: r for r in profiling.profile_numeric(df).collect()}
    assert found["n"]["sum"] == 10**13 + 4
    assert (found["x"]["p25"], found["x"]["p50"], found["x"]["p75"], found["x"]["p95"]) == (1.75, 2.0, 2.25, 2.85)
    assert found["empty"]["n"] == 0 and found["empty"]["p50"] is None
    got = {(r.a, r.b, r.method): r.coefficient for r in profiling.profile_correlations(df, ["n", "x", "empty"]).collect()}
    # average ranks: n gives 4, 1, 3, 2 and x gives 1, 2.5, 2.5, 4
    assert got["n", "x", "spearman"] == pytest.approx(-0.632455532034, abs=1e-9)
    assert got["empty", "x", "spearman"] is None and len(got) == 6
