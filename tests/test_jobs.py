"""Refresh and load jobs: gate behaviour, all-or-none publishing, resumable upserts."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.operators.mart_rules import MartRules, MartTestError, rule_results
from shoplens.plans import loads, loads_sql, marts, profiles, refresh
from shoplens.sources.parts import PartedTable
from shoplens.sources.sinks import RepeatedKeyError, current_paths, publish_tables
from tests.oracle import assert_same, duck, rows_of_spark


def test_failed_gate_writes_nothing(spark, sf_dir, tmp_path):
    root = str(tmp_path / "refresh")
    with pytest.raises(quality.QualityGateError):
        refresh.run_daily_sales_refresh(spark, sf_dir, root)
    assert not os.path.exists(f"{root}/marts") and not os.path.exists(f"{root}/customer_history")
    assert not os.path.exists(f"{root}/profiles")
    assert spark.read.parquet(f"{root}/gate_results").first()["success"] is False
    assert spark.read.parquet(f"{root}/run_metrics").first()["state"] == "failed"
    assert refresh.daily_sales_refresh(spark, sf_dir).count() == 0


@pytest.fixture(scope="module")
def clean_dir(spark, tmp_path_factory):
    """A copy of the small tables whose order headers pass the orders suite."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path_factory.mktemp("clean"))
    orders = spark.read.parquet(f"{base}/shop_orders.parquet")
    clean = (orders.where("order_id is not null and order_date is not null and customer_id is not null")
             .where(F.col("status").isin("pending", "shipped", "delivered", "cancelled"))
             .dropDuplicates(["order_id"]))
    clean.write.parquet(f"{out}/shop_orders.parquet")
    for name in ("order_lines", "check_specs", "products", "web_events"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


def test_refresh_publishes_when_gate_passes(spark, clean_dir, tmp_path):
    root = str(tmp_path / "refresh")
    counts = {r["table_name"]: r["rows"] for r in refresh.run_daily_sales_refresh(spark, clean_dir, root).collect()}
    assert counts == {
        "sales_fact": marts.sales_fact(spark, clean_dir).count(),
        "customer_dimension": marts.customer_dimension(spark, clean_dir).count(),
        "daily_sales_kpi": marts.daily_sales_kpi(spark, clean_dir).count(),
    }
    profile = spark.read.parquet(f"{root}/profiles/customer_dimension_profile")
    assert profile.count() == profiles.customer_dimension_profile(spark, clean_dir).count()
    first = sorted(rows_of_spark(refresh.published(spark, root, "sales_fact"))[1], key=str)
    history = sorted(rows_of_spark(current_history(spark, root))[1], key=str)
    refresh.run_daily_sales_refresh(spark, clean_dir, root)
    assert sorted(rows_of_spark(refresh.published(spark, root, "sales_fact"))[1], key=str) == first
    assert sorted(rows_of_spark(current_history(spark, root))[1], key=str) == history
    assert spark.read.parquet(f"{root}/run_metrics").where("state = 'success'").count() == 2


def current_history(spark, root):
    from shoplens.plans.history import HistoryStore

    return HistoryStore(spark, f"{root}/customer_history").current()


def test_marts_by_name_and_repeated_keys(spark, tmp_path):
    root = str(tmp_path / "marts")
    good, bad = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string"), spark.createDataFrame([(1, "c")] * 2, "k int, v string")
    publish_tables(spark, {"m": good}, root, {"m": ["k"]}, "named_marts")
    with pytest.raises(RepeatedKeyError):
        publish_tables(spark, {"m": bad}, root, {"m": ["k"]}, "named_marts")
    assert {r.v for r in spark.sql("SELECT v FROM named_marts.m").collect()} == {"a", "b"}
    assert spark.read.parquet(current_paths(spark, root)["m"]).count() == 2
    publish_tables(spark, {"m": good.limit(0)}, root, {"m": ["k"]}, "named_marts")
    assert spark.table("named_marts.m").count() == 0


def test_mart_test_counts(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), ("a", None, "x"), (None, 2, None), ("b", 2, "z")]
    mart = spark.createDataFrame(rows, "k string, l int, v string")
    assert rule_results(mart, MartRules(("k", "l"), {"v": ("x", "y")})) == [
        ("unique", 5, 2), ("not_null", 5, 2), ("accepted_values", 5, 2)]
    assert rule_results(mart.limit(0), MartRules(("k",))) == [("unique", 0, 0), ("not_null", 0, 0)]


def test_tested_marts_switch_together(spark, tmp_path):
    def marts_of(version, labels=("A",)):
        kinds = {"first": "k int, label string", "second": "k int, version string"}
        return {"first": spark.createDataFrame([(i, label) for i, label in enumerate(labels)], kinds["first"]),
                "second": spark.createDataFrame([(1, version)], kinds["second"])}

    root, homes = str(tmp_path / "marts"), {"first": "tested_a", "second": "tested_b"}
    rules = {"first": MartRules(("k",), {"label": ("A", "B")}), "second": MartRules(("k",))}
    joined = "SELECT a.label, b.version FROM tested_a.first a, tested_b.second b"
    refresh.publish_tested(spark, marts_of("old"), root, homes, rules)
    before = current_paths(spark, root)
    with pytest.raises(MartTestError, match="tested_a.first: 1 of 2 rows fail accepted_values"):
        refresh.publish_tested(spark, marts_of("new", ["B", "C"]), root, homes, rules)
    assert current_paths(spark, root) == before and [tuple(r) for r in spark.sql(joined).collect()] == [("A", "old")]
    definitions = [spark.sql(f"SHOW CREATE TABLE {t}").first()[0] for t in ("tested_a.first", "tested_b.second")]
    report = refresh.publish_tested(spark, marts_of("new", ["B"]), root, homes, rules).collect()
    assert {tuple(r) for r in report} == {("tested_a", "first", "unique", 1, 0), ("tested_a", "first", "not_null", 1, 0),
                                          ("tested_a", "first", "accepted_values", 1, 0), ("tested_b", "second", "unique", 1, 0),
                                          ("tested_b", "second", "not_null", 1, 0)}
    assert [tuple(r) for r in spark.sql(joined).collect()] == [("B", "new")]
    # the views stayed the same, so what switched is the one file that names the version
    assert definitions == [spark.sql(f"SHOW CREATE TABLE {t}").first()[0] for t in ("tested_a.first", "tested_b.second")]
    wider = {**marts_of("newer"), "second": spark.createDataFrame([(1, "newer", 2.0)], "k int, version string, more double")}
    refresh.publish_tested(spark, wider, root, homes, rules)
    assert spark.table("tested_b.second").columns == ["k", "version", "more"]


def test_all_marts_are_tested_and_named(spark, clean_dir, tmp_path):
    report = refresh.run_tested_marts_refresh(spark, clean_dir, str(tmp_path / "tested")).collect()
    assert len(report) == 18 and {r.table_name for r in report} == set(refresh.SCHEMAS) - {"conversion_funnel"}
    for name, schema in refresh.SCHEMAS.items():
        expected = getattr(marts, name)(spark, clean_dir)
        assert sorted(rows_of_spark(spark.table(f"{schema}.{name}"))[1], key=str) == sorted(rows_of_spark(expected)[1], key=str)
        assert {r.rows for r in report if r.table_name == name} <= {expected.count()}


def test_marketing_refresh_counts(spark, clean_dir, tmp_path):
    got = {r["table_name"]: r["rows"] for r in
           refresh.run_marketing_marts_refresh(spark, clean_dir, str(tmp_path / "mk")).collect()}
    for name in ("cohort_retention", "conversion_funnel", "rfm_segments", "abc_analysis", "sales_dynamics",
                 "ltv_features"):
        assert got[name] == getattr(marts, name)(spark, clean_dir).count(), name


def test_raw_load_is_all_or_none(spark, sf_dir, tmp_path):
    root = str(tmp_path / "raw")
    got = {r["table_name"]: r["rows"] for r in loads.load_replace(spark, sf_dir, root).collect()}
    for name, n in got.items():
        assert n == spark.read.parquet(f"{sf_dir}/{name}.parquet").count()
    before = current_paths(spark, root)
    broken = str(tmp_path / "landing")
    for name in loads.LANDING_TABLES:
        df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        if name == "task_runs":
            df = df.drop("state")
        df.write.parquet(f"{broken}/{name}.parquet")
    with pytest.raises(ValueError, match="state"):
        loads.load_replace(spark, broken, root)
    assert current_paths(spark, root) == before


def test_upsert_latest_wins_and_resumes(spark, odd_dir, tmp_path):
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    once = loads.upsert_orders(spark, orders, str(tmp_path / "once"))
    assert_same(once, duck(odd_dir), loads_sql.ORDERS_UPSERT_SQL)
    root = str(tmp_path / "resumed")
    loads.upsert_orders(spark, orders.where("loaded_at < timestamp_ntz'2024-09-01 00:00:00'"), root,
                        days_per_commit=60)
    resumed = loads.upsert_orders(spark, orders, root, days_per_commit=120)
    again = loads.upsert_orders(spark, orders, root)
    expected = sorted(rows_of_spark(once)[1], key=str)
    assert sorted(rows_of_spark(resumed)[1], key=str) == expected
    assert sorted(rows_of_spark(again)[1], key=str) == expected
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() == orders.where("order_id is null").count()


def test_late_and_repeated_loads_lose_no_order(spark, tmp_path):
    def orders(*rows):
        return spark.createDataFrame(
            [(order, "c", None, "pending", 1.0, f"2024-01-{day:02d} {hour:02d}:00:00") for order, day, hour in rows],
            "order_id string, customer_id string, order_date timestamp_ntz, status string, total_amount double, at string",
        ).withColumn("loaded_at", F.col("at").cast("timestamp_ntz")).drop("at")

    root = str(tmp_path / "orders")
    first = [("a", 2, 1), (None, 2, 2), ("b", 4, 1)]
    loads.upsert_orders(spark, orders(*first), root)
    later = [*first, ("c", 3, 1), (None, 3, 1), ("d", 4, 2)]  # a late load, and more rows of one merged before
    for _ in range(2):
        merged = loads.upsert_orders(spark, orders(*later), root)
        assert {r.order_id for r in merged.collect()} == {"a", "b", "c", "d"}
        assert spark.read.parquet(f"{root}/rejects").count() == 2
    versions = len(os.listdir(f"{root}/orders"))
    loads.upsert_orders(spark, orders(*later), root)
    assert len(os.listdir(f"{root}/orders")) == versions


def test_upsert_rewrites_only_touched_months(spark, tmp_path):
    def orders(*rows):
        return spark.createDataFrame(
            [(order, "c", f"{month}-05 00:00:00" if month else None, status, 1.0, f"2024-05-{day:02d} 01:00:00")
             for order, month, status, day in rows],
            "order_id string, customer_id string, order_date string, status string, total_amount double, loaded_at string",
        ).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("order_date", "loaded_at")})

    root = str(tmp_path / "orders")
    first = [("a", "2024-01", "new", 1), ("b", "2024-02", "new", 1), ("c", "2024-03", "new", 1), ("d", None, "new", 1)]
    loads.upsert_orders(spark, orders(*first), root)
    before = PartedTable(spark, f"{root}/orders").parts
    assert set(before) == {"m2024-01", "m2024-02", "m2024-03", "undated"}
    # b is sent again with a date in March, so it leaves February empty
    merged = loads.upsert_orders(spark, orders(*first, ("b", "2024-03", "moved", 2)), root)
    after = PartedTable(spark, f"{root}/orders").parts
    assert set(after) == set(before) - {"m2024-02"}
    assert {p for p in after if after[p] == before[p]} == {"m2024-01", "undated"}
    assert {(r.order_id, r.status) for r in merged.collect()} == {("a", "new"), ("b", "moved"), ("c", "new"), ("d", "new")}


def test_one_bad_landing_file_fails_the_load(spark, sf_dir, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "raw")
    products = spark.read.parquet(f"{sf_dir}/products.parquet")
    products.coalesce(1).write.parquet(f"{landing}/products.parquet")
    loads.load_replace(spark, str(landing), root, ["products"])
    before = current_paths(spark, root)
    products.drop("price").coalesce(1).write.mode("append").parquet(f"{landing}/products.parquet")
    with pytest.raises(ValueError, match="price"):
        loads.load_replace(spark, str(landing), root, ["products"])
    assert current_paths(spark, root) == before
