"""Erasing deleted customers from the raw tables."""

import pytest

from shoplens.plans import erasure, erasure_sql
from shoplens.sources.sinks import current_paths
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_report_matches_sql(spark, request, data):
    base = request.getfixturevalue(data)
    assert_same(erasure.customer_erasure(spark, base), duck(base), erasure_sql.CUSTOMER_ERASURE_SQL)


def _landed(spark, folder):
    # made-up customers: b is deleted, c was deleted and has returned
    tables = {
        "customer_extracts": ([("a", 1), ("b", 1), ("c", 1), ("a", 2), ("b", 2), ("a", 3), ("c", 3), (None, 1)], "customer_id string, extract_ts int"),
        "shop_customers": ([("a", "x"), ("b", "y"), ("b", "y"), (None, "z"), ("B", "w")], "customer_id string, city string"),
        "shop_orders": ([("o1", "a", 5.0), ("o2", "b", 7.0), ("o2", "b", 7.0), ("o3", None, 1.0)], "order_id string, customer_id string, total double"),
        "web_events": ([("e1", "b"), ("e2", "c")], "event_id string, customer_id string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_only_deleted_customers_go(spark, tmp_path):
    _landed(spark, tmp_path / "raw")
    report = erasure.erase_customers(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert {tuple(r) for r in report.collect()} == {
        ("customer_extracts", 8, 2, 0), ("shop_customers", 5, 2, 0), ("shop_orders", 4, 0, 2), ("web_events", 2, 0, 1)}
    orders = spark.read.parquet(current_paths(spark, str(tmp_path / "out"))["shop_orders"])
    assert sorted(map(tuple, orders.collect()), key=str) == sorted(
        [("o1", "a", 5.0), ("o2", None, 7.0), ("o2", None, 7.0), ("o3", None, 1.0)], key=str)


def test_nothing_is_published_if_an_id_is_left(spark, tmp_path, monkeypatch):
    _landed(spark, tmp_path / "raw")
    monkeypatch.setattr(erasure, "without_customers", lambda rows, erased: rows)
    with pytest.raises(erasure.ErasureError, match="shop_orders"):
        erasure.erase_customers(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert current_paths(spark, str(tmp_path / "out")) == {}
