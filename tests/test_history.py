"""Type-2 history: SQL for the first merges, hand-worked cases and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import history
from shoplens.plans import history as hplans
from shoplens.plans import history_sql, marts
from tests.oracle import assert_same, duck, rows_of_spark

COLS = ["customer_id", "email", "country", "city", "age", "updated_at"]


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["snapshot_initial", "snapshot_merge", "snapshot_deletes", "dim_customer_history"])
def test_matches_sql(spark, request, name, data):
    base = request.getfixturevalue(data)
    assert_same(getattr(hplans, name)(spark, base), duck(base), getattr(history_sql, name.upper() + "_SQL"))


def _src(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, email string, country string, city string, "
                                       "age int, updated_at timestamp_ntz")


T1, T2, RUN = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)


def _laws(df):
    rows = df.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["customer_id"], []).append((r["valid_from"], r["valid_to"]))
    for spans in by_key.values():
        assert sum(1 for _, end in spans if end is None) <= 1
        spans.sort()
        for (a_start, a_end), (b_start, _) in zip(spans, spans[1:]):
            assert a_end is not None and a_end <= b_start
    assert len({r["scd_id"] for r in rows}) == len(rows)


def test_merge_with_deletes_small_case(spark):
    initial = history.snapshot_initial(
        _src(spark, [("a", "a@x", "DE", "B", 30, T1), ("b", "b@x", "DE", "B", 40, T1), ("c", "c@x", "FR", "P", 50, T1)]),
        "customer_id", "updated_at")
    source = _src(spark, [("a", "a2@x", "DE", "M", 30, T2), ("b", "edited", "DE", "B", 41, T1),
                          ("d", "d@x", "IT", "R", 20, T2)])
    merged = history.snapshot_merge(initial, source, "customer_id", "updated_at", COLS, close_deleted=True,
                                    run_ts=RUN)
    got = sorted((r["customer_id"], r["email"], r["valid_from"], r["valid_to"]) for r in merged.collect())
    assert got == [
        ("a", "a2@x", T2, None), ("a", "a@x", T1, T2), ("b", "b@x", T1, None), ("c", "c@x", T1, RUN),
        ("d", "d@x", T2, None),
    ]
    _laws(merged)
    again = history.snapshot_merge(merged, source, "customer_id", "updated_at", COLS, close_deleted=True,
                                   run_ts=RUN)
    assert sorted(rows_of_spark(again)[1]) == sorted(rows_of_spark(merged)[1])
    back = _src(spark, [("c", "c@x", "FR", "P", 50, T1)])
    reopened = history.snapshot_merge(merged, back, "customer_id", "updated_at", COLS, close_deleted=True,
                                      run_ts=dt.datetime(2025, 1, 5))
    c_rows = sorted((r["valid_from"], r["valid_to"]) for r in reopened.where("customer_id = 'c'").collect())
    assert c_rows == [(T1, RUN), (dt.datetime(2025, 1, 5), None)]
    _laws(reopened)


def test_rejected_keys_are_left_alone(spark):
    initial = history.snapshot_initial(_src(spark, [("a", "a@x", None, None, None, T1)]), "customer_id", "updated_at")
    # a repeated key in one dump: both rows rejected, the open version stays open
    source = _src(spark, [("a", "one", None, None, None, T2), ("a", "two", None, None, None, T2)])
    merged = history.snapshot_merge(initial, source, "customer_id", "updated_at", COLS, close_deleted=True,
                                    run_ts=RUN)
    assert [(r["email"], r["valid_to"]) for r in merged.collect()] == [("a@x", None)]


def test_replay_laws_and_rerun(spark, sf_dir, tmp_path):
    extracts = spark.read.parquet(f"{sf_dir}/customer_extracts.parquet")
    root = str(tmp_path / "hist")
    final = hplans.replay_dumps(spark, extracts, root)
    _laws(final)
    rows = sorted(rows_of_spark(final)[1], key=str)
    again = hplans.replay_dumps(spark, extracts, root)
    assert sorted(rows_of_spark(again)[1], key=str) == rows
    last = hplans.dump_times(extracts)[-1]
    reapplied = history.snapshot_merge(again, extracts.where(F.col("extract_ts") == F.lit(last)).select(*COLS),
                                       "customer_id", "updated_at", COLS, close_deleted=True, run_ts=last)
    assert sorted(rows_of_spark(reapplied)[1], key=str) == rows
    assert spark.read.parquet(f"{root}/quarantine").count() > 0


def test_dimension_history_equals_nightly_merges(spark, tmp_path):
    # made-up order headers loaded over five nights, with a re-sent row and a NULL date
    rows = [
        ("o1", "c1", dt.datetime(2025, 1, 1, 10), 10.0, dt.datetime(2025, 1, 2, 2)),
        ("o2", "c1", dt.datetime(2025, 1, 3, 9), 5.0, dt.datetime(2025, 1, 4, 2)),
        ("o2", "c1", dt.datetime(2025, 1, 3, 9), 5.0, dt.datetime(2025, 1, 6, 2)),
        ("o3", "c2", None, 7.0, dt.datetime(2025, 1, 2, 2)),
        ("o4", "c2", dt.datetime(2025, 1, 1, 8), 3.0, dt.datetime(2025, 1, 5, 2)),
        ("o5", "c1", dt.datetime(2025, 1, 2, 8), 1.0, dt.datetime(2025, 1, 5, 2)),
        ("o6", None, dt.datetime(2025, 1, 4, 8), 1.0, dt.datetime(2025, 1, 5, 2)),
        ("o7", "c3", dt.datetime(2025, 1, 6, 8), None, dt.datetime(2025, 1, 7, 2)),
        ("o8", "c1", dt.datetime(2025, 1, 6, 8), 2.0, dt.datetime(2025, 1, 7, 2)),
        # loaded at midnight, which still belongs to the night before
        ("o9", "c4", dt.datetime(2025, 1, 4, 8), 2.0, dt.datetime(2025, 1, 5)),
        ("o10", "c4", dt.datetime(2025, 1, 5, 8), 2.0, dt.datetime(2025, 1, 5, 2)),
    ]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_date timestamp_ntz, "
                                         "total_amount double, loaded_at timestamp_ntz") \
        .withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    closed_form = hplans.dimension_history(orders)
    nightly = hplans.nightly_dimension_history(spark, orders, str(tmp_path / "dim"))
    cols = ["customer_id", "first_order_date", "last_order_date", "total_orders", "lifetime_value",
            "valid_from", "valid_to"]
    assert sorted(rows_of_spark(closed_form.select(cols))[1], key=str) == \
        sorted(rows_of_spark(nightly.select(cols))[1], key=str)
    assert closed_form.where("customer_id = 'c1'").count() == 3
    assert closed_form.where("customer_id = 'c4'").count() == 2


def test_dimension_history_equals_nightly_merges_on_odd_tables(spark, odd_dir, tmp_path):
    from shoplens.operators import staging

    raw = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    orders = staging.stage_orders(raw, keep=("loaded_at",))
    days = [r[0] for r in orders.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").limit(20).collect()]
    first_days = orders.where(F.to_date("loaded_at") <= F.lit(days[-1]))
    cols = ["customer_id", "first_order_date", "last_order_date", "total_orders", "lifetime_value",
            "valid_from", "valid_to"]
    closed_form = hplans.dimension_history(first_days).select(cols)
    nightly = hplans.nightly_dimension_history(spark, first_days, str(tmp_path / "dim")).select(cols)
    assert sorted(rows_of_spark(closed_form)[1], key=str) == sorted(rows_of_spark(nightly)[1], key=str)
    _laws(nightly.withColumn("scd_id", F.concat_ws("|", "customer_id", F.col("valid_from").cast("string"))))


@pytest.mark.parametrize("close_deleted", [False, True])
def test_merging_the_same_dump_again_changes_nothing(spark, odd_dir, close_deleted):
    extracts = spark.read.parquet(f"{odd_dir}/customer_extracts.parquet")
    times = hplans.dump_times(extracts)
    first = extracts.where(F.col("extract_ts") == F.lit(times[0])).select(*COLS)
    second = extracts.where(F.col("extract_ts") == F.lit(times[1])).select(*COLS)
    initial = history.snapshot_initial(first, "customer_id", "updated_at", COLS)
    once = history.snapshot_merge(initial, second, "customer_id", "updated_at", COLS, close_deleted=close_deleted,
                                  run_ts=times[1]).cache()
    twice = history.snapshot_merge(once, second, "customer_id", "updated_at", COLS, close_deleted=close_deleted,
                                   run_ts=times[1])
    assert sorted(rows_of_spark(twice)[1], key=str) == sorted(rows_of_spark(once)[1], key=str)
    _laws(once)


def test_damaged_marker_and_old_dump_raise(spark, sf_dir, tmp_path):
    extracts = spark.read.parquet(f"{sf_dir}/customer_extracts.parquet")
    times = hplans.dump_times(extracts)
    root = str(tmp_path / "history")
    hplans.replay_dumps(spark, extracts.where(F.col("extract_ts") == F.lit(times[1]).cast("timestamp_ntz")), root)
    with pytest.raises(ValueError, match="came after"):
        hplans.replay_dumps(spark, extracts, root)
    (tmp_path / "history" / "current.json").write_text("")
    (tmp_path / "history" / ".current.json.crc").unlink(missing_ok=True)
    with pytest.raises(ValueError, match="empty"):
        hplans.replay_dumps(spark, extracts, root)


def test_closed_versions_keep_their_files(spark, sf_dir, tmp_path):
    extracts = spark.read.parquet(f"{sf_dir}/customer_extracts.parquet")
    times = hplans.dump_times(extracts)
    root = str(tmp_path / "history")
    hplans.replay_dumps(spark, extracts.where(F.col("extract_ts") <= F.lit(times[3])), root)
    before = hplans.HistoryStore(spark, root).table.parts
    hplans.replay_dumps(spark, extracts, root)
    after = hplans.HistoryStore(spark, root).table.parts
    assert len(before) > 2 and {k: v for k, v in before.items() if k != "open"}.items() <= after.items()
    assert after["open"] != before["open"] and len(after) > len(before)


def test_facts_take_the_version_of_their_time(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    versions = spark.createDataFrame([("a", "x", day(2), day(5)), ("a", "y", day(5), day(7)), ("a", "z", day(9), None)],
                                     "customer_id string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = [("a", day(d)) for d in (1, 2, 4, 5, 7, 9, 20)] + [("b", day(5)), (None, day(5)), ("a", None), ("a", day(5))]
    found = history.with_version_at(spark.createDataFrame(facts, "customer_id string, at timestamp_ntz"), versions, "customer_id", "at", ["city"])
    assert found.columns == ["customer_id", "at", "city", "version_from"]
    cities = {1: None, 2: "x", 4: "x", 5: "y", 7: None, 9: "z", 20: "z"}
    assert sorted(((r.customer_id, r.at, r.city) for r in found.collect()), key=str) == sorted(
        ((c, t, cities[t.day] if c == "a" and t else None) for c, t in facts), key=str)


def test_sales_facts_keep_rows_and_revenue(spark, sf_dir):
    total = lambda rows: tuple(rows.selectExpr("count(*)", "sum(total_revenue)").first())
    found = hplans.sales_fact_as_of(spark, sf_dir)
    assert total(found) == total(marts.sales_fact(spark, sf_dir)) and found.where("country IS NOT NULL").count() > 0
