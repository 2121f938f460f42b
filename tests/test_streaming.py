"""Streaming jobs on small landing folders written by the tests (all rows made up for the test)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens.operators import monitoring
from shoplens.sources.tables import RAW_SCHEMAS
from shoplens.streaming import alerts, clickstream, metrics
from shoplens.streaming import sales as sales_stream

T0 = dt.datetime(2025, 7, 1)


def _land(spark, landing, index, rows, name):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{landing}/{index:05d}")
    part = [f for f in os.listdir(f"{landing}/{index:05d}") if f.endswith(".parquet")][0]
    os.rename(f"{landing}/{index:05d}/{part}", f"{landing}/part-{index:05d}.parquet")


def _run(spark, dag, task, hours, state, attempt):
    at = T0 + dt.timedelta(hours=hours)
    return (attempt, dag, "r", task, 1, at - dt.timedelta(minutes=2), at, state)


def _marker(name, column, at):
    return tuple(at if f.name == column else None for f in RAW_SCHEMAS[name].fields)


def test_alert_stream_across_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [_run(spark, "d", "t", 0, "success", 1), _run(spark, "d", "t", 1, "failed", 2),
             _run(spark, "d", "t", 2, "up_for_retry", 3), _run(spark, "d", "t", 2, "up_for_retry", 3)]
    second = [_run(spark, "d", "t", 5, "success", 4), _run(spark, "d", "t", 40, "failed", 5)]
    as_of = T0 + dt.timedelta(hours=60)
    _land(spark, landing, 0, first, "task_runs")
    alerts.run_alert_stream(spark, landing, out, ckpt)
    _land(spark, landing, 1, second, "task_runs")
    _land(spark, landing, 2, [_marker("task_runs", "finished_at", as_of + dt.timedelta(minutes=10))], "task_runs")
    alerts.run_alert_stream(spark, landing, out, ckpt)
    alerts.run_alert_stream(spark, landing, out, ckpt)  # nothing new: nothing repeated
    log = spark.createDataFrame(first + second, RAW_SCHEMAS["task_runs"])
    expected = monitoring.all_alerts(log, as_of)
    got = alerts.current_alerts(spark, out)
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    notices = alerts.sent_notices(spark, out)
    assert notices.count() == notices.distinct().count() == monitoring.alert_reminders(expected, as_of).count()


def test_task_metrics_stream_closes_windows(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    rows = [_run(spark, "d", "t", h, "success", h) for h in (1, 2, 30)] + [_run(spark, "d", "t", 2, "success", 2)]
    _land(spark, landing, 0, rows, "task_runs")
    _land(spark, landing, 1, [_marker("task_runs", "finished_at", T0 + dt.timedelta(days=3))], "task_runs")
    got = {r["window_start"]: r["runs"] for r in metrics.run_task_metrics_stream(spark, landing, sink, ckpt).collect()}
    assert got == {T0: 2, T0 + dt.timedelta(days=1): 1}


def _event(eid, cust, etype, minute, received_minute, price=1.005):
    at = T0 + dt.timedelta(minutes=minute)
    return (eid, cust, etype, "home", at, None, price, T0 + dt.timedelta(minutes=received_minute))


def test_events_ingest_and_funnel_stream(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(spark, landing, 0, [_event("e1", "c1", "view", 0, 0), _event("e2", None, "view", 1, 1),
                              _event("e3", "c1", "View", 2, 2), _event("e4", "c2", "purchase", 3, 3)], "web_events")
    _land(spark, landing, 1, [_event("e1", "c1", "view", 0, 9), _event("e5", "c2", "add_to_cart", 4, 10)],
          "web_events")
    events = clickstream.run_events_ingest(spark, landing, str(tmp_path / "ev"), str(tmp_path / "q"),
                                           str(tmp_path / "ck1"))
    got = {r["event_id"]: (r["received_at"], float(r["price"])) for r in events.collect()}
    assert got == {"e1": (T0, 1.01), "e4": (T0 + dt.timedelta(minutes=3), 1.01),
                   "e5": (T0 + dt.timedelta(minutes=10), 1.01)}
    reasons = {r["event_id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert reasons == {"e2": "missing customer_id", "e3": "unknown event_type"}
    row = clickstream.run_funnel_stream(spark, landing, str(tmp_path / "steps"), str(tmp_path / "ck2")).first()
    assert (row["total_customers"], row["views"], row["carts"], row["purchases"]) == (2, 1, 1, 1)


def test_daily_sales_stream_updates_late_days(spark, tmp_path):
    orders = spark.createDataFrame(
        [("o1", "c1", T0, "shipped", 10.0), ("o2", "c1", T0 + dt.timedelta(days=1), "shipped", 10.0)],
        "order_id string, customer_id string, order_date timestamp_ntz, status string, total_amount double",
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    landing = str(tmp_path / "in")
    def line(item, order, qty, price):
        return (item, order, "p", qty, price, qty * price, T0)

    _land(spark, landing, 0, [line("i1", "o1", 1, 2.0), line("i2", "o2", 2, 3.0)], "order_lines")
    _land(spark, landing, 1, [line("i3", "o1", 1, 5.0), line("i4", "o9", 1, 1.0)], "order_lines")
    sales_stream.store_headers(orders, str(tmp_path / "headers"))
    kpi = sales_stream.run_daily_sales_stream(spark, landing, str(tmp_path / "headers"), str(tmp_path / "w"), str(tmp_path / "ck"))
    got = {r["sales_day"]: (r["orders_count"], float(r["revenue"]), r["avg_order_value"]) for r in kpi.collect()}
    assert got == {T0: (1, 7.0, 3.5), T0 + dt.timedelta(days=1): (1, 6.0, 6.0)}


def test_event_delivered_again_is_stored_once(spark, tmp_path):
    def batch(*events):
        return spark.createDataFrame(list(events), RAW_SCHEMAS["web_events"])

    folders = [str(tmp_path / name) for name in ("events", "quarantine", "ids")]
    first, day = _event("e1", "c1", "view", 0, 0), 24 * 60
    clickstream.ingest_batch(batch(first), 0, *folders)
    # weeks later, once as it was and once with a time on another day
    again = batch(_event("e1", "c1", "view", 0, 30 * day), _event("e1", "c1", "view", day, 31 * day), _event("e2", "c1", "view", day, day))
    for _ in range(2):  # a retried batch keeps what it stored
        clickstream.ingest_batch(again, 1, *folders)
        stored = spark.read.parquet(folders[0]).collect()
        assert sorted((r.event_id, r.timestamp) for r in stored) == [("e1", T0), ("e2", T0 + dt.timedelta(days=1))]


def test_sales_batch_reads_only_the_headers_it_needs(spark, tmp_path):
    orders = spark.range(2000).select(F.concat(F.lit("o"), F.col("id")).alias("order_id"), F.lit("c").alias("customer_id"))
    sales_stream.store_headers(orders, str(tmp_path / "headers"))
    headers = spark.read.parquet(str(tmp_path / "headers"))
    lines = spark.createDataFrame([("o1",), ("o7",), ("o7",), ("unknown",), (None,)], "order_id string")
    needed = sales_stream.headers_of(lines, headers)
    files = needed.select("_metadata.file_path").distinct().count()
    assert 2 <= files <= 3 and headers.select("_metadata.file_path").distinct().count() > 200
    assert {r[0] for r in needed.select("order_id").collect()} >= {"o1", "o7"}
    plan = needed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "part#" in plan.split("PartitionFilters: [")[1].split("]")[0]
