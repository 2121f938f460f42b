"""Scheduler metrics and alert rules against SQL and small hand-worked logs."""

import datetime as dt

import pytest

from shoplens.operators import monitoring
from shoplens.plans import monitoring as mplans
from shoplens.plans import monitoring_sql
from tests.oracle import assert_same, duck

NAMES = ["task_metrics", "dag_run_durations", "staleness_alerts", "failure_alerts", "alert_reminders",
         "alert_digests"]


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, request, name, data):
    base = request.getfixturevalue(data)
    assert_same(getattr(mplans, name)(spark, base), duck(base), getattr(monitoring_sql, name.upper() + "_SQL"))


T0 = dt.datetime(2025, 7, 1)
SCHEMA = ("attempt_id bigint, dag_id string, run_id string, task_id string, try_number int, "
          "started_at timestamp_ntz, finished_at timestamp_ntz, state string")


def _log(spark, rows):
    return spark.createDataFrame(
        [(i, d, "r", t, 1, T0 + dt.timedelta(hours=h) - dt.timedelta(minutes=1), T0 + dt.timedelta(hours=h), s)
         for i, (d, t, h, s) in enumerate(rows)], SCHEMA)


def test_staleness_gap_and_reminders(spark):
    log = _log(spark, [("d", "t", 0, "success"), ("d", "t", 24, "success"), ("d", "t", 52, "success")])
    as_of = T0 + dt.timedelta(hours=60)
    alerts = monitoring.staleness_alerts(log, as_of).collect()
    assert [(a["fired_at"], a["resolved_at"]) for a in alerts] == [
        (T0 + dt.timedelta(hours=49), T0 + dt.timedelta(hours=52))]
    notices = sorted(r["notify_at"] for r in monitoring.alert_reminders(
        monitoring.staleness_alerts(log, as_of), as_of).collect())
    assert notices == [T0 + dt.timedelta(hours=h) for h in (49, 50, 51)]


def test_consecutive_failures_form_one_alert(spark):
    states = ["success", "failed", "up_for_retry", "success", "failed"]
    log = _log(spark, [("d", "t", h, s) for h, s in enumerate(states)])
    alerts = sorted((a["fired_at"], a["resolved_at"]) for a in monitoring.failure_alerts(log).collect())
    assert alerts == [(T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)), (T0 + dt.timedelta(hours=4), None)]
