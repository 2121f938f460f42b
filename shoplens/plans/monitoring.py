"""Scheduler-log metrics and alerts read from the raw task_runs table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import monitoring
from shoplens.sources import read_raw

AS_OF = "2026-01-01 00:00:00"


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "task_runs")


def task_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily attempts, failures and durations per job task."""
    return monitoring.task_metrics(_runs(spark, base_dir))


def dag_run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration and outcome of every scheduled job run."""
    return monitoring.dag_run_durations(_runs(spark, base_dir))


def staleness_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warnings for jobs silent longer than a day plus the hold."""
    return monitoring.staleness_alerts(_runs(spark, base_dir), AS_OF)


def failure_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critical alerts for runs of task failures, resolved by the next success."""
    return monitoring.failure_alerts(_runs(spark, base_dir))


def alert_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts grouped by name into ten-second notification windows."""
    return monitoring.alert_digests(monitoring.all_alerts(_runs(spark, base_dir), AS_OF))


def alert_reminders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification times of every alert: on firing, then hourly until it ends."""
    return monitoring.alert_reminders(monitoring.all_alerts(_runs(spark, base_dir), AS_OF), AS_OF)
