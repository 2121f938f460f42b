"""Job-run metrics and alert rules over a scheduler log.

The log has one row per task attempt (dag_id, run_id, task_id, try_number,
started_at, finished_at, state). Alerts share one shape:
alertname, severity, pipeline, task, fired_at, resolved_at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import day_start, ntz
from shoplens.operators.ranking import with_running_sums

FAILED_STATES = ("failed", "up_for_retry")
ALERT_COLUMNS = ["alertname", "severity", "pipeline", "task", "fired_at", "resolved_at"]
HOUR_US = 3_600_000_000


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as a double (zone independent for timestamp_ntz)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def _ts(value) -> Column:
    return ntz(value)


def finished_attempts(runs: DataFrame) -> DataFrame:
    """Attempts that finished, each logged attempt once."""
    return runs.where(F.col("finished_at").isNotNull()).dropDuplicates(["attempt_id"])


def duration_aggregates(started: Column, finished: Column) -> list[Column]:
    """Mean and maximum duration in seconds.

    The mean divides an exact integer sum of microseconds once, so it does
    not depend on the order in which partial sums are combined.
    """
    micros = F.timestamp_diff("MICROSECOND", started, finished)
    return [
        (F.sum(micros).cast("double") / F.count(micros).cast("double") / F.lit(1_000_000.0)).alias("avg_duration_s"),
        F.max(micros.cast("double") / F.lit(1_000_000.0)).alias("max_duration_s"),
    ]


def task_metrics(runs: DataFrame) -> DataFrame:
    """Attempts, failures and durations per (day of finish, dag, task)."""
    return (
        finished_attempts(runs)
        .groupBy(day_start("finished_at").alias("window_start"), "dag_id", "task_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("state").isin(*FAILED_STATES)).alias("failures"),
            *duration_aggregates(F.col("started_at"), F.col("finished_at")),
        )
    )


def dag_run_durations(runs: DataFrame) -> DataFrame:
    """Per scheduled run: span, duration, tasks, attempts and outcome.

    Every aggregate is insensitive to repeated log rows (min, max, distinct
    counts, any-state flags), so no de-duplication shuffle is needed.
    """
    agg = runs.groupBy("dag_id", "run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.count_distinct("task_id").alias("tasks"),
        F.count_distinct("attempt_id").alias("attempts"),
        F.max((F.col("state") == "failed").cast("int")).alias("_failed"),
        F.max((F.col("state") == "running").cast("int")).alias("_running"),
    )
    state = F.when(F.col("_failed") == 1, "failed").when(F.col("_running") == 1, "running").otherwise("success")
    return agg.select(
        "dag_id",
        "run_id",
        "started_at",
        "finished_at",
        seconds_between(F.col("started_at"), F.col("finished_at")).alias("duration_s"),
        "tasks",
        "attempts",
        state.alias("state"),
    )


def staleness_alerts(runs: DataFrame, as_of, max_silence_hours: int = 25) -> DataFrame:
    """Warnings for jobs silent longer than the threshold (24 h plus a 1 h hold).

    A gap between consecutive finishes a < b longer than the threshold fires
    at a + threshold and resolves at b; a final gap up to ``as_of`` stays open.
    Distinct (job, finish time) pairs get global positions from a distributed
    sort, and each finish finds the next one of its job by an equi-join on
    (job, position + 1), so no job's history has to fit in one task.
    """
    limit_us = max_silence_hours * HOUR_US
    finishes = (
        runs.where(F.col("finished_at").isNotNull()).select("dag_id", "finished_at").distinct()
        .withColumn("_one", F.lit(1))
    )
    pos = with_running_sums(finishes, [F.asc_nulls_first("dag_id"), F.asc("finished_at")], {"_pos": "_one"})
    following = pos.select(
        F.col("dag_id").alias("_d"), (F.col("_pos") - 1).alias("_p"), F.col("finished_at").alias("_next")
    )
    nxt = pos.join(
        following, (pos["dag_id"].eqNullSafe(following["_d"])) & (pos["_pos"] == following["_p"]), "left"
    )
    end = F.coalesce(F.col("_next"), _ts(as_of))
    gap = F.timestamp_diff("MICROSECOND", F.col("finished_at"), end)
    return nxt.where(gap > limit_us).select(
        F.lit("DAGNotRunning").alias("alertname"),
        F.lit("warning").alias("severity"),
        F.col("dag_id").alias("pipeline"),
        F.lit(None).cast("string").alias("task"),
        F.timestamp_add("HOUR", F.lit(max_silence_hours), F.col("finished_at")).alias("fired_at"),
        F.col("_next").alias("resolved_at"),
    )


def failure_alerts(runs: DataFrame) -> DataFrame:
    """Critical alerts per (dag, task): a run of consecutive failures is one alert,
    fired at its first failure and resolved by the next success.

    Attempts are ordered by (dag, task, finish, try, attempt) with a
    distributed sort that also counts successes so far. A failure starts an
    alert when the attempt just before it (position - 1, same task) is not a
    failure; it resolves at the task's success numbered one past its count.
    Both lookups are equi-joins on unique keys, so a task holding a large
    share of the log is spread over many tasks.
    """
    failed = F.col("state").isin(*FAILED_STATES)
    attempts = finished_attempts(runs).where(F.col("state").isin("success", *FAILED_STATES)).select(
        "dag_id", "task_id", "finished_at", "try_number", "attempt_id",
        failed.cast("int").alias("_failed"), (~failed).cast("int").alias("_success"), F.lit(1).alias("_one"),
    )
    order = [F.asc_nulls_first(c) for c in ("dag_id", "task_id", "finished_at", "try_number", "attempt_id")]
    pos = with_running_sums(attempts, order, {"_pos": "_one", "_wins": "_success"})
    same_task = ["dag_id", "task_id"]
    previous = pos.select(
        *[F.col(c).alias(f"_p_{c}") for c in same_task], (F.col("_pos") + 1).alias("_p_pos"),
        F.col("_failed").alias("_prev_failed"),
    )
    failures = pos.where(F.col("_failed") == 1)
    with_prev = failures.join(
        previous,
        failures["dag_id"].eqNullSafe(previous["_p_dag_id"]) & failures["task_id"].eqNullSafe(previous["_p_task_id"])
        & (failures["_pos"] == previous["_p_pos"]),
        "left",
    )
    starts = with_prev.where(F.coalesce(F.col("_prev_failed"), F.lit(0)) == 0).select(
        "dag_id", "task_id", "finished_at", (F.col("_wins") + 1).alias("_next_win")
    )
    wins = pos.where(F.col("_success") == 1).select(
        F.col("dag_id").alias("_w_dag_id"), F.col("task_id").alias("_w_task_id"), F.col("_wins").alias("_w"),
        F.col("finished_at").alias("resolved_at"),
    )
    resolved = starts.join(
        wins,
        starts["dag_id"].eqNullSafe(wins["_w_dag_id"]) & starts["task_id"].eqNullSafe(wins["_w_task_id"])
        & (starts["_next_win"] == wins["_w"]),
        "left",
    )
    return resolved.select(
        F.lit("TaskFailed").alias("alertname"),
        F.lit("critical").alias("severity"),
        F.col("dag_id").alias("pipeline"),
        F.col("task_id").alias("task"),
        F.col("finished_at").alias("fired_at"),
        F.col("resolved_at"),
    )


def all_alerts(runs: DataFrame, as_of) -> DataFrame:
    """Staleness and failure alerts together."""
    return staleness_alerts(runs, as_of).unionByName(failure_alerts(runs))


def _epoch_us(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), ts)


def alert_digests(alerts: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """One notification per alert name and clock-aligned window of fire times."""
    step = interval_seconds * 1_000_000
    offset = F.pmod(_epoch_us(F.col("fired_at")), F.lit(step))
    start = F.timestamp_add("MICROSECOND", -offset, F.col("fired_at"))
    line = F.format_string(
        "[%s] %s task %s", F.upper("severity"), F.col("pipeline"), F.coalesce(F.col("task"), F.lit("-"))
    )
    return (
        alerts.groupBy("alertname", start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_alerts"),
            F.sort_array(F.collect_set("pipeline")).alias("pipelines"),
            F.sort_array(F.collect_list(line)).alias("_lines"),
        )
        .select(
            "alertname",
            "window_start",
            "n_alerts",
            "pipelines",
            F.concat(
                F.col("alertname"), F.lit(": "), F.col("n_alerts").cast("string"), F.lit(" alert(s): "),
                F.array_join("_lines", "; "),
            ).alias("message"),
        )
    )


def alert_reminders(alerts: DataFrame, as_of, repeat_hours: int = 1) -> DataFrame:
    """A notice when an alert fires, then one per repeat interval strictly before it ends.

    The end is resolved_at or, for open alerts, ``as_of``.
    """
    step = repeat_hours * HOUR_US
    end = F.coalesce(F.col("resolved_at"), _ts(as_of))
    span = F.timestamp_diff("MICROSECOND", F.col("fired_at"), end)
    last_k = F.greatest(F.lit(0), F.ceil(span.cast("double") / F.lit(float(step))).cast("int") - 1)
    return alerts.select(*ALERT_COLUMNS, F.explode(F.sequence(F.lit(0), last_k)).alias("_k")).select(
        *ALERT_COLUMNS,
        F.timestamp_add("HOUR", F.col("_k") * F.lit(repeat_hours), F.col("fired_at")).alias("notify_at"),
    )
