"""Staleness and failure alerts, and their hourly notices, from the scheduler log as a stream.

One stateful operator (``applyInPandasWithState``) per job id keeps:

* attempts that arrived but whose finish time the watermark has not passed
  yet (the log arrives slightly out of order, so rows wait until it is safe
  to process them in time order);
* the job's last finish time, for staleness, and each task's open failure;
* every open alert with the time of its last notice.

Event-time timeouts wake a job with no new rows when a staleness alert or a
notice falls due. The operator emits ``alert`` rows when an alert fires and
again when it resolves, and ``notice`` rows when a notice falls due; each
micro-batch's output is written once per batch id, so a restart from the
checkpoint neither loses nor repeats output. Rows for one job are handled by
one task in a micro-batch; the state per job is bounded by its open alerts
and by the rows inside the lateness allowance.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shoplens.functions import ntz
from shoplens.operators.monitoring import FAILED_STATES
from shoplens.streaming.common import (
    EPOCH,
    after_watermark,
    event_time,
    read_batches,
    read_landing_stream,
    write_batch,
)

HOUR = 3_600_000_000
OUTPUT_SCHEMA = (
    "kind string, alertname string, severity string, pipeline string, task string, "
    "fired_us long, resolved_us long, notify_us long, seq long"
)
STATE_SCHEMA = "doc string"


def _empty_state() -> dict:
    return {"buffer": [], "through": None, "last": None, "stale_open": None, "tasks": {}, "open": {}, "seq": 0}


class _Emitter:
    def __init__(self, st: dict, pipeline: str):
        self.st = st
        self.pipeline = pipeline
        self.rows = []

    def alert(self, name, severity, task, fired, resolved):
        self.st["seq"] += 1
        self.rows.append(("alert", name, severity, self.pipeline, task, fired, resolved, None, self.st["seq"]))

    def notice(self, name, severity, task, fired, at):
        self.st["seq"] += 1
        self.rows.append(("notice", name, severity, self.pipeline, task, fired, None, at, self.st["seq"]))


def _open_alert(st, out, name, severity, task, fired):
    out.alert(name, severity, task, fired, None)
    out.notice(name, severity, task, fired, fired)
    st["open"][f"{name}|{task}|{fired}"] = {"name": name, "severity": severity, "task": task, "fired": fired,
                                            "last_notice": fired}


def _notices_before(st, out, key, limit, repeat):
    a = st["open"][key]
    nxt = a["last_notice"] + repeat
    while nxt < limit:
        out.notice(a["name"], a["severity"], a["task"], a["fired"], nxt)
        a["last_notice"] = nxt
        nxt += repeat


def _resolve(st, out, name, task, fired, resolved, severity, repeat):
    key = f"{name}|{task}|{fired}"
    if key not in st["open"]:
        _open_alert(st, out, name, severity, task, fired)
    _notices_before(st, out, key, resolved, repeat)
    out.alert(name, severity, task, fired, resolved)
    del st["open"][key]


def make_alert_processor(max_silence_us: int, repeat_us: int):
    """The per-job state function for ``applyInPandasWithState``."""

    def process(key, frames, state):
        pipeline = key[0]
        st = json.loads(state.get[0]) if state.exists else _empty_state()
        out = _Emitter(st, pipeline)
        through = st["through"]
        for pdf in frames:
            for r in pdf.itertuples(index=False):
                if through is not None and r.finish_us <= through:
                    continue  # already decided: a repeated or too-late row
                st["buffer"].append([int(r.finish_us), int(r.try_number), int(r.attempt_id), r.task_id, r.state])
        watermark = state.getCurrentWatermarkMs() * 1000
        ready = sorted(b for b in st["buffer"] if b[0] <= watermark)
        st["buffer"] = [b for b in st["buffer"] if b[0] > watermark]
        seen = set()
        for finish, _try, attempt, task, run_state in ready:
            if attempt in seen:
                continue
            seen.add(attempt)
            last = st["last"]
            if last is not None and finish > last and finish - last > max_silence_us:
                _resolve(st, out, "DAGNotRunning", None, last + max_silence_us, finish, "warning", repeat_us)
            if last is None or finish > last:
                st["last"] = finish
                st["stale_open"] = None
            if run_state in FAILED_STATES:
                if st["tasks"].get(task) is None:
                    st["tasks"][task] = finish
                    _open_alert(st, out, "TaskFailed", "critical", task, finish)
            elif run_state == "success" and st["tasks"].get(task) is not None:
                _resolve(st, out, "TaskFailed", task, st["tasks"][task], finish, "critical", repeat_us)
                st["tasks"][task] = None
        last = st["last"]
        if last is not None and st["stale_open"] is None and watermark - last > max_silence_us:
            st["stale_open"] = last + max_silence_us
            _open_alert(st, out, "DAGNotRunning", "warning", None, last + max_silence_us)
        for k in list(st["open"]):
            _notices_before(st, out, k, watermark, repeat_us)
        st["through"] = watermark if through is None else max(through, watermark)
        due = [b[0] for b in st["buffer"]]
        if last is not None and st["stale_open"] is None:
            due.append(last + max_silence_us + 1)
        due += [a["last_notice"] + repeat_us + 1 for a in st["open"].values()]
        state.update((json.dumps(st),))
        if due:
            state.setTimeoutTimestamp(max(min(due) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        cols = ["kind", "alertname", "severity", "pipeline", "task", "fired_us", "resolved_us", "notify_us", "seq"]
        yield pd.DataFrame(out.rows, columns=cols).astype(
            {"fired_us": "Int64", "resolved_us": "Int64", "notify_us": "Int64", "seq": "int64"}
        )

    return process


def alert_events(runs: DataFrame, lateness: str = "10 minutes", max_silence_hours: int = 25,
                 repeat_hours: int = 1) -> DataFrame:
    """The stream of alert and notice rows produced from a scheduler-log stream.

    Rows whose dag_id is NULL only carry event time (closing markers): they
    move the watermark and are then dropped.
    """
    epoch = ntz(EPOCH)
    timed = (
        runs.where(F.col("finished_at").isNotNull())
        .withColumn("_event", event_time("finished_at"))
        .withWatermark("_event", lateness)
        .where(after_watermark(F.col("dag_id").isNotNull()))
        .select(
            "_event", "dag_id", "task_id", "attempt_id", "try_number", "state",
            F.timestamp_diff("MICROSECOND", epoch, F.col("finished_at")).alias("finish_us"),
        )
    )
    return timed.groupBy("dag_id").applyInPandasWithState(
        make_alert_processor(max_silence_hours * HOUR, repeat_hours * HOUR),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def run_alert_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_trigger: int = 1) -> None:
    """Process every landed scheduler-log file not yet processed; write alert and notice rows per batch."""
    events = alert_events(read_landing_stream(spark, landing_dir, "task_runs", files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    query = (
        events.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _times(df: DataFrame, *cols: str) -> DataFrame:
    epoch = ntz(EPOCH)
    for c in cols:
        df = df.withColumn(c.replace("_us", "_at"), F.timestamp_add("MICROSECOND", F.col(c), epoch))
    return df


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert with its latest state (resolved_at once it resolved)."""
    from pyspark.sql.types import _parse_datatype_string

    rows = read_batches(spark, out_dir, _parse_datatype_string(OUTPUT_SCHEMA)).where(F.col("kind") == "alert")
    latest = rows.groupBy("alertname", "pipeline", "task", "fired_us").agg(
        F.first("severity").alias("severity"), F.max("resolved_us").alias("resolved_us")
    )
    timed = _times(latest, "fired_us", "resolved_us")
    return timed.select("alertname", "severity", "pipeline", "task", "fired_at", "resolved_at")


def sent_notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every notice sent, with its alert's latest state."""
    from pyspark.sql.types import _parse_datatype_string

    rows = read_batches(spark, out_dir, _parse_datatype_string(OUTPUT_SCHEMA)).where(F.col("kind") == "notice")
    notices = _times(rows, "fired_us", "notify_us").select("alertname", "pipeline", "task", "fired_at", "notify_at")
    alerts = current_alerts(spark, out_dir)
    same_alert = (
        (notices["alertname"] == alerts["alertname"])
        & (notices["pipeline"] == alerts["pipeline"])
        & (notices["fired_at"] == alerts["fired_at"])
        & notices["task"].eqNullSafe(alerts["task"])
    )
    joined = notices.join(alerts, same_alert, "inner")
    return joined.select(alerts["alertname"], alerts["severity"], alerts["pipeline"], alerts["task"],
                         alerts["fired_at"], alerts["resolved_at"], notices["notify_at"])
