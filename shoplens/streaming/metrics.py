"""Daily task metrics maintained from the scheduler log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.monitoring import FAILED_STATES, duration_aggregates
from shoplens.streaming.common import after_watermark, event_time, read_landing_stream, run_available, zoneless

METRIC_COLUMNS = ["window_start", "dag_id", "task_id", "runs", "failures", "avg_duration_s", "max_duration_s"]


def task_metrics_stream(runs: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Per (day of finish, dag, task) attempt counts and durations, on a stream.

    Event time is finished_at with a watermark ``lateness`` behind the latest
    seen; repeated log rows (same attempt and finish) count once, and a day's
    row is emitted once the watermark passes its end. Rows with a NULL
    attempt_id only carry event time (a closing marker) and are not counted.
    """
    timed = runs.where(F.col("finished_at").isNotNull()).withColumn("_event", event_time("finished_at"))
    watermarked = timed.withWatermark("_event", lateness)
    attempts = watermarked.where(after_watermark(F.col("attempt_id").isNotNull())).dropDuplicates(
        ["attempt_id", "_event"]
    )
    agg = attempts.groupBy(F.window("_event", "1 day").alias("_w"), "dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state").isin(*FAILED_STATES)).alias("failures"),
        *duration_aggregates(F.col("started_at"), F.col("finished_at")),
    )
    return agg.select(zoneless("_w.start").alias("window_start"), *METRIC_COLUMNS[1:])


def run_task_metrics_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Process every landed file not yet processed, appending finished windows to ``sink_dir``.

    The Parquet file sink commits each batch in its own log, so a restart
    from ``checkpoint_dir`` appends every finished window exactly once.
    """
    from shoplens.streaming.common import read_landing_stream as _read

    stream = _read(spark, landing_dir, "task_runs", files_per_trigger)
    query = (
        task_metrics_stream(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(sink_dir)


__all__ = ["task_metrics_stream", "run_task_metrics_stream", "read_landing_stream"]
