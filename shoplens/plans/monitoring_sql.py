"""The same results stated in SQL (DuckDB dialect): the scheduler-log metrics and alerts."""

ALERTS = """
WITH fin AS (SELECT DISTINCT dag_id, finished_at FROM task_runs WHERE finished_at IS NOT NULL),
gaps AS (SELECT dag_id, finished_at, lead(finished_at) OVER (PARTITION BY dag_id ORDER BY finished_at) AS nxt
         FROM fin),
stale AS (
  SELECT 'DAGNotRunning' AS alertname, 'warning' AS severity, dag_id AS pipeline, CAST(NULL AS VARCHAR) AS task,
         finished_at + INTERVAL 25 HOUR AS fired_at, nxt AS resolved_at
  FROM gaps
  WHERE epoch_us(COALESCE(nxt, TIMESTAMP '2026-01-01 00:00:00')) - epoch_us(finished_at) > 25 * 3600000000),
att AS (
  SELECT DISTINCT ON (attempt_id) * FROM task_runs
  WHERE finished_at IS NOT NULL AND state IN ('success', 'failed', 'up_for_retry')),
marked AS (
  SELECT dag_id, task_id, finished_at, state <> 'success' AS failed,
         lag(state <> 'success') OVER w AS prev_failed,
         min(CASE WHEN state = 'success' THEN finished_at END) OVER (
           PARTITION BY dag_id, task_id ORDER BY finished_at, try_number, attempt_id
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_success
  FROM att WINDOW w AS (PARTITION BY dag_id, task_id ORDER BY finished_at, try_number, attempt_id)),
failing AS (
  SELECT 'TaskFailed' AS alertname, 'critical' AS severity, dag_id AS pipeline, task_id AS task,
         finished_at AS fired_at, next_success AS resolved_at
  FROM marked WHERE failed AND (prev_failed IS NULL OR NOT prev_failed)),
alerts AS (SELECT * FROM stale UNION ALL SELECT * FROM failing)
"""

TASK_METRICS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM task_runs WHERE finished_at IS NOT NULL)
SELECT CAST(date_trunc('day', finished_at) AS TIMESTAMP) AS window_start, dag_id, task_id,
       COUNT(*) AS runs, COUNT(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) AS failures,
       CAST(SUM(epoch_us(finished_at) - epoch_us(started_at)) AS DOUBLE)
         / CAST(COUNT(epoch_us(finished_at) - epoch_us(started_at)) AS DOUBLE) / 1000000.0 AS avg_duration_s,
       MAX((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS max_duration_s
FROM a GROUP BY 1, 2, 3"""

DAG_RUN_DURATIONS_SQL = """
SELECT dag_id, run_id, MIN(started_at) AS started_at, MAX(finished_at) AS finished_at,
       (epoch_us(MAX(finished_at)) - epoch_us(MIN(started_at))) / 1000000.0 AS duration_s,
       COUNT(DISTINCT task_id) AS tasks, COUNT(DISTINCT attempt_id) AS attempts,
       CASE WHEN bool_or(state = 'failed') THEN 'failed' WHEN bool_or(state = 'running') THEN 'running'
            ELSE 'success' END AS state
FROM task_runs GROUP BY dag_id, run_id"""

STALENESS_ALERTS_SQL = ALERTS + "SELECT * FROM stale"
FAILURE_ALERTS_SQL = ALERTS + "SELECT * FROM failing"

ALERT_REMINDERS_SQL = ALERTS + """
, spans AS (
  SELECT *, epoch_us(COALESCE(resolved_at, TIMESTAMP '2026-01-01 00:00:00')) - epoch_us(fired_at) AS span
  FROM alerts)
SELECT alertname, severity, pipeline, task, fired_at, resolved_at, fired_at + k * INTERVAL 1 HOUR AS notify_at
FROM spans, LATERAL (SELECT unnest(generate_series(0, CAST(greatest(0, ceil(span / 3600000000.0) - 1) AS BIGINT)))
                     AS k)"""

ALERT_DIGESTS_SQL = ALERTS + """
, w AS (
  SELECT *, make_timestamp(epoch_us(fired_at) - (epoch_us(fired_at) % 10000000)) AS window_start,
         format('[{}] {} task {}', upper(severity), pipeline, COALESCE(task, '-')) AS line
  FROM alerts)
SELECT alertname, window_start, COUNT(*) AS n_alerts, list_sort(list_distinct(list(pipeline))) AS pipelines,
       alertname || ': ' || CAST(COUNT(*) AS VARCHAR) || ' alert(s): ' || array_to_string(list_sort(list(line)), '; ')
         AS message
FROM w GROUP BY alertname, window_start"""
