"""Monitoring plans based on the run log and counter metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import chains, counters, run_history, run_times
from lakeferry.plans.setting import load

FORECAST_CUTOFF = datetime(2025, 3, 20)

DAILY_METRICS_SQL = """
    SELECT table_name, CAST(started_at AS DATE) AS run_day, count(*) AS invocations,
           count(*) FILTER (state = 'FAILED') AS errors
    FROM job_runs GROUP BY ALL"""


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invocations and errors per table and day."""
    return run_history.daily_metrics(load(spark, data_dir, "job_runs"))


DAILY_COUNTERS_SQL = """
    SELECT metric_namespace, table_name, CAST(coalesce(emitted_at, received_at) AS DATE) AS metric_day,
           CAST(coalesce(sum(metric_value) FILTER (metric_name = 'Invocation count'), 0) AS BIGINT) AS invocations,
           CAST(coalesce(sum(metric_value) FILTER (metric_name <> 'Invocation count'), 0) AS BIGINT) AS errors,
           errors / nullif(invocations, 0) AS error_rate
    FROM (SELECT DISTINCT * FROM run_counters)
    WHERE metric_name IN ('Invocation count', 'Invocation errors', 'Error')
    GROUP BY metric_namespace, table_name, metric_day"""


def daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw counters into daily totals and error rates."""
    return counters.compute_daily_totals(load(spark, data_dir, "run_counters"))


FAILURE_STREAKS_SQL = """
    WITH numbered AS (
        SELECT *, lead(started_at) OVER (PARTITION BY table_name ORDER BY started_at, run_id) AS next_started_at,
               row_number() OVER (PARTITION BY table_name ORDER BY started_at, run_id)
               - row_number() OVER (PARTITION BY table_name, state ORDER BY started_at, run_id) AS island
        FROM job_runs WHERE state IN ('SUCCEEDED', 'FAILED'))
    SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id,
           last(run_id ORDER BY started_at, run_id) AS last_run_id, table_name, count(*) AS failed_runs,
           min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
           last(next_started_at ORDER BY started_at, run_id) AS recovered_at
    FROM numbered WHERE state = 'FAILED' GROUP BY table_name, island HAVING count(*) >= 3"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed unloads for each table."""
    return run_history.failure_streaks(load(spark, data_dir, "job_runs"))


FAILURE_CAUSES_SQL = r"""
    SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(error_text,
               '([pP][aA][sS][sS][wW][oO][rR][dD]=)[^&; \t\r\n]*', '\1***', 'g'),
               '\r?\n[ \t]+at [^\r\n]*', '', 'g'), 'jdbc:[^ \t\r\n]*', '<url>', 'g'), '[0-9]+', '#', 'g') AS cause,
           count(*) AS failed_runs,
           count(*) FILTER (run_id IN (SELECT previous_run_id FROM job_runs WHERE state = 'SUCCEEDED'))
           AS cured_by_rerun,
           count(DISTINCT table_name) AS failing_tables,
           min(started_at) AS first_seen_at, max(started_at) AS last_seen_at
    FROM job_runs WHERE state = 'FAILED' GROUP BY cause"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by cause and count how many succeeded on rerun."""
    return run_history.failure_causes(load(spark, data_dir, "job_runs"))


OVERLAPPING_RUNS_SQL = """
    SELECT run.run_id, run.table_name, run.started_at, count(*) AS active_runs, max(earlier.ended_at) AS busy_until
    FROM job_runs run JOIN job_runs earlier
      ON earlier.table_name = run.table_name AND earlier.ended_at > run.started_at
     AND (earlier.started_at, earlier.run_id) < (run.started_at, run.run_id)
    GROUP BY ALL"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that violated the limit of one concurrent run per table."""
    return run_history.find_overlapping_runs(load(spark, data_dir, "job_runs"))


SCHEMA_DRIFT_SQL = """
    WITH seen AS (
        SELECT run_id, table_name, source_columns,
               lag(run_id) OVER (PARTITION BY table_name ORDER BY started_at, run_id) AS earlier_run_id
        FROM job_runs WHERE state = 'SUCCEEDED' AND source_columns IS NOT NULL),
    entries AS (
        SELECT run_id, unnest(source_columns) AS entry, CAST(generate_subscripts(source_columns, 1) AS INT) AS position
        FROM seen),
    named AS (
        SELECT run_id, entry.name AS column_name, entry.data_type, position FROM entries WHERE entry.name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, entry.name ORDER BY position) = 1),
    old_side AS (
        SELECT seen.run_id, column_name, data_type AS old_type, position AS old_position
        FROM seen JOIN named ON named.run_id = seen.earlier_run_id),
    new_side AS (SELECT run_id, column_name, data_type AS new_type, position AS new_position FROM named)
    SELECT run_id, column_name, table_name, earlier_run_id, old_type, new_type, old_position, new_position,
           CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'dropped'
                WHEN old_type IS DISTINCT FROM new_type THEN 'retyped'
                WHEN old_position <> new_position THEN 'moved' END AS change_kind
    FROM old_side FULL JOIN new_side USING (run_id, column_name) JOIN seen USING (run_id)
    WHERE earlier_run_id IS NOT NULL AND change_kind IS NOT NULL"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column changes between consecutive successful unloads of each table."""
    return run_history.schema_drift(load(spark, data_dir, "job_runs"))


RERUN_CHAINS_SQL = """
    WITH RECURSIVE links AS (
        SELECT run.run_id, run.state, parent.run_id AS parent_id
        FROM job_runs run LEFT JOIN job_runs parent
          ON parent.run_id = run.previous_run_id
         AND (parent.started_at, parent.run_id) < (run.started_at, run.run_id)),
    rooted AS (
        SELECT run_id, state, run_id AS root_run_id, 0 AS depth FROM links WHERE parent_id IS NULL
        UNION ALL
        SELECT links.run_id, links.state, root_run_id, depth + 1 FROM links JOIN rooted ON parent_id = rooted.run_id)
    SELECT run_id, root_run_id, depth, count(*) OVER (PARTITION BY root_run_id) AS chain_runs,
           bool_or(state = 'SUCCEEDED') OVER (PARTITION BY root_run_id) AS chain_succeeded
    FROM rooted"""


def rerun_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run back to the first attempt in its rerun chain."""
    return chains.rerun_chains(load(spark, data_dir, "job_runs"))


def run_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of run duration for each table."""
    return run_times.run_time_percentiles(load(spark, data_dir, "job_runs"))


def run_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast late-March run durations from earlier runs and return them alongside the actual durations."""
    runs = load(spark, data_dir, "job_runs")
    requests = load(spark, data_dir, "unload_requests")
    return run_times.forecast_run_times(runs, requests, FORECAST_CUTOFF)
